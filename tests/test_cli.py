import shlex
from contextlib import redirect_stdout
from io import StringIO

import pytest

from shopstrata.cli import main
from shopstrata.operators.maintenance import audit
from shopstrata.sources.history import list_snapshot_dates
from shopstrata.sources.shop import Export


@pytest.fixture
def run(small_export, warehouse):
    def run_command(command: str) -> str:
        with redirect_stdout(StringIO()) as stdout:
            main(
                [
                    *shlex.split(command),
                    "--export",
                    small_export,
                    "--warehouse",
                    warehouse.root,
                ]
            )
        return stdout.getvalue()

    return run_command


def test_end_to_end_from_build_to_dashboard(run, warehouse):
    assert "order_lines" in run("build january --only customers")
    assert "order_total" in run("audit --tables warehouse")
    run("score --tables warehouse --date 2026-01-31")
    assert [str(day) for day in list_snapshot_dates(warehouse)] == ["2026-01-31"]
    assert "true" in run("sql 'SELECT count(nutri_grade) > 0 FROM enriched_products'")
    assert "Loyaux" not in run("charts --segments Champions 'A risque'")
    assert "Champions" in run(
        "sql 'SELECT rfm_segment(max(rfm_score)) FROM rfm_scores_ntile'"
    )


def test_initial_load_and_merge_preserve_referential_integrity(run, warehouse):
    run("load january --only products")
    run("merge --tables warehouse")
    violations = {
        row.rule: row.violations for row in audit(warehouse.read_all()).collect()
    }
    assert [
        violations[rule] for rule in ("product_category", "line_order", "line_product")
    ] == [0, 0, 0]


def test_totals_and_merge_preserve_loaded_orders_and_commit_once_each(
    spark, small_export, run, warehouse
):
    run("build january --only orders order_lines")
    initial_version = warehouse.current()
    run("totals")
    run("merge")

    unchanged_orders = initial_version.orders.join(
        Export(spark, small_export).order_changes, "order_id", "left_anti"
    )
    assert unchanged_orders.exceptAll(warehouse.orders).isEmpty()
    assert warehouse.order_lines.join(
        warehouse.orders, "order_id", "left_anti"
    ).isEmpty()
    assert warehouse.current().number == initial_version.number + 2


def test_order_delete_cascades_to_order_lines(spark, small_export, run, warehouse):
    export = Export(spark, small_export)
    order_id = export.order_lines.first().order_id
    run(f"delete {order_id} -1")
    assert warehouse.orders.count() == export.orders.count() - 1
    assert (
        warehouse.order_lines.count()
        == export.order_lines.filter(f"order_id <> {order_id}").count()
    )


def test_sql_command_saves_full_result(spark, run, tmp_path):
    run(f"sql 'SELECT * FROM range(100)' --save {tmp_path / 'all'}")
    assert spark.read.parquet(str(tmp_path / "all")).count() == 100


def test_follow_output_table_is_queryable_with_sql(run):
    run("follow hourly_activity")
    assert "true" in run("sql 'SELECT sum(changes) > 0 FROM hourly_activity'")


def test_strict_load_exits_with_error_on_invalid_batches(run):
    with pytest.raises(SystemExit, match="Nothing was loaded"):
        run("load january --strict --only products")


def test_query_command_saves_result(spark, run, tmp_path):
    run(f"query top_customers --save {tmp_path / 'top'}")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_missing_warehouse_option_is_reported(spark):
    with pytest.raises(SystemExit, match="charts needs --warehouse"):
        main(["charts"])
