from datetime import UTC, date, datetime
from decimal import Decimal
from io import StringIO

import pytest

from shopstrata.functions.segments import SEGMENTS
from shopstrata.jobs import scoring
from shopstrata.jobs.dashboard import refresh_dashboard
from shopstrata.jobs.reporting import (
    SCORED_CUSTOMERS_VIEW,
    publish_reports,
    register_scored_customers,
)
from shopstrata.operators import rfm
from shopstrata.operators.checks import InvalidScores
from shopstrata.operators.exploration import Selection, apply_selections
from shopstrata.sources.history import (
    RefusedScores,
    read_history,
    list_snapshot_dates,
    upsert_scores,
)
from shopstrata.sources.shop import Export
from shopstrata.tables import CUSTOMERS, LOOKUP_RESPONSES, ORDERS, RFM_SNAPSHOTS
from tests import worked_example
from tests.support import (
    get_executed_plan,
    make_df,
    collect_rows,
    collect_sorted_rows,
    get_scan_metrics,
    stopping_at_commit,
    write_export,
)
from tests.worked_example import AS_OF

MONDAY = date(2030, 1, 7)
TUESDAY = date(2030, 1, 8)


def make_score_row(
    customer_id: int, snapshot_date: date | None, segment: str | None = "Loyaux"
) -> tuple:
    return (customer_id, 3, 2, Decimal("9.99"), 4, 4, 4, 12, segment, snapshot_date)


def test_upsert_replaces_matching_rows_and_preserves_others(spark, warehouse):
    first_batch = [
        make_score_row(1, MONDAY),
        make_score_row(1, TUESDAY),
        make_score_row(2, TUESDAY),
    ]
    second_batch = [make_score_row(1, TUESDAY, "Champions"), make_score_row(3, TUESDAY)]
    upsert_scores(warehouse, make_df(spark, RFM_SNAPSHOTS, first_batch))
    monday_files = read_history(warehouse, MONDAY).inputFiles()
    for _ in range(2):
        upsert_scores(warehouse, make_df(spark, RFM_SNAPSHOTS, second_batch))

    assert collect_sorted_rows(read_history(warehouse)) == sorted(
        [first_batch[0], first_batch[2], *second_batch]
    )
    assert read_history(warehouse, MONDAY).inputFiles() == monday_files


@pytest.mark.parametrize(
    "flawed",
    [
        make_score_row(1, MONDAY),
        make_score_row(2, MONDAY, None),
        make_score_row(2, None),
    ],
)
def test_upsert_rejects_entire_batch_with_duplicate_or_null(spark, warehouse, flawed):
    with pytest.raises(InvalidScores):
        upsert_scores(
            warehouse,
            make_df(
                spark,
                RFM_SNAPSHOTS,
                [make_score_row(1, MONDAY), make_score_row(1, TUESDAY), flawed],
            ),
        )
    assert list_snapshot_dates(warehouse) == []


def test_dashboard_filters_prune_most_history_rows_at_scan(spark, warehouse):
    segment_expr = f"array{tuple(SEGMENTS)}[pmod(hash(id), 5)] segment"
    constant_exprs = [f"1 {name}" for name in RFM_SNAPSHOTS.columns[2:-2]] + [
        f"DATE '{MONDAY}' snapshot_date"
    ]
    scores = spark.range(0, 300_000, 1, 2).selectExpr(
        "id customer_id", "id % 1000 recency", segment_expr, *constant_exprs
    )
    upsert_scores(warehouse, scores)
    upsert_scores(warehouse, scores.filter("customer_id % 3 = 0"))

    history = read_history(warehouse)
    segment_filter = Selection(["Champions"])
    recency_filter = Selection(recency=(0, 49))
    for filtered_df in (
        segment_filter.apply(history),
        recency_filter.apply(history),
        apply_selections(history, {"best": segment_filter}),
    ):
        count_df = filtered_df.selectExpr("count(*)")
        ((count,),) = count_df.collect()
        (scan_metrics,) = get_scan_metrics(count_df, RFM_SNAPSHOTS.name)
        assert 15_000 <= count <= scan_metrics["numOutputRows"] < 0.26 * 300_000


def test_run_summary_uses_write_metrics_and_excludes_existing_rows(
    spark, example, warehouse
):
    upsert_scores(
        warehouse,
        make_df(
            spark, RFM_SNAPSHOTS, [make_score_row(1, AS_OF), make_score_row(9, AS_OF)]
        ),
    )
    summary = scoring.run_scoring(example, warehouse, AS_OF, guard=True).summary()
    assert collect_rows(summary) == [(True, 12, 3, 0, 7)]
    assert "Scan" not in get_executed_plan(summary)


def test_scoring_without_enrichment_requires_only_orders_and_defaults_to_today(
    spark, warehouse, tmp_path
):
    orders_only = Export(
        spark, write_export(tmp_path, {ORDERS: worked_example.TABLES[ORDERS]})
    )
    start_date = date.today()
    run = scoring.run_scoring(orders_only, warehouse, enrich=False)

    assert collect_rows(run.summary()) == [(False, 12, None, None, 7)]
    assert list_snapshot_dates(warehouse) in ([start_date], [date.today()])


def test_scoring_enriches_products_from_stored_responses_and_writes_report(
    spark, example, warehouse
):
    # Synthetic product search response.
    response = (
        1,
        "Acme oil",
        datetime(2030, 1, 1, tzinfo=UTC),
        200,
        '{"products": [{"nutriscore_grade": "b"}]}',
    )
    warehouse.replace({LOOKUP_RESPONSES: make_df(spark, LOOKUP_RESPONSES, [response])})
    report = StringIO()
    scoring.run_scoring(example, warehouse, AS_OF, report_to=report)

    version = warehouse.current()
    products = version.read(version.table(scoring.ENRICHED_PRODUCTS))
    assert collect_sorted_rows(products.select("product_id", "nutri_grade")) == [
        (1, None),
        (2, None),
        (3, "b"),
    ]
    assert "enriched_products: 3, graded_products: 1" in report.getvalue()
    assert report.getvalue().count("Champions") == 2


def test_interrupted_backfill_resumes_with_missing_dates(example, warehouse):
    dates = [date(2029, 10, 31), date(2029, 11, 30), date(2029, 12, 31)]
    with stopping_at_commit(warehouse.root, committed=True):
        scoring.backfill_history(example.orders, warehouse, dates, dates_per_commit=2)

    assert scoring.backfill_history(example.orders, warehouse, dates) == dates[2:]
    assert collect_sorted_rows(read_history(warehouse)) == collect_sorted_rows(
        rfm.build_snapshots(example.orders, dates)
    )
    assert warehouse.current().table_names == [RFM_SNAPSHOTS.name]


def test_backfill_overwrites_daily_run_scores(example, warehouse):
    snapshot_date = date(2029, 12, 31)
    scoring.run_scoring(example, warehouse, snapshot_date, enrich=False)
    assert scoring.backfill_history(example.orders, warehouse, [snapshot_date]) == [
        snapshot_date
    ]
    assert set(
        collect_rows(rfm.build_snapshots(example.orders, [snapshot_date]))
    ) <= set(collect_rows(read_history(warehouse)))


def test_stored_response_updates_only_products_matching_its_search_term(
    spark, warehouse, tmp_path
):
    def make_response_row(key: int, term: str, grade: str) -> tuple:
        body = f'{{"products": [{{"nutriscore_grade": "{grade}"}}]}}'
        return key, term, datetime(2030, 1, key, tzinfo=UTC), 200, body

    exported_responses = {
        LOOKUP_RESPONSES: [
            make_response_row(1, "soap", "a"),
            make_response_row(2, "Acme oil", "b"),
        ]
    }
    shop = Export(
        spark, write_export(tmp_path, worked_example.TABLES | exported_responses)
    )
    warehouse.replace(
        {
            LOOKUP_RESPONSES: make_df(
                spark, LOOKUP_RESPONSES, [make_response_row(3, "Acme oil", "c")]
            )
        }
    )
    products = scoring.run_scoring(shop, warehouse, AS_OF).products
    assert collect_sorted_rows(products.select("product_id", "nutri_grade")) == [
        (1, None),
        (2, "a"),
        (3, "c"),
    ]


def test_scoring_with_validation_writes_nothing_for_unknown_customer(
    spark, warehouse, tmp_path
):
    tables = worked_example.TABLES | {CUSTOMERS: worked_example.TABLES[CUSTOMERS][1:]}
    with pytest.raises(RefusedScores) as exc_info:
        scoring.run_scoring(
            Export(spark, write_export(tmp_path, tables)),
            warehouse,
            AS_OF,
            enrich=False,
            guard=True,
        )
    assert collect_rows(exc_info.value.violations) == [
        ("rfm_snapshots", "foreign_key", "customer_id", 1)
    ]
    assert list_snapshot_dates(warehouse) == []


def test_scored_view_reflects_new_orders_and_scoring_date(spark, tmp_path):
    session = spark.newSession()
    order_rows = worked_example.TABLES[ORDERS]
    register_scored_customers(
        Export(
            session,
            write_export(tmp_path, worked_example.TABLES | {ORDERS: order_rows[:1]}),
        )
    )
    current_date_query = f"SELECT date_sub(current_date(), recency), r_score, f_score FROM {SCORED_CUSTOMERS_VIEW}"
    assert collect_rows(session.sql(current_date_query)) == [(date(2030, 1, 30), 5, 1)]

    write_export(tmp_path, {ORDERS: order_rows[4:7]})
    session.sql(f"REFRESH TABLE {SCORED_CUSTOMERS_VIEW}")
    session.sql("SET VAR rfm_day = DATE '2030-01-31'")
    fixed_date_query = (
        f"SELECT customer_id, recency, r_score, f_score FROM {SCORED_CUSTOMERS_VIEW}"
    )
    assert collect_sorted_rows(session.sql(fixed_date_query)) == [
        (1, 1, 5, 1),
        (2, 10, 4, 2),
    ]


def test_dashboard_filters_apply_to_charts_but_not_filter_options(example, warehouse):
    scoring.run_scoring(example, warehouse, AS_OF, enrich=False)
    published = refresh_dashboard(warehouse, ["A risque"], (0, 200))

    assert collect_rows(published["filter_domains"]) == [
        ("A risque,Champions,Loyaux,Potentiels", -5, 365, 7)
    ]
    assert collect_rows(published["segment_counts"]) == [("A risque", 2)]
    assert published["rfm_points"].count() == 2


def test_publish_reports_registers_scored_view_and_sql_function(
    spark, example, warehouse
):
    publish_reports(example, warehouse, AS_OF)
    matching_segments_query = f"SELECT count(*) FROM {SCORED_CUSTOMERS_VIEW} WHERE segment = rfm_segment(rfm_score)"
    assert collect_rows(spark.sql(matching_segments_query)) == [(7,)]
    assert len(warehouse.current().table_names) == 6
