"""Tests that the order layout limits file rewrites and co-locates orders with their lines to avoid shuffles."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from shopstrata.jobs import upkeep
from shopstrata.operators.maintenance import merge_order_changes, recompute_order_totals
from shopstrata.session import default_settings
from shopstrata.sources import order_layout
from shopstrata.sources.shop import OverlaySource
from shopstrata.sources.warehouse import Warehouse
from shopstrata.tables import ORDER_CHANGES, ORDER_LINES, ORDERS
from tests.support import (
    NO_BROADCAST_CONFIG,
    make_df,
    collect_sorted_rows,
    rows_per_task,
    track_input_rows,
    track_shuffle_rows,
    settings,
    stopping_at_commit,
)
from tests.worked_example import AS_OF

ORDER_COUNT, FAR, HUGE_ORDER = 8000, 1 << 40, 77
ORDER_TABLES = (ORDERS, ORDER_LINES)


@pytest.fixture
def tables(spark):
    """Yield orders in two distant ID ranges with two lines each. One skewed order also has a third of all lines."""
    order_id_expr = f"id % {ORDER_COUNT} + if(id % {ORDER_COUNT} < 6000, 0, {FAR}L)"
    orders = spark.range(ORDER_COUNT).selectExpr(
        f"{order_id_expr} order_id", "id % 50 customer_id", "1 total_amount"
    )
    orders = orders.withColumns(
        {"order_date": F.lit(AS_OF), "status": F.lit("pending")}
    )
    line_exprs = [
        "id line_id",
        f"if(id < {2 * ORDER_COUNT}, {order_id_expr}, {HUGE_ORDER}) order_id",
        "1 product_id",
    ]
    lines = spark.range(3 * ORDER_COUNT).selectExpr(
        *line_exprs, "2 quantity", "id % 9 unit_price"
    )
    with default_settings(spark, {order_layout.ROWS_PER_PART_KEY: "700"}), settings(
        spark, NO_BROADCAST_CONFIG
    ):
        yield {
            ORDERS: orders.to(ORDERS.schema),
            ORDER_LINES: lines.to(ORDER_LINES.schema),
        }


@pytest.fixture
def stocked(spark, tmp_path, tables):
    warehouse = Warehouse(spark, str(tmp_path / "the shop's warehouse"))
    with warehouse.change() as transaction:
        order_layout.add(transaction, tables)
    return warehouse


def count_replaced_parts(before, after) -> list[int]:
    return [
        len(before.parts(table).keys() - after.parts(table).keys())
        for table in ORDER_TABLES
    ]


def test_deleting_one_order_rewrites_one_part_per_table(spark, tables, stocked):
    before = stocked.current()
    ids_to_delete = make_df(spark, "order_id long", [(5,), (5,), (FAR - 1,), (None,)])
    with stopping_at_commit(stocked.root, committed=False):
        upkeep.delete_orders(stocked, stocked, ids_to_delete)
    assert count_replaced_parts(before, stocked.current()) == [0, 0]

    upkeep.delete_orders(stocked, stocked, ids_to_delete)
    after = stocked.current()
    assert (
        len(before.parts(ORDERS)) == 2 * 11 and len(before.parts(ORDER_LINES)) > 2 * 11
    )
    assert (
        count_replaced_parts(before, after)
        == count_replaced_parts(after, before)
        == [1, 1]
    )
    assert all(
        collect_sorted_rows(after.read(table))
        == collect_sorted_rows(tables[table].filter("order_id <> 5"))
        for table in ORDER_TABLES
    )

    upkeep.delete_orders(stocked, stocked, ids_to_delete)
    assert all(
        stocked.current().parts(table) == after.parts(table) for table in ORDER_TABLES
    )


def test_merging_recent_order_changes_does_not_rewrite_older_range_or_lines(
    spark, tables, stocked
):
    changed_at = datetime(2030, 2, 1, 12, tzinfo=UTC)
    before = stocked.current()
    change_rows = [
        (key, "update", FAR + key, 3, AS_OF, 9, "shipped", changed_at, changed_at)
        for key in range(7700, 8300)
    ]
    upkeep.merge_order_changes(
        before, stocked, changes := make_df(spark, ORDER_CHANGES, change_rows)
    )

    assert count_replaced_parts(before, stocked.current()) == [11, 0]
    assert collect_sorted_rows(stocked.orders) == collect_sorted_rows(
        merge_order_changes(tables[ORDERS], changes)
    )


def test_synchronising_totals_shuffles_only_appended_rows_and_skewed_order_partial_sums(
    spark, stocked
):
    new_rows = {
        ORDERS: [(FAR - 1, 3, AS_OF, 0, "pending")],
        ORDER_LINES: [(-1, FAR - 1, 1, 1, 4), (-2, 5, 1, 1, 100)],
    }
    with stocked.change() as transaction:
        transaction.put_all(
            {table: make_df(spark, table, rows) for table, rows in new_rows.items()},
            "february",
        )
    expected = collect_sorted_rows(
        recompute_order_totals(stocked.orders, stocked.order_lines)
    )

    with track_shuffle_rows(spark) as shuffle_row_counts:
        corrected = upkeep.synchronise_order_totals(stocked, stocked)
    assert sum(shuffle_row_counts) < 100
    assert collect_sorted_rows(corrected) == expected
    assert collect_sorted_rows(
        corrected.filter(F.col("order_id").isin(5, FAR - 1)).select("total_amount")
    ) == [(4,), (118,)]
    assert (
        upkeep.synchronise_order_totals(stocked, stocked)
        .filter("correction <> 0")
        .isEmpty()
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_accumulated_unbucketed_lines_are_shuffled_once_and_compacted_into_buckets(
    spark, stocked
):
    with stocked.change() as transaction:
        for batch_index, month in enumerate(("february", "march")):
            lines = [(-1 - key - 300 * batch_index, key, 1, 1, 4) for key in range(300)]
            transaction.put(ORDER_LINES, make_df(spark, ORDER_LINES, lines), month)
    before = stocked.current()
    expected = collect_sorted_rows(
        recompute_order_totals(before.orders, before.order_lines)
    )

    assert (
        collect_sorted_rows(upkeep.synchronise_order_totals(stocked, stocked))
        == expected
    )
    assert before.parts(ORDER_LINES).keys() - stocked.current().parts(
        ORDER_LINES
    ).keys() == {"february", "march"}
    assert collect_sorted_rows(stocked.order_lines) == collect_sorted_rows(
        before.order_lines
    )
    with track_shuffle_rows(spark) as shuffle_row_counts:
        rerun_result = upkeep.synchronise_order_totals(stocked, stocked)
    assert (
        sum(shuffle_row_counts) < 100
        and rerun_result.filter("correction <> 0").isEmpty()
    )


def test_lookup_of_oldest_and_newest_orders_skips_intermediate_ranges(
    spark, tables, warehouse
):
    transaction = warehouse.change()
    order_ids = make_df(spark, "order_id long", [(0,), (FAR + ORDER_COUNT - 1,)])
    for range_predicate in (
        "< 100",
        f"BETWEEN 100 AND {FAR + 7899}",
        f"> {FAR + 7899}",
    ):
        order_layout.add(
            transaction, {ORDERS: tables[ORDERS].filter(f"order_id {range_predicate}")}
        )
    with track_input_rows(spark) as input_row_counts:
        popped_orders = order_layout.pop_order_parts(
            transaction, transaction, ORDERS, order_ids
        )
    assert 0 < sum(input_row_counts) < 300
    assert (
        popped_orders.join(order_ids, "order_id").count() == 2
        and transaction.orders.join(order_ids, "order_id").isEmpty()
    )


def test_skewed_order_is_split_across_write_tasks_and_can_be_deleted(
    spark, tables, warehouse
):
    no_coalesce_config = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_config), rows_per_task(
        spark
    ) as max_task_rows, warehouse.change() as transaction:
        order_layout.add(transaction, tables)
    assert max(max_task_rows) < 0.6 * ORDER_COUNT

    upkeep.delete_orders(
        warehouse, warehouse, make_df(spark, "order_id int", [(HUGE_ORDER,)])
    )
    assert (warehouse.orders.count(), warehouse.order_lines.count()) == (
        ORDER_COUNT - 1,
        2 * ORDER_COUNT - 2,
    )


def test_table_still_exists_after_deleting_all_rows(example, warehouse):
    upkeep.delete_orders(example, warehouse, example.orders)
    assert all(
        OverlaySource(warehouse.current(), example).read(table).isEmpty()
        for table in ORDER_TABLES
    )
