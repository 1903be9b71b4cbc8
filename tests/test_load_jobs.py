"""Tests for warehouse load and maintenance jobs. All names and addresses in the batches are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstrata.jobs import loads, upkeep
from shopstrata.jobs.scoring import run_scoring
from shopstrata.operators import rfm
from shopstrata.operators.maintenance import audit, merge_order_changes
from shopstrata.sources.history import list_snapshot_dates
from shopstrata.sources.shop import Export
from shopstrata.tables import (
    CATEGORIES,
    CUSTOMER_MEASURES,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
)
from tests.support import make_df, collect_sorted_rows, stopping_at_commit
from tests.worked_example import AS_OF


def make_customer_row(
    row_no: int, customer_id: int | None, email: str, city: str | None = "East"
) -> tuple:
    return (row_no, customer_id, "Roy", "Ana", email, None, city, None, "2030-02-01")


MIXED_CUSTOMERS = [
    make_customer_row(1, None, "zoe@shop.test", city=None),
    make_customer_row(2, None, "Zoé@shop.test"),
    make_customer_row(3, 500, "ZOE@shop.test "),
    make_customer_row(4, 40, "al@shop.test"),
    make_customer_row(5, None, "C1@shop.test"),
    make_customer_row(6, None, "bo@shop.test"),
]


@pytest.fixture
def stocked(example, warehouse):
    warehouse.replace(example.read_all())
    return warehouse


@pytest.fixture
def clean_batches(spark):
    """Return four valid batches linked by foreign keys."""
    rows_by_table = {
        CUSTOMERS: [make_customer_row(1, 20, "new@shop.test")],
        PRODUCTS: [(1, 30, "balm", 1, Decimal(3), None, None, ["stock"])],
        ORDERS: [(1, 40, 20, "2030-02-01", None, None, ["total_amount", "status"])],
        ORDER_LINES: [(1, None, 40, 30, 2, Decimal("2.50"))],
    }
    return {
        table: make_df(spark, table.batch, rows)
        for table, rows in rows_by_table.items()
    }


def test_load_writes_valid_rows_exactly_once_after_interruption(spark, stocked):
    batches = {CUSTOMERS: make_df(spark, CUSTOMERS.batch, MIXED_CUSTOMERS)}
    with stopping_at_commit(stocked.root, committed=False):
        loads.load_batches(stocked, batches, "february")
    assert stocked.customers.count() == 9

    for _ in range(2):
        loads.load_batches(stocked, batches, "february")

    outcome = loads.get_load_outcome(stocked, CUSTOMERS, "february").select(
        "row_no", "reason", "customer_id"
    )
    assert collect_sorted_rows(outcome) == [
        (1, "not_null", None),
        (2, None, 41),
        (3, "unique", None),
        (4, None, 40),
        (5, "unique", None),
        (6, None, 42),
    ]
    assert stocked.customers.count() == 12
    assert (
        collect_sorted_rows(stocked.read(CUSTOMERS.quarantine).drop("reason"))
        == MIXED_CUSTOMERS[::2]
    )


def test_load_rejects_duplicates_across_deliveries(spark, example, warehouse):
    batches = {
        CUSTOMERS: make_df(
            spark, CUSTOMERS.batch, [make_customer_row(1, None, "al@shop.test")]
        )
    }
    for delivery in ("first", "second"):
        loads.load_batches(warehouse, batches, delivery, seed=example.read_all())

    assert (
        loads.get_load_outcome(warehouse, CUSTOMERS, "second").first().reason
        == "unique"
    )
    assert warehouse.customers.count() == 10


def test_strict_load_appends_valid_batches_and_applies_defaults(stocked, clean_batches):
    for _ in range(2):
        summary = loads.load_batches_strict(stocked, clean_batches, "february")
        assert (
            collect_sorted_rows(summary.select("violations", "load_allowed"))
            == [(0, True)] * 24
        )

    assert collect_sorted_rows(
        stocked.orders.filter("order_id = 40").select("total_amount", "status")
    ) == [(0, "pending")]
    assert collect_sorted_rows(
        stocked.products.filter("product_id = 30").select("stock")
    ) == [(0,)]
    assert collect_sorted_rows(
        stocked.order_lines.filter("order_id = 40").select("line_id")
    ) == [(15,)]


def test_strict_load_rejects_all_batches_on_single_violation(
    example, stocked, clean_batches
):
    clean_batches[ORDER_LINES] = clean_batches[ORDER_LINES].withColumn(
        "quantity", F.lit(0)
    )
    assert (
        not loads.load_batches_strict(stocked, clean_batches, "february")
        .first()
        .load_allowed
    )

    version = stocked.current()
    assert collect_sorted_rows(version.read(version.table(loads.VIOLATION_REPORT))) == [
        ("new_order_lines", "range", "quantity", 1)
    ]
    assert all(
        collect_sorted_rows(version.read(table))
        == collect_sorted_rows(example.read(table))
        for table in clean_batches
    )


def test_rebuild_drops_history_and_leaves_tables_consistent(
    example, stocked, clean_batches
):
    run_scoring(stocked, stocked, AS_OF, enrich=False)
    loads.build_database(stocked, example, clean_batches, "february")

    assert list_snapshot_dates(stocked) == []
    assert collect_sorted_rows(
        stocked.orders.filter("order_id = 40").select("total_amount")
    ) == [(5,)]
    assert collect_sorted_rows(audit(stocked.read_all()).filter("violations > 0")) == [
        ("order_without_lines", 15, 1)
    ]


def test_synchronise_order_totals_is_idempotent(example, stocked):
    stocked.replace({ORDERS: example.orders.withColumn("total_amount", F.lit(1))})
    correction_counts = [
        upkeep.synchronise_order_totals(stocked, stocked)
        .filter("correction <> 0")
        .count()
        for _ in range(2)
    ]
    assert correction_counts == [14, 0]
    assert collect_sorted_rows(stocked.orders) == collect_sorted_rows(example.orders)


def test_delete_orders_cascades_to_order_lines(spark, stocked):
    upkeep.delete_orders(
        stocked, stocked, make_df(spark, "order_id long", [(5,), (5,), (404,), (None,)])
    )
    assert (stocked.orders.count(), stocked.order_lines.count()) == (13, 12)


def test_delete_unreferenced_keeps_referenced_rows(stocked):
    upkeep.delete_unreferenced(
        stocked,
        stocked,
        {CUSTOMERS: F.col("customer_id") >= 8, CATEGORIES: F.lit(True)},
    )
    assert collect_sorted_rows(
        stocked.customers.agg(F.max("customer_id"), F.count("*"))
    ) == [(8, 8)]
    assert stocked.categories.count() == 2


def test_refreshed_measures_match_full_recomputation(spark, awkward_export, warehouse):
    shop = Export(spark, awkward_export)
    upkeep.store_measures(warehouse, shop.orders)
    changed_measures = upkeep.refresh_measures(
        warehouse, shop.orders, shop.order_changes
    )

    recomputed = rfm.customer_measures(
        merge_order_changes(shop.orders, shop.order_changes)
    )
    assert collect_sorted_rows(
        warehouse.read(CUSTOMER_MEASURES)
    ) == collect_sorted_rows(recomputed)
    assert not changed_measures.filter("frequency = 0").isEmpty()
    assert upkeep.refresh_measures(warehouse, shop.orders, shop.order_changes).isEmpty()


def test_merge_order_changes_is_idempotent(spark, awkward_export, warehouse):
    shop = Export(spark, awkward_export)
    upkeep.merge_order_changes(shop, warehouse, shop.order_changes)
    rows_after_first_merge = collect_sorted_rows(warehouse.orders)
    upkeep.merge_order_changes(warehouse, warehouse, shop.order_changes)
    assert collect_sorted_rows(warehouse.orders) == rows_after_first_merge
