"""Updates and deletes on the shop's tables.

Each job reads from ``shop`` and commits the modified tables to ``warehouse``. To update a warehouse
in place, pass it as both arguments. Only the parts that contain a changed order are then rewritten.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators import maintenance
from shopstrata.operators.joins import get_latest_per_key, lookup_join, union_all
from shopstrata.operators.rfm import customer_measures
from shopstrata.session import materialise, run_concurrently
from shopstrata.sources import order_layout
from shopstrata.sources.shop import Shop
from shopstrata.sources.warehouse import Transaction, Warehouse
from shopstrata.tables import (
    CUSTOMER_MEASURES,
    MONEY,
    ORDER_CHANGES,
    ORDER_LINES,
    ORDERS,
    SHOP_TABLES,
    Field,
    Table,
)

REJECTED_CHANGES = Table("refused_changes", *ORDER_CHANGES.fields)

_CHILD_TABLE_BY_PARENT = {
    field.parent: table for table in SHOP_TABLES for field in table.references
}
_CORRECTED_ORDERS = Table(ORDERS.name, *ORDERS.fields, Field("correction", MONEY))
# Unbucketed order lines are compacted once they would produce bucket files of this fraction of the target size.
_LINES_FILL_FACTOR = 1 / 16


def synchronise_order_totals(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Set each order's total to the sum of its lines, and return the orders with their ``correction``.

    The correction is stored as an extra column in the files, which readers of the orders table ignore. When
    updating in place, each task reads, aggregates and writes one bucket, and only unbucketed rows are shuffled.
    As those rows accumulate they are compacted in the same commit, so the shuffle does not grow over time.
    """
    with warehouse.change() as txn, _orders_with_lines(shop, txn) as (orders, lines):
        source_orders = shop.orders
        corrected_orders = maintenance.recompute_order_totals(orders, *lines)
        txn.drop(ORDERS)
        order_layout.add(
            txn,
            {_CORRECTED_ORDERS: corrected_orders},
            {_CORRECTED_ORDERS: source_orders},
        )
    return txn.read(_CORRECTED_ORDERS)


@contextmanager
def _orders_with_lines(
    shop: Shop, change: Transaction
) -> Iterator[tuple[DataFrame, Sequence[DataFrame]]]:
    """Yield the orders and the DataFrames that make up their lines, using bucketed reads where possible."""
    in_warehouse = all(
        order_layout.is_warehouse_table(shop, change, table)
        for table in (ORDERS, ORDER_LINES)
    )
    if not (in_warehouse and order_layout.get_bucket_count(change)):
        yield shop.orders, [shop.order_lines]
        return
    order_layout.compact_unbucketed_rows(change, ORDERS)
    order_layout.compact_unbucketed_rows(change, ORDER_LINES, _LINES_FILL_FACTOR)
    with (
        order_layout.in_buckets(change, ORDERS) as orders,
        order_layout.in_buckets(change, ORDER_LINES) as lines,
    ):
        yield union_all(orders), lines


def merge_order_changes(shop: Shop, warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge a change log of inserts, updates and deletes into the orders table."""
    latest = materialise(maintenance.get_latest_changes(changes), "changes")
    with warehouse.change() as txn:
        orders = order_layout.pop_order_parts(txn, shop, ORDERS, latest)
        order_layout.add(
            txn,
            {ORDERS: maintenance.apply_changes(orders, latest)},
            {ORDERS: union_all([orders, latest])},
        )


def apply_change_log(shop: Shop, warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply each order's latest change, enforcing constraints, and return those changes with their ``outcome``.

    The order changes, cascading line deletes and ``REJECTED_CHANGES`` are committed atomically.
    Replaying the same log is idempotent.
    """
    with warehouse.change() as txn:
        latest = materialise(
            get_latest_per_key(changes, ["order_id"], maintenance.CHANGE_ORDER),
            "changes",
        )
        classified = materialise(
            maintenance.classify_changes(latest, shop.customers), "changes"
        )
        rejected = classified.filter("outcome = 'refused'").select(
            REJECTED_CHANGES.columns
        )
        run_concurrently(
            warehouse.spark,
            lambda: _apply_with_cascade(
                shop, txn, classified.filter("outcome <> 'refused'")
            ),
            lambda: txn.replace(
                {
                    REJECTED_CHANGES: txn.read(REJECTED_CHANGES)
                    .union(rejected)
                    .distinct()
                }
            ),
        )
    return classified


def delete_orders(shop: Shop, warehouse: Warehouse, order_ids: DataFrame) -> None:
    """Delete the orders listed in the ``order_id`` column and their lines in one commit. Unknown ids are ignored."""
    delete_keys = materialise(order_ids.select("order_id").distinct(), "deletes")
    with warehouse.change() as txn:
        _apply_with_cascade(
            shop,
            txn,
            delete_keys.withColumn("op", F.lit("delete")).to(ORDER_CHANGES.schema),
        )


def _apply_with_cascade(shop: Shop, change: Transaction, latest: DataFrame) -> None:
    """Apply one change per order, and cascade deletes to the order lines."""
    delete_keys = latest.filter("op = 'delete'").select("order_id")
    orders, lines = run_concurrently(
        change.spark,
        lambda: order_layout.pop_order_parts(change, shop, ORDERS, latest),
        lambda: order_layout.pop_order_parts(change, shop, ORDER_LINES, delete_keys),
    )
    updated_tables = {
        ORDERS: maintenance.apply_changes(orders, latest),
        ORDER_LINES: lookup_join(
            lines, delete_keys, "order_id", "left_anti", spread_by="line_id"
        ),
    }
    order_layout.add(
        change,
        updated_tables,
        {
            ORDERS: union_all([orders, latest.filter("op <> 'delete'")]),
            ORDER_LINES: lines,
        },
    )


def delete_unreferenced(
    shop: Shop, warehouse: Warehouse, predicates: Mapping[Table, Column]
) -> DataFrame:
    """Delete the rows that match their table's predicate, unless a child row references them.

    Child rows are counted before anything is deleted. Returns the decision for every matching row.
    """

    def check_deletes(table: Table) -> DataFrame:
        candidates = shop.read(table).filter(predicates[table])
        checked = maintenance.check_restricted_deletes(
            candidates, shop.read(_CHILD_TABLE_BY_PARENT[table]), table.key
        )
        return checked.select(F.lit(table.name).alias("table_name"), "*")

    def get_remaining_rows(table: Table) -> DataFrame:
        deleted = decisions.filter(
            (F.col("table_name") == table.name) & F.col("deleted")
        )
        return shop.read(table).join(
            deleted.select(F.col("row_key").alias(table.key)), table.key, "left_anti"
        )

    with warehouse.change() as txn:
        decisions = materialise(union_all(map(check_deletes, predicates)), "deletes")
        txn.replace({table: get_remaining_rows(table) for table in predicates})
    return decisions


def store_measures(warehouse: Warehouse, orders: DataFrame) -> None:
    """Rebuild the per-customer measures table from all orders."""
    warehouse.replace({CUSTOMER_MEASURES: customer_measures(orders)})


def refresh_measures(
    warehouse: Warehouse, orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Incrementally refresh the stored measures of ``orders`` from a change log, and return the updates."""
    latest = materialise(maintenance.get_latest_changes(changes), "changes")
    with warehouse.change() as txn:
        measures = txn.read(CUSTOMER_MEASURES)
        updates = materialise(
            maintenance.compute_measure_updates(measures, orders, latest), "measures"
        )
        txn.replace(
            {CUSTOMER_MEASURES: maintenance.apply_measure_updates(measures, updates)}
        )
    return updates
