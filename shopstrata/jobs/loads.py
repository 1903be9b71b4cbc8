"""Validate raw batches and load them into the shop's tables: leniently, strictly, or as a full rebuild."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, line_amount_cents, cents_to_money
from shopstrata.operators import checks
from shopstrata.operators.joins import union_all
from shopstrata.operators.loading import get_accepted_rows, rejected_rows, validate
from shopstrata.operators.maintenance import recompute_order_totals
from shopstrata.session import run_concurrently
from shopstrata.sources import order_layout
from shopstrata.sources.shop import Shop
from shopstrata.sources.warehouse import (
    BASE_PART,
    Transaction,
    WarehouseVersion,
    Warehouse,
)
from shopstrata.tables import (
    BATCH_TABLES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    RFM_SNAPSHOTS,
    SHOP_TABLES,
    Table,
)

VIOLATION_REPORT = "load_violations"


def _validate_in_dependency_order(
    batches: Mapping[Table, DataFrame], existing: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Validate the batches and return the rows to append to their target, receipt and quarantine tables.

    Parent tables are validated first, and their accepted rows count as existing rows for child batches.
    """
    pending, existing, new_rows = dict(batches), dict(existing), {}
    while pending:
        ready = [
            table
            for table in pending
            if not any(field.parent in pending for field in table.references)
        ]
        spark = pending[ready[0]].sparkSession
        results = run_concurrently(
            spark,
            *(
                partial(validate, pending.pop(table), table, existing)
                for table in ready
            ),
        )
        for table, validated in zip(ready, results):
            accepted = get_accepted_rows(validated, table)
            new_rows |= {
                table: accepted,
                table.receipts: accepted,
                table.quarantine: rejected_rows(validated, table),
            }
            existing[table] = existing[table].unionByName(accepted.drop("row_no"))
    return new_rows


def _filter_pending_batches(
    version: WarehouseVersion, batches: Mapping[Table, DataFrame], delivery_name: str
) -> dict[Table, DataFrame]:
    if delivery_name == BASE_PART:
        raise ValueError(f"A delivery cannot be named {BASE_PART!r}.")
    return {
        table: df
        for table, df in batches.items()
        if delivery_name not in version.parts(table.receipts)
    }


def _filter_pending_seeds(
    version: WarehouseVersion, seed: Mapping[Table, DataFrame] | None
) -> dict[Table, DataFrame]:
    return {table: df for table, df in (seed or {}).items() if not version.parts(table)}


def _write_initial_tables(
    change: Transaction,
    contents: Mapping[Table, DataFrame],
    like: Mapping[Table, DataFrame],
) -> None:
    """Populate empty tables, choosing the layout for orders and order lines based on the data in ``like``."""
    order_tables = {
        table: df for table, df in contents.items() if table in (ORDERS, ORDER_LINES)
    }
    other_tables = {
        table: df for table, df in contents.items() if table not in order_tables
    }
    writes = partial(order_layout.add, change, order_tables, like), partial(
        change.put_all, other_tables, BASE_PART
    )
    run_concurrently(change.spark, *writes)


def load_batches(
    warehouse: Warehouse,
    batches: Mapping[Table, DataFrame],
    delivery_name: str,
    seed: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Append the valid rows of each batch to its table and quarantine the rest, in one commit.

    Batches already loaded under ``delivery_name`` are skipped, so reruns are idempotent.
    ``seed`` provides fallback data for tables that are not in the warehouse yet;
    seed tables that receive a batch are copied into the warehouse.
    """
    txn = warehouse.change()
    if pending := _filter_pending_batches(txn, batches, delivery_name):
        seed = _filter_pending_seeds(txn, seed)
        existing = txn.read_all() | seed
        run_concurrently(
            warehouse.spark,
            lambda: _write_initial_tables(
                txn, {table: seed[table] for table in pending if table in seed}, seed
            ),
            lambda: txn.put_all(
                _validate_in_dependency_order(pending, existing), delivery_name
            ),
        )
        txn.commit()


def get_load_outcome(
    warehouse: Warehouse, table: Table, delivery_name: str
) -> DataFrame:
    """Return the outcome for each row of a loaded batch: its rejection ``reason`` or the stored row."""
    version = warehouse.current()
    stored = version.read(
        table, [delivery_name] if delivery_name in version.parts(table) else None
    )
    accepted = version.read(table.receipts, [delivery_name]).join(stored, table.key)
    return union_all(
        [
            version.read(table.quarantine, [delivery_name]).select("row_no", "reason"),
            accepted,
        ]
    )


def load_batches_strict(
    warehouse: Warehouse,
    batches: Mapping[Table, DataFrame],
    delivery_name: str,
    seed: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Run :func:`load_batches` only if no batch has any violations; otherwise load nothing.

    The full list of violations is published either way. Returns its summary and ``load_allowed``.
    """
    version = warehouse.current()
    pending = _filter_pending_batches(version, batches, delivery_name)
    to_check = {
        table: df if table in pending else df.limit(0) for table, df in batches.items()
    }
    violations = checks.violations(
        to_check, version.read_all() | _filter_pending_seeds(version, seed)
    )
    report = warehouse.publish({VIOLATION_REPORT: violations})[VIOLATION_REPORT]
    load_allowed = report.isEmpty()
    if load_allowed:
        load_batches(warehouse, pending, delivery_name, seed)
    return checks.summarize_violations(report, batches).withColumn(
        "load_allowed", F.lit(load_allowed)
    )


def build_database(
    warehouse: Warehouse,
    seed: Shop,
    batches: Mapping[Table, DataFrame],
    delivery_name: str,
) -> None:
    """Rebuild the five tables from ``seed`` and the batches, with order totals derived from lines.

    A single commit drops the old tables and the score history and adds the new tables, so an
    interrupted run leaves the old database intact.
    """
    contents = seed.read_all()
    new_rows = _validate_in_dependency_order(batches, contents)
    for table in batches:
        contents[table] = contents[table].unionByName(
            new_rows.pop(table).drop("row_no")
        )
    synchronised = contents | {
        ORDERS: recompute_order_totals(contents[ORDERS], contents[ORDER_LINES])
    }

    with warehouse.change() as txn:
        txn.drop(
            RFM_SNAPSHOTS,
            *(
                log
                for table in BATCH_TABLES
                for log in (table.receipts, table.quarantine)
            ),
        )
        txn.drop(*contents)
        writes = partial(_write_initial_tables, txn, synchronised, contents), partial(
            txn.put_all, new_rows, delivery_name
        )
        run_concurrently(warehouse.spark, *writes)


def summarise_database(shop: Shop) -> DataFrame:
    """Return stored and rejected row counts, the maximum id and the total amount per table of a built warehouse."""
    amounts = {
        PRODUCTS: cents("price"),
        ORDERS: cents("total_amount"),
        ORDER_LINES: line_amount_cents(),
    }

    def summarise_table(table: Table) -> DataFrame:
        amount = amounts.get(table, F.lit(None).cast("long"))
        stored = shop.read(table).select(
            F.col(table.key).alias("id"), amount.alias("cents")
        )
        return union_all([stored, shop.read(table.quarantine).select("reason")]).select(
            F.lit(table.name).alias("table_name"),
            F.count("id").alias("stored_rows"),
            F.count("reason").alias("rejected_rows"),
            F.max("id").alias("max_id"),
            cents_to_money(F.sum("cents")).alias("amount"),
        )

    return union_all(map(summarise_table, SHOP_TABLES))
