"""Data quality checks and loads for the January batches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.jobs import loads
from shopstrata.operators import checks, loading
from shopstrata.operators.joins import union_all
from shopstrata.plans.year_end import JANUARY_DELIVERY
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse
from shopstrata.tables import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Table,
)


def _run_load(
    shop: Export,
    table: Table,
    stored: Mapping[Table, DataFrame],
    output_dir: str | None,
) -> DataFrame:
    warehouse = Warehouse(shop.spark, output_dir)
    loads.load_batches(warehouse, shop.batches(table), JANUARY_DELIVERY, seed=stored)
    return loads.get_load_outcome(warehouse, table, JANUARY_DELIVERY)


def customer_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid new customers whose id and email are not already in use."""
    shop = Export(spark, data_dir)
    outcome = _run_load(shop, CUSTOMERS, shop.read_all(CUSTOMERS), output_dir)
    return outcome.select("row_no", "reason", "customer_id", "email", "signup_date")


def product_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid new products, defaulting omitted stock to 0."""
    shop = Export(spark, data_dir)
    outcome = _run_load(shop, PRODUCTS, shop.read_all(CATEGORIES, PRODUCTS), output_dir)
    return outcome.select("row_no", "reason", "product_id", "price", "stock")


def order_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid new orders for existing customers, applying defaults for omitted amount and status."""
    shop = Export(spark, data_dir)
    return _run_load(shop, ORDERS, shop.read_all(CUSTOMERS, ORDERS), output_dir)


def order_line_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid new order lines that reference existing or newly accepted orders."""
    shop = Export(spark, data_dir)
    stored = shop.read_all(CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)
    new_orders = loading.get_accepted_rows(
        loading.validate(shop.read(ORDERS.batch), ORDERS, stored), ORDERS
    )
    return _run_load(
        shop,
        ORDER_LINES,
        stored | {ORDERS: union_all([stored[ORDERS], new_orders])},
        output_dir,
    )


def shop_database_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the five tables from the export and the batches, and return control totals."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    loads.build_database(warehouse, shop, shop.batches(), JANUARY_DELIVERY)
    return loads.summarise_database(warehouse.current())


def strict_load_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four batches only if they pass every check, and count the violations per rule."""
    shop = Export(spark, data_dir)
    return loads.load_batches_strict(
        Warehouse(spark, output_dir),
        shop.batches(),
        JANUARY_DELIVERY,
        seed=shop.read_all(),
    )


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to omitted columns, preserving explicit nulls."""
    batches = Export(spark, data_dir).batches(PRODUCTS, ORDERS)
    rows_with_defaults = union_all(
        loading.fill_defaults(batch, table).withColumn(
            "table_name", F.lit(table.batch.name)
        )
        for table, batch in batches.items()
    )
    return rows_with_defaults.select(
        "table_name", "row_no", "stock", "total_amount", "status", "defaults_used"
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to new order lines without an id, preserving supplied ids."""
    shop = Export(spark, data_dir)
    new_lines = shop.read(ORDER_LINES.batch).select("row_no", "line_id")
    lines_with_ids = loading.assign_ids(
        new_lines, "line_id", shop.order_lines, accepted=F.lit(True)
    )
    return lines_with_ids.select(
        "row_no",
        F.col("stored_id").alias("line_id"),
        F.isnull("line_id").alias("assigned"),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required batch columns."""
    return checks.violations(Export(spark, data_dir).batches(), {}, ["not_null"])


def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings and amounts in the batches that exceed their column's length or precision."""
    return checks.violations(Export(spark, data_dir).batches(), {}, ["width"])


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown order statuses and invalid dates in the batches."""
    return checks.violations(
        Export(spark, data_dir).batches(CUSTOMERS, ORDERS), {}, ["domain"]
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative amounts, negative stock and quantities below one in the batches."""
    return checks.violations(
        Export(spark, data_dir).batches(PRODUCTS, ORDERS, ORDER_LINES), {}, ["range"]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch rows whose foreign key has no match in the parent table or its batch."""
    shop = Export(spark, data_dir)
    return checks.violations(
        shop.batches(),
        shop.read_all(CATEGORIES, CUSTOMERS, PRODUCTS, ORDERS),
        ["foreign_key"],
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch rows that duplicate the id or email of an existing row or another batch row."""
    shop = Export(spark, data_dir)
    batches = shop.batches()
    return checks.violations(batches, shop.read_all(*batches), ["unique"])
