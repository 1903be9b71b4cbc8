"""Table maintenance: updates, deletes and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.jobs import loads, upkeep
from shopstrata.jobs.erasure import erase_inactive_customers
from shopstrata.jobs.scoring import backfill_history
from shopstrata.operators import maintenance
from shopstrata.operators.erasure import find_inactive_customers, with_erased_flag
from shopstrata.plans.year_end import DASHBOARD_DATES, JANUARY_DELIVERY
from shopstrata.session import scratch_scope
from shopstrata.sources.history import read_history
from shopstrata.sources.shop import Export, OverlaySource
from shopstrata.sources.warehouse import Warehouse
from shopstrata.tables import CATEGORIES, CUSTOMERS, PRODUCTS

FIRST_TRADING_DAY = date(2023, 1, 1)
ERASURE_CUT_OFF = date(2024, 1, 1)


def order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute each order's total from its lines and report the correction amount."""
    return upkeep.synchronise_order_totals(
        Export(spark, data_dir), Warehouse(spark, output_dir)
    )


def order_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge January's inserts, updates and deletes into the orders table."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    upkeep.merge_order_changes(shop, warehouse, shop.order_changes)
    return warehouse.orders


def shop_database_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the database, apply the change log with constraints enforced, and return each order's outcome."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    loads.build_database(warehouse, shop, shop.batches(), JANUARY_DELIVERY)
    outcomes = upkeep.apply_change_log(
        warehouse.current(), warehouse, shop.order_changes
    ).select("order_id", "outcome")
    version = warehouse.current()
    line_counts = version.order_lines.groupBy("order_id").agg(
        F.count("*").alias("line_count")
    )
    orders = outcomes.join(version.orders, "order_id", "full").join(
        line_counts, "order_id", "left"
    )
    return orders.fillna({"outcome": "untouched", "line_count": 0})


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete orders whose latest change is a delete, cascade to their lines, and return the remaining row keys."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    upkeep.delete_orders(
        shop,
        warehouse,
        maintenance.get_latest_changes(shop.order_changes).filter("op = 'delete'"),
    )
    version = warehouse.current()
    orders = version.orders.selectExpr(
        "'shop_orders' table_name", "order_id row_key", "order_id"
    )
    return orders.union(
        version.order_lines.selectExpr("'shop_order_lines'", "line_id", "order_id")
    )


def restricted_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete pre-launch customers, out-of-stock products and all categories, skipping rows still referenced."""
    predicates = {
        CUSTOMERS: F.col("signup_date") < FIRST_TRADING_DAY,
        PRODUCTS: F.col("stock") == 0,
        CATEGORIES: F.lit(True),
    }
    outcomes = upkeep.delete_unreferenced(
        Export(spark, data_dir), Warehouse(spark, output_dir), predicates
    )
    return outcomes.withColumn("table_name", F.concat(F.lit("shop_"), "table_name"))


def customer_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase the personal data of customers inactive for two years and report the data retained for each customer.

    The customers and two score snapshots are staged in a temporary warehouse, and the erased output is written
    to the target warehouse. The temporary warehouse is deleted immediately, so no pre-erasure copy remains.
    """
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark):
        staging = Warehouse(spark)
        staging.replace({CUSTOMERS: shop.customers})
        backfill_history(shop.orders, staging, DASHBOARD_DATES)
        erase_inactive_customers(
            OverlaySource(staging.current(), shop), warehouse, ERASURE_CUT_OFF
        )

    customers = warehouse.customers
    history = read_history(warehouse)
    totals = history.groupBy("customer_id").agg(
        F.expr("count(*) history_rows"), F.expr("sum(rfm_score) history_score")
    )
    flagged = with_erased_flag(
        customers, find_inactive_customers(customers, shop.orders, ERASURE_CUT_OFF)
    )
    return flagged.join(totals, "customer_id", "left").fillna(
        0, ["history_rows", "history_score"]
    )


def stored_tables_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail referential integrity, uniqueness or order total checks."""
    return maintenance.audit(Export(spark, data_dir).read_all())


def rfm_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored RFM metrics from the change log and return the affected customers."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    upkeep.store_measures(warehouse, shop.orders)
    return upkeep.refresh_measures(warehouse, shop.orders, shop.order_changes)
