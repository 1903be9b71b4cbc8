"""Publish the sales reports and expose the scored customers as a SQL view."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, total
from shopstrata.functions.segments import register_segment_function, segment_sql
from shopstrata.operators import reports, rfm
from shopstrata.operators.joins import fits_broadcast, union_all
from shopstrata.operators.quantiles import EQUAL_COUNT, QUINTILES, with_quintiles_sql
from shopstrata.operators.sales import build_product_catalog
from shopstrata.session import materialise_bucketed, run_concurrently
from shopstrata.sources.shop import Shop
from shopstrata.sources.warehouse import Warehouse
from shopstrata.tables import CUSTOMERS, ORDERS

SCORED_CUSTOMERS_VIEW = "rfm_scores_ntile"
SCORING_DAY = "rfm_day"


def set_scoring_day(spark: SparkSession, as_of: date | None) -> None:
    """Set the view's reference date for recency; None means the current date. In SQL: ``SET VAR rfm_day = ...``."""
    spark.sql(f"DECLARE OR REPLACE VARIABLE {SCORING_DAY} DATE")
    if as_of:
        spark.sql(f"SET VAR {SCORING_DAY} = DATE '{as_of:%Y-%m-%d}'")


def register_scored_customers(shop: Shop, as_of: date | None = None) -> DataFrame:
    """Register a temporary view equivalent to :func:`rfm.scored_customers` that is recomputed on every read.

    It references the views ``shop_orders`` and ``shop_customers`` by name, so it picks up new export files
    after ``REFRESH TABLE`` and new warehouse commits after ``register_views``. Without ``as_of``,
    recency is relative to the session's scoring date (see :func:`set_scoring_day`).
    """
    spark = shop.spark
    shop.register_shop_views(ORDERS, CUSTOMERS)
    as_of_sql = f"DATE '{as_of:%Y-%m-%d}'" if as_of else _session_day_sql(spark)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {SCORED_CUSTOMERS_VIEW} AS
        WITH measures AS (
            SELECT customer_id, datediff({as_of_sql}, max(order_date)) recency, count(*) frequency,
                   zeroifnull(sum(bigint(total_amount * 100))) cents
            FROM shop_orders WHERE status <> 'cancelled' GROUP BY customer_id
        ),
        buyers AS (SELECT * FROM measures JOIN shop_customers USING (customer_id)),
        ranked AS ({with_quintiles_sql("buyers", ["recency", "frequency", "cents"], "customer_id", EQUAL_COUNT)})
        SELECT customer_id, last_name, first_name, email, city,
               recency, frequency, cast(cents * 0.01 AS decimal(18,2)) monetary,
               {QUINTILES + 1} - recency_bucket r_score, frequency_bucket f_score, cents_bucket m_score,
               r_score + f_score + m_score rfm_score, {segment_sql("rfm_score")} segment
        FROM ranked
    """)
    return spark.table(SCORED_CUSTOMERS_VIEW)


def _session_day_sql(spark: SparkSession) -> str:
    """Return a SQL expression for the session's scoring date, preserving any date the user has already set."""
    try:
        spark.sql(f"DECLARE VARIABLE {SCORING_DAY} DATE")
    except AnalysisException as error:
        if error.getCondition() != "VARIABLE_ALREADY_EXISTS":
            raise
    return f"coalesce(session.{SCORING_DAY}, current_date())"


def publish_reports(
    shop: Shop, warehouse: Warehouse, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Replace the six reports in one commit, and register the segment function and the view.

    Each report's files are written in its sort order. Returns the stored reports and the view.
    """
    orders = shop.orders
    customers, measures = _bucket_by_customer(
        shop.customers, rfm.customer_measures(orders)
    )
    catalog = build_product_catalog(shop.products, shop.categories)
    outputs = {
        "large_delivered_orders": reports.large_delivered_orders(orders, customers),
        "top_customers": reports.top_customers(orders, customers, measures=measures),
        "repeat_customers": reports.repeat_customers(
            orders, customers, measures=measures
        ),
        "product_sales_by_city": reports.product_sales_by_city(
            orders, shop.order_lines, customers, catalog
        ),
        "rfm_metrics": reports.rfm_metrics(
            orders, customers, as_of or date.today(), measures=measures
        ),
        "above_average_customers": reports.above_average_customers(
            orders, customers, measures=measures
        ),
    }
    register_segment_function(shop.spark)
    published, view = run_concurrently(
        shop.spark,
        lambda: warehouse.publish(outputs),
        lambda: register_scored_customers(shop, as_of),
    )
    return {**published, SCORED_CUSTOMERS_VIEW: view}


def _bucket_by_customer(customers: DataFrame, measures: DataFrame) -> list[DataFrame]:
    """Bucket both inputs by customer id so reports join them without a shuffle, unless customers can be broadcast."""
    join_inputs = [
        customers.select("customer_id", "last_name", "first_name", "email", "city"),
        measures,
    ]
    if fits_broadcast(customers):
        return join_inputs
    writes = (
        partial(materialise_bucketed, df, ["customer_id"], "customers")
        for df in join_inputs
    )
    return run_concurrently(customers.sparkSession, *writes)


def control_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and total monetary ``amount`` for each published ``report``."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        (amount_col,) = {"total_amount", "revenue", "monetary"}.intersection(df.columns)
        return df.select(F.lit(name), F.count("*"), total(cents(amount_col))).toDF(
            "report", "row_count", "amount"
        )

    return union_all(compute_totals(name, df) for name, df in published.items())
