"""Ranks, quintiles and RFM scores at year end."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.money import cents, line_amount_cents, cents_to_money
from shopstrata.functions.segments import SEGMENT_FUNCTION, register_segment_function
from shopstrata.jobs.loads import load_batches
from shopstrata.jobs.reporting import (
    SCORED_CUSTOMERS_VIEW,
    register_scored_customers,
    set_scoring_day,
)
from shopstrata.jobs.upkeep import merge_order_changes
from shopstrata.operators import rfm
from shopstrata.operators.joins import union_with_label
from shopstrata.operators.maintenance import recompute_order_totals
from shopstrata.operators.quantiles import EQUAL_COUNT, INTERPOLATED, with_scores
from shopstrata.operators.ranking import with_global_row_number
from shopstrata.operators.sales import units_sold
from shopstrata.plans.year_end import JANUARY_DELIVERY, JANUARY_END, YEAR_END
from shopstrata.session import materialise, run_concurrently
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse
from shopstrata.tables import CUSTOMERS, ORDERS

# Valid scores range from 3 to 15. Out-of-range values and NULL show that the function labels any input.
_CUSTOMERS_PER_SCORE = f"""
WITH counted AS (
    SELECT rfm_score, count(customer_id) AS customers
    FROM (
        SELECT rfm_score, customer_id FROM {SCORED_CUSTOMERS_VIEW}
        UNION ALL
        SELECT explode(array_append(sequence(0, 16), int(NULL))), NULL
    )
    GROUP BY rfm_score
),
labelled AS (SELECT rfm_score, {SEGMENT_FUNCTION}(rfm_score) AS segment, customers FROM counted)
SELECT *, sum(customers) OVER (PARTITION BY segment) AS segment_customers FROM labelled
"""


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order line an exact global rank by amount, breaking ties by ascending id."""
    amounts = Export(spark, data_dir).order_lines.select(
        "line_id", cents_to_money(line_amount_cents()).alias("amount")
    )
    return with_global_row_number(amounts, ["amount", "line_id"], "line_rank")


def ntile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all orders by amount into five equal-count buckets."""
    orders = Export(spark, data_dir).orders.select(
        "order_id", "total_amount", cents("total_amount").alias("cents")
    )
    return with_scores(orders, "cents", "order_id", EQUAL_COUNT).drop("cents")


def quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all products from 1 to 5 by units sold, using interpolated quintile boundaries."""
    shop = Export(spark, data_dir)
    products = materialise(
        units_sold(shop.products, shop.orders, shop.order_lines), "units"
    )
    return with_scores(products, "units_sold", "product_id", INTERPOLATED)


def rfm_scores_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment all buyers by interpolated quintiles, the rule used for stored snapshots and charts."""
    return rfm.build_snapshot(Export(spark, data_dir).orders, YEAR_END)


def rfm_scores_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers with a customer record using equal-count buckets, and register the scores as a SQL view."""
    shop = Export(spark, data_dir)
    scores, _ = run_concurrently(
        spark,
        lambda: rfm.scored_customers(shop.orders, shop.customers, YEAR_END),
        lambda: register_scored_customers(shop, YEAR_END),
    )
    return scores


def rfm_live_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the scored-customer view at year end, a day later, and after January's changes to its source tables."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.change() as transaction:
        transaction.drop(CUSTOMERS.receipts, CUSTOMERS.quarantine)
        transaction.replace(shop.read_all(ORDERS, CUSTOMERS))
    register_scored_customers(warehouse)

    def snapshot_view(scoring_date: date) -> DataFrame:
        set_scoring_day(spark, scoring_date)
        return materialise(
            spark.sql(f"SELECT * FROM {SCORED_CUSTOMERS_VIEW}"), "reading"
        )

    snapshots = {
        "opening": snapshot_view(YEAR_END),
        "next_day": snapshot_view(YEAR_END + timedelta(days=1)),
    }
    merge_order_changes(warehouse, warehouse, shop.order_changes)
    load_batches(warehouse, shop.batches(CUSTOMERS), JANUARY_DELIVERY)
    warehouse.register_shop_views(ORDERS, CUSTOMERS)
    snapshots["changed"] = snapshot_view(JANUARY_END)
    set_scoring_day(spark, None)
    return union_with_label("reading", snapshots)


def rfm_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored customers by total RFM score, highest first."""
    shop = Export(spark, data_dir)
    return rfm.build_leaderboard(
        rfm.scored_customers(shop.orders, shop.customers, YEAR_END)
    )


def segment_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the segment SQL function and use it to count scored customers per score and segment."""
    register_segment_function(spark)
    register_scored_customers(Export(spark, data_dir), YEAR_END)
    return spark.sql(_CUSTOMERS_PER_SCORE)


def rfm_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers whose scores differ between the equal-count and interpolated rules."""
    shop = Export(spark, data_dir)
    equal_count_scores, interpolated_scores = run_concurrently(
        spark,
        lambda: rfm.scored_customers(shop.orders, shop.customers, YEAR_END),
        lambda: rfm.build_snapshot(shop.orders, YEAR_END),
    )
    return rfm.compare_scoring_rules(equal_count_scores, interpolated_scores)


def rfm_scores_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer RFM scores within each city."""
    shop = Export(spark, data_dir)
    return rfm.score_by_city(shop.orders, shop.customers, YEAR_END)


def rfm_scores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer RFM scores within each product category."""
    shop = Export(spark, data_dir)
    return rfm.score_by_category(shop.orders, shop.order_lines, shop.products, YEAR_END)


def rfm_from_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers on the value of their order lines instead of the amounts charged."""
    shop = Export(spark, data_dir)
    return rfm.build_snapshot(
        recompute_order_totals(shop.orders, shop.order_lines), YEAR_END
    )


def rfm_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency, frequency and monetary value ranges for each score from 1 to 5."""
    return rfm.compute_score_ranges(rfm_scores_quantile(spark, data_dir))
