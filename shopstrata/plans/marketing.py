"""Marketing analytics: segment profiles, top products, segment migration and campaign audiences."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import accounts, activity, baskets, cohorts, rfm, segments
from shopstrata.plans.enrichment import product_enrichment
from shopstrata.plans.year_end import (
    DASHBOARD_DATES,
    MONTH_ENDS,
    PREVIOUS_YEAR_END,
    YEAR_END,
)
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's size, revenue and RFM metrics at the last two month ends."""
    return segments.profile(
        rfm.build_snapshots(Export(spark, data_dir).orders, DASHBOARD_DATES)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per segment transition between consecutive month ends."""
    return segments.count_segment_transitions(
        rfm.build_snapshots(Export(spark, data_dir).orders, MONTH_ENDS), MONTH_ENDS[0]
    )


def segment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast segment sizes for the next year from the past year's monthly transition rates."""
    return segments.forecast_segment_sizes(segment_migration(spark, data_dir), YEAR_END)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for cohorts defined by first purchase month."""
    return cohorts.retention(Export(spark, data_dir).orders)


def daily_sales_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily order counts, revenue, new buyers, and rolling 30-day and 365-day active buyers."""
    daily_metrics = activity.compute_daily_metrics(Export(spark, data_dir).orders)
    return Warehouse(spark, output_dir).publish(
        {"daily_sales_indicators": daily_metrics}
    )["daily_sales_indicators"]


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repurchase survival curves for first-time and repeat buyers, including right-censored intervals."""
    return activity.compute_repurchase_survival(
        Export(spark, data_dir).orders, YEAR_END
    )


def win_back_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the contact details of customers who dropped out of the top segments during the year."""
    shop = Export(spark, data_dir)
    history = rfm.build_snapshots(shop.orders, [PREVIOUS_YEAR_END, YEAR_END])
    audience = segments.win_back_audience(
        history, shop.customers, PREVIOUS_YEAR_END, YEAR_END
    )
    return Warehouse(spark, output_dir).publish({"win_back_audience": audience})[
        "win_back_audience"
    ]


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each segment."""
    shop = Export(spark, data_dir)
    return segments.get_top_products(
        rfm.build_snapshot(shop.orders, YEAR_END),
        shop.orders,
        shop.order_lines,
        shop.products,
    )


def segment_revenue_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each segment's revenue by product eco grade."""
    shop = Export(spark, data_dir)
    scores = rfm.build_snapshot(shop.orders, YEAR_END)
    return segments.compute_revenue_by_grade(
        scores, shop.orders, shop.order_lines, product_enrichment(spark, data_dir)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets with at least 0.2% support, as candidates for product bundles."""
    shop = Export(spark, data_dir)
    return baskets.find_frequent_itemsets(shop.orders, shop.order_lines)


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or phone number, and aggregate each group's orders."""
    shop = Export(spark, data_dir)
    return accounts.summarize_account_groups(shop.customers, shop.orders)


def rfm_scores_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each group of linked accounts as one buyer, so duplicate accounts do not understate customer value."""
    shop = Export(spark, data_dir)
    return rfm.score_by_person(
        shop.orders, accounts.link_accounts(shop.customers), YEAR_END
    )
