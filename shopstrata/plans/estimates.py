"""Approximate analyses that trade a bounded error for less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import rfm, sketches
from shopstrata.plans.year_end import YEAR_END
from shopstrata.sources.shop import Export


def _year_end_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.with_recency(
        rfm.customer_measures(Export(spark, data_dir).orders), YEAR_END
    )


def approx_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quintile edges (score thresholds) of each RFM measure."""
    return sketches.estimate_quintile_edges(_year_end_measures(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment buyers against estimated quintile edges, so equal values get equal scores."""
    return sketches.score_by_quintile_edges(_year_end_measures(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and category, with totals."""
    shop = Export(spark, data_dir)
    return sketches.estimate_distinct_buyers(
        shop.orders, shop.order_lines, shop.products
    )


def approx_city_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (city, product) pairs that account for at least 0.1% of all order lines."""
    shop = Export(spark, data_dir)
    return sketches.estimate_city_best_sellers(
        shop.orders, shop.order_lines, shop.customers
    )
