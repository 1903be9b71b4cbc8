"""Approximate aggregations using mergeable sketches, for when an exact result is not worth the shuffle cost."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, cents_to_money
from shopstrata.functions.text import folded
from shopstrata.operators.rfm import MEASURES, SCORES, with_total_score
from shopstrata.operators.sales import (
    get_canonical_city_names,
    join_order_lines,
    tag_orders,
    filter_valid_orders,
)
from shopstrata.session import materialise

ALL = "all"

# Number of intermediate sketches that per-task sketches are merged into before the final merge.
_MERGE_FAN_IN = 64
# A single task merges all of a group's sketches at about 40 per second, so coalesce the input to cap their number.
_MAX_SKETCHES = 4000


def _approx_quintiles(measure: Column, accuracy: int) -> Column:
    return F.percentile_approx(measure, [0.2, 0.4, 0.6, 0.8], accuracy)


def estimate_quintile_edges(measures: DataFrame, accuracy: int = 2_500) -> DataFrame:
    """Estimate the four quintile edges of each RFM measure, with a rank error of at most ``buyers / accuracy``."""
    edge_aggs = (
        F.struct(
            F.lit(name).alias("measure"),
            _approx_quintiles(cents(name), accuracy).alias("edges"),
        )
        for name in MEASURES
    )
    return (
        measures.coalesce(_MAX_SKETCHES)
        .agg(F.array(*edge_aggs).alias("sketched"), F.count("*").alias("buyers"))
        .selectExpr("buyers", "inline(sketched)")
        .selectExpr("*", "posexplode(edges) AS (index, hundredths)")
        .select(
            "measure",
            F.expr("index + 1 edge"),
            cents_to_money(F.col("hundredths")).alias("edge_value"),
            "buyers",
        )
    )


def score_by_quintile_edges(measures: DataFrame, accuracy: int = 2_500) -> DataFrame:
    """Score buyers against the edges from :func:`estimate_quintile_edges`, so equal values get equal scores."""
    buyers = materialise(measures.select("customer_id", *MEASURES), "measures")
    edges = estimate_quintile_edges(buyers, accuracy).collect()

    def assign_quintile(name: str) -> Column:
        return F.expr(
            " + ".join(
                [
                    "1",
                    *(
                        f"int({name} > {e.edge_value}BD)"
                        for e in edges
                        if e.measure == name
                    ),
                ]
            )
        )

    scored = with_total_score(
        buyers,
        6 - assign_quintile("recency"),
        assign_quintile("frequency"),
        assign_quintile("monetary"),
    )
    return scored.select("customer_id", *MEASURES, *SCORES)


def estimate_distinct_buyers(
    orders: DataFrame, lines: DataFrame, products: DataFrame, precision: int = 13
) -> DataFrame:
    """Count order lines and estimate distinct buyers per month and category, with totals labelled 'all'.

    One HyperLogLog sketch is built per month and category, and the totals are unions of those
    sketches. The standard error is about ``1 / sqrt(2 ** precision)``.
    """
    order_months = filter_valid_orders(orders).select(
        "order_id", "customer_id", F.trunc("order_date", "month").alias("month")
    )
    buyer_sketches = (
        join_order_lines(
            lines, order_months, products.select("product_id", "category_id")
        )
        .groupBy("month", "category_id")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", precision).alias("sketch"),
        )
        .selectExpr(
            "date_format(month, 'yyyy-MM') order_month",
            "string(category_id) category",
            "lines",
            "sketch",
        )
    )
    return (
        buyer_sketches.cube("order_month", "category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .fillna(ALL, ["order_month", "category"])
    )


def estimate_city_best_sellers(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Find the (city, product) pairs that account for at least ``min_share`` of all order lines.

    A fixed-size frequent-items sketch avoids shuffling every pair. It overestimates a count by at
    most ``max_error`` times the total line count, so there are no false negatives.
    """
    top_k = math.ceil(1 / (min_share - max_error))
    # The sketch's error is at most 3.5 divided by its capacity.
    capacity = math.ceil(4 / max_error)
    customer_cities = customers.select("customer_id", folded("city").alias("city_key"))
    frequent_pairs = (
        join_order_lines(lines, tag_orders(orders, customer_cities).drop("customer_id"))
        .groupBy((F.spark_partition_id() % _MERGE_FAN_IN).alias("branch"))
        .agg(
            F.expr(
                f"approx_top_k_accumulate(concat(product_id, ' ', city_key), {capacity}) sketch"
            ),
            F.count("*").alias("lines"),
        )
        # Group by a constant so that empty input yields no rows; a global aggregate would yield an untyped sketch.
        .groupBy(F.lit(ALL))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity}) sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_lines")
        .filter(f"count >= {min_share}BD * total_lines")
        .selectExpr("split(item, ' ', 2) pair", "count line_count", "total_lines")
        .selectExpr(
            "bigint(pair[0]) product_id",
            "pair[1] city_key",
            "line_count",
            "total_lines",
        )
    )
    # Safe to broadcast: the sketch yields at most `top_k` pairs regardless of input size.
    with_city_names = get_canonical_city_names(customers).join(
        F.broadcast(frequent_pairs), "city_key"
    )
    return with_city_names.select("city", "product_id", "line_count", "total_lines")
