"""Market basket analysis: find products that are frequently ordered together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join, estimate_num_partitions
from shopstrata.operators.sales import join_order_lines, filter_valid_orders
from shopstrata.session import materialise, get_shuffle_partitions


def find_frequent_itemsets(
    orders: DataFrame,
    lines: DataFrame,
    min_support: Fraction = Fraction(2, 1000),
    min_baskets: int = 10,
) -> DataFrame:
    """Return every itemset of two or more products that meets both ``min_support`` and ``min_baskets``.

    A basket is the distinct products of a valid order. A frequent itemset cannot contain an infrequent
    product, so those are pruned before baskets are built. This bounds the basket size by the number of
    frequent products, however many lines the order has. The baskets are then mined with parallel FP-growth.
    """
    valid_lines = join_order_lines(
        lines, filter_valid_orders(orders).select("order_id")
    )
    basket_items = materialise(
        valid_lines.select("order_id", "product_id").distinct(), "baskets"
    )
    num_partitions = estimate_num_partitions(basket_items)

    def repartition_by_order(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "order_id") if num_partitions else df

    total_baskets = (
        repartition_by_order(basket_items.select("order_id")).distinct().count()
    )
    min_count = max(math.ceil(min_support * total_baskets), min_baskets)

    frequent_items = (
        basket_items.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_count)
        .select("product_id")
    )
    frequent_items = materialise(frequent_items, "frequent")
    pruned_df = lookup_join(
        basket_items,
        frequent_items,
        "product_id",
        spread_by="order_id",
        partitions=num_partitions,
    )
    baskets = materialise(
        repartition_by_order(pruned_df)
        .groupBy("order_id")
        .agg(F.collect_list("product_id").alias("items"))
        .filter("size(items) > 1")
        .select("items"),
        "baskets",
    )
    # FP-growth rounds its support fraction up to a basket count; subtract half a basket to avoid rounding up twice.
    adjusted_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    fp_growth = FPGrowth(
        minSupport=adjusted_support,
        numPartitions=get_shuffle_partitions(lines.sparkSession),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"size(items) > 1 AND freq >= {min_count}")
        .selectExpr(
            "array_join(cast(sort_array(items) AS array<string>), ',') product_ids",
            "size(items) set_size",
            "freq baskets",
            f"try_divide(freq, {total_baskets}L) support",
        )
    )
