"""Base datasets for most analyses: valid orders, their lines and the product catalogue."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.money import line_amount_cents
from shopstrata.functions.text import folded
from shopstrata.operators.joins import lookup_join, estimate_num_partitions


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that count as revenue: all non-cancelled orders, including pending ones."""
    return orders.filter("status <> 'cancelled'")


def build_product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join products to their category names. Products with an unknown category are dropped."""
    catalog = lookup_join(products, categories, "category_id", spread_by="product_id")
    return catalog.select(
        "product_id", "product_name", "brand", "price", "category_name"
    )


def join_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Inner join order lines to ``orders`` and, if given, ``products``.

    ``cents`` is the line amount. Pass only the required columns, so that the size estimate for each
    side is accurate. Skewed keys (bestsellers and very large orders) are spread over many tasks. The
    partition count scales with ``lines``, which bounds the data each task sorts here and holds in
    memory in a downstream aggregation.
    """
    skew_join = partial(
        lookup_join,
        spread_by="line_id",
        profile=lines,
        partitions=estimate_num_partitions(lines),
    )
    order_lines = lines.withColumn("cents", line_amount_cents()).drop("unit_price")
    if products is not None:
        order_lines = skew_join(order_lines, products, "product_id")
    return skew_join(order_lines, orders, "order_id")


def units_sold(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every product id with its ``units_sold`` in valid orders, or 0 if it has no sales."""
    order_lines = join_order_lines(
        lines, filter_valid_orders(orders).select("order_id")
    )
    product_units = order_lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold")
    )
    return (
        products.select("product_id")
        .join(product_units, "product_id", "left")
        .fillna(0, ["units_sold"])
    )


def tag_orders(orders: DataFrame, customer_tags: DataFrame) -> DataFrame:
    """Return the ``order_id`` and ``customer_id`` of each valid order, joined to ``customer_tags``."""
    valid_orders = filter_valid_orders(orders).select("order_id", "customer_id")
    return lookup_join(valid_orders, customer_tags, "customer_id", spread_by="order_id")


def get_city_spellings(customers: DataFrame) -> DataFrame:
    """Return each distinct ``city`` with its normalised ``city_key`` and its rank within that key as ``spelling``."""
    return (
        customers.select("city")
        .distinct()
        .withColumn("city_key", folded("city"))
        .withColumn(
            "spelling",
            F.expr("row_number() OVER (PARTITION BY city_key ORDER BY city)"),
        )
    )


def get_canonical_city_names(customers: DataFrame) -> DataFrame:
    """Return one row per ``city_key``, with its lexicographically smallest spelling as the canonical name."""
    return get_city_spellings(customers).filter("spelling = 1").drop("spelling")
