"""The six sales reports. Each sort order ends with a key, so that ties are broken deterministically.

Four of them are based on :func:`customer_measures`. Pass a precomputed result as ``measures`` to
avoid aggregating the orders again.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.money import total
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ranking import with_global_row_number
from shopstrata.operators.rfm import customer_measures, with_recency
from shopstrata.operators.sales import get_city_spellings, join_order_lines, tag_orders
from shopstrata.session import materialise
from shopstrata.tables import MONEY

_CUSTOMER_NAME_COLUMNS = ["customer_id", "last_name", "first_name"]


def _get_or_compute_measures(
    orders: DataFrame, measures: DataFrame | None
) -> DataFrame:
    return customer_measures(orders) if measures is None else measures


def _revenue_per_buyer(orders: DataFrame, measures: DataFrame | None) -> DataFrame:
    return _get_or_compute_measures(orders, measures).selectExpr(
        "customer_id", "frequency order_count", "monetary revenue"
    )


def large_delivered_orders(
    orders: DataFrame, customers: DataFrame, threshold: Decimal | int = 50
) -> DataFrame:
    """Return delivered orders with a total strictly above ``threshold``, with customer names, newest first."""
    large_orders = orders.filter(
        (F.col("status") == "delivered") & (F.col("total_amount") > threshold)
    )
    return (
        lookup_join(
            large_orders,
            customers.select(_CUSTOMER_NAME_COLUMNS),
            "customer_id",
            spread_by="order_id",
        )
        .select(
            "order_id", *_CUSTOMER_NAME_COLUMNS, "order_date", "total_amount", "status"
        )
        .orderBy(F.desc("order_date"), "order_id")
    )


def top_customers(
    orders: DataFrame,
    customers: DataFrame,
    count: int = 10,
    *,
    measures: DataFrame | None = None
) -> DataFrame:
    """Return the top ``count`` known customers by revenue."""
    return (
        _revenue_per_buyer(orders, measures)
        .join(customers, "customer_id")
        .select(*_CUSTOMER_NAME_COLUMNS, "city", "order_count", "revenue")
        .orderBy(F.desc("revenue"), "customer_id")
        .limit(count)
    )


def repeat_customers(
    orders: DataFrame,
    customers: DataFrame,
    threshold: int = 3,
    *,
    measures: DataFrame | None = None
) -> DataFrame:
    """Return customers with more than ``threshold`` valid orders, sorted by average basket value rounded to cents."""
    return (
        _revenue_per_buyer(orders, measures)
        .filter(F.col("order_count") > threshold)
        .join(customers, "customer_id")
        .withColumn(
            "avg_basket",
            F.round(F.col("revenue") / F.col("order_count"), 2).cast(MONEY),
        )
        .select(*_CUSTOMER_NAME_COLUMNS, "order_count", "avg_basket", "revenue")
        .orderBy(F.desc("avg_basket"), "customer_id")
    )


def product_sales_by_city(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return units sold and revenue per city and ``catalog`` product, at the prices paid.

    Spelling variants of a city are merged, and each row shows the lexicographically smallest one
    among its own customers. Products with the same name stay in separate rows.
    """
    spellings = materialise(get_city_spellings(customers), "cities")
    # Every shuffle below includes the city, so encode it as an integer that sorts like its key.
    city_ids = with_global_row_number(
        spellings.filter("spelling = 1").select("city_key"), ["city_key"], "city_no"
    )
    spellings = materialise(
        spellings.join(city_ids, "city_key").drop("city_key"), "cities"
    )
    customer_cities = lookup_join(
        customers.select("customer_id", "city"),
        spellings,
        "city",
        spread_by="customer_id",
    )
    # min() over integers uses a hash aggregate; over strings Spark would sort all order lines.
    sales = (
        join_order_lines(
            lines, tag_orders(orders, customer_cities.drop("city")).drop("customer_id")
        )
        .groupBy("product_id", "city_no")
        .agg(
            F.min("spelling").alias("spelling"),
            F.sum("quantity").alias("units_sold"),
            total(F.col("cents")).alias("revenue"),
        )
    )
    product_names = catalog.select("product_id", "product_name", "category_name")
    enriched_sales = lookup_join(
        sales, product_names, "product_id", spread_by="city_no", profile=lines
    )
    return (
        lookup_join(
            enriched_sales,
            spellings,
            ["city_no", "spelling"],
            spread_by="product_id",
            profile=customer_cities,
        )
        .orderBy("city_no", F.desc("revenue"), "product_id")
        .select("city", "product_name", "category_name", "units_sold", "revenue")
    )


def rfm_metrics(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
    *,
    measures: DataFrame | None = None
) -> DataFrame:
    """Return every customer's RFM measures. Non-buyers get null recency and zero frequency and monetary value."""
    return (
        customers.join(
            with_recency(_get_or_compute_measures(orders, measures), as_of),
            "customer_id",
            "left",
        )
        .select(*_CUSTOMER_NAME_COLUMNS, "email", "recency", "frequency", "monetary")
        .fillna(0, ["frequency", "monetary"])
        .orderBy(F.desc("monetary"), "customer_id")
    )


def above_average_customers(
    orders: DataFrame, customers: DataFrame, *, measures: DataFrame | None = None
) -> DataFrame:
    """Return known customers whose revenue is strictly above the mean revenue of all buyers.

    A whole number of cents exceeds the mean if and only if it exceeds the mean rounded down to a cent,
    so the comparison has no rounding error.
    """
    buyers = (
        _revenue_per_buyer(orders, measures)
        .filter("customer_id IS NOT NULL")
        .drop("order_count")
    )
    mean_revenue = (
        buyers.selectExpr("sum(revenue) * 100 all_cents", "count(*) buyers")
        .selectExpr("((all_cents - pmod(all_cents, buyers)) div buyers) * 0.01")
        .scalar()
    )
    return (
        buyers.filter(F.col("revenue") > mean_revenue)
        .join(customers, "customer_id")
        .select(*_CUSTOMER_NAME_COLUMNS, "city", "revenue")
        .orderBy(F.desc("revenue"), "customer_id")
    )
