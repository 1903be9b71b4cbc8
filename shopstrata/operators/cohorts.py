"""Cohort analysis of customers, grouped by the month of their first order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, cents_to_money
from shopstrata.operators.sales import filter_valid_orders


def retention(orders: DataFrame) -> DataFrame:
    """Compute each cohort's retention rate and cumulative revenue for every month in which it has orders.

    Orders are pre-aggregated by customer and month, so high-volume customers do not cause skew.
    """
    monthly_totals = (
        filter_valid_orders(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count("*").alias("orders"), F.sum(cents("total_amount")).alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_totals = monthly_totals.groupBy(
        "cohort_month", F.expr("int(months_between(month, cohort_month)) months_since")
    ).agg(
        F.count("*").alias("active_buyers"),
        F.sum("orders").alias("order_count"),
        F.sum("cents").alias("cents"),
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_buyers").over(cohort_window)
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_buyers"),
        "active_buyers",
        (F.col("active_buyers") / cohort_size).alias("retention"),
        "order_count",
        cents_to_money(F.col("cents")).alias("revenue"),
        cents_to_money(F.sum("cents").over(cohort_window)).alias("cumulative_revenue"),
    )
