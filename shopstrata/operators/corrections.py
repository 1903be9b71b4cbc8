"""Incrementally update customer measures for changed orders without rescanning their other orders.

Frequency and spend can be updated with deltas, but the last order date cannot: if the latest order is
removed, the date falls back to that of the previous one. To support this, each order is annotated with
its customer's order count for that day and their previous purchase date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, total
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.operators.sales import filter_valid_orders

_MEASURE_INPUT_COLUMNS = ["customer_id", "order_date", "cents"]


def with_purchase_day_stats(orders: DataFrame) -> DataFrame:
    """Return each valid order with its ``cents`` and its customer's ``orders_that_day`` and ``previous_day``."""
    valid_orders = (
        filter_valid_orders(orders)
        .withColumn("cents", cents("total_amount"))
        .select("order_id", *_MEASURE_INPUT_COLUMNS)
    )
    daily_stats = (
        valid_orders.groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("orders_that_day"))
        .withColumn(
            "previous_day",
            F.lag("order_date").over(
                Window.partitionBy("customer_id").orderBy("order_date")
            ),
        )
    )
    return lookup_join(
        valid_orders, daily_stats, ["customer_id", "order_date"], spread_by="order_id"
    )


def compute_order_corrections(
    latest_changes: DataFrame, orders_with_stats: DataFrame
) -> DataFrame:
    """Return each changed order's contribution to the measures ``before`` and ``after`` the change, or null if none.

    ``orders_with_stats`` must include every changed order in the output of :func:`with_purchase_day_stats`.
    """
    is_valid = F.expr("op <> 'delete' AND status <> 'cancelled'")
    after = latest_changes.withColumn("cents", cents("total_amount")).withColumn(
        "after", F.when(is_valid, F.struct(*_MEASURE_INPUT_COLUMNS))
    )
    before = orders_with_stats.select(
        "order_id",
        F.struct(*_MEASURE_INPUT_COLUMNS, "orders_that_day", "previous_day").alias(
            "before"
        ),
    )
    return after.join(before, "order_id", "left").select("order_id", "before", "after")


def apply_corrections(measures: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply ``corrections`` (at most one per order) and return the measures of all customers with valid orders.

    The new last order date is the latest candidate date that still has an order. The candidates are the old
    last order date, the purchase date preceding any date that lost an order, and the dates of changed orders.
    """
    baseline = measures.select(
        "*", F.col("last_order_date").alias("day"), cents("monetary").alias("cents")
    )
    deltas = corrections.selectExpr("""stack(3,
        before.customer_id, before.order_date, -1, -before.cents, before.orders_that_day,
        before.customer_id, before.previous_day, 0, 0L, NULL,
        after.customer_id, after.order_date, 1, after.cents, NULL
    ) AS (customer_id, day, moved, cents, held)""").filter("customer_id IS NOT NULL")
    daily_totals = (
        union_all([baseline, deltas])
        .groupBy("customer_id", "day")
        .agg(
            F.expr("sum(coalesce(frequency, moved)) orders"),
            F.expr("sum(cents) cents"),
            F.expr("max(held) + sum(moved) <=> 0 emptied"),
        )
    )
    updated_measures = daily_totals.groupBy("customer_id").agg(
        F.expr("max(day) FILTER (WHERE NOT emptied) last_order_date"),
        F.sum("orders").alias("frequency"),
        total(F.col("cents")).alias("monetary"),
    )
    return updated_measures.filter("frequency > 0")
