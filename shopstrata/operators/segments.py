"""Segment profiles, sales by segment, and customer transitions between segments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, cents_to_money, total
from shopstrata.functions.segments import BEST_SEGMENTS, SEGMENTS
from shopstrata.operators.enrichment import valid_grade_or_null
from shopstrata.operators.quantiles import GroupSpec, lower_median
from shopstrata.operators.sales import join_order_lines, tag_orders

NEW_BUYER_SEGMENT = "new"

# Segment sizes for every month: each is the previous month's sizes multiplied by the transition matrix.
_SIZES_BY_MONTH_SQL = """
aggregate(
    sequence(1, months),
    cast(array(start) AS array<array<double>>),
    (so_far, month) -> array_append(so_far, transform(rates_into, rates ->
        aggregate(zip_with(so_far[month - 1], rates, (size, rate) -> size * rate), 0D, (sum, inflow) -> sum + inflow)
    ))
)"""


def profile(history: DataFrame) -> DataFrame:
    """Summarise each segment per snapshot date.

    Returns the customer count, revenue, their shares of that date's totals, mean recency and
    frequency, and median monetary value.
    """
    group_spec = GroupSpec(("snapshot_date", "segment"), few=True)
    history = history.withColumn("cents", cents("monetary"))
    segment_stats = history.groupBy(*group_spec.columns).agg(
        F.count("*").alias("customers"),
        total(F.col("cents")).alias("revenue"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
    )
    return segment_stats.join(
        lower_median(history, "cents", "customer_id", group_spec),
        list(group_spec.columns),
    ).select(
        *group_spec.columns,
        "customers",
        "revenue",
        F.expr(
            "customers / sum(customers) OVER (PARTITION BY snapshot_date) customer_share"
        ),
        F.expr(
            "try_divide(double(revenue), sum(revenue) OVER (PARTITION BY snapshot_date)) revenue_share"
        ),
        "mean_recency",
        "mean_frequency",
        cents_to_money(F.col("median")).alias("median_monetary"),
    )


def count_segment_transitions(history: DataFrame, first_date: date) -> DataFrame:
    """Count buyers per segment transition, including self-transitions, for each date after ``first_date``.

    A buyer with no earlier snapshot transitions from the 'new' segment. The window is partitioned by
    customer, so each partition has at most one row per date.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    transitions = history.withColumn("cents", cents("monetary")).select(
        "snapshot_date",
        F.lag("segment", default=NEW_BUYER_SEGMENT)
        .over(customer_window)
        .alias("from_segment"),
        F.col("segment").alias("to_segment"),
        (F.col("cents") - F.lag("cents", default=0).over(customer_window)).alias(
            "gain"
        ),
    )
    return (
        transitions.filter(F.col("snapshot_date") > first_date)
        .groupBy("snapshot_date", "from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"),
            total(F.col("gain")).alias("monetary_change"),
        )
    )


def forecast_segment_sizes(
    transitions: DataFrame, last_date: date, months: int = 12
) -> DataFrame:
    """Forecast segment sizes from ``last_date`` with a Markov chain fitted to :func:`count_segment_transitions` output.

    Each transition probability is that transition's share of all observed transitions from its source
    segment. A segment never observed as a source keeps its customers. The total customer count is constant.
    """

    def customer_count_sql(condition: str) -> str:
        return f"double(zeroifnull(sum(if({condition}, customers, 0))))"

    def probability_sql(source: str, target: str) -> str:
        source_filter = f"from_segment = '{source}'"
        transition_filter = f"{source_filter} AND to_segment = '{target}'"
        return f"coalesce(try_divide({customer_count_sql(transition_filter)}, {customer_count_sql(source_filter)}), {float(source == target)}D)"

    initial_sizes = (
        customer_count_sql(
            f"snapshot_date = DATE '{last_date}' AND to_segment = '{name}'"
        )
        for name in SEGMENTS
    )
    matrix_columns = (
        f"array({', '.join(probability_sql(source, target) for source in SEGMENTS)})"
        for target in SEGMENTS
    )
    return (
        transitions.selectExpr(
            f"array({', '.join(initial_sizes)}) start",
            f"array({', '.join(matrix_columns)}) rates_into",
        )
        .withColumn("months", F.lit(months))
        .selectExpr(f"posexplode({_SIZES_BY_MONTH_SQL}) AS (months_ahead, sizes)")
        .select(
            "months_ahead",
            F.explode(F.map_from_arrays(F.lit(list(SEGMENTS)), "sizes")).alias(
                "segment", "expected_customers"
            ),
        )
    )


def win_back_audience(
    history: DataFrame, customers: DataFrame, previous_date: date, current_date: date
) -> DataFrame:
    """Return contact details for customers in the best segments on ``previous_date`` but not on ``current_date``."""
    contact_columns = ["customer_id", "last_name", "first_name", "email", "phone"]
    is_best_segment = F.col("segment").isin(*BEST_SEGMENTS)
    previously_best = history.filter(
        (F.col("snapshot_date") == previous_date) & is_best_segment
    )
    currently_not_best = history.filter(
        (F.col("snapshot_date") == current_date) & ~is_best_segment
    )
    return (
        previously_best.selectExpr("customer_id", "segment previous_segment")
        .join(currently_not_best, "customer_id")
        .join(customers, "customer_id")
        .select(*contact_columns, "previous_segment", "segment", "recency", "monetary")
    )


def _aggregate_segment_sales(sales: DataFrame, group_column: str) -> DataFrame:
    return sales.groupBy("segment", group_column).agg(
        F.sum("quantity").alias("units_sold"),
        total(F.col("cents")).alias("revenue"),
        F.count_distinct("customer_id").alias("buyers"),
    )


def get_top_products(
    scores: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each segment.

    Spark applies the per-segment limit within each task before shuffling rows for the ranking window.
    """
    sales = join_order_lines(
        lines, tag_orders(orders, scores.select("customer_id", "segment"))
    )
    revenue_window = Window.partitionBy("segment").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        _aggregate_segment_sales(sales, "product_id")
        .join(products, "product_id")
        .withColumn("position", F.row_number().over(revenue_window))
        .filter(F.col("position") <= top_n)
        .select(
            "segment",
            "position",
            "product_id",
            "product_name",
            "revenue",
            "units_sold",
            "buyers",
        )
    )


def compute_revenue_by_grade(
    scores: DataFrame, orders: DataFrame, lines: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Aggregate revenue by segment and eco grade. Products without a valid grade are 'ungraded'."""
    grades = enriched.select(
        "product_id",
        F.coalesce(valid_grade_or_null("eco_grade"), F.lit("ungraded")).alias("grade"),
    )
    sales = join_order_lines(
        lines, tag_orders(orders, scores.select("customer_id", "segment")), grades
    )
    revenue_share = F.expr(
        "try_divide(double(revenue), sum(revenue) OVER (PARTITION BY segment))"
    )
    return _aggregate_segment_sales(sales, "grade").withColumn(
        "revenue_share", revenue_share
    )
