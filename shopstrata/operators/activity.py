"""Buyer activity and retention: daily metrics, repurchase intervals and RFM score backtests.

Orders are first reduced to one row per buyer and day, which limits skew from very active buyers. The final
window functions run over one row per day or per score.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, cents_to_money, total
from shopstrata.operators.joins import union_all
from shopstrata.operators.sales import filter_valid_orders
from shopstrata.tables import MONEY


def get_purchase_days(orders: DataFrame) -> DataFrame:
    """Return one row per buyer and valid ``order_date``, with ``is_first`` and the next purchase date, ``next_day``."""
    window = Window.partitionBy("customer_id").orderBy("order_date")
    new_columns = {
        "is_first": F.row_number().over(window) == 1,
        "next_day": F.lead("order_date").over(window),
    }
    return (
        filter_valid_orders(orders)
        .select("customer_id", "order_date")
        .distinct()
        .withColumns(new_columns)
    )


def compute_daily_metrics(orders: DataFrame) -> DataFrame:
    """Compute orders, revenue, buyers and trailing totals for every day from the first order to the last.

    Trailing distinct buyer counts are exact. Each purchase day emits +1, followed by -1 when it leaves the window
    or the buyer purchases again, whichever comes first. The running sum of these deltas is the distinct count.
    """
    is_cancelled = F.col("status") == "cancelled"
    sales = orders.groupBy(F.col("order_date").alias("sales_date")).agg(
        F.count_if(~is_cancelled).alias("order_count"),
        F.sum(F.when(~is_cancelled, cents("total_amount"))).alias("cents"),
        F.count_if(is_cancelled).alias("cancelled_orders"),
    )
    buyer_deltas = get_purchase_days(orders).selectExpr("""stack(3,
        order_date, int(is_first), 1, 1,
        least(next_day, order_date + 30), 0, -1, 0,
        least(next_day, order_date + 365), 0, 0, -1
    ) AS (sales_date, new_buyers, into_month, into_year)""")
    date_spine = orders.select(
        F.sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in (*sales.columns[1:], *buyer_deltas.columns[1:])
    )
    daily_totals = (
        union_all(
            [
                sales,
                buyer_deltas,
                date_spine.selectExpr("explode(days) sales_date", "true in_span"),
            ]
        )
        .groupBy("sales_date")
        .agg(*sums, F.max("in_span").alias("in_span"))
        .filter("in_span")
    )

    date_window = Window.orderBy("sales_date")
    revenue = cents_to_money(F.col("cents"))
    return daily_totals.select(
        "sales_date",
        "order_count",
        revenue.alias("revenue"),
        "cancelled_orders",
        F.round(F.try_divide(revenue, "order_count"), 2)
        .cast(MONEY)
        .alias("avg_basket"),
        "new_buyers",
        cents_to_money(F.sum("cents").over(date_window.rowsBetween(-29, 0))).alias(
            "revenue_30d"
        ),
        F.sum("into_month").over(date_window).alias("buyers_30d"),
        F.sum("into_year").over(date_window).alias("buyers_365d"),
    )


def compute_repurchase_survival(orders: DataFrame, as_of: date) -> DataFrame:
    """Count completed and right-censored (still open) repurchase intervals by ``stage`` and duration.

    ``share_not_back`` is the Kaplan-Meier survival estimate, so censored intervals stay in the risk set for their
    observed duration. The stage is 'first' after a buyer's first purchase day and 'repeat' otherwise.
    """
    stage = F.when(F.col("is_first"), "first").otherwise("repeat").alias("stage")
    interval_counts = (
        get_purchase_days(orders.filter(F.col("order_date") <= as_of))
        .groupBy(
            stage,
            F.datediff(F.coalesce("next_day", F.lit(as_of)), "order_date").alias(
                "wait_days"
            ),
        )
        .agg(
            F.count("next_day").alias("returned"),
            F.count_if(F.isnull("next_day")).alias("still_open"),
        )
    )
    stage_window = Window.partitionBy("stage").orderBy("wait_days")
    at_risk = F.expr("sum(returned + still_open)").over(
        stage_window.rowsBetween(0, Window.unboundedFollowing)
    )
    survival_probability = F.product(F.expr("1 - returned / waiting")).over(
        stage_window
    )
    return interval_counts.withColumn("waiting", at_risk).withColumn(
        "share_not_back", survival_probability
    )


def backtest_scores(
    history: DataFrame, orders: DataFrame, dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Compute responders and their revenue within ``horizon_days`` after each of ``dates``, by total RFM score.

    ``lift`` is the response rate relative to all buyers on that date. ``captured_share`` is the share of that date's
    responders reached by targeting this score and above. Both are null for a date with no responders.
    """
    snapshot_dates = F.lit(list(dates)).cast("array<date>")
    dates_in_horizon = F.filter(
        snapshot_dates,
        lambda day: F.datediff("order_date", day).between(1, horizon_days),
    )
    responder_spend = (
        filter_valid_orders(orders)
        .withColumn("snapshot_date", F.explode(dates_in_horizon))
        .groupBy("customer_id", "snapshot_date")
        .agg(F.sum(cents("total_amount")).alias("cents"))
    )
    score_metrics = (
        history.filter(F.array_contains(snapshot_dates, F.col("snapshot_date")))
        .join(responder_spend, ["customer_id", "snapshot_date"], "left")
        .groupBy("snapshot_date", "rfm_score", "segment")
        .agg(
            F.expr("count(*) buyers"),
            F.expr("count(cents) responders"),
            total(F.col("cents")).alias("later_revenue"),
        )
        .withColumn("response_rate", F.expr("responders / buyers"))
    )
    snapshot_window = Window.partitionBy("snapshot_date")
    buyers, responders = (
        F.sum(name).over(snapshot_window) for name in ("buyers", "responders")
    )
    cumulative_responders = F.sum("responders").over(
        snapshot_window.orderBy(F.desc("rfm_score"))
    )
    lift = F.try_divide("response_rate", responders / buyers)
    return score_metrics.withColumns(
        {
            "lift": lift,
            "captured_share": F.try_divide(cumulative_responders, responders),
        }
    )
