"""Recency, frequency and monetary value (RFM): compute buyer measures, scores and segments.

Only valid orders count. Each measure is scored from 1 to 5 by the buyer's rank, with ties broken by
ascending customer id. The recency score is reversed because fewer days are better.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.money import cents, cents_to_money, total
from shopstrata.functions.segments import BANDS, Bands, segment
from shopstrata.functions.text import folded
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.quantiles import (
    EQUAL_COUNT,
    INTERPOLATED,
    WHOLE_TABLE,
    CutRule,
    GroupSpec,
    with_quintiles,
)
from shopstrata.operators.ranking import with_global_row_number
from shopstrata.operators.sales import (
    get_canonical_city_names,
    join_order_lines,
    filter_valid_orders,
)
from shopstrata.session import materialise
from shopstrata.tables import RFM_SNAPSHOTS

MEASURES = ["recency", "frequency", "monetary"]
SCORES = ["r_score", "f_score", "m_score", "rfm_score", "segment"]


def customer_measures(orders: DataFrame) -> DataFrame:
    """Aggregate ``last_order_date``, ``frequency`` and ``monetary`` per buyer. Also supports streaming DataFrames."""
    return (
        filter_valid_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("frequency"),
            total(cents("total_amount")).alias("monetary"),
        )
    )


def with_recency(measures: DataFrame, as_of: date) -> DataFrame:
    """Add ``recency``, the days from the last order to ``as_of``. It is negative for a future-dated order."""
    return measures.withColumn("recency", F.datediff(F.lit(as_of), "last_order_date"))


def compute_measures_by_date(orders: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute each buyer's measures at each ``snapshot_date``, from orders placed on or before it.

    The orders are scanned once regardless of the number of dates. They are aggregated per period between
    consecutive dates, and the running totals are forward-filled until the buyer's next active period.
    """
    dates = sorted(set(dates))
    period_expr = (
        "CASE "
        + " ".join(
            f"WHEN order_date <= DATE '{day}' THEN {i}" for i, day in enumerate(dates)
        )
        + " END"
    )
    period_totals = (
        filter_valid_orders(orders)
        .filter(F.col("order_date") <= dates[-1])
        .groupBy("customer_id", F.expr(period_expr).alias("period"))
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("orders"),
            F.sum(cents("total_amount")).alias("cents"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    running_totals = period_totals.withColumns(
        {
            "frequency": F.sum("orders").over(customer_window),
            "monetary": cents_to_money(F.sum("cents").over(customer_window)),
            "next_period": F.lead("period", default=len(dates)).over(customer_window),
        }
    )
    dates_sql = ", ".join(f"DATE '{day}'" for day in dates)
    return (
        running_totals.selectExpr(
            "*",
            f"explode(slice(array({dates_sql}), period + 1, next_period - period)) snapshot_date",
        )
        .withColumn("recency", F.datediff("snapshot_date", "last_order_date"))
        .select("customer_id", *MEASURES, "snapshot_date")
    )


def with_total_score(
    df: DataFrame, r: Column, f: Column, m: Column, bands: Bands = BANDS
) -> DataFrame:
    """Add the three scores, their sum as ``rfm_score`` and the corresponding ``segment``."""
    score_cols = {"r_score": r, "f_score": f, "m_score": m}
    scored = df.withColumns(score_cols).withColumn(
        "rfm_score", F.expr(" + ".join(score_cols))
    )
    return scored.withColumn("segment", segment("rfm_score", bands))


def score(
    measures: DataFrame,
    rule: CutRule = INTERPOLATED,
    groups: GroupSpec = WHOLE_TABLE,
    bands: Bands = BANDS,
) -> DataFrame:
    """Score one row per buyer and group. Other columns are kept; ``population`` is the group's size."""
    buyers = materialise(
        measures.withColumn("cents", cents("monetary")).drop("monetary"), "measures"
    )
    ranked = with_quintiles(
        buyers, ["recency", "frequency", "cents"], "customer_id", rule, groups
    )
    scored = with_total_score(
        ranked,
        rule.reversed_score("recency_bucket"),
        F.col("frequency_bucket"),
        F.col("cents_bucket"),
        bands,
    )
    return scored.withColumn("monetary", cents_to_money(F.col("cents"))).select(
        *measures.columns, *SCORES, "population"
    )


def build_snapshot_from_measures(measures: DataFrame, snapshot_date: date) -> DataFrame:
    """Score the output of :func:`customer_measures` and return rows for the snapshot table."""
    scored = score(
        with_recency(measures, snapshot_date).select("customer_id", *MEASURES)
    )
    return scored.withColumn("snapshot_date", F.lit(snapshot_date)).select(
        RFM_SNAPSHOTS.columns
    )


def build_snapshot(orders: DataFrame, snapshot_date: date) -> DataFrame:
    """Build the snapshot that is stored and charted, scoring every buyer with interpolated quintile edges.

    ``snapshot_date`` is only the reference date for recency; later orders are still included. See
    :func:`build_snapshots` for point-in-time snapshots.
    """
    return build_snapshot_from_measures(customer_measures(orders), snapshot_date)


def build_snapshots(orders: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build a point-in-time snapshot per date, each scored independently as in :func:`build_snapshot`."""
    scored = score(
        compute_measures_by_date(orders, dates),
        groups=GroupSpec(("snapshot_date",), few=True),
    )
    return scored.select(RFM_SNAPSHOTS.columns)


def scored_customers(orders: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return known buyers with their contact details, scored by equal-count quintiles of each measure."""
    contact_cols = ["customer_id", "last_name", "first_name", "email", "city"]
    buyers = with_recency(customer_measures(orders), as_of).join(
        customers, "customer_id"
    )
    return score(buyers.select(*contact_cols, *MEASURES), EQUAL_COUNT).drop(
        "population"
    )


def build_leaderboard(scores: DataFrame) -> DataFrame:
    """Rank and sort all scored customers by descending total score."""
    ranked = with_global_row_number(scores, [F.desc("rfm_score"), "customer_id"])
    return ranked.select("position", *scores.columns).orderBy("position")


def compare_scoring_rules(equal_count: DataFrame, interpolated: DataFrame) -> DataFrame:
    """Count buyers and score mismatches for each pair of segments assigned by the two rules.

    Buyers scored only by the interpolated rule have the ``ntile_segment`` 'none'.
    """
    joined = interpolated.alias("quantile").join(
        equal_count.alias("ntile"), "customer_id", "left"
    )
    mismatch_counts = [
        F.expr(f"count_if(ntile.{m}_score <> quantile.{m}_score) {m}_differs")
        for m in "rfm"
    ]
    return joined.groupBy(
        F.coalesce("ntile.segment", F.lit("none")).alias("ntile_segment"),
        F.col("quantile.segment").alias("quantile_segment"),
    ).agg(F.count("*").alias("customers"), *mismatch_counts)


def compute_score_ranges(scores: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` value and the buyer count for each measure and score.

    Adjacent ranges can share a boundary value, because ties are broken by customer id.
    """
    stack_args = ", ".join(
        f"'{name}', {name[0]}_score, cast({name} AS decimal(18,2))" for name in MEASURES
    )
    return (
        scores.selectExpr(
            f"stack({len(MEASURES)}, {stack_args}) AS (measure, score, value)"
        )
        .groupBy("measure", "score")
        .agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.count("*").alias("buyers"),
        )
    )


def score_by_person(orders: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Score people rather than accounts. ``accounts`` maps each ``customer_id`` to its ``group_id``."""
    person_measures = (
        customer_measures(orders)
        .join(accounts, "customer_id")
        .groupBy(F.col("group_id").alias("customer_id"))
        .agg(
            F.count("*").alias("buying_accounts"),
            F.datediff(F.lit(as_of), F.max("last_order_date")).alias("recency"),
            F.sum("frequency").alias("frequency"),
            total(cents("monetary")).alias("monetary"),
        )
    )
    return (
        score(person_measures)
        .drop("population")
        .withColumnRenamed("customer_id", "group_id")
    )


def score_by_city(orders: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Score buyers within each city, labelled with the lexicographically smallest spelling among its buyers."""
    customer_cities = customers.select(
        "customer_id", "city", folded("city").alias("city_key")
    )
    buyers = (
        with_recency(customer_measures(orders), as_of)
        .drop("last_order_date")
        .join(customer_cities, "customer_id")
    )
    scored = score(buyers, groups=GroupSpec(("city_key",)))
    city_names = materialise(get_canonical_city_names(scored), "cities")
    city_scores = lookup_join(
        scored.drop("city"), city_names, "city_key", spread_by="customer_id"
    )
    return city_scores.select(
        "customer_id",
        "city",
        F.col("population").alias("city_buyers"),
        *MEASURES,
        *SCORES,
    )


def score_by_category(
    orders: DataFrame, lines: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Score buyers within each category. Frequency counts distinct orders, not order lines."""
    order_lines = join_order_lines(
        lines,
        filter_valid_orders(orders).select("order_id", "customer_id", "order_date"),
        products.select("product_id", "category_id"),
    )
    measures = order_lines.groupBy("category_id", "customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency"),
        F.count_distinct("order_id").alias("frequency"),
        total(F.col("cents")).alias("monetary"),
    )
    return score(measures, groups=GroupSpec(("category_id",))).drop("population")
