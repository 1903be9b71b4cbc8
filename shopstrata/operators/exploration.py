"""Queries for the segment dashboard: filter options, filtering and the data for its four charts.

All queries operate on score history rows, so a customer scored on two dates counts as two rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.money import cents

POINT_COLUMNS = [
    "customer_id",
    "recency",
    "monetary",
    "frequency",
    "rfm_score",
    "segment",
]
EMPTY_RECENCY_RANGE = (0, 365)

_SCORE_VALUES = range(1, 6)


@dataclass(frozen=True)
class Selection:
    """Dashboard filter settings. Empty ``segments`` selects all segments; ``recency`` applies only with both bounds."""

    segments: Sequence[str] = ()
    recency: Sequence[int] = ()

    def keeps(self) -> Column:
        condition = (
            F.col("segment").isin(*self.segments) if self.segments else F.lit(True)
        )
        if self.recency and len(self.recency) == 2:
            condition &= F.col("recency").between(*self.recency)
        return condition

    def apply(self, history: DataFrame) -> DataFrame:
        return history.filter(self.keeps())


def apply_selections(
    history: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Apply all named selections in a single scan, returning each history row once per matching ``selection``."""
    matching_names = F.array(
        *(F.when(selection.keeps(), name) for name, selection in selections.items())
    )
    # Filter before exploding, since only a plain predicate is pushed down to the scan.
    filtered_history = history.filter(
        reduce(
            or_, (selection.keeps() for selection in selections.values()), F.lit(False)
        )
    )
    return filtered_history.select(
        F.explode(matching_names).alias("selection"), "*"
    ).filter("selection IS NOT NULL")


def get_filter_options(history: DataFrame) -> DataFrame:
    """Return a single row with the available segments, the recency slider bounds and the row count."""
    default_min, default_max = EMPTY_RECENCY_RANGE
    segment_stats = history.groupBy("segment").agg(
        F.min("recency").alias("lowest"),
        F.max("recency").alias("highest"),
        F.count("*").alias("size"),
    )
    return segment_stats.selectExpr(
        "array_join(sort_array(collect_list(segment)), ',') segments",
        f"coalesce(min(lowest), {default_min}) recency_min",
        f"coalesce(max(highest), {default_max}) recency_max",
        "zeroifnull(sum(size)) row_count",
    )


def points(history: DataFrame) -> DataFrame:
    """Return one point per row for the scatter plot of recency against spend."""
    return history.select(POINT_COLUMNS)


def sample_points_by_segment(
    scores: DataFrame, max_per_segment: int = 200, seed: int = 0
) -> DataFrame:
    """Sample each segment uniformly, weighting each point by the number of customers it represents.

    Customers with the smallest id hashes are selected, so the sample is independent of row
    order. Spark applies the limit in each task before the shuffle.
    """
    segment_sizes = scores.groupBy("segment").count()
    rank_expr = f"row_number() OVER (PARTITION BY segment ORDER BY xxhash64(customer_id, {seed:d}), customer_id)"
    return (
        scores.withColumn("draw", F.expr(rank_expr))
        .filter(F.col("draw") <= max_per_segment)
        .join(segment_sizes, "segment")
        .selectExpr(*POINT_COLUMNS, f"count / least(count, {max_per_segment:d}) weight")
    )


def segment_counts(history: DataFrame) -> DataFrame:
    """Count rows per segment for the bar chart, sorted by ascending count."""
    return (
        history.groupBy("segment")
        .agg(F.count("*").alias("customers"))
        .orderBy("customers", "segment")
    )


def monetary_histogram(history: DataFrame, num_bins: int = 30) -> DataFrame:
    """Count rows per segment and spend bin, using equal-width bins shared by all segments.

    Bins are zero-indexed and computed in whole cents. The last bin includes the maximum amount.
    """
    spend = history.select("segment", cents("monetary").alias("cents"))
    bounds = spend.selectExpr(
        "struct(min(cents) AS low, max(cents) - min(cents) AS span)"
    ).scalar()
    bin_index = f"if(span = 0, 0, least({num_bins - 1:d}, cast(cents - low AS decimal(19)) * {num_bins:d} div span))"
    return (
        spend.withColumn("bounds", bounds)
        .select("segment", "cents", "bounds.*")
        .groupBy("segment", F.expr(f"int({bin_index}) bin"), "low", "span")
        .count()
        .selectExpr(
            "segment",
            "bin",
            f"(low + bin * double(span) / {num_bins:d}) / 100 bin_start",
            f"(low + (bin + 1) * double(span) / {num_bins:d}) / 100 bin_end",
            "count customers",
        )
    )


def rf_heatmap(history: DataFrame) -> DataFrame:
    """Pivot the mean monetary score by recency score (rows) and frequency score (columns f1 to f5).

    Returns the full grid with null in empty cells, or no rows if the input is empty.
    """
    mean_scores = history.groupBy("r_score", "f_score").agg(
        F.avg("m_score").alias("mean")
    )
    exploded_scores = mean_scores.selectExpr(
        "r_score r", "f_score", "mean", f"explode(array{tuple(_SCORE_VALUES)}) r_score"
    )
    pivot_cols = (
        F.expr(f"max(if(r = r_score AND f_score = {f}, mean, NULL)) f{f}")
        for f in _SCORE_VALUES
    )
    return exploded_scores.groupBy("r_score").agg(*pivot_cols)
