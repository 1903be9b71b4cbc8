"""Cover a batch's ids with a few key ranges (spans) to enable data skipping through predicate pushdown.

A join or Bloom filter avoids shuffling non-matching rows but still reads them. Comparisons with literals
are pushed down to the source, where Parquet checks them against row group and page min/max statistics.
Batches typically hold recent ids plus a few old ones, so a single min-to-max span would skip nothing.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

#: An inclusive (start, end) range of ids.
Span = tuple[int, int]

# Each span adds two comparisons to the code that Spark generates for the scan.
MAX_SPANS = 32
# Smaller gaps do not fill a Parquet page, so they cannot be skipped.
MIN_GAP = 1 << 10

_NUM_BINS = 1 << 8
_MIN_REDUCTION_FACTOR = 8


def filter_by_key_spans(df: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Filter ``df`` to the spans covering the ``key`` values in ``lookup_keys``. No-op for non-integer keys.

    The result may include rows with nearby keys. ``lookup_keys`` is evaluated eagerly and must be deterministic.
    """
    if not isinstance(df.schema[key].dataType, IntegralType):
        return df
    spans = compute_covering_spans(lookup_keys, key)
    if not spans:
        return df.limit(0)
    return df.filter(
        F.col(key).between(spans[0][0], spans[-1][1])
        & _build_span_predicate(F.col(key), spans)
    )


def compute_covering_spans(
    df: DataFrame, key: str, most: int = MAX_SPANS
) -> list[Span]:
    """Return up to ``most`` ascending spans covering every non-null ``key``, split at the widest gaps found.

    Each pass shuffles and collects only the min and max of a few hundred equal-width bins.
    If a pass eliminates most of the covered range, the next one refines the rest with narrower bins.
    """
    ids = df.select(F.col(key).try_cast("long").alias("id")).dropna()
    min_max_aggs = (F.min("id"), F.max("id"))
    spans = list(map(tuple, ids.agg(*min_max_aggs).dropna().collect()))
    while (covered_length := _total_span_length(spans)) > MIN_GAP:
        bin_bits = (covered_length // _NUM_BINS).bit_length()
        bins = ids.groupBy(F.shiftright("id", bin_bits)).agg(*min_max_aggs).collect()
        spans = _split_at_widest_gaps(
            sorted((start, end) for _, start, end in bins), most
        )
        if (
            1 << bin_bits <= MIN_GAP
            or _total_span_length(spans) * _MIN_REDUCTION_FACTOR > covered_length
        ):
            break
    return spans


def _total_span_length(spans: Sequence[Span]) -> int:
    return sum(end - start + 1 for start, end in spans)


def _split_at_widest_gaps(spans: Sequence[Span], most: int) -> list[Span]:
    gaps = [
        (left[1], right[0])
        for left, right in pairwise(spans)
        if right[0] - left[1] > MIN_GAP
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: most - 1]
    bounds = [
        spans[0][0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        spans[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _build_span_predicate(key: Column, spans: Sequence[Span]) -> Column:
    """Build a binary search as an AND/OR predicate, which can be pushed down and needs few comparisons per row."""
    if len(spans) == 1:
        return F.lit(True)
    lower = spans[: len(spans) // 2]
    upper = spans[len(spans) // 2 :]
    return (key <= lower[-1][1]) & _build_span_predicate(key, lower) | (
        key >= upper[0][0]
    ) & _build_span_predicate(key, upper)
