"""Split a numeric key into ranges with roughly equal row counts, regardless of skew or gaps in its values."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 4096


def compute_range_bounds(df: DataFrame, key: str, num_ranges: int) -> list[float]:
    """Return the ascending boundaries that split ``key`` into ``num_ranges`` ranges, capped at ``MAX_RANGES``.

    A hot key that fills a whole range by itself appears more than once.
    """
    num_ranges = min(num_ranges, MAX_RANGES)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return (
        df.approxQuantile(key, probabilities, 0.1 / num_ranges) if probabilities else []
    )


def with_range_id(
    df: DataFrame, key: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    """Add the zero-based id of the range that contains ``key``. The first and last ranges are open-ended."""
    if not bounds:
        return df.withColumn(output_col, F.lit(0))
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=key, outputCol=output_col).transform(
        df
    )
    return bucketed.withColumn(output_col, F.zeroifnull(F.col(output_col).cast("int")))
