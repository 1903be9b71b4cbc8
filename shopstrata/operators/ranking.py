"""Exact global row numbers without shuffling the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.session import materialise

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Number the rows from 1 in the given order, which must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. The global row number
    is the local one plus the row count of all preceding partitions. The numbered rows are materialised
    first, because Spark resamples the range boundaries each time it evaluates a sort. Only one count
    per partition is collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id() % (1 << _ROW_BITS),
    }
    numbered = materialise(partitioned.withColumns(index_cols), "positions")

    row_counts = dict(numbered.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return numbered.withColumn(
        output_col, F.expr(f"array({offsets_sql})[_range] + _row")
    ).drop(*index_cols)
