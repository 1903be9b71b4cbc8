"""Pre-filter the large side of a join with a Bloom filter built from the other side's join keys.

Spark injects such a filter automatically, but only when the build side is filtered and nearly small enough to
broadcast. This module builds the same filter from the same two Catalyst expressions, which SQL does not expose.
"""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BITS_CONFIG_KEY = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"

# Ten bits per key give a false positive rate of about 1%. With fewer than four, the filter is not worth building.
_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 10, 4


def apply_bloom_filter(
    df: DataFrame, keys: Sequence[str], build_df: DataFrame
) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``build_df``, plus a few false positives, without shuffling ``df``.

    The filter is sent to every task, so its size is capped by the ``MAX_BITS_CONFIG_KEY`` setting. If ``build_df``
    has too many rows for that limit, ``df`` is returned unfiltered.
    """
    spark = df.sparkSession
    num_keys = max(build_df.count(), 1)
    if num_keys * _FEWEST_BITS_PER_KEY > int(spark.conf.get(MAX_BITS_CONFIG_KEY)):
        return df

    # Cast the keys to matching types, because equal numbers of different types hash differently.
    cast_keys = (F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    size_args = (
        F.lit(size).cast("long") for size in (num_keys, num_keys * _BITS_PER_KEY)
    )
    bloom_agg = _build_catalyst_expression(
        spark, "aggregate.BloomFilterAggregate", F.xxhash64(*cast_keys), *size_args
    ).toAggregateExpression()
    bloom = build_df.select(
        _expression_to_column(spark, bloom_agg).alias("bloom")
    ).scalar()
    return df.filter(
        _expression_to_column(
            spark,
            _build_catalyst_expression(
                spark, "BloomFilterMightContain", bloom, F.xxhash64(*keys)
            ),
        )
    )


def _build_catalyst_expression(
    spark: SparkSession, class_name: str, *args: Column
) -> JavaObject:
    expression_class = getattr(
        spark._jvm, f"org.apache.spark.sql.catalyst.expressions.{class_name}"
    )
    return expression_class(*(spark._jsparkSession.expression(arg._jc) for arg in args))


def _expression_to_column(spark: SparkSession, expression: JavaObject) -> Column:
    return Column(
        spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(expression)
    )
