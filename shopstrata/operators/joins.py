"""Join and deduplication helpers that handle data skew from hot keys."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.bloom import apply_bloom_filter
from shopstrata.operators.spans import filter_by_key_spans
from shopstrata.session import get_shuffle_parallelism, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_PROFILE_CACHE_SIZE = 64
# Salt buckets hash to arbitrary partitions, so they must be much smaller than a partition to balance the load.
_SALT_BUCKETS_PER_PARTITION = 16
# A task needs a few hundred megabytes to sort, join and group this many narrow rows.
_ROWS_PER_TASK = 1 << 20
_MAX_TASKS = 1 << 15


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(column: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that labels each row with its source."""
    return union_all(
        df.select(F.lit(label).alias(column), "*") for label, df in dfs_by_label.items()
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *extra_aggs: Column,
    without: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, along with any aggregates in ``extra_aggs``.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle
    and streaming DataFrames are supported. Columns in ``without`` are excluded from the selected row.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *without)
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_latest"), *extra_aggs
    )
    return latest_df.select("*", "_latest.*").drop("_latest")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate the partitions needed to bound a stored table's rows per task, or None if one task per core suffices."""
    if fits_broadcast(df):
        return None
    spark = df.sparkSession
    num_partitions = min(
        math.ceil(df.count() / _ROWS_PER_TASK),
        max(_MAX_TASKS, get_shuffle_partitions(spark)),
    )
    return num_partitions if num_partitions > get_shuffle_parallelism(spark) else None


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    profile: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Perform an inner, left, left semi or left anti join that handles skewed join keys in ``facts``.

    If either side is small, Spark broadcasts it and skew is harmless. Otherwise, sampling identifies
    the hot keys, including null, that would overload a shuffle partition. Their fact rows are salted
    with a hash of the ``spread_by`` column, and their dimension rows are replicated for each salt
    value. Sampling affects only the partition balance, never the result.

    Adaptive query execution alone is not enough: it splits a skewed partition only if both sides come
    directly from a shuffle, and dimensions here often come from an aggregation.

    ``profile`` replaces ``facts`` for size estimation and sampling when ``facts`` is expensive to
    recompute. It must contain every key in ``facts``, with roughly the same distribution.

    ``partitions`` is the partition count if the join requires a shuffle; see :func:`estimate_num_partitions`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(dimension, keys, how)

    profile = facts if profile is None else profile
    if fits_broadcast(profile):
        if how != "inner":
            # Spark cannot broadcast the left side here, so prefilter the dimension by its keys to avoid a shuffle.
            dimension = dimension.join(profile.select(keys), keys, "left_semi")
        return facts.join(dimension, keys, how)

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if partitions:
            left = left.repartition(partitions, *join_keys)
            right = right.repartition(partitions, *join_keys)
        return left.join(right, join_keys, how)

    if (salt_factor := get_salt_factor(profile, keys, partitions)) is None:
        return shuffle_join(facts, dimension, keys)
    salt_col = unique_column_name(facts, "_salt")
    salted_facts = facts.withColumn(salt_col, F.pmod(F.hash(spread_by), salt_factor))
    salted_dimension = dimension.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_factor - 1))
    )
    return shuffle_join(salted_facts, salted_dimension, [*keys, salt_col]).drop(
        salt_col
    )


def prefilter_by_keys(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. May keep false positives if ``keys_df`` is large."""
    if fits_broadcast(keys_df := keys_df.select(*keys)):
        return df.join(keys_df, list(keys), "left_semi")
    return apply_bloom_filter(df, keys, keys_df)


def batch_join(
    batch: DataFrame,
    stored: DataFrame,
    on: str,
    how: str,
    *,
    spread_by: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Perform a :func:`lookup_join` for a batch that references only a small fraction of the stored keys.

    If the stored table is large, only the key ranges around the batch's ids are read. If neither side can be
    broadcast, a Bloom filter on the batch's keys removes nearly all other stored keys before the shuffle.
    The join result is still exact.
    """
    batch_profile = batch if profile is None else profile
    if not fits_broadcast(stored):
        stored = filter_by_key_spans(stored, on, batch_profile)
        if not fits_broadcast(batch_profile):
            stored = prefilter_by_keys(stored, [on], batch_profile)
    return lookup_join(batch, stored, on, how, spread_by=spread_by, profile=profile)


def get_salt_factor(
    profile: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> Column | None:
    """Return an expression for each key's number of salt buckets, or None if ``profile`` has no hot keys."""
    key_hash = F.xxhash64(*keys)
    if not (
        hot_keys := _find_hot_keys(profile.select(key_hash.alias("key")), partitions)
    ):
        return None
    salt_factors = F.expr(
        f"map({', '.join(f'{key}L, {factor}' for key, factor in hot_keys.items())})"
    )
    return F.when(key_hash.isin(*hot_keys), salt_factors[key_hash]).otherwise(1)


def _find_hot_keys(keys_df: DataFrame, partitions: int | None = None) -> dict[int, int]:
    """Return the salt factor for each key that would fill more than half a shuffle partition.

    There are at most two such keys per partition. Results are cached to avoid resampling an unchanged table's keys.
    """
    partitions = partitions or get_shuffle_partitions(keys_df.sparkSession)
    return _profile_key_skew(
        _ProfileCacheKey(
            keys_df.semanticHash(), _estimate_size_bytes(keys_df), partitions, keys_df
        )
    )


@dataclass(frozen=True)
class _ProfileCacheKey:
    plan: int
    size: int
    partitions: int
    keys: DataFrame = field(compare=False)


@lru_cache(_PROFILE_CACHE_SIZE)
def _profile_key_skew(column: _ProfileCacheKey) -> dict[int, int]:
    sample_counts = column.keys.sample(_SAMPLE_FRACTION, seed=0).rollup("key").count()
    top_counts = dict(
        sample_counts.filter("count > 1")
        .orderBy(F.desc("count"))
        .take(2 * column.partitions + 1)
    )
    sample_size = top_counts.pop(None, 0)
    load_by_key = {
        key: count * column.partitions / sample_size
        for key, count in top_counts.items()
    }
    return {
        key: math.ceil(load * _SALT_BUCKETS_PER_PARTITION)
        for key, load in load_by_key.items()
        if load > 0.5
    }
