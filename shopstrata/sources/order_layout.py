"""Storage layout for orders and order lines, designed for cheap small updates and shuffle-free joins.

Both tables are range-partitioned by ``order_id``, and each range is split into the same number of Spark buckets
by ``order_id``. Each (range, bucket) pair is one warehouse partition. Updating one order rewrites one partition
of each table, and a batch of changes to recent orders rewrites the recent ranges.

All other partitions are *unbucketed*: ingested batches, or the lines of orders too large for one partition, which
are spread across many files instead. Joins shuffle unbucketed rows. Range boundaries never affect query results.
"""

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.operators.joins import prefilter_by_keys
from shopstrata.operators.ranges import MAX_RANGES, compute_range_bounds, with_range_id
from shopstrata.operators.spans import filter_by_key_spans
from shopstrata.session import run_concurrently, create_temp_dir, get_shuffle_partitions
from shopstrata.sources.shop import Shop
from shopstrata.sources.warehouse import (
    BASE_PART,
    Transaction,
    WarehouseVersion,
    get_compression_codec,
)
from shopstrata.tables import ORDER_LINES, ORDERS, Table

ROWS_PER_PART_KEY = "spark.shopstrata.orders.rowsPerPart"

_DEFAULT_ROWS_PER_PART = 1 << 23
_BUCKETED_PART_PATTERN = re.compile(r"[0-9a-f]{12}-range\d+-bucket\d+of(\d+)")
_LARGE_ORDER_PART_PATTERN = re.compile(r"[0-9a-f]{12}-large")
_PART_DIR_PATTERN = r"tables/[^/]+/[0-9a-f]{32}(?:/part=[^/]+)?"
# Oversample range bounds by this factor, so that an order as large as a partition appears as a duplicate bound.
_BOUNDS_PER_PART = 2


def is_warehouse_table(shop: Shop, version: WarehouseVersion, table: Table) -> bool:
    """Return whether ``shop`` reads the table from this warehouse, so that it can be updated in place."""
    return getattr(shop.source_of(table), "root", None) == version.root


def add(
    change: Transaction,
    contents: Mapping[Table, DataFrame],
    like: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Append rows to the orders table, the order lines table or both, as new partitions.

    ``like`` optionally provides similar, cheaper-to-read data for sizing the layout. New tables get enough buckets
    to saturate the cluster, and fewer ranges than buckets: a million partitions use 100 ranges of 10,000 buckets.
    """
    spark, like = change.spark, {**contents, **(like or {})}
    row_counts = run_concurrently(spark, *(like[table].count for table in contents))
    part_counts = {
        table: math.ceil(count / _get_rows_per_part(spark))
        for table, count in zip(contents, row_counts)
    }
    min_buckets = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    buckets = get_bucket_count(change) or max(
        min_buckets, round(max(part_counts.values(), default=0) ** (2 / 3))
    )
    writes = (
        partial(
            _append_parts,
            change,
            table,
            contents[table],
            like[table],
            part_counts[table],
            buckets,
        )
        for table in contents
    )
    run_concurrently(spark, *writes)


def pop_order_parts(
    change: Transaction, shop: Shop, table: Table, order_ids: DataFrame
) -> DataFrame:
    """Drop the partitions containing any of ``order_ids`` and return their rows, to be rewritten with :func:`add`.

    The lookup scans only the ID column, and only the key ranges around those IDs. If the table is not yet stored
    in this warehouse, all of its rows are returned.
    """
    if not is_warehouse_table(shop, change, table):
        df = shop.read(table)
        change.drop(table)
        return df
    parts = _find_parts_with_orders(change, table, order_ids.select("order_id"))
    df = change.read(table, parts)
    change.drop_parts(table, parts)
    return df


def compact_unbucketed_rows(
    change: Transaction, table: Table, min_fill_ratio: float = 0
) -> None:
    """Compact the table's unbucketed rows into buckets, excluding the rows of oversized orders.

    This writes a file to every bucket, so it is skipped until each would get ``min_fill_ratio`` of a full partition.
    """
    parts = [
        part
        for part in _list_unbucketed_parts(change, table)
        if not _LARGE_ORDER_PART_PATTERN.fullmatch(part)
    ]
    if not parts:
        return
    df = change.read(table, parts)
    if not min_fill_ratio or df.count() >= min_fill_ratio * _get_rows_per_part(
        change.spark
    ) * (get_bucket_count(change) or 1):
        change.drop_parts(table, parts)
        add(change, {table: df})


def get_bucket_count(version: WarehouseVersion) -> int | None:
    """Return the bucket count shared by orders and order lines, or None if no partition is bucketed."""
    matches = (
        _BUCKETED_PART_PATTERN.fullmatch(part)
        for table in (ORDER_LINES, ORDERS)
        for part in version.parts(table)
    )
    return next((int(match[1]) for match in matches if match), None)


@contextmanager
def in_buckets(
    version: WarehouseVersion, table: Table
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the table's bucketed and unbucketed rows as two DataFrames.

    The bucketed DataFrame can be joined and grouped by ``order_id`` without a shuffle. It is valid only
    inside the block, because Spark reads bucketing metadata from the catalog.
    """
    spark = version.spark
    paths_by_part = version.parts(table)
    table_name = f"{table.name}_{uuid.uuid4().hex}"
    unbucketed_parts = _list_unbucketed_parts(version, table)
    bucket_paths = [
        path
        for part in paths_by_part.keys() - set(unbucketed_parts)
        for path in paths_by_part[part]
    ]
    if not bucket_paths:
        yield version.empty(table), version.read(table)
        return

    spark.sql(f"""
        CREATE TABLE {table_name} ({table.schema.toDDL()}, part INT) USING parquet PARTITIONED BY (part)
        CLUSTERED BY (order_id) INTO {get_bucket_count(version)} BUCKETS
        LOCATION {_quote_sql_string(create_temp_dir(spark, table.name))}
    """)
    try:
        partition_specs = (
            f"PARTITION (part = {i}) LOCATION {_quote_sql_string(path)}"
            for i, path in enumerate(bucket_paths)
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        yield spark.table(table_name).drop("part"), version.read(
            table, unbucketed_parts
        )
    finally:
        _drop_external_table(spark, table_name)


def _get_rows_per_part(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_PART_KEY, str(_DEFAULT_ROWS_PER_PART)))


def _list_unbucketed_parts(version: WarehouseVersion, table: Table) -> list[str]:
    return [
        part
        for part in version.parts(table)
        if not _BUCKETED_PART_PATTERN.fullmatch(part)
    ]


def _append_parts(
    change: Transaction,
    table: Table,
    rows: DataFrame,
    like: DataFrame,
    parts: int,
    buckets: int,
) -> None:
    prefix = uuid.uuid4().hex[:12]
    num_ranges = min(math.ceil(parts / buckets), MAX_RANGES)
    bounds, skewed_ids = [], []
    if parts > 1:
        stride = min(
            _BOUNDS_PER_PART * math.ceil(parts / num_ranges), MAX_RANGES // num_ranges
        )
        quantiles = compute_range_bounds(like, "order_id", num_ranges * stride)
        bounds, skewed_ids = quantiles[stride - 1 :: stride], [
            bound for bound, count in Counter(quantiles).items() if count > 1
        ]
    if skewed_ids:
        is_skewed = F.col("order_id").isin(skewed_ids).eqNullSafe(True)
        change.put(table, rows.filter(is_skewed).hint("rebalance"), f"{prefix}-large")
        rows = rows.filter(~is_skewed)

    def write_bucketed(df: DataFrame, path: str) -> None:
        table_name = f"{table.name}_{uuid.uuid4().hex}"
        part_name = F.expr(
            f"'{prefix}-range' || part || '-bucket' || pmod(hash(order_id), {buckets}) || 'of{buckets}'"
        )
        ranged_df = with_range_id(
            df.repartition(buckets, "order_id"), "order_id", bounds, "part"
        )
        writer = (
            ranged_df.withColumn("part", part_name)
            .write.partitionBy("part")
            .bucketBy(buckets, "order_id")
        )
        writer.sortBy("order_id").saveAsTable(
            table_name,
            "parquet",
            path=path,
            compression=get_compression_codec(change.spark),
        )
        _drop_external_table(change.spark, table_name)

    change.put_split(table, rows, write_bucketed)
    if not change.has(table):
        # A table with no partitions would be treated as never written.
        change.put(table, change.empty(table), BASE_PART)


def _find_parts_with_orders(
    version: WarehouseVersion, table: Table, order_ids: DataFrame
) -> list[str]:
    if not version.has(table):
        return []
    order_files = version.read(table).select("order_id", "_metadata.file_path")
    order_files = prefilter_by_keys(
        filter_by_key_spans(order_files, "order_id", order_ids), ["order_id"], order_ids
    )
    matched_files = (
        order_files.distinct()
        .join(order_ids, "order_id", "left_semi")
        .select("file_path")
        .distinct()
    )
    part_dirs = matched_files.select(
        F.regexp_extract("file_path", f"({_PART_DIR_PATTERN})/[^/]+$", 1)
    ).distinct()
    matched_paths = {
        f"{version.root}/{part_dir}" for (part_dir,) in part_dirs.collect()
    }
    return [
        part
        for part, paths in version.parts(table).items()
        if not matched_paths.isdisjoint(paths)
    ]


def _drop_external_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table from the catalog. Spark leaves its data files intact."""
    spark.sql(f"DROP TABLE {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
