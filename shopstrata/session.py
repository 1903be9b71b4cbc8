"""Spark session setup and helpers for shared temporary storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Each Arrow batch sent to Python has several off-heap copies, so 64 MB batches are too large for small executors.
SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

_DEFAULT_CONFIG = {
    **SMALL_ARROW_BATCH_CONFIG,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs reuse a few hundred generated classes, so the default cache size of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let AQE replace a sort-merge join with a shuffled hash join when the partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Allow Bloom filters of up to 32 MB, enough for batches of tens of millions of rows.
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(1 << 28),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(1 << 26),
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_temp_dirs: ContextVar[list[str]] = ContextVar("scoped_folders")


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("shopstrata").config(
        map={**_DEFAULT_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding keys that are already set."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle tasks that can run concurrently."""
    return min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results that is shared by all executors.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only local mode falls
    back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstrata-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory under the shared directory. It is deleted when the application exits."""
    temp_dir = f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    fs, path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scoped_temp_dirs.get([]).append(temp_dir)
    return temp_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary directories on exit, so long-running jobs do not accumulate them."""
    temp_dirs: list[str] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            fs, path = resolve_hadoop_path(spark, temp_dir)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


def materialise(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    This truncates the lineage and survives executor loss. Unlike ``DataFrame.checkpoint``, it
    also allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_temp_dir(spark, label)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_bucketed(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    sort: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Like :func:`materialise`, but bucketed by ``keys`` so that joins on those keys do not shuffle this side.

    Spark stores bucketing metadata only in the catalog. The catalog entry is dropped as soon as the table
    is resolved, which leaves the data files intact.
    """
    spark = rows.sparkSession
    table = f"{label}_{uuid.uuid4().hex}"
    buckets = buckets or get_shuffle_partitions(spark)
    writer = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
    writer = writer.sortBy(*keys) if sort else writer
    writer.saveAsTable(
        table,
        "parquet",
        path=f"{create_temp_dir(spark, label)}/rows",
        compression="zstd",
    )
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
