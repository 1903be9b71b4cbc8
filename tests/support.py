"""Helpers for building small test tables and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.sources.warehouse import Transaction
from shopstrata.tables import SHOP_TABLES, Table

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark: SparkSession, table_or_ddl: Table | str, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using a table's schema or a DDL schema string."""
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_export(export_dir: Path, rows_by_table: dict[Table, list]) -> str:
    """Append one Parquet file per table to the export in ``export_dir``."""
    for table, rows in rows_by_table.items():
        table_dir = (
            export_dir
            / f"{'shop_' if table in SHOP_TABLES else ''}{table.name}.parquet"
        )
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table.schema, rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(export_dir)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_config = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_config.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(root: str, committed: bool):
    """Simulate a job failure just before its first commit to ``root``, or just after if ``committed`` is true."""
    original_commit = Transaction.commit

    def commit_with_failure(transaction: Transaction) -> None:
        if committed or transaction.root != root:
            original_commit(transaction)
        if transaction.root == root:
            raise InterruptedError("stopped at the commit")

    with (
        patch.object(Transaction, "commit", commit_with_failure),
        pytest.raises(Exception, match="stopped at the commit"),
    ):
        yield


@contextmanager
def stages_run(spark: SparkSession):
    """Yield a list that is populated on exit with the stage IDs of all jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_ids = []
    sc.setJobGroup(job_group, "measured")
    try:
        yield stage_ids
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids += {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }


@contextmanager
def rows_per_task(spark: SparkSession):
    """Yield a list that is populated on exit with each stage's maximum shuffle rows read by a single task."""
    sc, max_row_counts = spark.sparkContext, []
    with stages_run(spark) as stage_ids:
        yield max_row_counts
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    for stage_id in stage_ids:
        if (
            summary := sc._jsc.sc().statusStore().taskSummary(stage_id, 0, quantiles)
        ).isDefined():
            max_row_counts.append(
                summary.get().shuffleReadMetrics().readRecords().apply(0)
            )


def track_shuffle_rows(spark: SparkSession):
    """Yield a list that is populated on exit with the number of shuffle rows written by each stage."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_shuffle_bytes(spark: SparkSession):
    """Yield a list that is populated on exit with the number of shuffle bytes written by each stage."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


def track_input_rows(spark: SparkSession):
    """Yield a list that is populated on exit with the number of input rows read by each stage."""
    return _track_stage_metric(spark, "inputRecords")


@contextmanager
def _track_stage_metric(spark: SparkSession, name: str):
    values = []
    status_store = spark.sparkContext._jsc.sc().statusStore()
    with stages_run(spark) as stage_ids:
        yield values
    # Skipped stages write nothing, and in a long session Spark may evict them from the status store at any time.
    stage_infos = filter(
        None, map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    )
    values += [
        getattr(status_store.lastStageAttempt(info.stageId), name)()
        for info in stage_infos
        if info.numCompletedTasks
    ]


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with timestamps as naive UTC datetimes."""
    rows = zip(*(column.to_pylist() for column in df.toArrow().columns))
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(collect_rows(df))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(
    df: DataFrame, sql: str, export_dir: str, ordered: bool = False
) -> None:
    cursor = connect_duckdb(export_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    actual = collect_rows(df)
    expected = cursor.fetchall()
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_metrics(df: DataFrame, dir_name: str) -> list[dict[str, int]]:
    """Return metrics for each file scan under a directory named ``dir_name``. The query must have already run."""

    def iter_scan_metrics(node):
        match node.getClass().getSimpleName():
            case "AdaptiveSparkPlanExec":
                yield from iter_scan_metrics(node.executedPlan())
            case node_type if node_type.endswith("QueryStageExec"):
                yield from iter_scan_metrics(node.plan())
            case "FileSourceScanExec" if (
                f"/{dir_name}/" in node.relation().location().rootPaths().toString()
            ):
                yield {
                    name: node.metrics().apply(name).value()
                    for name in ("numFiles", "numOutputRows")
                }
        for index in range(node.children().size()):
            yield from iter_scan_metrics(node.children().apply(index))

    return list(iter_scan_metrics(df._jdf.queryExecution().executedPlan()))
