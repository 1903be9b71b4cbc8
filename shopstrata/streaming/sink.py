"""Write streaming micro-batches to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstrata.operators.joins import get_latest_per_key
from shopstrata.session import default_settings, scratch_scope
from shopstrata.sources.warehouse import (
    BASE_PART,
    Transaction,
    WarehouseVersion,
    Warehouse,
)
from shopstrata.tables import COUNT, Field, Table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAMING_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Lets joins use the existing bucket sort order instead of re-sorting in every batch.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def get_batch_part_name(batch_id: int) -> str:
    """Return the part name for a micro-batch. If Spark replays its last batch, the same part is overwritten."""
    return f"batch-{batch_id}"


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch, no matter how late duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines
    them map-side. The current timestamp is constant within a micro-batch, so it identifies the batch.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        stream.columns
    )
    return (
        grouped.agg(F.expr("min(batch_time) = max(batch_time) is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that micro-batches upsert by key, at a cost that depends only on the batch.

    Each batch writes only its own rows, and readers merge them by key: the ``summed`` columns are
    summed, and the rest come from the latest row, ordered by ``newest_by`` and then by batch id.
    The parts are compacted once their count reaches ``most_parts``.
    """

    table: Table
    keys: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    summed: tuple[str, ...] = ()
    most_parts: int = 32

    @property
    def _stored(self) -> Table:
        return Table(
            f"{self.table.name}_updates", *self.table.fields, Field("batch_id", COUNT)
        )

    def _merged(self, version: WarehouseVersion, parts: Collection[str]) -> DataFrame:
        df = version.read(self._stored, parts)
        if len(parts) <= 1:
            return df
        sum_exprs = (
            F.sum(name).cast(df.schema[name].dataType).alias(name)
            for name in self.summed
        )
        return get_latest_per_key(
            df,
            self.keys,
            [*self.newest_by, "batch_id"],
            *sum_exprs,
            without=self.summed,
        )

    def exists(self, version: WarehouseVersion) -> bool:
        return bool(version.parts(self._stored))

    def read(self, version: WarehouseVersion) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self._merged(version, version.parts(self._stored)).select(
            self.table.columns
        )

    def seed(self, txn: Transaction, df: DataFrame) -> None:
        """Write the table's initial rows before the first batch."""
        txn.put(self._stored, df.withColumn("batch_id", F.lit(-1)), BASE_PART)

    def upsert(self, txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must have one row per key."""
        previous_parts = txn.parts(self._stored).keys() - {
            get_batch_part_name(batch_id)
        }
        if len(previous_parts) >= self.most_parts:
            compacted = self._merged(txn, previous_parts)
            txn.drop_parts(self._stored, previous_parts)
            txn.put(self._stored, compacted, BASE_PART)
        txn.put(
            self._stored,
            batch_df.withColumn("batch_id", F.lit(batch_id)),
            get_batch_part_name(batch_id),
        )


def follow(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Transaction, DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start ``stream``, calling ``write_batch`` in one transaction per micro-batch.

    ``write_batch`` receives new and changed rows in update mode, or all rows in complete mode. Each batch
    reuses the previous batch's commit metadata, so its cost does not grow with the commit history.
    """
    txn = None

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal txn
        txn = txn if txn and txn.is_latest() else warehouse.change()
        with scratch_scope(warehouse.spark), txn:
            write_batch(txn, batch_df, batch_id)

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        warehouse,
        name,
        every,
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None = None
) -> StreamingQuery:
    """Start a query in the warehouse's session, resuming from its checkpoint in the warehouse if one exists."""
    writer = writer.option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
    writer = writer.trigger(
        **({"processingTime": every} if every else {"availableNow": True})
    )
    # A query copies the session config when it starts.
    with default_settings(warehouse.spark, _STREAMING_CONFIG):
        return writer.start()
