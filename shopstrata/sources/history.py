"""RFM score history, stored as one warehouse partition per snapshot date.

Each file is sorted by segment and recency, the dashboard's two filter columns. Parquet stores min/max
statistics for every row group and page, so a filter on either column skips most non-matching data.
"""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopstrata.operators.checks import (
    InvalidScores,
    require_complete_scores,
    score_violations,
)
from shopstrata.session import run_concurrently
from shopstrata.sources.warehouse import Transaction, Warehouse
from shopstrata.tables import RFM_SNAPSHOTS, SNAPSHOT_KEY

# Score rows are so narrow that each file would otherwise contain a single row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 1 << 18,
    "parquet.page.row.count.limit": 1 << 11,
}


class RefusedScores(InvalidScores):
    """A batch of scores failed constraint validation and was not stored. ``violations`` lists every failure."""

    def __init__(self, violations: DataFrame) -> None:
        super().__init__(
            "The scores name unknown customers or hold oversized values, so none were stored."
        )
        self.violations = violations


def read_history(warehouse: Warehouse, snapshot_date: date | None = None) -> DataFrame:
    """Read all scores, or those for one snapshot date. The result is empty if the history was never written.

    Any other failure, such as a missing committed directory, raises an error.
    """
    return warehouse.read(
        RFM_SNAPSHOTS, [snapshot_date.isoformat()] if snapshot_date else None
    )


def list_snapshot_dates(warehouse: Warehouse) -> list[date]:
    return sorted(map(date.fromisoformat, warehouse.current().parts(RFM_SNAPSHOTS)))


def stage_scores(
    txn: Transaction, scores: DataFrame, customers: DataFrame | None = None
) -> Observation:
    """Upsert ``scores`` by customer and snapshot date within ``txn``.

    Only the dates in the batch are rewritten. Existing rows for customers missing from the batch are
    retained. Null values or duplicate keys raise an error, after which the transaction must not be
    committed. If ``customers`` is provided, the history's other constraints are validated too.

    Returns an observation with the ``scored_customers`` and ``valid_orders`` metrics collected during the write.
    """
    if (
        customers is not None
        and not (violations := score_violations(scores, customers)).isEmpty()
    ):
        raise RefusedScores(violations)
    existing_parts = txn.parts(RFM_SNAPSHOTS)
    observation = Observation()
    metrics = F.expr("zeroifnull(sum(frequency)) valid_orders"), F.expr(
        "count(*) scored_customers"
    )
    dates = txn.put_split(
        RFM_SNAPSHOTS, scores.observe(observation, *metrics), _write_partitioned_scores
    )
    staged_scores = txn.read(RFM_SNAPSHOTS, dates)

    def retain_unmatched_scores() -> None:
        if replaced_paths := [
            path for day in dates for path in existing_parts.get(day, [])
        ]:
            existing_scores = txn.spark.read.schema(RFM_SNAPSHOTS.schema).parquet(
                *replaced_paths
            )
            unmatched_scores = existing_scores.join(
                staged_scores, SNAPSHOT_KEY, "left_anti"
            )
            txn.put_split(
                RFM_SNAPSHOTS, unmatched_scores, _write_partitioned_scores, extend=True
            )

    run_concurrently(
        txn.spark,
        lambda: require_complete_scores(staged_scores),
        retain_unmatched_scores,
    )
    return observation


def upsert_scores(
    warehouse: Warehouse, scores: DataFrame, customers: DataFrame | None = None
) -> None:
    """Atomically upsert a batch of scores."""
    with warehouse.change() as txn:
        stage_scores(txn, scores, customers)


def overwrite_history(txn: Transaction, scores: DataFrame) -> None:
    """Overwrite the entire history with ``scores`` within ``txn``. Dates absent from ``scores`` are dropped."""
    txn.drop(RFM_SNAPSHOTS)
    txn.put_split(RFM_SNAPSHOTS, scores, _write_partitioned_scores)


def _write_partitioned_scores(scores: DataFrame, folder: str) -> None:
    sorted_scores = scores.withColumn(
        "part", F.col("snapshot_date")
    ).sortWithinPartitions("part", "segment", "recency")
    sorted_scores.write.partitionBy("part").options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
        folder
    )
