"""Streaming jobs that maintain buyers' RFM measures and scores."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from shopstrata.operators import rfm
from shopstrata.operators.corrections import (
    apply_corrections,
    compute_order_corrections,
    with_purchase_day_stats,
)
from shopstrata.operators.maintenance import get_latest_changes
from shopstrata.operators.ranges import compute_range_bounds, with_range_id
from shopstrata.session import materialise, run_concurrently, get_shuffle_partitions
from shopstrata.sources.warehouse import (
    BASE_PART,
    Transaction,
    WarehouseVersion,
    Warehouse,
)
from shopstrata.streaming.sink import IncrementalTable, follow
from shopstrata.tables import (
    COUNT,
    CUSTOMER_MEASURES,
    DATE,
    ID,
    INTEGER,
    RFM_SNAPSHOTS,
    Field,
    Table,
)

BUYER_MEASURES = IncrementalTable(
    Table("buyer_measures", *CUSTOMER_MEASURES.fields), keys=("customer_id",)
)

_COUNTED = Table(
    "counted",
    Field("customer_id", ID),
    Field("order_date", DATE),
    Field("cents", COUNT),
)
_LINKED = Table(
    "linked",
    *_COUNTED.fields,
    Field("orders_that_day", COUNT),
    Field("previous_day", DATE)
)

STANDING_ORDERS = Table(
    "standing_orders",
    Field("order_id", ID),
    *_LINKED.fields,
    Field("order_range", INTEGER)
)
_STANDING_BOUNDS = Table("standing_bounds", Field("bound", DoubleType()))
_STANDING_MEASURES = Table("standing_measures", *CUSTOMER_MEASURES.fields)
_CORRECTIONS = IncrementalTable(
    Table(
        "corrections",
        Field("order_id", ID),
        Field("before", _LINKED.schema),
        Field("after", _COUNTED.schema),
    ),
    keys=("order_id",),
)
_CURRENT_SCORES = Table("current_scores", *RFM_SNAPSHOTS.fields)


def start_buyer_measures_stream(
    orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``BUYER_MEASURES`` as new orders arrive. Recency changes daily, so it is derived at read time."""
    return follow(
        rfm.customer_measures(orders),
        warehouse,
        "buyer_measures",
        BUYER_MEASURES.upsert,
        every,
    )


def start_scores_stream(
    changes: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    snapshot_date: date | None = None,
    every: str | None = None,
    ranges: int | None = None,
) -> StreamingQuery:
    """Publish all buyers' scores after each batch of ``changes`` to the static ``orders``.

    The state tracks the latest change per order, so late and duplicate changes are handled safely.
    All buyers are rescored, because a change in one buyer's rank shifts the others. ``snapshot_date``
    defaults to each batch's processing date.

    The first run computes measures for the static orders and range-partitions the orders by id into
    ``ranges`` partitions, by default one per shuffle partition. Most changes affect recent orders, and a
    batch reads only the partitions containing its changed orders. It never needs those buyers' other orders.
    """
    if not warehouse.has(STANDING_ORDERS):
        _initialize_static_tables(
            orders, warehouse, ranges or get_shuffle_partitions(warehouse.spark)
        )
    version = warehouse.current()
    static_df = version.read(STANDING_ORDERS)
    bounds = [bound for (bound,) in version.read(_STANDING_BOUNDS).collect()]

    def write_batch(txn: Transaction, last: DataFrame, batch_id: int) -> None:
        last = materialise(
            with_range_id(last, "order_id", bounds, "order_range"), "changes"
        )
        _CORRECTIONS.upsert(
            txn,
            compute_order_corrections(last, changed_orders(static_df, last)),
            batch_id,
        )
        txn.replace({_CURRENT_SCORES: _compute_rfm_snapshot(txn, snapshot_date)})

    return follow(
        get_latest_changes(changes), warehouse, "current_scores", write_batch, every
    )


def changed_orders(standing: DataFrame, last: DataFrame) -> DataFrame:
    """Return the static orders whose ids are in ``last``, using dynamic partition pruning on ``order_range``."""
    # Safe to broadcast: at most a few thousand ranges. Spark only prunes if this side has a filter.
    affected_ranges = F.broadcast(
        last.filter("order_range >= 0").select("order_range").distinct()
    )
    return standing.join(affected_ranges, "order_range").join(
        last.select("order_id"), "order_id", "left_semi"
    )


def current_scores(
    version: WarehouseVersion, snapshot_date: date | None = None
) -> DataFrame:
    """Return the latest scores from :func:`start_scores_stream`, or score the static orders if none exist yet."""
    return (
        version.read(_CURRENT_SCORES)
        if version.has(_CURRENT_SCORES)
        else _compute_rfm_snapshot(version, snapshot_date)
    )


def _initialize_static_tables(
    orders: DataFrame, warehouse: Warehouse, ranges: int
) -> None:
    bounds = compute_range_bounds(orders, "order_id", ranges)
    bounds_df = warehouse.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(bounds)).alias("bound")
    )
    enriched_orders = with_range_id(
        with_purchase_day_stats(orders), "order_id", bounds, "order_range"
    )

    def write_partitioned(df: DataFrame, path: str) -> None:
        df.hint("rebalance", "order_range").write.partitionBy("order_range").parquet(
            path
        )

    with warehouse.change() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: txn.put(
                STANDING_ORDERS, enriched_orders, BASE_PART, write_partitioned
            ),
            lambda: txn.replace(
                {
                    _STANDING_MEASURES: rfm.customer_measures(orders),
                    _STANDING_BOUNDS: bounds_df,
                }
            ),
        )


def _compute_rfm_snapshot(
    version: WarehouseVersion, snapshot_date: date | None
) -> DataFrame:
    measures = apply_corrections(
        version.read(_STANDING_MEASURES), _CORRECTIONS.read(version)
    )
    return rfm.build_snapshot_from_measures(measures, snapshot_date or date.today())
