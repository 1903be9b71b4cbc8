"""Streaming jobs for order state, hourly activity, order totals and sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.money import cents, line_amount_cents, total
from shopstrata.functions.text import folded
from shopstrata.operators.joins import get_latest_per_key, lookup_join, union_all
from shopstrata.operators.maintenance import CHANGE_ORDER
from shopstrata.operators.sales import get_canonical_city_names, tag_orders
from shopstrata.session import materialise, run_concurrently
from shopstrata.sources.shop import Shop
from shopstrata.sources.warehouse import Transaction, Warehouse
from shopstrata.streaming.sink import IncrementalTable, deduplicate_stream, follow
from shopstrata.streaming.standing import join_static
from shopstrata.tables import (
    COUNT,
    BOOLEAN,
    ID,
    TIMESTAMP,
    MONEY,
    ORDERS,
    TEXT,
    Field,
    Table,
)

ORDER_STATES = IncrementalTable(
    Table(
        "order_states",
        *ORDERS.fields,
        Field("changed_at", TIMESTAMP),
        Field("last_change_id", ID),
        Field("deleted", BOOLEAN),
        Field("changes", COUNT),
    ),
    keys=("order_id",),
    newest_by=("changed_at", "last_change_id"),
    summed=("changes",),
)

HOURLY_ACTIVITY = IncrementalTable(
    Table(
        "hourly_activity",
        Field("hour_start", TIMESTAMP),
        Field("changes", COUNT),
        Field("inserts", COUNT),
        Field("deletes", COUNT),
        Field("cancellations", COUNT),
        Field("inserted_amount", MONEY),
        Field("late_changes", COUNT),
    ),
    keys=("hour_start",),
    summed=(
        "changes",
        "inserts",
        "deletes",
        "cancellations",
        "inserted_amount",
        "late_changes",
    ),
)

ORDER_TOTALS = IncrementalTable(
    Table(
        "order_totals",
        Field("order_id", ID),
        Field("customer_id", ID),
        Field("status", TEXT),
        Field("line_count", COUNT),
        Field("total_amount", MONEY),
    ),
    keys=("order_id",),
)

CITY_SALES = Table(
    "city_sales",
    Field("city", TEXT),
    Field("category_id", ID),
    Field("category_name", TEXT),
    Field("units_sold", COUNT),
    Field("revenue", MONEY),
)

INCREMENTAL_TABLES = (ORDER_STATES, HOURLY_ACTIVITY, ORDER_TOTALS)


def start_order_states_stream(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ORDER_STATES`` with each order's latest state and change count."""

    def write_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        latest = get_latest_per_key(
            batch_df, ["order_id"], CHANGE_ORDER, F.count("*").alias("changes")
        )
        ORDER_STATES.upsert(
            txn,
            latest.selectExpr("*", "change_id last_change_id", "op = 'delete' deleted"),
            batch_id,
        )

    return follow(
        deduplicate_stream(changes.drop("received_at")),
        warehouse,
        "order_states",
        write_batch,
        every,
    )


def start_order_activity_stream(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY_ACTIVITY`` with change counts per UTC commit hour and the number received over an hour late."""

    def write_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        hourly_stats = batch_df.groupBy(F.window("changed_at", "1 hour")).agg(
            F.expr("count(*) changes"),
            F.expr("count_if(op = 'insert') inserts"),
            F.expr("count_if(op = 'delete') deletes"),
            F.expr("count_if(op = 'update' AND status = 'cancelled') cancellations"),
            total(F.when(F.col("op") == "insert", cents("total_amount"))).alias(
                "inserted_amount"
            ),
            F.expr(
                "count_if(unix_micros(received_at) - unix_micros(changed_at) > 3600 * 1000000L) late_changes"
            ),
        )
        HOURLY_ACTIVITY.upsert(
            txn, hourly_stats.withColumn("hour_start", F.col("window.start")), batch_id
        )

    events = changes.select(
        "change_id", "op", "status", "total_amount", "changed_at", "received_at"
    )
    return follow(
        deduplicate_stream(events), warehouse, "hourly_activity", write_batch, every
    )


def start_order_totals_stream(
    orders: DataFrame, lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ORDER_TOTALS`` as the sum of each order's lines, regardless of arrival order.

    The two streams are unioned and aggregated rather than joined, so the state holds one row per order
    instead of every line. Line totals stay in the state and are not emitted until their order arrives.
    """
    order_headers = orders.select("order_id", "customer_id", "status")
    totals = (
        union_all(
            [
                order_headers,
                lines.select("order_id", line_amount_cents().alias("cents")),
            ]
        )
        .groupBy("order_id")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("status").alias("status"),
            F.count("cents").alias("line_count"),
            total(F.col("cents")).alias("total_amount"),
        )
        .filter("status IS NOT NULL")
    )
    return follow(totals, warehouse, "order_totals", ORDER_TOTALS.upsert, every)


def start_city_sales_stream(
    lines: DataFrame,
    shop: Shop,
    warehouse: Warehouse,
    every: str | None = None,
    profile: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain ``CITY_SALES`` with a stateful aggregation of order lines by city and category.

    The other four shop tables are static. They are joined once at startup to build order-to-city and
    product-to-category lookups. Unmatched lines are dropped and never reprocessed. A restart refreshes
    the lookups for subsequent lines only. See :func:`join_static` for ``profile``.
    """
    customer_cities = shop.customers.select(
        "customer_id", folded("city").alias("city_key")
    )
    cities = tag_orders(shop.orders, customer_cities).select("order_id", "city_key")
    products = lookup_join(
        shop.products,
        shop.categories.select("category_id"),
        "category_id",
        spread_by="product_id",
    )

    def enrich_lines() -> DataFrame:
        enriched = lines.select(
            "line_id",
            "order_id",
            "product_id",
            "quantity",
            line_amount_cents().alias("cents"),
        )
        for key, lookup_df in {
            "order_id": cities,
            "product_id": products.select("product_id", "category_id"),
        }.items():
            enriched = join_static(
                enriched, lookup_df, key, "inner", spread_by="line_id", profile=profile
            )
        return enriched

    enriched, city_names, categories = run_concurrently(
        shop.spark,
        enrich_lines,
        lambda: materialise(get_canonical_city_names(shop.customers), "cities"),
        lambda: materialise(shop.categories, "categories"),
    )
    sales = enriched.groupBy("city_key", "category_id").agg(
        F.sum("quantity").alias("units_sold"), total(F.col("cents")).alias("revenue")
    )

    def write_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        # Materialise first: only fully consumed partitions commit their state, and a join might skip some.
        batch_df = materialise(batch_df, "sales")
        txn.replace(
            {
                CITY_SALES: batch_df.join(city_names, "city_key").join(
                    categories, "category_id"
                )
            }
        )

    return follow(
        sales, warehouse, "city_sales", write_batch, every, output_mode="complete"
    )
