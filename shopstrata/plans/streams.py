"""Streaming jobs that process the files available in the export and return the resulting target table.

Rerunning with the same ``output_dir`` processes only the files that arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import rfm
from shopstrata.operators.joins import union_all
from shopstrata.plans.year_end import JANUARY_END, YEAR_END
from shopstrata.session import scratch_scope
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming import orders, products, scores
from shopstrata.streaming.intake import IngestedTable
from shopstrata.tables import LOOKUP_RESPONSES, ORDER_CHANGES, ORDER_LINES, ORDERS


def stream_rfm_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each buyer's RFM metrics from the orders stream."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    scores.start_buyer_measures_stream(
        shop.stream(ORDERS), warehouse
    ).awaitTermination()
    measures = rfm.with_recency(
        scores.BUYER_MEASURES.read(warehouse.current()), YEAR_END
    )
    return measures.select("customer_id", "last_order_date", *rfm.MEASURES)


def stream_rfm_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the snapshot's RFM scores and segments from a stream of order inserts, updates and deletes."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    scores.start_scores_stream(
        shop.stream(ORDER_CHANGES), shop.orders, warehouse, JANUARY_END
    ).awaitTermination()
    return scores.current_scores(warehouse.current(), JANUARY_END)


def stream_order_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each changed order, handling late and duplicate events."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders.start_order_states_stream(
        shop.stream(ORDER_CHANGES), warehouse
    ).awaitTermination()
    return orders.ORDER_STATES.read(warehouse.current()).drop("changed_at")


def stream_order_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly aggregates of order changes, new order amounts and late events."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders.start_order_activity_stream(
        shop.stream(ORDER_CHANGES), warehouse
    ).awaitTermination()
    return orders.HOURLY_ACTIVITY.read(warehouse.current())


def stream_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each order's total as the sum of its lines, from separate order and order line streams."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders.start_order_totals_stream(
        shop.stream(ORDERS), shop.stream(ORDER_LINES), warehouse
    ).awaitTermination()
    return orders.ORDER_TOTALS.read(warehouse.current())


def stream_city_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate sales by city and category from the order lines stream."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark):
        lines = shop.stream(ORDER_LINES)
        orders.start_city_sales_stream(
            lines, shop, warehouse, profile=shop.landed(ORDER_LINES)
        ).awaitTermination()
    return warehouse.read(orders.CITY_SALES)


def stream_order_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming orders, loading valid rows and quarantining invalid ones."""
    shop = Export(spark, data_dir)
    target = IngestedTable(Warehouse(spark, output_dir), ORDERS)
    with scratch_scope(spark):
        target.follow(
            shop.stream(ORDERS.batch), shop, profile=shop.landed(ORDERS.batch)
        ).awaitTermination()
    return union_all([target.quarantined().select("row_no", "reason"), target.landed()])


def stream_product_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally enrich each product with the latest lookup response for its search term."""
    shop = Export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    products.start_product_findings_stream(
        shop.stream(LOOKUP_RESPONSES), shop.products, warehouse
    ).awaitTermination()
    return products.PRODUCT_FINDINGS.read(warehouse.current()).drop("fetched_at")
