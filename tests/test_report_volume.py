"""Tests for report shuffle volume and output compression. All customer data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from shopstrata.jobs.reporting import publish_reports
from shopstrata.sources import order_layout
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse, get_compression_codec
from shopstrata.tables import CATEGORIES, CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from tests.support import (
    NO_BROADCAST_CONFIG,
    collect_sorted_rows,
    track_shuffle_rows,
    settings,
    write_export,
)

DAY = date(2030, 1, 1)


def test_customer_reports_share_one_customers_shuffle(spark, warehouse, tmp_path):
    customer_count = 5000
    tables = {
        CATEGORIES: [(1, "Soap", None)],
        PRODUCTS: [(1, "Fig", 1, 60, 0, None)],
        CUSTOMERS: [
            (key, "Roy", "Ana", f"{key}@x.test", None, "East", None, DAY)
            for key in range(customer_count)
        ],
        ORDERS: [(key, key % 2, DAY, 60, "delivered") for key in range(9)],
        ORDER_LINES: [(key, key, 1, 1, 60) for key in range(9)],
    }
    shop = Export(spark, write_export(tmp_path / "export", tables))
    with settings(spark, NO_BROADCAST_CONFIG), track_shuffle_rows(
        spark
    ) as shuffle_row_counts:
        published = publish_reports(shop, warehouse, DAY)

    assert collect_sorted_rows(published["repeat_customers"]) == [
        (0, "Roy", "Ana", 5, 60, 300),
        (1, "Roy", "Ana", 4, 60, 240),
    ]
    assert collect_sorted_rows(published["above_average_customers"]) == [
        (0, "Roy", "Ana", "East", 300)
    ]
    assert collect_sorted_rows(published["product_sales_by_city"]) == [
        ("East", "Fig", "Soap", 9, 540)
    ]
    assert published["rfm_metrics"].count() == customer_count
    assert sum(shuffle_row_counts) < 6 * customer_count


def test_compression_defaults_to_zstd_unless_codec_is_configured(
    spark, example, tmp_path
):
    session = spark.newSession()
    shop = Export(session, example.folder)
    warehouse = Warehouse(session, str(tmp_path))
    with warehouse.change() as transaction:
        transaction.replace({CUSTOMERS: shop.customers})
        order_layout.add(transaction, {ORDERS: shop.orders})

    files = Path(warehouse.root).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert get_compression_codec(session) == "snappy"
