"""Tests that the number of order lines per task stays bounded, even with few shuffle partitions."""

from datetime import date

import pytest

from shopstrata.operators.baskets import find_frequent_itemsets
from shopstrata.operators.rfm import score_by_category
from tests.support import (
    NO_BROADCAST_CONFIG,
    collect_sorted_rows,
    rows_per_task,
    settings,
)

LINES = 40_000
ORDERS = 4_000
BUYERS = 20
PER_TASK = 2_000


@pytest.fixture
def orders_and_lines(spark, monkeypatch):
    """Return orders with ten lines each: one each for products 0 and 1, and eight for a product unique to the order."""
    monkeypatch.setattr(
        "shopstrata.operators.joins._ROWS_PER_TASK", PER_TASK, raising=False
    )
    orders = spark.range(ORDERS).selectExpr(
        "id order_id",
        f"id % {BUYERS} customer_id",
        "DATE '2030-01-01' order_date",
        "'shipped' status",
    )
    lines = spark.range(LINES).selectExpr(
        "id line_id",
        f"id % {ORDERS} order_id",
        f"if(id < {2 * ORDERS}, id div {ORDERS}, 2 + id % {ORDERS}) product_id",
        "1 quantity",
        "cast(1 AS decimal(18,2)) unit_price",
    )
    return orders, lines


def test_score_by_category_bounds_rows_per_task(spark, orders_and_lines):
    products = spark.range(2 + ORDERS).selectExpr("id product_id", "7L category_id")
    with settings(spark, NO_BROADCAST_CONFIG), rows_per_task(spark) as max_task_rows:
        scores = score_by_category(*orders_and_lines, products, date(2030, 1, 4))
        actual = collect_sorted_rows(
            scores.select(
                "category_id", "customer_id", "recency", "frequency", "monetary"
            )
        )

    assert actual == [
        (7, customer_id, 3, ORDERS // BUYERS, LINES // BUYERS)
        for customer_id in range(BUYERS)
    ]
    assert 0 < max(max_task_rows) < 3 * PER_TASK


def test_find_frequent_itemsets_bounds_rows_per_task(spark, orders_and_lines):
    with settings(spark, NO_BROADCAST_CONFIG), rows_per_task(spark) as max_task_rows:
        actual = collect_sorted_rows(find_frequent_itemsets(*orders_and_lines))

    assert actual == [("0,1", 2, ORDERS, 1.0)]
    assert 0 < max(max_task_rows) < 3 * PER_TASK
