"""Tests for daily metrics, repurchase survival and the backtest against hand-calculated values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from shopstrata.jobs.scoring import backtest_history
from shopstrata.operators.activity import (
    compute_daily_metrics,
    compute_repurchase_survival,
)
from shopstrata.sources.history import upsert_scores
from shopstrata.tables import ORDERS, RFM_SNAPSHOTS
from tests.support import make_df, collect_sorted_rows


def day(offset: int) -> date:
    return date(2030, 1, 1) + timedelta(days=offset)


@pytest.fixture
def orders(spark):
    purchases = [
        (1, 0, "0.02"),
        (1, 0, "0.03"),
        (1, 10, "5"),
        (2, 10, "7"),
        (3, 20, "1"),
        (2, 30, "9"),
    ]
    rows = [
        (order_id, customer_id, day(offset), Decimal(amount), "shipped")
        for order_id, (customer_id, offset, amount) in enumerate(purchases)
    ]
    return make_df(spark, ORDERS, [*rows, (9, 3, day(40), 100, "cancelled")])


def test_daily_metrics_count_distinct_buyers_over_rolling_30_days(orders):
    metrics_by_date = {
        row[0]: row[1:] for row in collect_sorted_rows(compute_daily_metrics(orders))
    }
    assert list(metrics_by_date) == [day(offset) for offset in range(41)]
    assert metrics_by_date[day(0)] == (
        2,
        Decimal("0.05"),
        0,
        Decimal("0.03"),
        1,
        Decimal("0.05"),
        1,
        1,
    )
    assert metrics_by_date[day(29)] == (0, 0, 0, None, 0, Decimal("13.05"), 3, 3)
    assert metrics_by_date[day(30)] == (1, 9, 0, 9, 0, 22, 3, 3)
    assert metrics_by_date[day(40)] == (0, 0, 1, None, 0, 10, 2, 3)


def test_repurchase_survival_censors_open_intervals(orders):
    assert collect_sorted_rows(compute_repurchase_survival(orders, day(35))) == [
        ("first", 10, 1, 0, 3, pytest.approx(2 / 3)),
        ("first", 15, 0, 1, 2, pytest.approx(2 / 3)),
        ("first", 20, 1, 0, 1, 0),
        ("repeat", 5, 0, 1, 2, 1),
        ("repeat", 25, 0, 1, 1, 1),
    ]


def test_backtest_evaluates_only_snapshots_with_elapsed_horizon(
    spark, orders, warehouse
):
    scores = [(1, 14, 10), (2, 14, 10), (3, 6, 10), (1, 14, 30), (1, 14, 31)]
    rows = [
        (customer_id, 1, 1, 1, 1, 1, 1, score, f"from {score}", day(offset))
        for customer_id, score, offset in scores
    ]
    upsert_scores(warehouse, make_df(spark, RFM_SNAPSHOTS, rows))
    assert collect_sorted_rows(
        backtest_history(warehouse, orders, day(50), horizon=20)
    ) == [
        (day(10), 6, "from 6", 1, 1, 1, 1, 1.5, 1),
        (day(10), 14, "from 14", 2, 1, 9, 0.5, 0.75, 0.5),
        (day(30), 14, "from 14", 1, 0, 0, 0, None, None),
    ]
