"""Tests for applying the order change log under table constraints, against hand-calculated values."""

from datetime import UTC, datetime
from decimal import Decimal

from shopstrata.jobs.upkeep import REJECTED_CHANGES, apply_change_log
from shopstrata.sources.shop import OverlaySource
from shopstrata.tables import ORDER_CHANGES, ORDER_LINES, ORDERS
from tests.support import make_df, collect_sorted_rows
from tests.worked_example import AS_OF


def change(
    change_id: int,
    op: str,
    order_id: int,
    customer: int = 1,
    amount: str = "1",
    status: str = "shipped",
) -> tuple:
    noon = datetime(2030, 1, 31, 12, tzinfo=UTC)
    return change_id, op, order_id, customer, AS_OF, Decimal(amount), status, noon, noon


def test_invalid_changes_are_quarantined_once_and_rerun_is_idempotent(
    spark, example, warehouse
):
    change_rows = [
        change(1, "update", 1),
        change(2, "update", 1, customer=77),
        change(3, "update", 2, amount="-0.01"),
        change(4, "insert", 20, status="Shipped"),
        change(5, "delete", 5, customer=77),
        change(6, "update", 3, amount="99999999.99"),
    ]
    changes = make_df(spark, ORDER_CHANGES, change_rows + change_rows)
    outcomes_df = apply_change_log(example, warehouse, changes)
    first_run_state = [
        collect_sorted_rows(warehouse.read(table))
        for table in (ORDERS, ORDER_LINES, REJECTED_CHANGES)
    ]
    apply_change_log(OverlaySource(warehouse.current(), example), warehouse, changes)

    expected_outcomes = {
        1: "refused",
        2: "refused",
        3: "applied",
        5: "deleted",
        20: "refused",
    }
    assert (
        dict(collect_sorted_rows(outcomes_df.select("order_id", "outcome")))
        == expected_outcomes
    )
    orders, lines, rejected = first_run_state
    assert {row[0]: str(row[3]) for row in orders if row[0] in expected_outcomes} == {
        1: "50.00",
        2: "50.01",
        3: "99999999.99",
    }
    assert [row[1] for row in lines if row[1] in expected_outcomes] == [1, 2, 3]
    assert [row[0] for row in rejected] == [2, 3, 4]
    assert [
        collect_sorted_rows(warehouse.read(table))
        for table in (ORDERS, ORDER_LINES, REJECTED_CHANGES)
    ] == first_run_state
