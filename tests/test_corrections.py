import random
from datetime import UTC, date, datetime

from shopstrata.operators.corrections import (
    apply_corrections,
    compute_order_corrections,
    with_purchase_day_stats,
)
from shopstrata.operators.rfm import customer_measures
from shopstrata.tables import ORDER_CHANGES, ORDERS
from tests.support import make_df, collect_sorted_rows

NOON = datetime(2030, 2, 1, 12, tzinfo=UTC)


def collect_corrected_measures(
    spark, existing_orders: list[tuple], changes: list[tuple]
) -> list[tuple]:
    orders = make_df(spark, ORDERS, existing_orders)
    latest_changes = make_df(
        spark,
        ORDER_CHANGES,
        [(change_id, *change, NOON, NOON) for change_id, change in enumerate(changes)],
    )
    return collect_sorted_rows(
        apply_corrections(
            customer_measures(orders),
            compute_order_corrections(latest_changes, with_purchase_day_stats(orders)),
        )
    )


def test_last_order_date_falls_back_to_latest_remaining_order_after_deletes(spark):
    existing_orders = [
        (order_id, 1, date(2030, 1, day), 10, "shipped")
        for order_id, day in enumerate([2, 5, 5, 7, 9, 9])
    ]
    assert collect_corrected_measures(
        spark, existing_orders, [("delete", *order) for order in existing_orders[2:]]
    ) == [(1, date(2030, 1, 5), 2, 20)]


def test_corrected_measures_match_full_recompute(spark):
    rng = random.Random(0)

    def make_random_order(order_id: int) -> tuple:
        status = rng.choice(["pending", "shipped", "cancelled"])
        return (
            order_id,
            rng.randrange(600),
            date(2030, 1, rng.randint(1, 5)),
            rng.randrange(50),
            status,
        )

    existing_orders = [make_random_order(order_id) for order_id in range(3000)]
    changes = [
        (rng.choice(["update", "delete", "delete"]), *make_random_order(order_id))
        for order_id in rng.sample(range(3300), 2000)
    ]
    merged_orders = {row[0]: row for row in existing_orders} | {
        row[0]: op != "delete" and row for op, *row in changes
    }

    expected = {}
    for _, customer_id, order_date, amount, status in filter(
        None, merged_orders.values()
    ):
        if status != "cancelled":
            last_order_date, frequency, monetary = expected.get(
                customer_id, (order_date, 0, 0)
            )
            expected[customer_id] = (
                max(last_order_date, order_date),
                frequency + 1,
                monetary + amount,
            )
    assert collect_corrected_measures(spark, existing_orders, changes) == [
        (customer_id, *expected[customer_id]) for customer_id in sorted(expected)
    ]
