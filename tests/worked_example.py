"""Synthetic dataset of nine customers, small enough to calculate expected results by hand."""

from datetime import date
from decimal import Decimal

from shopstrata import tables

AS_OF = date(2030, 1, 31)

# Order ID, customer ID, order date, status, and order lines as (product ID, quantity, unit price).
_ORDERS = [
    (1, 1, "2030-01-30", "delivered", [(1, 5, "10.00")]),
    (2, 1, "2030-01-10", "delivered", [(3, 1, "50.01")]),
    (3, 1, "2029-12-01", "shipped", [(2, 2, "5.00")]),
    (4, 1, "2029-11-01", "pending", [(1, 1, "10.01")]),
    (5, 2, "2030-01-21", "delivered", [(3, 2, "25.00"), (1, 1, "10.00")]),
    (6, 2, "2029-10-01", "delivered", [(2, 1, "5.00")]),
    (7, 2, "2029-09-01", "shipped", [(3, 1, "25.00")]),
    (8, 3, "2030-02-05", "pending", [(3, 3, "25.00")]),
    (9, 4, "2030-01-21", "delivered", [(1, 2, "10.00")]),
    (10, 5, "2029-12-02", "delivered", [(2, 4, "5.00")]),
    (11, 6, "2029-08-04", "delivered", []),
    (12, 7, "2029-01-31", "delivered", [(2, 1, "5.00")]),
    (13, 7, "2030-01-29", "cancelled", [(3, 4, "25.00")]),
    (14, 8, "2030-01-15", "cancelled", [(1, 1, "10.00")]),
]
_LINES = [
    (order[0], product_id, qty, Decimal(price))
    for order in _ORDERS
    for product_id, qty, price in order[-1]
]

TABLES = {
    tables.CATEGORIES: [(1, "Bath", None), (2, "Hair", None)],
    tables.CUSTOMERS: [
        (
            i,
            f"Last{i}",
            f"First{i}",
            f"c{i}@shop.test",
            None,
            "East" if i % 2 else "West",
            None,
            AS_OF,
        )
        for i in range(1, 10)
    ],
    tables.PRODUCTS: [
        (1, "soap", 1, Decimal(10), 5, "Acme"),
        (2, "soap", 1, Decimal(5), 0, None),
        (3, "oil", 2, Decimal(25), 5, "Acme"),
    ],
    tables.ORDERS: [
        (
            order_id,
            customer_id,
            date.fromisoformat(day),
            sum(qty * Decimal(price) for _, qty, price in lines),
            status,
        )
        for order_id, customer_id, day, status, lines in _ORDERS
    ],
    tables.ORDER_LINES: [
        (line_id, *line) for line_id, line in enumerate(_LINES, start=1)
    ],
}
