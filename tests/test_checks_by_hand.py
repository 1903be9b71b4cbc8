"""Tests for each constraint check on synthetic batches with known violations."""

from decimal import Decimal

import pytest

from shopstrata.plans import loads
from shopstrata.tables import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from tests import worked_example
from tests.support import collect_sorted_rows, write_export

DAY, ONE = "2030-02-01", Decimal(1)
BATCHES = {
    CUSTOMERS.batch: [
        (1, 50, "é" * 50, "", "new@shop.test", None, "East", None, DAY),
        (2, None, "é" * 51, None, "Ç1@SHOP.test ", None, "East", None, DAY),
    ],
    PRODUCTS.batch: [
        (1, 9, "gel", 1, Decimal("99999999.99"), None, None, ["stock"]),
        (2, 9, "gel", 3, Decimal("100000000.00"), None, None, []),
    ],
    ORDERS.batch: [
        (1, 60, 50, DAY, None, None, ["total_amount", "status"]),
        (2, 1, 51, DAY, ONE, None, None),
        (3, None, None, DAY, ONE, "pending", None),
    ],
    ORDER_LINES.batch: [(1, None, 60, 9, 1, ONE), (2, None, 61, 1, 1, ONE)],
}
EXPECTED_VIOLATIONS = {
    loads.check_not_null: [
        ("new_customers", "first_name", 2),
        ("new_orders", "customer_id", 3),
        ("new_orders", "status", 2),
        ("new_products", "stock", 2),
    ],
    loads.check_width: [
        ("new_customers", "last_name", 2),
        ("new_products", "price", 2),
    ],
    loads.check_foreign_keys: [
        ("new_order_lines", "order_id", 2),
        ("new_orders", "customer_id", 2),
        ("new_products", "category_id", 2),
    ],
    loads.check_unique: [
        ("new_customers", "email", 2),
        ("new_orders", "order_id", 2),
        ("new_products", "product_id", 1),
        ("new_products", "product_id", 2),
    ],
}


@pytest.mark.parametrize("check", EXPECTED_VIOLATIONS, ids=lambda check: check.__name__)
def test_check_reports_exactly_the_expected_violations(spark, tmp_path, check):
    violations_df = check(
        spark, write_export(tmp_path, worked_example.TABLES | BATCHES)
    )
    assert collect_sorted_rows(violations_df.drop("rule")) == EXPECTED_VIOLATIONS[check]
