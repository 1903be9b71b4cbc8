"""Tests for change, order and search response feeds on the nine-customer example, against hand-calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shopstrata.plans import enrichment, streams
from shopstrata.tables import (
    EXTERNAL_CATALOG,
    LOOKUP_RESPONSES,
    ORDER_CHANGES,
    ORDERS,
    PRODUCTS,
)
from tests.support import collect_sorted_rows, write_export
from tests.worked_example import AS_OF, TABLES


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2030, 2, 1, hour, minute)


# All feeds are synthetic, including the truncated response.
FEEDS = {
    ORDER_CHANGES: [
        *2 * [(1, "insert", 20, 9, AS_OF, 40, "pending", at(9), at(10))],
        (3, "update", 20, 9, AS_OF, 500, "shipped", at(10), at(10, 5)),
        (2, "update", 20, 9, AS_OF, 40, "cancelled", at(10), at(11, 1)),
        (4, "delete", 12, 7, date(2029, 1, 31), 5, "delivered", at(10, 59), at(11)),
        (5, "update", 12, 7, date(2029, 1, 31), 6, "delivered", at(9, 30), at(15)),
    ],
    ORDERS.batch: [
        (1, None, 1, "2030-01-31", None, None, ["total_amount", "status"]),
        (2, 30, 2, "2030-01-31", 7, "shipped", []),
        (3, 30, 2, "2030-01-31", 7, "shipped", []),
        (4, 1, 2, "2030-01-31", 7, "shipped", []),
        (5, 31, 99, "2030-01-31", 7, "shipped", []),
        (6, 32, 2, "2030-02-30", 7, "shipped", []),
        (7, 33, 2, "2030-01-31", -7, "shipped", []),
        (8, 34, 2, "2030-01-31", 7, None, []),
    ],
    PRODUCTS: [*TABLES[PRODUCTS], (4, "comb", 2, 3, 1, "Acme")],
    LOOKUP_RESPONSES: [
        *2
        * [
            (
                1,
                "Acme soap",
                at(9),
                200,
                '{"count": 7, "products": [{"nutriscore_grade": "a"}]}',
            )
        ],
        (
            2,
            "Acme soap",
            at(8),
            200,
            '{"count": 1, "products": [{"nutriscore_grade": "e"}]}',
        ),
        (
            3,
            "Acme oil",
            at(9),
            200,
            '{"count": 2, "products": [{"ecoscore_grade": "b"}]}',
        ),
        (4, "Acme oil", at(9), 200, '{"count": 2, "prod'),
    ],
    EXTERNAL_CATALOG: [
        (1, "Oil, by ACME", 5, "c", "c"),
        *2 * [(2, "acme hair oil", 9, "d", None)],
        (3, "Acme soap", 1, "b", "e"),
        (4, "other comb", 99, "a", "a"),
    ],
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("feeds"), TABLES | FEEDS)


def test_streaming_measures_count_valid_orders_only(spark, export):
    measures = streams.stream_rfm_metrics(spark, export).filter(
        "customer_id IN (1, 6, 7, 8)"
    )
    assert collect_sorted_rows(measures) == [
        (1, date(2030, 1, 30), -1491, 4, Decimal("120.02")),
        (6, date(2029, 8, 4), -1312, 1, 0),
        (7, date(2029, 1, 31), -1127, 1, 5),
    ]


def test_order_state_uses_latest_change_and_breaks_ties_by_highest_id(spark, export):
    assert collect_sorted_rows(streams.stream_order_state(spark, export)) == [
        (12, 7, date(2029, 1, 31), 5, "delivered", 4, True, 2),
        (20, 9, AS_OF, 500, "shipped", 3, False, 3),
    ]


def test_order_activity_groups_by_commit_hour_and_counts_delays_over_one_hour_as_late(
    spark, export
):
    assert collect_sorted_rows(streams.stream_order_activity(spark, export)) == [
        (at(9), 2, 1, 0, 0, 40, 1),
        (at(10), 3, 0, 1, 1, 0, 1),
    ]


def test_streaming_scores_reflect_deleted_and_inserted_orders(spark, export):
    scores = streams.stream_rfm_snapshot(spark, export).select(
        "customer_id", "r_score", "f_score", "m_score"
    )
    assert collect_sorted_rows(scores) == [
        (1, 4, 5, 5),
        (2, 3, 5, 4),
        (3, 5, 1, 3),
        (4, 2, 1, 1),
        (5, 1, 2, 2),
        (6, 1, 3, 1),
        (9, 5, 4, 5),
    ]


def test_incoming_orders_are_validated_independently(spark, export):
    rejection_reasons = {
        4: "unique",
        5: "foreign_key",
        6: "domain",
        7: "range",
        8: "not_null",
    }
    assert collect_sorted_rows(streams.stream_order_quarantine(spark, export)) == [
        (1, None, None, 1, AS_OF, 0, "pending"),
        (2, None, 30, 2, AS_OF, 7, "shipped"),
        (3, None, 30, 2, AS_OF, 7, "shipped"),
        *(
            (row_no, reason, *5 * [None])
            for row_no, reason in rejection_reasons.items()
        ),
    ]


def test_enrichment_uses_latest_response_even_if_failed(spark, export):
    assert collect_sorted_rows(streams.stream_product_enrichment(spark, export)) == [
        (1, 2, 1, "a", None, 7),
        (2, 0, None, None, None, 0),
        (3, 2, 4, None, None, 0),
        (4, 0, None, None, None, 0),
    ]


def test_failed_and_missing_responses_fall_back_to_catalog_without_mixing_sources(
    spark, export
):
    assert collect_sorted_rows(enrichment.catalog_enrichment(spark, export)) == [
        (1, "Acme soap", "lookup", "a", None, 7),
        (2, "soap", "catalog", "b", "e", 1),
        (3, "Acme oil", "catalog", "d", None, 2),
        (4, "Acme comb", "none", None, None, 0),
    ]
