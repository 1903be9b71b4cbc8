"""Tests for reports, RFM scores and chart data against hand-calculated values."""

from decimal import Decimal

import pytest

from shopstrata.operators import exploration, reports, rfm
from shopstrata.operators.exploration import Selection
from shopstrata.operators.sales import build_product_catalog
from tests.support import collect_rows, collect_sorted_rows
from tests.worked_example import AS_OF


def column(df, column_name: str) -> list:
    return [row[column_name] for row in df.collect()]


@pytest.fixture(scope="module")
def scores(example):
    return rfm.build_snapshot(example.orders, AS_OF)


def test_large_order_threshold_is_exclusive(example):
    assert column(
        reports.large_delivered_orders(example.orders, example.customers), "order_id"
    ) == [5, 2]


def test_top_customers_breaks_ties_by_lowest_id(example):
    assert column(
        reports.top_customers(example.orders, example.customers, count=4), "customer_id"
    ) == [1, 2, 3, 4]


def test_avg_basket_rounds_half_up(example):
    repeat_customers_df = reports.repeat_customers(example.orders, example.customers)
    assert collect_rows(repeat_customers_df.select("customer_id", "avg_basket")) == [
        (1, Decimal("30.01"))
    ]


def test_products_with_same_name_are_aggregated_separately(example):
    catalog_df = build_product_catalog(example.products, example.categories)
    sales_df = reports.product_sales_by_city(
        example.orders, example.order_lines, example.customers, catalog_df
    )
    assert [
        (city, name, units, str(revenue))
        for city, name, _, units, revenue in collect_rows(sales_df)
    ] == [
        ("East", "oil", 4, "125.01"),
        ("East", "soap", 6, "60.01"),
        ("East", "soap", 7, "35.00"),
        ("West", "oil", 3, "75.00"),
        ("West", "soap", 3, "30.00"),
        ("West", "soap", 1, "5.00"),
    ]


def test_customer_with_only_cancelled_orders_is_not_a_buyer(example):
    metrics_df = reports.rfm_metrics(example.orders, example.customers, AS_OF).select(
        "customer_id", *rfm.MEASURES
    )
    assert collect_rows(metrics_df)[-3:] == [
        (6, 180, 1, 0),
        (8, None, 0, 0),
        (9, None, 0, 0),
    ]


def test_average_revenue_excludes_non_buyers(example):
    assert column(
        reports.above_average_customers(example.orders, example.customers),
        "customer_id",
    ) == [1, 2, 3]


def test_above_average_customers_is_empty_when_revenues_are_equal(example):
    assert reports.above_average_customers(
        example.orders.filter("customer_id IN (4, 5)"), example.customers
    ).isEmpty()


def test_interpolated_scores(scores):
    assert collect_sorted_rows(
        scores.select("customer_id", "recency", *rfm.SCORES)
    ) == [
        (1, 1, 5, 5, 5, 15, "Champions"),
        (2, 10, 4, 5, 5, 14, "Champions"),
        (3, -5, 5, 1, 4, 10, "Loyaux"),
        (4, 10, 3, 1, 2, 6, "A risque"),
        (5, 60, 2, 2, 3, 7, "Potentiels"),
        (6, 180, 1, 3, 1, 5, "A risque"),
        (7, 365, 1, 4, 1, 6, "A risque"),
    ]


def test_equal_count_scores(example):
    scored_df = rfm.scored_customers(example.orders, example.customers, AS_OF)
    assert collect_sorted_rows(scored_df.select("customer_id", *rfm.SCORES)) == [
        (1, 5, 5, 5, 15, "Champions"),
        (2, 4, 4, 4, 12, "Loyaux"),
        (3, 5, 1, 3, 9, "Potentiels"),
        (4, 4, 1, 2, 7, "Potentiels"),
        (5, 3, 2, 2, 7, "Potentiels"),
        (6, 2, 2, 1, 5, "A risque"),
        (7, 1, 3, 1, 5, "A risque"),
    ]


def test_interpolated_and_equal_count_scores_differ_for_single_buyer(example):
    orders_df = example.orders.filter("customer_id = 1")
    assert collect_rows(rfm.build_snapshot(orders_df, AS_OF).select(rfm.SCORES)) == [
        (1, 1, 1, 3, "Inactifs")
    ]
    equal_count_df = rfm.scored_customers(orders_df, example.customers, AS_OF)
    assert collect_rows(equal_count_df.select(rfm.SCORES)) == [
        (5, 1, 1, 7, "Potentiels")
    ]


@pytest.mark.parametrize(
    ("selection", "customers"),
    [
        (Selection(), [1, 2, 3, 4, 5, 6, 7]),
        (Selection(recency=(10, 60)), [2, 4, 5]),
        (Selection(["Champions"], recency=(5,)), [1, 2]),
        (Selection(["champions"]), []),
    ],
)
def test_selection_filters_customers(scores, selection, customers):
    assert sorted(column(selection.apply(scores), "customer_id")) == customers


def test_segment_counts_are_sorted_ascending(scores):
    counts = collect_rows(exploration.segment_counts(scores))
    assert counts == [
        ("Loyaux", 1),
        ("Potentiels", 1),
        ("Champions", 2),
        ("A risque", 3),
    ]


def test_histogram_puts_max_spend_in_last_bin(scores):
    assert sorted(column(exploration.monetary_histogram(scores), "bin")) == [
        0,
        1,
        4,
        4,
        18,
        22,
        29,
    ]


def test_histogram_puts_equal_spend_in_single_zero_width_bin(scores):
    histogram_df = exploration.monetary_histogram(scores.filter("monetary = 20"))
    assert collect_sorted_rows(histogram_df) == [
        ("A risque", 0, 20.0, 20.0, 1),
        ("Potentiels", 0, 20.0, 20.0, 1),
    ]


def test_heatmap_returns_full_grid_with_nulls_for_empty_cells(scores):
    assert collect_sorted_rows(
        exploration.rf_heatmap(scores.filter("r_score <> 3"))
    ) == [
        (1, None, None, 1.0, 1.0, None),
        (2, None, 3.0, None, None, None),
        (3, None, None, None, None, None),
        (4, None, None, None, None, 5.0),
        (5, 4.0, None, None, None, 5.0),
    ]
