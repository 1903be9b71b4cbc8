"""Tests for rankings, segment analyses and streams on the nine-customer example, against hand-calculated values.

Customers 1 to 7 have RFM scores of 15, 14, 10, 6, 7, 5 and 6 with interpolated quantiles, and
15, 12, 9, 7, 7, 5 and 5 with equal-count (ntile) buckets.
"""

from datetime import date

import pytest

from shopstrata.operators import cohorts, rfm, segments
from shopstrata.plans import streams
from tests.support import make_df, collect_rows, collect_sorted_rows
from tests.worked_example import AS_OF


@pytest.fixture(scope="module")
def interpolated(example):
    return rfm.build_snapshot(example.orders, AS_OF)


@pytest.fixture(scope="module")
def equal_count(example):
    return rfm.scored_customers(example.orders, example.customers, AS_OF)


def test_leaderboard_breaks_ties_by_customer_id(equal_count):
    leaderboard = collect_rows(
        rfm.build_leaderboard(equal_count).select(
            "position", "customer_id", "rfm_score"
        )
    )
    assert leaderboard == [
        (rank, rank, score)
        for rank, score in enumerate([15, 12, 9, 7, 7, 5, 5], start=1)
    ]


def test_scoring_rules_assign_different_segments_to_three_buyers(
    equal_count, interpolated
):
    mismatched_df = rfm.compare_scoring_rules(equal_count, interpolated).filter(
        "ntile_segment <> quantile_segment"
    )
    assert [row[:3] for row in collect_sorted_rows(mismatched_df)] == [
        ("Loyaux", "Champions", 1),
        ("Potentiels", "A risque", 1),
        ("Potentiels", "Loyaux", 1),
    ]


def test_city_with_three_buyers_gets_scores_one_three_and_five(example):
    west_df = rfm.score_by_city(example.orders, example.customers, AS_OF).filter(
        "city = 'West'"
    )
    scores = west_df.select(
        "customer_id", "city_buyers", "r_score", "f_score", "m_score"
    )
    assert collect_sorted_rows(scores) == [
        (2, 3, 5, 5, 5),
        (4, 3, 3, 1, 3),
        (6, 3, 1, 3, 1),
    ]


def test_category_scores_use_only_order_lines_in_category(example):
    scores = rfm.score_by_category(
        example.orders, example.order_lines, example.products, AS_OF
    )
    hair_scores = scores.filter("category_id = 2")
    hair_scores = hair_scores.selectExpr(
        "customer_id", "recency", "frequency", "string(monetary)", "m_score"
    )
    assert collect_sorted_rows(hair_scores) == [
        (1, 21, 1, "50.01", 1),
        (2, 10, 2, "75.00", 3),
        (3, -5, 1, "75.00", 5),
    ]


def test_score_ranges_overlap_when_ties_are_broken_by_id(interpolated):
    ranges = (
        rfm.compute_score_ranges(interpolated)
        .filter("measure = 'monetary' AND score < 5")
        .drop("measure")
    )
    assert collect_sorted_rows(ranges) == [
        (1, 0, 5, 2),
        (2, 20, 20, 1),
        (3, 20, 20, 1),
        (4, 75, 75, 1),
    ]


def test_linked_accounts_are_aggregated_as_one_buyer(spark, example):
    accounts = make_df(
        spark, "customer_id long, group_id long", [(4, 4), (5, 4), (8, 4), (6, 6)]
    )
    person_scores = rfm.score_by_person(example.orders, accounts, AS_OF)
    assert [row[:5] for row in collect_sorted_rows(person_scores)] == [
        (4, 2, 10, 2, 40),
        (6, 1, 180, 1, 0),
    ]


def test_segment_profile_uses_lower_median(interpolated):
    profile = segments.profile(interpolated).select(
        "segment", "customers", "median_monetary", "mean_recency"
    )
    assert collect_sorted_rows(profile) == [
        ("A risque", 3, 5, 185),
        ("Champions", 2, 90, 5.5),
        ("Loyaux", 1, 75, -5),
        ("Potentiels", 1, 20, 60),
    ]


def test_cohort_retention_omits_months_without_orders(example):
    september_cohort = cohorts.retention(example.orders).filter(
        "cohort_month = '2029-09-01'"
    )
    assert collect_sorted_rows(september_cohort) == [
        (date(2029, 9, 1), months, 1, 1, 1.0, 1, revenue, cumulative_revenue)
        for months, revenue, cumulative_revenue in [
            (0, 25, 25),
            (1, 5, 30),
            (4, 60, 90),
        ]
    ]


def test_streaming_totals_include_empty_and_cancelled_orders(spark, example):
    totals = streams.stream_order_totals(spark, example.folder).filter(
        "order_id IN (5, 11, 13)"
    )
    assert collect_sorted_rows(
        totals.select("order_id", "line_count", "total_amount")
    ) == [(5, 2, 60), (11, 0, 0), (13, 1, 100)]


def test_streaming_city_sales_exclude_cancelled_orders(spark, example):
    sales = streams.stream_city_sales(spark, example.folder).select(
        "city", "category_name", "units_sold"
    )
    assert collect_sorted_rows(sales) == [
        ("East", "Bath", 13),
        ("East", "Hair", 4),
        ("West", "Bath", 4),
        ("West", "Hair", 3),
    ]
