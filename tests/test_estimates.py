"""Tests that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import pairwise

import numpy as np
import pytest

from shopstrata.operators import exploration, rfm, sketches
from shopstrata.plans import dashboard, estimates
from shopstrata.plans import shared_sql as sql
from shopstrata.plans.scores import rfm_scores_quantile
from shopstrata.plans.scores_sql import RFM_SCORES_QUANTILE
from tests.support import connect_duckdb, collect_rows, collect_sorted_rows


@pytest.fixture(params=["medium_export", "awkward_export", "empty_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_scores(export: str, columns: str) -> list[tuple]:
    return sorted(
        connect_duckdb(export)
        .execute(f"SELECT {columns} FROM ({RFM_SCORES_QUANTILE})")
        .fetchall()
    )


def is_within_rank_range(
    sorted_values: list, value, min_rank: float, max_rank: float
) -> bool:
    """Return whether ``value`` occurs at a 1-based rank between ``min_rank`` and ``max_rank``, inclusive."""
    first_rank = bisect_left(sorted_values, value) + 1
    last_rank = bisect_right(sorted_values, value)
    return first_rank <= last_rank and first_rank <= max_rank and last_rank >= min_rank


def test_approx_quintile_edges_are_within_rank_tolerance(spark, export):
    edges = collect_rows(estimates.approx_quintile_edges(spark, export))
    values = {
        measure: [value for (value,) in query_exact_scores(export, measure)]
        for measure in rfm.MEASURES
    }
    row_count = len(values["recency"])

    assert len(edges) == (12 if row_count else 0)
    for measure, edge, value, buyer_count in edges:
        tolerance = 0.001 * row_count + 1
        assert buyer_count == row_count
        assert is_within_rank_range(
            values[measure],
            value,
            edge * row_count / 5 - tolerance,
            edge * row_count / 5 + tolerance,
        )


def test_approx_scores_are_monotonic_and_within_quintile_tolerance(spark, export):
    scores = estimates.approx_rfm_scores(spark, export)
    columns = ["customer_id", *rfm.MEASURES]
    assert collect_sorted_rows(scores.select(columns)) == query_exact_scores(
        export, ", ".join(columns)
    )

    for measure, bucket in zip(rfm.MEASURES, ["6 - r_score", "f_score", "m_score"]):
        pairs = collect_sorted_rows(scores.selectExpr(measure, bucket))
        values, quintile_size, tolerance = (
            [value for value, _ in pairs],
            len(pairs) / 5,
            0.005 * len(pairs) + 2,
        )
        assert all(a < b and i <= j for (a, i), (b, j) in pairwise(sorted(set(pairs))))
        assert all(
            is_within_rank_range(
                values,
                v,
                (b - 1) * quintile_size - tolerance,
                b * quintile_size + tolerance,
            )
            for v, b in pairs
        )


def test_approx_distinct_buyers_are_within_five_percent(spark, export):
    exact_result = connect_duckdb(export).execute(f"""
        SELECT coalesce(month, 'all'), coalesce(category, 'all'), count(*), count(DISTINCT customer_id)
        FROM (
            SELECT strftime(order_date, '%Y-%m') AS month, category_id::VARCHAR AS category, customer_id
            FROM shop_order_lines JOIN shop_products USING (product_id) JOIN {sql.VALID_ORDERS_TABLE} USING (order_id)
        )
        GROUP BY CUBE (month, category) HAVING count(*) > 0
        """)
    estimated = collect_sorted_rows(estimates.approx_distinct_buyers(spark, export))
    expected = sorted(exact_result.fetchall())
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    assert all(
        abs(approx_row[3] - exact_row[3]) <= 0.05 * exact_row[3] + 2
        for approx_row, exact_row in zip(estimated, expected)
    )


def assert_best_sellers(
    best_sellers: list[tuple], exact_counts: dict[tuple, int]
) -> None:
    line_count = sum(exact_counts.values())
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.001 * line_count
    } <= {row[:2] for row in best_sellers}
    for city, product, estimate, total in best_sellers:
        assert total == line_count
        assert exact_counts[city, product] >= 0.0008 * line_count
        assert abs(estimate - exact_counts[city, product]) <= 0.0002 * line_count


def test_approx_best_sellers_are_complete_and_within_error_bounds(spark, export):
    exact_result = connect_duckdb(export).execute(f"""
        SELECT town, product_id, count(*)
        FROM shop_order_lines JOIN {sql.VALID_ORDERS_TABLE} USING (order_id)
        JOIN (SELECT *, min(city) OVER (PARTITION BY {sql.normalize_text("city")}) AS town FROM shop_customers)
            USING (customer_id)
        GROUP BY 1, 2
        """)
    exact_counts = {
        (city, product): count for city, product, count in exact_result.fetchall()
    }
    assert_best_sellers(
        collect_rows(estimates.approx_city_best_sellers(spark, export)), exact_counts
    )


def test_best_sellers_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "if(id % 7 = 0, bigint(sqrt(id % 4900)), id) product_id"
    lines = spark.range(400_000).selectExpr(
        "id line_id", "id % 10 order_id", product_expr, "1 quantity", "1 unit_price"
    )
    orders = spark.range(10).selectExpr(
        "id order_id", "1L customer_id", "'shipped' status"
    )
    customers = spark.range(1, 2).selectExpr("id customer_id", "'Le Mans' city")

    exact_counts = {
        ("Le Mans", product): count
        for product, count in collect_rows(lines.groupBy("product_id").count())
    }
    best_sellers = collect_rows(
        sketches.estimate_city_best_sellers(orders, lines, customers)
    )
    assert 30 < len(best_sellers) < 70
    assert_best_sellers(best_sellers, exact_counts)


def test_stratified_sample_is_balanced_and_preserves_segment_distributions(
    spark, export
):
    sample = dashboard.rfm_points_sample(spark, export).collect()
    population = query_exact_scores(export, ", ".join(exploration.POINT_COLUMNS))
    assert {tuple(row)[:-1] for row in sample} <= set(population)

    for segment in {row[-1] for row in population}:
        segment_rows = [row for row in population if row[-1] == segment]
        sampled_rows = {row for row in sample if row.segment == segment}
        assert len(sampled_rows) == min(200, len(segment_rows))
        assert sum(row.weight for row in sampled_rows) == pytest.approx(
            len(segment_rows)
        )
        for column in range(3):
            values, sampled_values = (
                np.sort([float(row[column]) for row in rows])
                for rows in (segment_rows, sampled_rows)
            )
            cdfs = [
                np.searchsorted(rows, values, side="right") / len(rows)
                for rows in (values, sampled_values)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.18


def test_sample_is_independent_of_row_order(spark, medium_export):
    scores = rfm_scores_quantile(spark, medium_export)
    assert collect_sorted_rows(
        exploration.sample_points_by_segment(scores)
    ) == collect_sorted_rows(
        exploration.sample_points_by_segment(scores.repartition(5))
    )
