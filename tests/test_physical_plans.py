"""Tests that physical query plans scale to large tables."""

import re

import pytest

from shopstrata.jobs.reporting import register_scored_customers
from shopstrata.operators import rfm
from shopstrata.operators.quantiles import (
    EQUAL_COUNT,
    INTERPOLATED,
    MAX_SORT_ROWS,
    WHOLE_TABLE,
    compute_cut_points,
)
from shopstrata.plans import dashboard, enrichment, loads, marketing, reports
from shopstrata.sources.shop import Export
from tests.support import (
    NO_BROADCAST_CONFIG,
    get_executed_plan,
    rows_per_task,
    settings,
)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_export):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.large_delivered_orders(spark, small_export))
    assert "EqualTo(status,delivered), GreaterThan(total_amount,50.00)" in plan
    assert (
        "ReadSchema: struct<customer_id:bigint,last_name:string,first_name:string>"
        in plan
    )


def test_top_customers_avoids_full_sort(spark, small_export):
    assert "TakeOrderedAndProject" in get_executed_plan(
        reports.top_customers(spark, small_export)
    )


def test_mean_revenue_reuses_orders_shuffle(spark, small_export):
    assert "ReusedExchange" in get_executed_plan(
        reports.above_average_customers(spark, small_export)
    )


def test_scored_view_reuses_customer_join_across_passes(spark, small_export):
    with settings(spark, NO_BROADCAST_CONFIG):
        plan = get_executed_plan(register_scored_customers(Export(spark, small_export)))
    assert 1 <= len(re.findall(r"Join \[customer_id", plan)) <= 2


def test_cut_points_bound_rows_per_task_with_many_ties_and_large_consecutive_ids(spark):
    row_count = 1_200_000
    first_id = 1_700_000_000_000_000_000
    tied_amount = 300_001
    df = spark.range(row_count, numPartitions=2).selectExpr(
        f"id + {first_id} key", f"if(id % 3 = 0, {tied_amount}, id) amount"
    )
    with rows_per_task(spark) as max_task_rows:
        ((_, cut_points),) = compute_cut_points(
            df, ["amount"], "key", EQUAL_COUNT, 5, WHOLE_TABLE
        ).collect()

    sorted_rows = sorted(
        (i if i % 3 else tied_amount, first_id + i) for i in range(row_count)
    )
    assert (
        list(map(tuple, cut_points))
        == sorted_rows[row_count // 5 - 1 : -1 : row_count // 5]
    )
    assert 0 < max(max_task_rows) <= 2 * MAX_SORT_ROWS < row_count / 3


def test_cut_points_avoid_global_sort_and_single_partition(spark, small_export):
    measures = rfm.customer_measures(Export(spark, small_export).orders)
    plan = get_executed_plan(
        compute_cut_points(
            measures, ["frequency"], "customer_id", INTERPOLATED, 5, WHOLE_TABLE
        )
    )
    assert not re.search("SinglePartition|rangepartitioning|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "query", [marketing.segment_top_products, dashboard.rfm_points_sample]
)
def test_top_n_per_segment_is_applied_before_shuffle(spark, small_export, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(query(spark, small_export))
    )


def test_row_checks_scan_each_batch_once(spark, small_export):
    plan = get_executed_plan(loads.check_not_null(spark, small_export))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 0)


def test_lookup_response_is_parsed_once_for_count_and_once_for_match(
    spark, small_export
):
    assert (
        get_executed_plan(enrichment.product_enrichment(spark, small_export)).count(
            "from_json("
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.product_sales_by_city,
        enrichment.catalog_fuzzy_match,
        loads.check_unique,
        marketing.segment_top_products,
    ],
)
def test_queries_do_not_force_broadcast_of_unbounded_tables(spark, small_export, query):
    with settings(spark, NO_BROADCAST_CONFIG):
        assert not re.search(
            "Broadcast|Cartesian|Python", get_executed_plan(query(spark, small_export))
        )
