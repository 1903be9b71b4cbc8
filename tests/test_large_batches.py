"""Tests that batches too large to broadcast are validated without shuffling unreferenced stored keys."""

import pytest
from pyspark.sql import functions as F

from shopstrata.operators.bloom import MAX_BITS_CONFIG_KEY, apply_bloom_filter
from shopstrata.operators.checks import violations
from shopstrata.operators.loading import validate
from shopstrata.tables import CUSTOMERS, ORDERS
from tests.support import (
    NO_BROADCAST_CONFIG,
    make_df,
    collect_sorted_rows,
    track_shuffle_rows,
    settings,
)

STORED_ROW_COUNT = 200_000


@pytest.fixture
def stored(spark):
    # The email addresses are synthetic.
    customers = spark.range(STORED_ROW_COUNT).selectExpr(
        "id customer_id", "'c' || id || '@shop.test' email"
    )
    with settings(spark, NO_BROADCAST_CONFIG):
        yield {
            CUSTOMERS: customers,
            ORDERS: spark.range(STORED_ROW_COUNT).selectExpr("id order_id"),
        }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(STORED_ROW_COUNT)
    keys_df = spark.range(0, STORED_ROW_COUNT, 40).select(F.col("id").cast("int"))
    filtered_df = apply_bloom_filter(df, ["id"], keys_df)
    assert filtered_df.filter("id % 40 = 0").count() == STORED_ROW_COUNT // 40
    assert filtered_df.filter("id % 40 > 0").count() < 0.02 * STORED_ROW_COUNT


def test_bloom_filter_drops_all_rows_without_keys_and_is_skipped_above_size_limit(
    spark,
):
    df = spark.range(1000)
    assert apply_bloom_filter(df, ["id"], make_df(spark, "id long", [])).isEmpty()
    with settings(spark, {MAX_BITS_CONFIG_KEY: "64"}):
        assert apply_bloom_filter(df, ["id"], spark.range(100)) is df


def test_unique_check_finds_duplicate_ids_and_emails_with_bounded_shuffle(
    spark, stored
):
    batch_exprs = [
        "id row_no",
        f"{STORED_ROW_COUNT - 3} + id customer_id",
        f"'C' || ({STORED_ROW_COUNT + 997} - id) || '@shop.test' email",
    ]
    batch = spark.range(1000).selectExpr(*batch_exprs)
    with track_shuffle_rows(spark) as shuffle_row_counts:
        violation_rows = collect_sorted_rows(
            violations({CUSTOMERS: batch}, stored, ["unique"]).select(
                "column_name", "row_key"
            )
        )
    assert violation_rows == [
        ("customer_id", 0),
        ("customer_id", 1),
        ("customer_id", 2),
        ("email", 998),
        ("email", 999),
    ]
    assert sum(shuffle_row_counts) < 0.1 * STORED_ROW_COUNT


def test_validate_rejects_orphans_and_duplicate_ids_with_bounded_shuffle(spark, stored):
    batch_exprs = [
        "id row_no",
        f"{STORED_ROW_COUNT - 2} + id order_id",
        f"if(id % 3 = 0, 7, {STORED_ROW_COUNT - 997} + id) customer_id",
    ]
    batch = spark.range(1000).selectExpr(
        *batch_exprs,
        "'2030-01-31' order_date",
        "array('total_amount', 'status') omitted",
    )
    with track_shuffle_rows(spark) as shuffle_row_counts:
        validated_df = validate(batch.to(ORDERS.batch.schema), ORDERS, stored)
    rejected = collect_sorted_rows(
        validated_df.filter("reason IS NOT NULL").select("row_no", "reason")
    )
    assert rejected == [
        (0, "unique"),
        (1, "unique"),
        (997, "foreign_key"),
        (998, "foreign_key"),
    ]
    assert sum(shuffle_row_counts) < 0.1 * STORED_ROW_COUNT
