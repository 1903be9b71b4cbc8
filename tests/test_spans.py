"""Tests that key span filters prune scans for batches mixing recent and old IDs, without dropping matches."""

import random

import pytest

from shopstrata.operators.checks import violations
from shopstrata.operators.spans import (
    MAX_SPANS,
    compute_covering_spans,
    filter_by_key_spans,
)
from shopstrata.tables import CUSTOMERS, ORDERS
from tests.support import (
    NO_BROADCAST_CONFIG,
    make_df,
    collect_sorted_rows,
    track_input_rows,
    settings,
)

FAR = 1 << 40
LEAST = -(1 << 63)
GREATEST = (1 << 63) - 1


def ids(spark, values, data_type: str = "long"):
    return make_df(spark, f"id {data_type}", list(zip(values)))


def test_covering_spans_detect_gaps_within_distant_key_clusters(spark):
    lookup_keys = ids(spark, [7, 7, None, 90_000, 90_500, *range(FAR, FAR + 5000, 50)])
    assert compute_covering_spans(lookup_keys, "id") == [
        (7, 7),
        (90_000, 90_500),
        (FAR, FAR + 4950),
    ]
    assert compute_covering_spans(lookup_keys, "id", most=2) == [
        (7, 90_500),
        (FAR, FAR + 4950),
    ]


def test_span_filter_returns_exactly_rows_in_spans_including_all_lookup_keys(spark):
    rng = random.Random(0)
    random_keys = {
        rng.choice((-1, 1)) * rng.getrandbits(rng.randrange(1, 63)) for _ in range(300)
    }
    lookup_keys = random_keys | {LEAST, GREATEST}
    stored_keys = lookup_keys | {
        key + offset for key in random_keys for offset in (-1, 1)
    }

    spans = compute_covering_spans(ids(spark, lookup_keys), "id")
    filtered_keys = {
        key
        for (key,) in collect_sorted_rows(
            filter_by_key_spans(
                ids(spark, [*stored_keys, None]), "id", ids(spark, lookup_keys)
            )
        )
    }
    assert len(spans) == MAX_SPANS and lookup_keys < filtered_keys < stored_keys
    assert filtered_keys == {
        key
        for key in stored_keys
        if any(lower <= key <= upper for lower, upper in spans)
    }


def test_span_filter_returns_empty_without_keys_and_is_noop_for_strings(spark):
    assert filter_by_key_spans(spark.range(9), "id", ids(spark, [None])).isEmpty()
    assert collect_sorted_rows(
        filter_by_key_spans(spark.range(9), "id", ids(spark, [3, 4], "int"))
    ) == [(3,), (4,)]
    string_keys = ids(spark, ["a", "b"], "string")
    assert filter_by_key_spans(string_keys, "id", string_keys.limit(1)) is string_keys


@pytest.mark.parametrize(
    "rule, column", [("unique", "order_id"), ("foreign_key", "customer_id")]
)
def test_constraint_check_skips_stored_keys_outside_batch_spans(
    spark, tmp_path, rule, column
):
    row_count, path = 200_000, str(tmp_path / "keys")
    spark.range(row_count, numPartitions=10).selectExpr(
        "id order_id", "id customer_id"
    ).write.parquet(path)
    stored_tables = dict.fromkeys((ORDERS, CUSTOMERS), spark.read.parquet(path))
    batch = spark.range(4).selectExpr(
        "id row_no", f"if(id = 0, 3, {row_count - 2} + id) {column}"
    )
    with settings(spark, NO_BROADCAST_CONFIG), track_input_rows(
        spark
    ) as input_row_counts:
        actual = collect_sorted_rows(
            violations({ORDERS: batch}, stored_tables, [rule]).select("row_key")
        )
    assert actual == ([(0,), (1,)] if rule == "unique" else [(2,), (3,)])
    assert 0 < sum(input_row_counts) < row_count / 4
