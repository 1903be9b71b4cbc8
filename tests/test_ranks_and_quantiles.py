import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstrata.operators.quantiles import (
    EQUAL_COUNT,
    INTERPOLATED,
    GroupSpec,
    lower_median,
    with_quintiles,
    with_scores,
)
from shopstrata.operators.ranking import with_global_row_number
from tests.support import make_df, collect_sorted_rows, settings

LONGS = st.integers(-(2**63), 2**63 - 1)
MULTI_PARTITION_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}
# Cover all small group sizes and the thresholds at which a group switches to a narrower quantile bracket.
GROUP_SIZES = [*range(1, 40), *range(245, 260), 1_003, *range(19_998, 20_004), 61_237]


@pytest.fixture(scope="module")
def groups() -> pd.DataFrame:
    """Return grouped rows in random order, with a heavily tied measure, a long-tailed measure and their exact ranks."""
    rng = np.random.default_rng(0)
    group_sizes = np.repeat(GROUP_SIZES, GROUP_SIZES)
    pdf = pd.DataFrame(
        {
            "size": group_sizes,
            "id": rng.permutation(len(group_sizes)) * 1_000_003 - 10**9,
            "tied": rng.geometric(0.7, len(group_sizes)),
            "spread": (rng.lognormal(8, 3, len(group_sizes)) - 500).astype("int64"),
        }
    )
    for measure in ("tied", "spread"):
        pdf[f"{measure}_rank"] = (
            pdf.sort_values([measure, "id"]).groupby("size").cumcount() + 1
        )
    return pdf.sample(frac=1, random_state=0)


def equal_count_buckets(ranks: pd.Series) -> np.ndarray:
    bucket_sizes = [len(bucket) for bucket in np.array_split(np.arange(len(ranks)), 5)]
    return np.repeat(np.arange(1, 6), bucket_sizes)[ranks - 1]


def interpolated_buckets(ranks: pd.Series) -> pd.Series:
    return pd.qcut(ranks, 5, labels=False) + 1 if len(ranks) > 1 else ranks


@pytest.mark.parametrize(
    ("rule", "expected", "few"),
    [
        (EQUAL_COUNT, equal_count_buckets, False),
        (INTERPOLATED, interpolated_buckets, True),
    ],
)
def test_quintile_buckets_match_full_sort(spark, groups, rule, expected, few):
    df = spark.createDataFrame(groups)
    result = (
        with_quintiles(df, ["tied", "spread"], "id", rule, GroupSpec(("size",), few))
        .toArrow()
        .to_pandas()
    )

    assert len(result) == len(groups)
    assert result["population"].equals(result["size"])
    for measure in ("tied", "spread"):
        assert (
            result[f"{measure}_bucket"]
            == result.groupby("size")[f"{measure}_rank"].transform(expected)
        ).all()


def test_lower_median_returns_lower_middle_value(spark, groups):
    medians = lower_median(
        spark.createDataFrame(groups), "spread", "id", GroupSpec(("size",))
    )
    median_rows = groups[groups["spread_rank"] == (groups["size"] + 1) // 2]
    assert dict(collect_sorted_rows(medians)) == dict(
        zip(median_rows["size"], median_rows["spread"])
    )


@pytest.mark.parametrize(
    ("rule", "size", "scores", "reversed_scores"),
    [
        (EQUAL_COUNT, 7, [1, 1, 2, 2, 3, 4, 5], [5, 5, 4, 4, 3, 2, 1]),
        (INTERPOLATED, 7, [1, 1, 2, 3, 4, 5, 5], [5, 5, 4, 3, 2, 1, 1]),
        (EQUAL_COUNT, 1, [1], [5]),
        (INTERPOLATED, 1, [1], [1]),
    ],
)
def test_ties_are_broken_by_id(spark, rule, size, scores, reversed_scores):
    tied_df = make_df(spark, "id long, amount long", [(key, 9) for key in range(size)])
    result = with_scores(tied_df, "amount", "id", rule).drop("amount")
    assert collect_sorted_rows(result) == list(
        zip(range(size), scores, reversed_scores)
    )


def test_duplicate_rows_are_preserved_and_share_lowest_score(spark):
    duplicates_df = make_df(spark, "id long, amount long", [(1, 9)] * 8 + [(2, 9)] * 2)
    scored_df = with_scores(duplicates_df, "amount", "id", EQUAL_COUNT)
    assert (
        collect_sorted_rows(scored_df.select("id", "score"))
        == [(1, 1)] * 8 + [(2, 5)] * 2
    )


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(LONGS, st.one_of(st.integers(0, 2), LONGS), max_size=60))
def test_row_numbers_and_scores_are_correct_across_full_long_range(spark, amounts):
    df = make_df(spark, "id long, amount long", amounts.items())
    sorted_ids = sorted(amounts, key=lambda key: (amounts[key], key))
    ranks = pd.Series(range(1, len(amounts) + 1), dtype="int64")

    with settings(spark, MULTI_PARTITION_CONFIG):
        result = with_scores(
            with_global_row_number(df, ["amount", "id"]), "amount", "id", EQUAL_COUNT
        )
        actual = collect_sorted_rows(result.select("position", "id", "score"))
    assert actual == list(zip(ranks, sorted_ids, equal_count_buckets(ranks)))


def test_global_row_number_respects_mixed_sort_directions_across_partitions(spark):
    df = spark.range(5000).withColumn(
        "label", F.expr("if(id % 3 = 0, 'hot', string(id % 11))")
    )
    with settings(spark, MULTI_PARTITION_CONFIG):
        numbered_rows = collect_sorted_rows(
            with_global_row_number(df, ["label", F.desc("id")]).select(
                "position", "label", "id"
            )
        )

    assert [position for position, _, _ in numbered_rows] == list(range(1, 5001))
    assert numbered_rows == sorted(numbered_rows, key=lambda row: (row[1], -row[2]))
