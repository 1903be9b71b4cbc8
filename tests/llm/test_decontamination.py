import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm import decontamination
from shopstrata.llm.decontamination import (
    decontaminate,
    find_leaks,
    mark_leaks,
    mark_residual_leaks,
    substring_distance,
)
from shopstrata.llm.rare_pieces import choose_pieces
from shopstrata.llm.words import split_normalised_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
# Synthetic question written for these tests.
QUESTION = "Which of the four rivers flows through the old town?"


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(2)
    return words


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "percent, words_per_scan", [(0, 10_000), (20, 10_000), (35, 100)]
)
def test_mark_leaks_matches_brute_force(spark, percent, words_per_scan):
    rng = random.Random(percent)
    items = [
        generate_text(seed, size, vocabulary=12).split()
        for seed, size in enumerate([2, 5, 9, 10, 14, 20, 33, 70])
    ]
    texts = []
    for seed in range(100, 180):
        edited_items = [
            apply_random_edits(rng, item, rng.randrange(len(item) // 2 + 1))
            for item in rng.choices(items, k=2)
        ]
        texts.append(
            edited_items[0]
            + generate_text(seed, rng.randrange(30), vocabulary=12).split()
            + edited_items[1]
        )

    expected = [
        (doc_id, item_id, distance, len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text))
        <= len(item) * percent // 100
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    marked_df = mark_leaks(
        docs_df,
        make_df(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items)))),
        percent / 100,
        words_per_scan,
    )
    assert (
        collect_sorted_rows(marked_df.selectExpr("doc_id", "inline(leaks)")) == expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, QUESTION), (1, QUESTION), (None, QUESTION), (2, None), (3, ""), (4, "?!")],
    )
    contaminated_rows = [
        (20, f"{generate_text(0, 100_000)} {QUESTION}"),
        *2 * [(21, "WHICH of the FIVE rivers,\nflows through the (old) town")],
        (None, QUESTION),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "Which of the four rivers"),
        (11, "flows through the old town?"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows), "leaks", "item_id"
    )

    assert collect_sorted_rows(find_leaks(docs_df, benchmark_df)) == sort_rows(
        (doc_id, item_id, int(doc_id == 21), 10)
        for doc_id, _ in contaminated_rows
        for item_id in (None, 1)
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_rows(clean_df)] == clean_rows
    assert "Exchange" not in get_executed_plan(clean_df)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        decontaminate(
            documents(spark, [(1, QUESTION)]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        find_leaks(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
        ).count()
        == 0
    )


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(st.tuples(st.integers(1, 120), st.floats(0, 1)), min_size=1, max_size=5)
)
def test_choose_pieces_returns_requested_count_per_item_without_overlap(items):
    lengths, counts = np.array(
        [(length, max(1, round(length * fraction))) for length, fraction in items]
    ).T
    item_indices = np.repeat(range(len(items)), lengths)
    starts, sizes = choose_pieces(
        np.random.default_rng(0).integers(0, 5, len(item_indices), np.uint64),
        lengths,
        counts,
    )
    covered = [
        position
        for start, size in zip(starts, sizes)
        for position in range(start, start + size)
    ]
    assert len(set(covered)) == len(covered) and sizes.min() > 0
    assert np.array_equal(item_indices[starts], item_indices[starts + sizes - 1])
    assert np.array_equal(np.bincount(item_indices[starts]), counts)


def count_candidate_and_verified_regions(
    items: list[str], texts: list[str]
) -> tuple[int, int]:
    table = pa.table(
        {
            "item_id": range(len(items)),
            "words": decontamination._hash_words(pa.array(items)),
        }
    )
    index = decontamination._build_index(table, 0.2)
    words = split_normalised_words(pa.array(texts))
    candidates = list(
        decontamination._find_candidate_regions(words.hashes(), words.bounds, index)
    )
    return sum(map(len, candidates)), sum(
        len(decontamination._filter_by_word_overlap(batch, words.hashes(), index))
        for batch in candidates
    )


@pytest.mark.parametrize("own_words", [8, 13, 40])
def test_prefix_shared_by_many_items_is_not_indexed(own_words):
    prefix = "which of the following statements is true"
    items = [f"{prefix} {generate_text(seed, own_words)}" for seed in range(5000)]
    texts = [
        f"{generate_text(seed, 20)} {prefix} {generate_text(2 * seed, 20)}"
        for seed in range(10_000, 10_200)
    ]
    num_candidates, num_verified = count_candidate_and_verified_regions(
        items, [*texts, items[7]]
    )
    assert num_candidates < len(texts) / 10 and num_verified == 1


def test_unavoidable_template_matches_are_filtered_before_edit_distance():
    prefix = "which of the following statements is true"
    suffix = generate_text(0, 11)
    items = [f"{prefix} {generate_text(seed, 2)} {suffix}" for seed in range(1, 5001)]
    num_candidates, num_verified = count_candidate_and_verified_regions(
        items, [f"{generate_text(9000, 30)} {part}" for part in (prefix, suffix)]
    )
    assert num_candidates >= len(items) and num_verified < len(items) / 100


def test_residual_leak_requires_long_fragment_of_item_matched_only_in_original_text(
    spark,
):
    words = generate_text(1, 40).split()
    full_text = " ".join(words)
    fragment = " ".join(words[:20])
    pairs = [
        (full_text, fragment),
        (full_text, " ".join(words[2:])),
        (full_text, " ".join(words[:7])),
        (f"{fragment} more", fragment),
    ]
    rows = [
        (doc_id, *pair)
        for doc_id, pair in enumerate(
            [*pairs, (full_text, full_text), (full_text, ""), (None, None)]
        )
    ]
    docs_df = make_df(spark, "id int, was string, text string", rows)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, full_text)])
    assert [
        row[-1]
        for row in collect_sorted_rows(
            mark_residual_leaks(docs_df, "was", benchmark_df)
        )
    ] == [True, *6 * [False]]
