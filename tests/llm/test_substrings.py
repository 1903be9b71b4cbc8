import random

import pytest

from shopstrata.llm.substrings import longest_repeats, remove_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    NO_BROADCAST_CONFIG,
    get_executed_plan,
    sort_rows,
    collect_rows,
    collect_sorted_rows,
    settings,
)


def reference_substring_removal(rows, window):
    def extract_ngrams(text):
        words = words_of(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_by_ngram = {}
    for doc_id, text in sort_rows(row for row in rows if row[0] is not None):
        for ngram in extract_ngrams(text):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else extract_ngrams(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if first_doc_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        retained_words = [
            word
            for position, word in enumerate(words_of(text))
            if position not in removed_positions
        ]
        yield doc_id, " ".join(retained_words), len(retained_words) + len(
            removed_positions
        ), len(removed_positions)


def generate_overlapping_docs(window: int) -> list[tuple]:
    """Generate documents from roughly window-sized spans of a few source texts, one of them highly repetitive."""
    rng = random.Random(window)
    sources = [
        generate_text(1, 40 * window).split(),
        generate_text(2, 5 * window, vocabulary=2).split(),
        ["ha"] * 5 * window,
    ]
    rows = []
    for _ in range(60):
        words = []
        for source in rng.choices(sources, [6, 1, 1], k=rng.randrange(5)):
            start = rng.randrange(len(source))
            words += source[
                start : start + rng.choice([window - 1, window, window + 1, 3 * window])
            ]
        rows.append(
            (
                rng.randrange(-40, 40),
                "".join(word + rng.choice([" ", "\n", " \t"]) for word in words),
            )
        )
    return [
        *rows,
        *rows[:5],
        *((None, text) for _, text in rows[:5]),
        *enumerate(2 * EDGE_CASE_TEXTS, 100),
    ]


@pytest.mark.parametrize("window", [1, 7, 50])
def test_remove_repeats_matches_brute_force(spark, window):
    rows = generate_overlapping_docs(window)
    deduplicated_rows = collect_rows(
        remove_repeats(documents(spark, rows), window).drop("removed_spans")
    )
    actual = [
        (doc_id, " ".join(words_of(text)), *counts)
        for doc_id, text, *counts in deduplicated_rows
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_removal(rows, window))


def test_remove_repeats_preserves_remaining_bytes_and_columns_without_extra_shuffle(
    spark,
):
    long_text = generate_text(3, 60_000)
    rows = [
        (1, "a b c d"),
        (2, " x\n\na  b c\ty z b c d "),
        (3, "A b c"),
        (4, None),
        (5, long_text),
        (6, f"{long_text} é"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "owner", "Variant", "stretches", "n_words"
    )
    with settings(spark, NO_BROADCAST_CONFIG):
        deduplicated_df = remove_repeats(docs, 3)
        plan = get_executed_plan(deduplicated_df)

    assert deduplicated_df.columns == [*docs.columns, "n_removed", "removed_spans"]
    assert [
        (row.text, row.owner, list(map(tuple, row.removed_spans)))
        for row in deduplicated_df.sort("doc_id").collect()
    ] == [
        ("a b c d", "owner", []),
        (" x\n\ny z ", "owner", [(1, 3), (6, 3)]),
        ("A b c", "owner", []),
        (None, "owner", []),
        (long_text, "owner", []),
        ("é", "owner", [(0, 60_000)]),
    ]
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_longest_repeats_doubles_window_until_no_candidates_remain(spark):
    words = generate_text(4, 100, vocabulary=10**9).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:19])),
        (3, " ".join(words[50:55])),
        (4, "too few"),
        (5, None),
    ]
    result_df = longest_repeats(documents(spark, rows), window=4).select(
        "doc_id", "longest_repeat"
    )
    assert collect_sorted_rows(result_df) == [(1, 16), (2, 16), (3, 4), (4, 0), (5, 0)]


def test_empty_and_duplicate_free_inputs_are_unchanged(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    rows = [(seed, generate_text(seed, 80)) for seed in range(3)]
    assert (
        collect_sorted_rows(
            remove_repeats(documents(spark, rows)).select("doc_id", "text")
        )
        == rows
    )
