import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstrata.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    partition_by_differencing,
    pack_whole_pieces,
    fill_windows,
    place,
)
from shopstrata.llm.tokens import Encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_rows, collect_sorted_rows

CHUNKS_SCHEMA = "doc_id long, start long, length long"
EDGE_CASE_CHARACTERS = "aHhJjsT'.|<=1 \n\x1cÀÉÜÞßÿ×÷Σ\u00a0\u0301\u030c\u0331\u0338"


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def test_differencing_matches_textbook_partitions():
    assert [total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        14,
        16,
    ]
    assert [
        (total, sorted(indices))
        for total, indices in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ] == [
        (8, [0]),
        (11, [1, 4]),
        (11, [2, 3]),
    ]


def test_window_count_increases_until_all_pieces_fit():
    assert len(pack_whole_pieces([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_whole_pieces([8, 7, 6, 5, 4], 15)) == 3
    assert len(pack_whole_pieces([51] * 1000, 100)) == 1000


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=80))
def test_each_piece_is_packed_once_within_capacity(lengths):
    windows = pack_whole_pieces(lengths, 30)
    assert sorted(sum(windows, [])) == list(range(len(lengths)))
    assert all(0 < sum(lengths[index] for index in window) <= 30 for window in windows)


def reference_differencing(lengths: list[int], num_partitions: int) -> list[int]:
    partitions = [[0] * (num_partitions - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda totals: totals[-1] - totals[0]
        )
        partitions.append(
            sorted(
                first_total + second_total
                for first_total, second_total in zip(first, reversed(second))
            )
        )
    return [total for total in partitions[0] if total]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40, 100])
def test_differencing_matches_reference(count):
    lengths = random.Random(count).sample(range(1, 10**9), 90)
    assert [
        total for total, _ in partition_by_differencing(lengths, count)
    ] == reference_differencing(lengths, count)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 30), min_size=1, max_size=80), st.sampled_from([0, 0.1, 1])
)
def test_fill_windows_covers_each_token_once_within_capacity_and_padding_limits(
    lengths, max_padding
):
    windows = fill_windows(lengths, 30, max_padding)
    tokens = [
        [
            (index, start + offset)
            for index, start, length in parts
            for offset in range(length)
        ]
        for parts in windows
    ]
    assert sorted(sum(tokens, [])) == [
        (index, offset)
        for index, length in enumerate(lengths)
        for offset in range(length)
    ]
    assert all(0 < len(window_tokens) <= 30 for window_tokens in tokens)
    assert 30 * len(windows) - sum(lengths) <= max(
        29, max_padding * 30 * len(windows) + 1e-9
    )
    assert max_padding < 1 or sum(map(len, windows)) == len(lengths)


@pytest.mark.parametrize(
    "shortest, longest", [(1400, 1400), (2100, 2100), (1500, 3500), (4000, 4096)]
)
def test_medium_length_documents_pack_with_little_padding_and_few_splits(
    spark, shortest, longest
):
    rng = random.Random(0)
    docs = {
        doc_id: rng.randbytes(4 * rng.randint(shortest, longest))
        for doc_id in range(400)
    }
    pieces_df = make_df(
        spark,
        f"{CHUNKS_SCHEMA}, ids binary",
        [(doc_id, 0, len(ids) // 4, ids) for doc_id, ids in docs.items()],
    )
    placements = collect_sorted_rows(
        place(pieces_df.selectExpr("*", "crc32(ids) ids_crc32"))
    )

    restored_docs = dict.fromkeys(docs, b"")
    sequence_lengths = Counter()
    for doc_id, start, length, ids, checksum, _, _ in placements:
        assert (4 * start, 4 * length, checksum) == (
            len(restored_docs[doc_id]),
            len(ids),
            zlib.crc32(ids),
        )
        restored_docs[doc_id] += ids
    for sequence_id, offset, length in sorted(
        (*row[-2:], row[2]) for row in placements
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert restored_docs == docs and len(placements) < 2.2 * len(docs)
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() >= 0.99 * 4096 * len(sequence_lengths)


@pytest.fixture(scope="module")
def word_tokenizer():
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return tokenizer, Encoder(tokenizer.to_str())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=30), min_size=1, max_size=4))
def test_per_unit_encoding_matches_full_text_encoding(word_tokenizer, texts):
    tokenizer, encoder = word_tokenizer
    actual = [ids.tolist() for ids, _ in encoder([pa.array([text]) for text in texts])]
    assert encoder.uses_units
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("memory_bytes", [0, 2000, 1 << 20])
def test_encoder_cache_is_bounded_and_does_not_change_token_ids(
    word_tokenizer, memory_bytes
):
    tokenizer, _ = word_tokenizer
    encoder = Encoder(tokenizer.to_str(), memory_bytes)
    for text in [
        *(generate_text(seed // 2, 200, 300) + " plain words." for seed in range(6)),
        "y" * 5000,
        "",
    ]:
        ((ids, _),) = encoder([pa.array([text])])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert (
            sum(
                len(row["unit"]) + len(row["ids"]) for row in encoder.memory.to_pylist()
            )
            <= memory_bytes
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, name):
    edge_cases = [
        "It's  ΟΔΟΣ e\u0301 \u0301x a<|endoftext|>b",
        "tab\tform\x0cunit\x1fnext\x85line 12345 !? 's",
    ]
    edge_cases += [
        "<|ENDOFTEXT|> is no token",
        "a | b| || A. É. x'. ǅ. İ, a<\u0338 E\u0301. \u00a0 dogs' \u2003",
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *edge_cases,
                *(generate_text(seed, seed * 7) for seed in range(30)),
            ]
        )
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "start", "ids")
    pieces_df = with_conflicting_columns(
        split_into_pieces(docs_df, vocabulary(name), 2, 128), "offset", "pool", "key"
    )

    restored_pieces = {}
    for _, packed_ids, num_tokens, pieces in collect_rows(
        assemble_sequences(place(pieces_df, 128), 128, pad_id=7)
    ):
        ids = np.frombuffer(packed_ids, "<u4").tolist()
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (128 - num_tokens)
        )
        assert [piece["offset"] for piece in pieces] == np.cumsum(
            [0, *(p["length"] for p in pieces)]
        )[:-1].tolist()
        for piece in pieces:
            restored_pieces[piece["doc_id"], piece["start"]] = ids[piece["offset"] :][
                : piece["length"]
            ]

    tokenizer = Tokenizer.from_file(vocabulary(name))
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    actual = {doc_id: [] for doc_id in expected}
    for (doc_id, start), ids in sorted(restored_pieces.items()):
        assert start == len(actual[doc_id])
        actual[doc_id] += ids
    assert actual == expected


def test_padding_is_low_and_placement_is_independent_of_input_order(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, min(4096, 1 + int(rng.lognormvariate(6, 1))))
        for doc_id in range(3000)
    ]
    placements = collect_sorted_rows(
        place(make_df(spark, CHUNKS_SCHEMA, rows), windows_per_pool=200)
    )
    assert placements == collect_sorted_rows(
        place(
            make_df(spark, CHUNKS_SCHEMA, rows[::-1]).repartition(3),
            windows_per_pool=200,
        )
    )
    assert (
        sum(row[2] for row in rows) / len({row[3] for row in placements}) > 0.98 * 4096
    )


def test_duplicate_and_null_id_rows_are_all_packed_without_pool_skew(spark):
    rows = 300 * [(None, None), (7, "")]
    pieces_df = split_into_pieces(
        documents(spark, rows), vocabulary("word_bpe_49k.json"), 2, 10
    )
    placements = collect_sorted_rows(
        place(pieces_df, 10, windows_per_pool=10).select(
            "doc_id", "sequence_id", "offset"
        )
    )
    assert [row[:1] for row in placements] == sort_rows(row[:1] for row in rows)
    assert len({row[1:] for row in placements}) == 600
    assert (
        max(Counter(sequence_id % 6 for _, sequence_id, _ in placements).values()) < 150
    )


def test_empty_input_yields_no_sequences_and_oversized_piece_raises(spark):
    assert (
        assemble_sequences(
            place(
                split_into_pieces(
                    documents(spark, []), vocabulary("word_bpe_49k.json"), 2
                )
            )
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="does not fit"):
        place(make_df(spark, CHUNKS_SCHEMA, [(1, 0, 11)]), 10)
