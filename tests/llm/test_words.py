import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm.batches import pieces, slice_by_bytes
from shopstrata.llm.words import (
    character_ngrams,
    split_at_white_space,
    split_normalised_words,
)
from tests.llm.samples import lower_ascii, words_of

TEXTS = st.lists(
    st.none() | st.text("aB \t\n\x0b\x00\x1c\u00a0é🙂", max_size=60),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_and_hashes_match_regex_reference(texts):
    words = split_at_white_space(
        pa.array(["sliced away", *texts], pa.string())[1:], lower_ascii=True
    )
    expected = [words_of(lower_ascii(text)) for text in texts]
    tokens = [word.decode() for word in words.spellings().to_pylist()]

    assert words.per_text.tolist() == list(map(len, expected))
    assert tokens == sum(expected, [])
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_word_hash_depends_on_every_byte_at_any_length():
    variants = [
        "a" * position + "b" + "a" * (size - position)
        for size in range(70)
        for position in range(size + 1)
    ]
    assert len(
        set(split_at_white_space(pa.array([" ".join(variants)])).hashes())
    ) == len(variants)


def test_normalisation_ignores_case_and_punctuation_and_splits_han_characters():
    words = split_normalised_words(pa.array(["L’ÉTÉ, «déjà»\u00a02x—漢字!", None]))
    assert [word.decode() for word in words.spellings().to_pylist()] == [
        "l",
        "été",
        "déjà",
        "2x",
        "漢",
        "字",
    ]


def test_ngrams_count_characters_and_respect_word_boundaries():
    (trigram_word_indices, buckets), (fourgram_word_indices, _) = character_ngrams(
        pa.array(["été", "é", "étés"]), range(3, 5), 20
    )
    assert trigram_word_indices.tolist() == [0, 0, 0, 1, 2, 2, 2, 2]
    assert buckets[:2].tolist() == buckets[4:6].tolist()
    assert fourgram_word_indices.tolist() == [0, 0, 2, 2, 2]


def test_slice_by_bytes_does_not_split_rows():
    texts = pa.array(["a" * 6, None, "b" * 25, "c", ""])
    assert [batch.to_pylist() for (batch,) in slice_by_bytes(texts, size=10)] == [
        ["a" * 6, None, "b" * 25],
        ["c", ""],
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 20), st.booleans())
def test_chunking_is_lossless_and_splits_words_only_when_enabled(
    texts, chunk_size, split_words
):
    chunks_by_row = [[] for _ in texts]
    for batch, row_indices in pieces(
        pa.array(texts, pa.string()), chunk_size, split_words
    ):
        for chunk, row_index in zip(batch.to_pylist(), row_indices):
            chunks_by_row[row_index].append(chunk)
    assert ["".join(chunks) for chunks in chunks_by_row] == [
        text or "" for text in texts
    ]
    if split_words:
        assert all(
            len(chunk.encode()) <= 2 * chunk_size + 3
            for chunks in chunks_by_row
            for chunk in chunks
        )
    else:
        assert [sum(map(words_of, chunks), []) for chunks in chunks_by_row] == list(
            map(words_of, texts)
        )
