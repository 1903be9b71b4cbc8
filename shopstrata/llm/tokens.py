"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shopstrata.llm.arrays import to_binary_array, to_list_array, find_runs
from shopstrata.llm.words import raw_bytes, split_at_white_space

ID_TYPE = np.dtype("<u4")

_UNITS_PER_CALL = 256
_OFFSET_BYTES = 4
# Words made of these lower-case letters are unchanged by normalisation and splitting, so they can skip both.
_PLAIN_WORD = "^[a-zß-öø-ÿα-ωа-я]+$"
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_PROBE_TEXT = "It's  a\tPROBE:\n\nété да\r\n12 spaces ,\x0band\x0c" + " ".join(
    f"etc{char}" for char in string.punctuation
)


class Encoder:
    """Encodes texts without adding special tokens.

    A tokenizer that lower-cases, drops whitespace and marks word ends produces the same ids for a text as
    for its *units*: its lower-cased words and their trailing punctuation. If a probe text confirms this, each
    distinct unit is encoded only once, which is many times faster. Units and their ids are kept for later
    batches in an LRU cache of up to ``memory_bytes``.
    """

    def __init__(self, definition: str, memory_bytes: int = 16 << 20):
        self._memory_bytes = memory_bytes
        self.memory = pa.record_batch(
            {"unit": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._for_plain_words = Tokenizer(self._tokenizer.model)
        self._for_plain_words.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        # Added tokens are matched and accents composed before lower-casing, so texts with either are encoded whole.
        added_token_patterns = (
            rf"(?i:\Q{token.content}\E)"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._case_matters = "|".join([r"\p{Lu}\pM", *added_token_patterns])

        self.uses_units = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self.uses_units = next(
                self._by_unit([pa.array([_PROBE_TEXT])])
            ) == self._whole(pa.array([_PROBE_TEXT]))

    def __call__(
        self, chunks: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's concatenated token ids and per-text offsets. A null text produces no tokens."""
        chunks = [texts.fill_null("") for texts in chunks]
        for encoded in (
            self._by_unit(chunks) if self.uses_units else map(self._whole, chunks)
        ):
            ids, offsets = raw_bytes(encoded)
            yield ids.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _by_unit(self, chunks: Sequence[pa.Array]) -> Iterator[pa.Array]:
        units, bounds = zip(*map(_split_into_units, chunks))
        units = pa.chunked_array(units).dictionary_encode()
        encoded_units = self._recalled(units.chunk(0).dictionary)
        for texts, unit_chunk, text_bounds in zip(
            chunks, units.chunks, bounds, strict=True
        ):
            ids, offsets = raw_bytes(encoded_units.take(unit_chunk.indices))
            encoded_texts = to_binary_array(ids, np.diff(offsets[text_bounds]))
            yield self._redone(
                encoded_texts,
                texts,
                pc.match_substring_regex(texts, self._case_matters),
            )

    def _recalled(self, units: pa.Array) -> pa.Array:
        """Return the ids of distinct units, encoding only cache misses, and move them all to the front of the cache."""
        unit_indices = pc.index_in(self.memory["unit"], units)
        hit_indices = unit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(units)), hit_indices)
        new_entries = pa.record_batch(
            {
                "unit": (uncached_units := units.take(miss_indices)),
                "ids": self._encoded(uncached_units),
            }
        )
        hit_entries = self.memory.filter(unit_indices.is_valid())
        unused_entries = self.memory.filter(unit_indices.is_null())
        cache = pa.concat_batches([hit_entries, new_entries, unused_entries])
        entry_sizes = sum(
            pc.binary_length(column).to_numpy() + _OFFSET_BYTES
            for column in cache.columns
        )
        self.memory = cache.filter(np.cumsum(entry_sizes) <= self._memory_bytes)
        return cache["ids"].take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _encoded(self, units: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(units, _PLAIN_WORD)
        encoded = pc.replace_with_mask(
            pa.nulls(len(units), pa.binary()),
            is_plain,
            self._plain(units.filter(is_plain)),
        )
        return self._redone(encoded, units, pc.invert(is_plain))

    def _plain(self, words: pa.Array) -> pa.Array:
        word_batches = pc.binary_join(
            to_list_array(
                words, find_runs(np.arange(len(words)) // _UNITS_PER_CALL)[1]
            ),
            " ",
        )
        ids = raw_bytes(self._whole(word_batches, self._for_plain_words))[0].view(
            ID_TYPE
        )
        return to_binary_array(
            ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        )

    def _redone(self, encoded: pa.Array, texts: pa.Array, mask: pa.Array) -> pa.Array:
        return pc.replace_with_mask(encoded, mask, self._whole(texts.filter(mask)))

    def _whole(self, texts: pa.Array, tokenizer: Tokenizer | None = None) -> pa.Array:
        """Return each text's token ids as bytes. Encoding one text per call limits the tokenizer to the task's core."""
        encode = partial(
            (tokenizer or self._tokenizer).encode_batch_fast, add_special_tokens=False
        )
        return pa.array(
            [
                np.array(encode([text])[0].ids, ID_TYPE).tobytes()
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )


def _split_into_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the texts' units and per-text offsets. An empty unit is appended because Arrow drops empty chunks."""
    words = split_at_white_space(texts, lower_ascii=True)
    data = words.data
    # UTF-8 encodes À to ÿ as 0xC3 plus a byte with a single case bit. The range includes the non-letters × and ÷.
    accented = np.flatnonzero(data == 0xC3) + 1
    accented = accented[data[accented] & 0x1F != 0x17]
    data[accented[data[accented] < "ß".encode()[1]]] |= 0x20
    is_letter_end = data - np.uint8(ord("a")) < 26
    is_letter_end[accented] = True

    split_indices = np.flatnonzero(
        is_letter_end[words.ends - 2] & _IS_PUNCTUATION[data[words.ends - 1]]
    )
    punct_offsets = words.ends[split_indices] - 1
    starts = np.insert(words.starts, split_indices + 1, punct_offsets)
    ends = np.insert(words.ends, split_indices, punct_offsets)
    units = words._replace(starts=starts, ends=ends).spellings().cast(pa.string())
    return pa.concat_arrays([units, pa.array([""])]), np.searchsorted(
        starts, words.text_offsets
    )
