"""Tokenise a batch of texts without allocating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shopstrata.llm.arrays import GOLDEN_GAMMA, sizes_to_segment_ids, mix64

_LANE = 8
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_LANE + 1)], np.uint64)
# Longer words are rare and are hashed individually.
_MAX_LANE_WORD_BYTES = 4 * _LANE
_LETTER_OR_DIGIT_BYTES = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)
_CJK_OR_SYMBOL_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"


class Words(NamedTuple):
    """A tokenised batch of texts. Words are byte ranges of ``data``, in which a space follows each text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Text ``i`` contains the words from index ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over all of its bytes."""
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            lanes[self.starts] & _LANE_MASKS.take(sizes, mode="clip")
            ^ sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        pending_indices = np.flatnonzero(sizes > _LANE)
        for offset in range(_LANE, _MAX_LANE_WORD_BYTES, _LANE):
            remaining_bytes = sizes[pending_indices] - offset
            lane = lanes[self.starts[pending_indices] + offset] & _LANE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ lane)
            pending_indices = pending_indices[remaining_bytes > _LANE]
        for index in pending_indices:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def spellings(self, with_next_byte: bool = False) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends + with_next_byte]), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct strings and each word's index into them."""
        encoded = self.spellings().dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy().astype(
            np.intp
        )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an Arrow string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_white_space(texts: pa.Array, lower_ascii: bool = False) -> Words:
    """Split texts on spaces and the characters U+0009 to U+000D. A null text yields no words."""
    data, offsets = _concat_with_spaces(texts)
    if lower_ascii:
        data += (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    return _words_from_mask(
        data, offsets, (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    )


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric runs and single Han or kana characters. A null text yields no words."""
    data, offsets = _concat_with_spaces(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _CJK_OR_SYMBOL_PATTERN, r" \1 "
        )
    )
    return _words_from_mask(data, offsets, _LETTER_OR_DIGIT_BYTES[data])


def character_ngrams(
    words: pa.Array, sizes: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the source word indices and ``bits``-bit hashes of the n-grams of ``<word>``."""
    padded_words = pc.binary_join_element_wise("<", words, ">", "")
    code_points = np.frombuffer(
        raw_bytes(padded_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_ids = sizes_to_segment_ids(pc.utf8_length(padded_words).to_numpy())
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, sizes.stop):
        hashes = (hashes[:-1] ^ code_points[size - 1 :]) * GOLDEN_GAMMA
        if size in sizes:
            end_word_ids = word_ids[size - 1 :]
            within_word = word_ids[: len(hashes)] == end_word_ids
            yield end_word_ids[within_word], (hashes[within_word] >> (64 - bits)).view(
                np.int64
            )


def _concat_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    return np.concatenate([data, np.full(_LANE, ord(" "), np.uint8)]), offsets


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))
