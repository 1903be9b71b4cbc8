"""Find exact and approximate matches of benchmark items in documents using pigeonhole filtering.

An item with an edit budget of ``k`` is indexed by ``k + 1`` non-overlapping pieces, so any match contains at
least one piece unchanged. Rare pieces are chosen, which avoids indexing a prefix shared by many items.
Exact piece hits are found by hash, and only the words around each hit are verified, using the
bit-parallel edit distance of Myers (1999). No match within the budget is missed.

An edit inserts, deletes or replaces one word. Case, punctuation and spacing are ignored, and words
are compared by 64-bit hashes. The documents are scanned in place and never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
)
from shopstrata.llm.batches import map_texts, to_struct_array, valid_text
from shopstrata.llm.rare_pieces import MAX_PIECE_WORDS, choose_pieces, hash_windows
from shopstrata.llm.words import split_normalised_words
from shopstrata.session import materialise

_LEAKS_SCHEMA = "array<struct<item_id: long, distance: int, item_words: int>>"
_FILTER_BITS = 24
# These two batch sizes only limit memory use; every hit is still verified.
_HITS_PER_BATCH = 1 << 18
_WORDS_PER_BATCH = 1 << 16


class _PieceIndex(NamedTuple):
    """Benchmark items as flattened word hashes, with their pieces sorted by hash key."""

    item_ids: np.ndarray
    item_bounds: np.ndarray
    item_words: np.ndarray
    budgets: np.ndarray
    keys: np.ndarray
    key_sizes: list[int]
    piece_items: np.ndarray
    piece_starts: np.ndarray
    #: Bitmap of key prefixes, which lets most windows skip the binary search.
    key_filter: np.ndarray

    def lengths(self, items: np.ndarray) -> np.ndarray:
        return self.item_bounds[items + 1] - self.item_bounds[items]

    def words_of(self, item: int) -> np.ndarray:
        return self.item_words[self.item_bounds[item] : self.item_bounds[item + 1]]


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    words_per_scan: int = 4_000_000,
) -> DataFrame:
    """Add a ``leaks`` column listing each item (``item_id``, ``distance``, ``item_words``) found in the text.

    ``benchmark`` must have ``item_id`` and ``text``. An item's edit budget is ``error_rate`` times its word
    count, rounded down, and ``distance`` is the minimum edit distance over all matches. The index is broadcast
    in shards of about ``words_per_scan`` words (60 MB); each additional shard costs one more scan.

    Null texts, empty texts and items without words never match, and long texts are not truncated.
    Rows are processed independently, so null or duplicate IDs do not matter. Benchmark items are
    deduplicated, and a null ``item_id`` is reported as null. Either table may be empty.
    """
    marked = docs.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    for shard_id, index in enumerate(
        _broadcast_indexes(benchmark, error_rate, words_per_scan)
    ):
        marked = materialise(marked, "leaks") if shard_id else marked
        marked = marked.withColumn(
            "leaks",
            F.concat(
                "leaks",
                map_texts(partial(_detect_leaks, index), _LEAKS_SCHEMA, valid_text()),
            ),
        )
    return marked.withColumn("leaks", F.sort_array("leaks"))


def mark_residual_leaks(
    docs: DataFrame,
    original_col: str,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    words_per_scan: int = 4_000_000,
) -> DataFrame:
    """Add a ``has_remnant`` flag for rows where trimming ``original_col`` to ``text`` left a partial leak.

    The flag is true if an item matches only the original text, as defined by :func:`mark_leaks`, but eight of its
    consecutive words remain in ``text``. It is false for null and unchanged texts, which are not searched.
    """
    before, after = (
        F.when(F.col(original_col) != F.col("text"), F.make_valid_utf8(name))
        for name in (original_col, "text")
    )
    marked = docs.withColumn("has_remnant", F.lit(False))
    for shard_id, index in enumerate(
        _broadcast_indexes(benchmark, error_rate, words_per_scan)
    ):
        marked = materialise(marked, "remnants") if shard_id else marked
        has_residual = map_texts(
            partial(_detect_residual_leaks, index), "boolean", before, after
        )
        marked = marked.withColumn("has_remnant", F.col("has_remnant") | has_residual)
    return marked


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Return one row per document and matched item, with ``doc_id`` and the fields from :func:`mark_leaks`."""
    marked = mark_leaks(docs.select("doc_id", "text"), benchmark, error_rate)
    return marked.select("doc_id", F.inline_outer("leaks")).dropna(subset="distance")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop rows in which :func:`mark_leaks` finds a benchmark item and return the rest unchanged."""
    marked = mark_leaks(
        docs.select("text", F.struct("*").alias("row")), benchmark, error_rate
    )
    return marked.filter("size(leaks) = 0").select("row.*")


def substring_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Two bit vectors hold the positive and negative vertical deltas of the current column of the edit
    distance matrix, one bit per pattern position, so a few integer operations advance the whole column.
    """
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_bit = len(pattern) - 1
    vert_pos = column_mask = (1 << len(pattern)) - 1
    vert_neg, distance = 0, len(pattern)
    min_distance = distance
    for symbol in text:
        matches = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        ) & column_mask
        horiz_pos = vert_neg | column_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        if (min_distance := min(min_distance, distance)) == 0:
            break
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & column_mask
        vert_neg = diag_zero & horiz_pos << 1
    return min_distance


def _hash_words(texts: pa.Array) -> pa.ListArray:
    words = split_normalised_words(texts)
    return to_list_array(words.hashes().view(np.int64), words.per_text)


def _broadcast_indexes(
    benchmark: DataFrame, error_rate: float, words_per_scan: int
) -> Iterator[Broadcast]:
    """Yield a broadcast tuple of :class:`_PieceIndex` fields for each shard of the benchmark."""
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items = benchmark.select(F.col("item_id").cast("long"), valid_text()).distinct()
    items = items.select(
        "item_id", map_texts(_hash_words, "array<long>", "text").alias("words")
    )
    items = materialise(items, "items").filter("size(words) > 0")
    num_shards = math.ceil(
        (items.agg(F.sum(F.size("words"))).first()[0] or 0) / words_per_scan
    )
    for shard_id in range(num_shards):
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(num_shards)) == shard_id
        )
        yield items.sparkSession.sparkContext.broadcast(
            tuple(_build_index(shard.toArrow(), error_rate))
        )


def _build_index(items: pa.Table, error_rate: float) -> _PieceIndex:
    words, lengths = flatten_lists(items["words"])
    words = words.view(np.uint64)
    bounds = sizes_to_offsets(lengths)
    budgets = np.floor(np.round(lengths * error_rate, 9)).astype(np.int64)
    positions, sizes = choose_pieces(words, lengths, budgets + 1)

    keys = np.empty(len(positions), np.uint64)
    key_sizes = np.unique(sizes).tolist()
    for size, windows in hash_windows(words, key_sizes):
        keys[sizes == size] = windows[positions[sizes == size]]
    key_filter = np.zeros(1 << _FILTER_BITS, bool)
    key_filter[keys >> (64 - _FILTER_BITS)] = True
    order = np.argsort(keys)
    ids = np.array(items["item_id"].to_pylist(), object)
    piece_items = np.searchsorted(bounds, positions[order], "right") - 1
    piece_starts = positions[order] - bounds[piece_items]
    return _PieceIndex(
        ids,
        bounds,
        words,
        budgets,
        keys[order],
        key_sizes,
        piece_items,
        piece_starts,
        key_filter,
    )


def _slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding each slice's last element, is below ``limit``."""
    return (
        slice(start, start + count)
        for start, count in zip(*find_runs(sizes_to_offsets(sizes)[:-1] // limit))
    )


def _find_piece_hits(
    hashes: np.ndarray, index: _PieceIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word positions paired with the indices of the pieces that start there."""
    hits = [np.empty((3, 0), np.int64)]
    for _, windows in hash_windows(hashes, index.key_sizes):
        positions = np.flatnonzero(
            index.key_filter[(windows >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        start, stop = (
            np.searchsorted(index.keys, windows[positions], side)
            for side in ("left", "right")
        )
        hits.append([positions, start, stop - start])
    hits = np.hstack(hits)
    positions, starts, counts = hits[:, np.argsort(hits[0])]
    for batch in _slice_by_size(counts, _HITS_PER_BATCH):
        yield np.repeat(positions[batch], counts[batch]), concat_ranges(
            starts[batch], counts[batch]
        )


def _find_candidate_regions(
    hashes: np.ndarray, bounds: np.ndarray, index: _PieceIndex
) -> Iterator[np.ndarray]:
    """Yield batches of (text, item, start word, end word) regions that cover every possible match.

    Each hit aligns its item with the text, and that span is padded by the edit budget. Overlapping regions are merged.
    """
    for positions, pieces in _find_piece_hits(hashes, index):
        rows = np.searchsorted(bounds, positions, "right") - 1
        items = index.piece_items[pieces]
        aligned_starts = positions - index.piece_starts[pieces]
        order = np.lexsort((aligned_starts, items, rows))
        rows = rows[order]
        items = items[order]
        aligned_starts = aligned_starts[order]

        starts = np.maximum(aligned_starts - index.budgets[items], bounds[rows])
        ends = np.minimum(
            aligned_starts + index.lengths(items) + index.budgets[items],
            bounds[rows + 1],
        )
        run_starts, run_sizes = find_runs(
            rows, items, np.cumsum(starts > np.roll(ends, 1))
        )
        regions = np.column_stack(
            [
                rows[run_starts],
                items[run_starts],
                starts[run_starts],
                ends[run_starts + run_sizes - 1],
            ]
        )
        word_counts = regions[:, 3] - regions[:, 2] + index.lengths(regions[:, 1])
        yield from (
            regions[batch] for batch in _slice_by_size(word_counts, _WORDS_PER_BATCH)
        )


def _filter_by_word_overlap(
    regions: np.ndarray, hashes: np.ndarray, index: _PieceIndex
) -> np.ndarray:
    """Keep regions whose missing item words fit the edit budget. Hash collisions may let a few others through."""
    _, items, region_starts, region_ends = regions.T
    bits = int(16 * (region_ends - region_starts).sum() + 1).bit_length()

    def hash_to_buckets(
        words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        salted = words[concat_ranges(starts, sizes)] + sizes_to_segment_ids(sizes).view(
            np.uint64
        )
        return (salted * GOLDEN_GAMMA >> (64 - bits)).view(np.int64)

    seen = np.zeros(1 << bits, bool)
    lengths = index.lengths(items)
    seen[hash_to_buckets(hashes, region_starts, region_ends - region_starts)] = True
    overlap = np.add.reduceat(
        seen[hash_to_buckets(index.item_words, index.item_bounds[items], lengths)],
        sizes_to_offsets(lengths)[:-1],
    )
    return regions[lengths - overlap <= index.budgets[items]]


def _compute_edit_distances(
    texts: pa.Array, index: _PieceIndex
) -> dict[tuple[int, int], int]:
    """Return the minimum edit distance for each (text, item) pair that matches within the edit budget."""
    words = split_normalised_words(texts)
    min_distances = {}
    hashes = words.hashes()
    for regions in _find_candidate_regions(hashes, words.bounds, index):
        for row, item, start, end in _filter_by_word_overlap(
            regions, hashes, index
        ).tolist():
            distance = substring_distance(
                index.words_of(item).tolist(), hashes[start:end].tolist()
            )
            if distance <= min_distances.get((row, item), index.budgets[item]):
                min_distances[row, item] = distance
    return min_distances


def _detect_leaks(shared: Broadcast, texts: pa.Array) -> pa.ListArray:
    index = _PieceIndex(*shared.value)
    matches = sorted(
        (*pair, distance)
        for pair, distance in _compute_edit_distances(texts, index).items()
    )
    rows, items, distances = np.array(matches, np.int32).reshape(-1, 3).T.copy()
    ids = pa.array(index.item_ids[items], pa.int64())
    lengths = index.lengths(items).astype(np.int32)
    leaks = to_struct_array(item_id=ids, distance=distances, item_words=lengths)
    return to_list_array(leaks, np.bincount(rows, minlength=len(texts)))


def _detect_residual_leaks(
    shared: Broadcast, before: pa.Array, after: pa.Array
) -> pa.Array:
    index = _PieceIndex(*shared.value)
    has_residual = np.zeros(len(before), bool)
    for row, item in (
        _compute_edit_distances(before, index).keys()
        - _compute_edit_distances(after, index).keys()
    ):
        sequences = (
            index.words_of(item),
            split_normalised_words(after.slice(row, 1)).hashes(),
        )
        item_windows, text_windows = (
            dict(hash_windows(words, [MAX_PIECE_WORDS]))[MAX_PIECE_WORDS]
            for words in sequences
        )
        has_residual[row] |= np.isin(item_windows, text_windows).any()
    return pa.array(has_residual)
