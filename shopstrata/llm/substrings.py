"""Remove substrings that already appear in an earlier document, found by iteratively doubling the window length.

A window of words can only be a duplicate if the shorter windows inside it are. Short windows are therefore
compared first, and only those shared with another document are extended to twice their length and compared
again (13, 25 and 50 words for a window of 50), until no candidates remain.

The first level does not need to compare every short window. Each full window uses its minimizer, the
short window inside it with the smallest hash, as a seed. Identical windows pick the same seed, so no duplicate
is missed. Adjacent windows usually do too, so only about one row in twenty is shuffled.

The texts are shuffled once, into buckets that every level joins without reshuffling them. Windows are compared
by 96 bits of their hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm.arrays import (
    to_list_array,
    combine_hashes,
    flatten_lists,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
)
from shopstrata.llm.batches import (
    map_texts,
    slice_by_bytes,
    to_struct_array,
    expand_struct,
)
from shopstrata.llm.words import Words, split_at_white_space
from shopstrata.operators.joins import unique_column_name, union_all
from shopstrata.session import materialise, materialise_bucketed

_LEVELS_BELOW_WINDOW = 2
# A span of consecutive window starts (the "stretch" column) is packed into one integer: its length in
# these low bits and the index of its first word above them.
_SIZE_BITS = 32
_OCCURRENCES_SCHEMA = "hash long, check int, owner long, variant int, stretch long, role int, period long, times long"
# A document's role for a given window: the only document containing it, the first of several, or a later one.
_ALONE, _SOURCE, _COPY = range(3)
_WINDOW_CACHE_SIZE = 1 << 17


def remove_repeats(
    docs: DataFrame, window: int = 50, keep_as: str | None = None
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation; windows are matched on the original
    input. Every row is returned with its remaining ``text`` plus ``n_words``, ``n_removed`` and
    ``removed_spans`` (``start`` and ``words``), which overwrite columns of the same name. Whitespace after a removed
    word is removed too; all other bytes are preserved. ``keep_as`` names a column for the original text.

    Null, empty and short texts are unchanged, and long texts are processed in full. Rows with the same id are
    not deduplicated against each other, so duplicate rows get identical results. A row with a null id is neither
    modified nor matched against. Empty input returns no rows.
    """
    corpus = _Corpus(docs, window)
    shared_spans = next(
        level
        for length, level, is_last in corpus.levels()
        if is_last or length == window
    )
    spans_col = unique_column_name(corpus.rows, "stretches")
    annotated = corpus.attach(shared_spans, "copied", spans_col, "left")
    annotated = annotated.withColumn(keep_as, F.col("text")) if keep_as else annotated
    result_schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, words: long>>"
    result = map_texts(
        partial(_remove_spans, window=window), result_schema, "text", spans_col
    )
    return expand_struct(annotated, result).drop(spans_col, *corpus.keys)


def longest_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Add ``longest_repeat``: the longest length (``window`` times a power of two) shared with another id.

    The length doubles until no candidates remain. A row that shares no full window gets 0; edge cases
    are handled as in :func:`remove_repeats`.
    """
    corpus = _Corpus(docs.drop("longest_repeat"), window)
    levels = (
        level.withColumn("words", F.lit(length * (length >= window)))
        for length, level, _ in corpus.levels()
    )
    longest = (
        union_all(levels).groupBy("owner", "variant").agg(F.max("words").alias("words"))
    )
    annotated = corpus.attach(longest, "words", "longest_repeat", "left").drop(
        *corpus.keys
    )
    return annotated.withColumn(
        "longest_repeat", F.coalesce("longest_repeat", F.lit(0))
    )


class _Corpus:
    """Documents bucketed by id (``owner``) and a checksum (``variant``) that distinguishes texts with the same id."""

    def __init__(self, docs: DataFrame, window: int):
        if window < 1:
            raise ValueError("A window needs at least one word.")
        self.window = window
        self.keys = [
            unique_column_name(docs, "owner"),
            unique_column_name(docs, "variant"),
        ]
        doc_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
        keyed = docs.withColumns(
            dict(zip(self.keys, [doc_id, F.hash("text", F.isnull("doc_id"))]))
        )
        self.rows = materialise_bucketed(keyed, self.keys, "documents")

    def attach(self, level: DataFrame, column: str, alias: str, how: str) -> DataFrame:
        return self.rows.join(
            level.select("owner", "variant", column).toDF(*self.keys, alias),
            self.keys,
            how,
        )

    def levels(self) -> Iterator[tuple[int, DataFrame, bool]]:
        """Yield each level's window length, its shared spans, and whether it is empty and therefore the last."""
        window_lengths = _candidate_window_lengths(self.window)
        length, candidates = window_lengths[0], self.rows.filter(
            "doc_id IS NOT NULL"
        ).select("text", *self.keys)
        spans_col = unique_column_name(self.rows, "stretches")
        while True:
            occurrences = candidates.mapInArrow(
                partial(_emit_occurrences, length=length, window=self.window),
                _OCCURRENCES_SCHEMA,
            )
            level = materialise(_find_shared_spans(occurrences), "repeats")
            yield length, level, (is_last := level.isEmpty())
            if is_last:
                return
            length = next(
                (next_length for next_length in window_lengths if next_length > length),
                2 * length,
            )
            candidates = self.attach(level, "shared", spans_col, "inner").select(
                "text", *self.keys, spans_col
            )


def _find_shared_spans(occurrences: DataFrame) -> DataFrame:
    """Collect each document's spans whose window appears under another id (``shared``) or a smaller id (``copied``)."""
    by_hash = Window.partitionBy("hash", "check")
    doc_id = F.col("owner")
    # Duplicates resolved map-side are missing from the hash group; only their source's role shows they exist.
    has_duplicates = (doc_id < F.max(doc_id).over(by_hash)) | (
        F.max("role").over(by_hash) != _ALONE
    )
    role = F.when(doc_id > F.min(doc_id).over(by_hash), _COPY).when(
        has_duplicates, _SOURCE
    )
    matches = occurrences.withColumn("role", F.greatest("role", role)).filter(
        F.col("role") != _ALONE
    )
    return (
        matches.repartition("owner", "variant")
        .withColumn(
            "stretch",
            F.explode(
                F.expr("sequence(stretch, stretch + period * (times - 1), period)")
            ),
        )
        .groupBy("owner", "variant")
        .agg(
            F.collect_list("stretch").alias("shared"),
            F.collect_list(F.when(F.col("role") == _COPY, F.col("stretch"))).alias(
                "copied"
            ),
        )
    )


def _doubling_lengths(length: int) -> list[int]:
    """Return lengths from 1 to ``length``, where each is half the next, rounded up."""
    return [1] if length == 1 else [*_doubling_lengths((length + 1) // 2), length]


def _candidate_window_lengths(window: int) -> list[int]:
    return _doubling_lengths(window)[-1 - _LEVELS_BELOW_WINDOW :]


def _window_starts(words: Words, stretches: pa.Array) -> np.ndarray:
    """Expand packed spans into ascending word indices within the batch."""
    packed, spans_per_text = flatten_lists(stretches)
    packed = np.sort(
        packed + (np.repeat(words.bounds[:-1], spans_per_text) << _SIZE_BITS)
    )
    return concat_ranges(packed >> _SIZE_BITS, packed & ((1 << _SIZE_BITS) - 1))


class _MinOwnerCache:
    """Fixed-size, per-task cache of the smallest document id seen for windows shared by several documents.

    A slot collision can evict a window. Its next occurrence is then compared in the shuffle instead, so
    the cache only affects skew, never the result.
    """

    def __init__(self):
        self._slots = np.full((_WINDOW_CACHE_SIZE, 3), np.iinfo(np.int64).max)

    def meet(
        self,
        hashes: np.ndarray,
        checksums: np.ndarray,
        min_ids: np.ndarray,
        max_ids: np.ndarray,
    ) -> np.ndarray:
        """Update the cache with the id range of each distinct window in a chunk and return the smallest ids seen."""
        slots = hashes & (_WINDOW_CACHE_SIZE - 1)
        cached_hashes, cached_checksums, cached_ids = self._slots.take(slots, axis=0).T
        is_hit = (cached_hashes == hashes) & (cached_checksums == checksums)
        min_ids = np.where(is_hit, np.minimum(min_ids, cached_ids), min_ids)
        to_cache = np.flatnonzero(is_hit | (min_ids < max_ids))
        to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
        self._slots[slots[to_cache]] = np.column_stack(
            [hashes[to_cache], checksums[to_cache], min_ids[to_cache]]
        )
        return min_ids


def _emit_occurrences(
    batches: Iterator[pa.RecordBatch], length: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each window of ``length`` words that represents a span of remaining candidates."""
    cache = _MinOwnerCache()
    for batch in batches:
        for texts, doc_ids, variants, *candidate_spans in slice_by_bytes(
            *batch.columns
        ):
            words = split_at_white_space(texts)
            if candidate_spans:
                starts = _window_starts(words, *candidate_spans)
            else:
                starts = concat_ranges(
                    words.bounds[:-1], np.maximum(words.per_text - window + 1, 0)
                )
            if length > window:
                starts = starts[np.isin(starts + length // 2, starts)]
            if not len(starts):
                continue

            hashes = {1: words.hashes()}
            for half_len, full_len in zip(
                _doubling_lengths(length), _doubling_lengths(length)[1:]
            ):
                hashes[full_len] = combine_hashes(
                    hashes[half_len][: half_len - full_len],
                    hashes[half_len][full_len - half_len :],
                )
            seeds = (
                _extend_seeds(hashes, starts, length, window)
                if length < window
                else starts
            )
            run_starts, run_lengths = find_runs(seeds, starts - np.arange(len(starts)))
            starts = starts[run_starts]
            seeds = seeds[run_starts]
            text_indices = sizes_to_segment_ids(words.per_text)[starts]
            yield _preaggregate_occurrences(
                cache,
                hash=hashes[length][seeds].view(np.int64),
                check=hashes[(length + 1) // 2][seeds].astype(np.int32),
                owner=doc_ids.to_numpy()[text_indices],
                variant=variants.to_numpy()[text_indices],
                stretch=(starts - words.bounds[text_indices]) << _SIZE_BITS
                | run_lengths,
            )


def _extend_seeds(
    hashes: dict[int, np.ndarray], starts: np.ndarray, length: int, window: int
) -> np.ndarray:
    """Return the start of each full window's seed after extending it to ``length``, to the right where it fits."""
    window_lengths = _candidate_window_lengths(window)
    index_mask = np.uint64((1 << _SIZE_BITS) - 1)
    rolling_min = hashes[window_lengths[0]] & ~index_mask | np.arange(
        len(hashes[window_lengths[0]]), dtype=np.uint64
    )
    rolling_lengths = _doubling_lengths(window - window_lengths[0] + 1)
    for half_len, full_len in zip(rolling_lengths, rolling_lengths[1:]):
        rolling_min = np.minimum(
            rolling_min[: half_len - full_len], rolling_min[full_len - half_len :]
        )
    seeds = (rolling_min[starts] & index_mask).view(np.int64)
    for half_len, full_len in zip(
        window_lengths, window_lengths[1 : window_lengths.index(length) + 1]
    ):
        seeds = np.where(
            seeds + full_len <= starts + window,
            seeds,
            np.maximum(seeds + half_len - full_len, starts),
        )
    return seeds


def _preaggregate_occurrences(
    cache: _MinOwnerCache, **occurrences: np.ndarray
) -> pa.RecordBatch:
    """Pre-aggregate occurrences map-side so that common passages do not become hot keys.

    Only the smallest document id the task has seen for a window is keyed by the window's hash. Larger ids
    are known duplicates: their adjacent spans are merged and keyed by their own id instead. If the
    representative document repeats the window at regular intervals, those occurrences collapse into one
    row with their count in ``times``.
    """
    order = np.lexsort((occurrences["check"], occurrences["hash"]))
    run_starts, run_lengths = find_runs(
        occurrences["hash"][order], occurrences["check"][order]
    )
    sorted_ids = occurrences["owner"][order]
    is_duplicate, is_source = np.empty((2, len(order)), bool)
    min_ids = np.minimum.reduceat(sorted_ids, run_starts)
    max_ids = np.maximum.reduceat(sorted_ids, run_starts)
    min_ids = cache.meet(
        occurrences["hash"][order[run_starts]],
        occurrences["check"][order[run_starts]],
        min_ids,
        max_ids,
    )
    is_duplicate[order] = sorted_ids > np.repeat(min_ids, run_lengths)
    is_source[order] = sorted_ids < np.repeat(max_ids, run_lengths)

    order = order[~is_duplicate[order]]
    periods = np.diff(occurrences["stretch"][order], prepend=0)
    run_starts, repeat_counts = find_runs(
        periods, *(occurrences[name][order] for name in ("hash", "check", "variant"))
    )
    text_order = np.argsort(order[run_starts])
    run_starts, repeat_counts = run_starts[text_order], repeat_counts[text_order]
    representatives = {
        name: values[order[run_starts]] for name, values in occurrences.items()
    } | {
        "role": np.where(is_source[order[run_starts]], _SOURCE, _ALONE).astype(
            np.int32
        ),
        "period": periods[run_starts] * (repeat_counts > 1),
        "times": repeat_counts,
    }

    doc_ids, variants, spans = (
        occurrences[name][is_duplicate] for name in ("owner", "variant", "stretch")
    )
    starts = spans >> _SIZE_BITS
    offsets = sizes_to_offsets(spans & ((1 << _SIZE_BITS) - 1))
    run_starts, span_counts = find_runs(doc_ids, variants, starts - offsets[:-1])
    duplicates = {
        "hash": doc_ids[run_starts],
        "check": variants[run_starts],
        "owner": doc_ids[run_starts],
        "variant": variants[run_starts],
        "stretch": starts[run_starts] << _SIZE_BITS
        | offsets[run_starts + span_counts] - offsets[run_starts],
        "role": np.full(len(run_starts), _COPY, np.int32),
        "period": np.zeros_like(run_starts),
        "times": np.ones_like(run_starts),
    }
    return pa.concat_batches(
        [pa.record_batch(representatives), pa.record_batch(duplicates)]
    )


def _remove_spans(texts: pa.Array, stretches: pa.Array, window: int) -> pa.StructArray:
    words = split_at_white_space(texts)
    starts = np.unique(_window_starts(words, stretches))
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    run_starts, run_lengths = find_runs(
        text_indices, np.cumsum(np.diff(starts, prepend=0) > window)
    )
    span_starts = starts[run_starts]
    span_stops = starts[run_starts + run_lengths - 1] + window
    text_indices = text_indices[run_starts]

    # Each text is followed by one padding space, which is also removed.
    text_ends = words.text_offsets[1:] - 1
    removed_bytes = (
        np.minimum(
            np.append(words.starts, len(words.data))[span_stops],
            text_ends[text_indices],
        )
        - words.starts[span_starts]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[span_starts], removed_bytes)] = keep_mask[
        text_ends
    ] = False
    sum_per_text = partial(np.bincount, text_indices, minlength=len(texts))
    offsets = sizes_to_offsets(
        np.diff(words.text_offsets) - 1 - sum_per_text(removed_bytes).astype(np.int64)
    )
    cleaned_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[keep_mask])
    )
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts.cast(texts.type), texts),
        n_words=words.per_text,
        n_removed=sum_per_text(span_stops - span_starts).astype(np.int64),
        removed_spans=to_list_array(
            to_struct_array(
                start=span_starts - words.bounds[text_indices],
                words=span_stops - span_starts,
            ),
            sum_per_text(),
        ),
    )
