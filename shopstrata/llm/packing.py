"""Pack tokenised documents into context windows of near-equal length using Karmarkar-Karp differencing.

Chain the three steps to build training sequences: ``assemble_sequences(place(split_into_pieces(docs, ...)))``.
A document is split only if it is longer than a window, or if packing whole documents would need too much
padding. Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from shopstrata.llm.batches import slice_by_bytes, valid_text
from shopstrata.llm.tokens import ID_TYPE, Encoder
from shopstrata.operators.joins import lookup_join, unique_column_name
from shopstrata.session import materialise

# Pools of very short documents are sized by piece count rather than token count.
_PIECES_PER_WINDOW = 64

#: A window's total length and the indices of its pieces.
Window = tuple[int, list[int]]


class Part(NamedTuple):
    """A slice of the piece at index ``position``: ``length`` tokens starting at offset ``skip``."""

    position: int
    skip: int
    length: int


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split the result every ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``, ``ids``
    and their checksum ``ids_crc32``. Null or empty text produces only ``eos_id``, and long text is encoded
    whole. Every row is a separate document, even with a null or duplicate id. Other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        encode = tokenizer_broadcast.value["encoder"]
        for batch in batches:
            text_slices, doc_id_slices = zip(*slice_by_bytes(*batch.columns))
            for doc_ids, (token_ids, offsets) in zip(
                doc_id_slices, encode(text_slices)
            ):
                yield _build_piece_batch(
                    doc_ids,
                    np.insert(token_ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select(valid_text(), F.col("doc_id").cast("long"))
    pieces = texts.mapInArrow(
        tokenise_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def place(
    pieces: DataFrame,
    capacity: int = 4096,
    windows_per_pool: int = 1024,
    max_padding_ratio: float = 0.01,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    ``pieces`` needs ``doc_id``, ``start`` and ``length``. Rows are hash-partitioned into pools of about
    ``windows_per_pool`` windows, which mixes the sources and makes the layout independent of input order.
    Heavily duplicated pieces are partitioned by row id instead, to avoid skewed pools.

    Each pool is packed by :func:`fill_windows` using only the lengths. A piece that it splits is returned as
    several rows, each with its own ``start`` and ``length``, plus ``ids`` and ``ids_crc32`` if present.
    Other columns are unchanged. Token ids of unsplit pieces are shuffled only if they are read downstream.

    Sequence ids are unique but not consecutive. Ties in length are broken by id and start. Empty input gives
    an empty result, and a piece longer than ``capacity`` raises ``ValueError``.
    """
    pieces, row_id_col = pieces.drop("sequence_id", "offset"), unique_column_name(
        pieces, "row"
    )
    materialised = materialise(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()),
        "pieces",
        compression="zstd",
    )
    piece_metadata = materialised.select(
        "doc_id", "start", "length", F.col(row_id_col).alias("row")
    )
    layout = materialise(
        _plan_layout(piece_metadata, capacity, windows_per_pool, max_padding_ratio),
        "layout",
    )

    placement_col = unique_column_name(materialised, "spot")
    placement = F.col(placement_col)
    layouts = (layout.filter("NOT cut"), materialise(layout.filter("cut"), "cuts"))
    unsplit, parts = (
        materialised.join(
            df.select("row", F.struct("*")).toDF(row_id_col, placement_col), row_id_col
        )
        for df in layouts
    )
    parts = parts.withColumns(
        {"start": F.col("start") + placement.skip, "length": placement.length}
    )
    if ("ids", "binary") in pieces.dtypes:
        byte_offset, byte_length = (
            num_tokens.cast("int") * ID_TYPE.itemsize
            for num_tokens in (placement.skip, placement.length)
        )
        parts = parts.withColumn(
            "ids", F.substring("ids", byte_offset + 1, byte_length)
        )
        parts = (
            parts.withColumn("ids_crc32", F.crc32("ids"))
            if "ids_crc32" in pieces.columns
            else parts
        )
    return (
        unsplit.union(parts)
        .withColumns({"sequence_id": placement.sequence_id, "offset": placement.offset})
        .drop(row_id_col, placement_col)
    )


def _plan_layout(
    pieces: DataFrame, capacity: int, windows_per_pool: int, max_padding_ratio: float
) -> DataFrame:
    """Compute the sequence id and offset of each ``row``, or of each of its parts if it is split (``cut``)."""
    num_pieces, num_tokens, max_length = (
        pieces.agg(F.count("*"), F.sum("length"), F.max("length")).fillna(0).first()
    )
    if max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit a window of {capacity}."
        )
    num_pools = max(
        1,
        math.ceil(
            max(num_tokens / capacity, num_pieces / _PIECES_PER_WINDOW)
            / windows_per_pool
        ),
    )

    keyed = pieces.withColumn("key", F.xxhash64("doc_id", "start"))
    hot_keys = materialise(
        keyed.groupBy("key").count().filter(F.col("count") > _PIECES_PER_WINDOW),
        "repeated",
    )
    keyed = lookup_join(keyed, hot_keys, "key", "left", spread_by="row")
    pooled = keyed.withColumn(
        "pool", F.expr(f"int(pmod(if(count IS NULL, key, xxhash64(row)), {num_pools}))")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        windows = fill_windows(pool["length"].to_pylist(), capacity, max_padding_ratio)
        (positions, skips, lengths), part_counts = np.concatenate(windows).T, np.array(
            list(map(len, windows))
        )
        offsets = sizes_to_offsets(lengths)
        placements = {
            "row": pool["row"].take(positions),
            "cut": lengths < pool["length"].to_numpy()[positions],
            "skip": skips,
            "length": lengths,
            "sequence_id": sizes_to_segment_ids(part_counts) * num_pools
            + pool["pool"][0].as_py(),
            "offset": offsets[:-1]
            - np.repeat(offsets[sizes_to_offsets(part_counts)[:-1]], part_counts),
        }
        return pa.table(placements)

    grouped = pooled.repartitionById(num_pools, "pool").groupBy("pool")
    return grouped.applyInArrow(
        pack_pool,
        "row long, cut boolean, skip long, length long, sequence_id long, offset long",
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded length ``tokens`` and ordered ``pieces``.

    The ids are padded to ``capacity`` with ``pad_id``, unless the token count is a power of two.
    """
    piece = F.struct("offset", "doc_id", "start", "length")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    padded = F.rpad(
        "ids", capacity * ID_TYPE.itemsize, F.lit(ID_TYPE.type(pad_id).tobytes())
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("tokens") == 1, F.col("ids")).otherwise(padded)
    )


def fill_windows(
    lengths: Sequence[int], capacity: int, max_padding_ratio: float
) -> list[list[Part]]:
    """Pack pieces into windows of ``capacity``, keeping total padding within ``max_padding_ratio`` or under one window.

    Pieces stay whole if :func:`pack_whole_pieces` meets that limit. Otherwise the window count is capped at
    what the limit allows. Each window's overflow is split off its longest piece and redistributed over the
    trimmed windows by differencing, until no window overflows. A ratio of 1 disables splitting.
    """
    fractional_windows = sum(lengths) / capacity
    max_windows = (
        max(
            math.ceil(fractional_windows),
            math.floor(fractional_windows / (1 - max_padding_ratio)),
        )
        if max_padding_ratio < 1
        else len(lengths)
    )
    parts, windows = [
        Part(position, 0, length) for position, length in enumerate(lengths)
    ], partition_by_differencing(lengths, max_windows)
    if (
        windows[-1][0] <= capacity
        and len(unsplit_windows := pack_whole_pieces(lengths, capacity)) <= max_windows
    ):
        return [[parts[index] for index in indices] for indices in unsplit_windows]

    while windows[-1][0] > capacity:
        # The first overflow part to be placed fits in the smallest window, so each iteration reduces the overflow.
        free_space, num_placed = capacity - windows[0][0], len(parts)
        for total, indices in windows:
            while total > capacity:
                longest_index = max(indices, key=lambda index: parts[index].length)
                position, skip, length = parts[longest_index]
                split_length = min(total - capacity, free_space, length)
                parts[longest_index], total = (
                    Part(position, skip, length - split_length),
                    total - split_length,
                )
                parts.append(Part(position, skip + length - split_length, split_length))
        trimmed = [(min(total, capacity), indices) for total, indices in windows]
        windows = partition_by_differencing(
            [part.length for part in parts[num_placed:]], max_windows, trimmed
        )
    return [
        [parts[index] for index in indices if parts[index].length]
        for _, indices in windows
    ]


def pack_whole_pieces(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Group piece indices into windows of at most ``capacity`` tokens using :func:`partition_by_differencing`.

    The window count is found by exponential search: start at the lower bound given by the total length,
    increase in doubling steps until no window overflows, then binary search the last step.
    """
    infeasible_count = math.ceil(sum(lengths) / capacity) - 1
    step = 1
    while (windows := partition_by_differencing(lengths, infeasible_count + step))[-1][
        0
    ] > capacity:
        infeasible_count = infeasible_count + step
        step = 2 * step
    while step := step // 2:
        if (candidate := partition_by_differencing(lengths, infeasible_count + step))[
            -1
        ][0] > capacity:
            infeasible_count += step
        else:
            windows = candidate
    return [indices for _, indices in windows]


def partition_by_differencing(
    lengths: Sequence[int], num_windows: int, initial_windows: Sequence[Window] = ()
) -> list[Window]:
    """Partition lengths into at most ``num_windows`` windows, returned as (total, indices) in ascending order.

    Uses multiway differencing. Each length starts as its own partial partition. The two partitions with the
    largest spread are merged, pairing the largest window of one with the smallest of the other, until one
    remains. A partition is a heap of only its non-empty windows, so merge cost is bounded by the smaller side.

    ``initial_windows`` is an extra partition of ``num_windows`` windows. Indices for ``lengths`` continue after its own.
    """
    indexed_lengths = enumerate(
        lengths, sum(len(indices) for _, indices in initial_windows)
    )
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in indexed_lengths
    ]
    if initial_windows := sorted(initial_windows):
        partitions.append(
            (
                initial_windows[0][0] - initial_windows[-1][0],
                -1,
                initial_windows[-1][0],
                initial_windows,
            )
        )
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_ids, max_totals, heaps = zip(
            heapq.heappop(partitions), heapq.heappop(partitions)
        )
        max_total, (smaller, larger) = max(max_totals), sorted(heaps, key=len)
        smallest_windows = [
            heapq.heappop(larger)
            for _ in range(len(smaller) + len(larger) - num_windows)
        ]
        for total, indices in sorted(smaller):
            other_total, other_indices = (
                smallest_windows.pop() if smallest_windows else (0, [])
            )
            other_indices += indices
            heapq.heappush(larger, (total + other_total, other_indices))
            max_total = max(max_total, total + other_total)
        spread = max_total - (larger[0][0] if len(larger) == num_windows else 0)
        heapq.heappush(partitions, (-spread, min(partition_ids), max_total, larger))
    return sorted(partitions[0][-1])


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-doc_tokens // capacity)
    doc_indices = sizes_to_segment_ids(pieces_per_doc)
    starts = concat_ranges(np.zeros_like(pieces_per_doc), pieces_per_doc) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    token_ids = to_binary_array(token_ids, lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": token_ids,
        }
    )
