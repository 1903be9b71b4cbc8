"""Run numpy code over text columns in slices of bounded size."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.arrays import sizes_to_offsets, find_runs
from shopstrata.llm.words import raw_bytes
from shopstrata.operators.joins import unique_column_name

_WHITE_SPACE = re.compile(rb"[\t-\r ]")
_CHARACTER_START = re.compile(rb"[^\x80-\xbf]")


def slice_by_bytes(
    texts: pa.Array, *other_columns: pa.Array, size: int = 1 << 20
) -> Iterator[list[pa.Array]]:
    """Slice equal-length columns so that each slice's texts, excluding its last one, fit in ``size`` bytes."""
    _release_unused_memory()
    return _iter_slices(texts, other_columns, size)


def pieces(
    texts: pa.Array, size: int, cut_words: bool = False
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Like :func:`slice_by_bytes`, but split long texts into chunks, each paired with its source row index.

    A chunk ends at the first ASCII whitespace after ``size`` bytes. With ``cut_words``, a chunk that would reach
    twice that size ends at a character boundary instead. Nulls are treated as empty strings.
    """
    data, offsets = raw_bytes(texts.fill_null(""))
    long_spans = (
        offsets[row : row + 2] for row in np.flatnonzero(np.diff(offsets) > size)
    )
    splits = [
        offset
        for start, stop in long_spans
        for offset in _find_split_offsets(data, start, stop, size, cut_words)
    ]
    insert_at = np.searchsorted(offsets, splits, "right")
    row_ids = np.insert(np.arange(len(texts)), insert_at, insert_at - 1)
    chunk_offsets = np.insert(offsets, insert_at, splits)
    chunks = pa.StringArray.from_buffers(
        len(row_ids), pa.py_buffer(chunk_offsets.astype(np.int32)), pa.py_buffer(data)
    )
    return (
        (batch, batch_row_ids.to_numpy())
        for batch, batch_row_ids in _iter_slices(chunks, [pa.array(row_ids)], size)
    )


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *other_columns: Column | str,
    size: int = 1 << 20,
) -> Column:
    """Apply ``func`` to each slice of the given columns as an Arrow UDF. No other column leaves the JVM."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*batch) for batch in slice_by_bytes(*columns, size=size)]
        )

    return F.arrow_udf(apply_to_slices, return_type)(text, *other_columns)


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8("text").alias("text")


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column of the same name."""
    temp_name = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_name, struct)
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def _iter_slices(
    texts: pa.Array, other_columns: Sequence[pa.Array], size: int
) -> Iterator[list[pa.Array]]:
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    for start, num_rows in zip(*find_runs(byte_offsets // size)):
        yield [column.slice(start, num_rows) for column in (texts, *other_columns)]


def _find_split_offsets(
    data: np.ndarray, start: int, stop: int, size: int, cut_words: bool
) -> Iterator[int]:
    while start + size < stop:
        limit = min(start + 2 * size, stop) if cut_words else stop
        match = _WHITE_SPACE.search(data, start + size, limit)
        if not match and limit < stop:
            match = _CHARACTER_START.search(data, start + size, stop)
        if not match:
            return
        yield (start := match.start())


def _release_unused_memory() -> None:
    """Release allocator memory left over from earlier batches, and let this batch's slices reuse allocations.

    Workers are reused across tasks and would otherwise retain the peak memory of both the Arrow and numpy
    allocators. Within a batch, glibc retains twice the size of the largest freed block (of up to 32 MB), hence
    the dummy allocation. Without it, page faults take longer than the computation. The block is never accessed.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    np.empty(31 << 20, np.uint8)
