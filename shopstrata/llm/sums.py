"""Sum dense vectors from many tasks on the executors, so that only the result is collected to the driver."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "row long, start long, addend binary"

_BLOCK_SIZE = 4096


def split_into_blocks(row: int, vector: np.ndarray) -> pa.RecordBatch:
    """Split one task's partial sum for a matrix row into blocks, skipping all-zero blocks."""
    vector = vector.ravel().astype(np.float32, copy=False)
    blocks = {
        start: vector[start : start + _BLOCK_SIZE]
        for start in range(0, len(vector), _BLOCK_SIZE)
    }
    return _to_record_batch(
        [
            (row, start, block.tobytes())
            for start, block in blocks.items()
            if block.any()
        ]
    )


def collect_sums(blocks: DataFrame, num_rows: int, num_cols: int) -> np.ndarray:
    """Reduce the partial sums to a matrix. Each block is summed as a stream, however many tasks contribute to it."""
    sorted_blocks = blocks.repartition("row", "start").sortWithinPartitions(
        "row", "start"
    )
    sums = np.zeros((num_rows, num_cols), np.float32)
    for row, start, block in _iter_blocks(
        sorted_blocks.mapInArrow(_sum_blocks, BLOCK_SCHEMA).toArrow().to_batches()
    ):
        sums[row, start : start + _BLOCK_SIZE] = block
    return sums


def _to_record_batch(blocks: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    block_type = pa.struct(
        [("row", pa.int64()), ("start", pa.int64()), ("addend", pa.binary())]
    )
    return pa.RecordBatch.from_struct_array(pa.array(blocks, block_type))


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for row, start, block in zip(*batch.columns):
            yield row.as_py(), start.as_py(), np.frombuffer(
                block.as_buffer(), np.float32
            )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (row, start), blocks in groupby(_iter_blocks(batches), itemgetter(0, 1)):
        total = sum(block.astype(np.float64) for _, _, block in blocks)
        yield _to_record_batch([(row, start, total.astype(np.float32).tobytes())])
