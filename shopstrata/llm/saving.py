"""Save and load a trained model's arrays as a Parquet table on any storage Spark supports."""

import io
from collections import defaultdict

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

_CHUNK_BYTES = 1 << 19


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write each array in NumPy's ``.npy`` format, split into chunks. Fails if ``path`` already exists."""
    rows = []
    for name, values in arrays.items():
        np.save(buffer := io.BytesIO(), values, allow_pickle=False)
        buffer.seek(0)
        while chunk := buffer.read(_CHUNK_BYTES):
            rows.append({"name": name, "number": len(rows), "chunk": chunk})
    spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load arrays written by :func:`save_arrays`. Pickle is disabled, so loading a model cannot run arbitrary code."""
    chunks_by_name = defaultdict(list)
    for row in spark.read.parquet(path).toArrow().sort_by("number").to_pylist():
        chunks_by_name[row["name"]].append(row["chunk"])
    return {
        name: np.load(io.BytesIO(b"".join(chunks)), allow_pickle=False)
        for name, chunks in chunks_by_name.items()
    }
