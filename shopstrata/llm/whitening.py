"""Whiten embeddings: project them onto their principal components, each scaled to unit variance.

Values are quantised to integer *levels* so that the scatter matrix can be accumulated exactly. This makes it
independent of row order and partitioning, and avoids catastrophic cancellation when the mean is large and the
variance small. :mod:`shopstrata.llm.eigen` computes the eigendecomposition. Fitting never shuffles the vectors:
only sums are shuffled and collected, and their number depends only on the dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm.arrays import to_list_array, flatten_lists
from shopstrata.llm.batches import to_struct_array, expand_struct
from shopstrata.llm.eigen import largest_eigenpairs
from shopstrata.llm.saving import load_arrays, save_arrays

_MAX_LEVEL = 2.0**61
# Doubles have 53 bits of precision, so limb products can be summed exactly over this many rows.
_LIMB_BITS, _ROWS_AT_ONCE = 21, 1 << 11
# Arbitrary-precision sums are shuffled as digits, which Spark can add across billions of tasks without overflow.
_DIGIT_BITS = 30


class QuantisationGrid(NamedTuple):
    """Maps each value ``c`` of a vector of length ``dimensions`` to the level ``floor(scale * c) + zero_point``."""

    dimensions: int
    scale: int
    zero_point: int

    def levels(self, embeddings: pa.Array) -> np.ndarray:
        values = (
            flatten_lists(embeddings)[0]
            .astype(float)
            .reshape(len(embeddings), self.dimensions)
        )
        return np.floor(self.scale * values).astype(np.int64) + self.zero_point


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model: the ``count`` and ``sums`` of the training levels, and the ``components``, one per row."""

    grid: QuantisationGrid
    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    #: Explained variance ratio of each component.
    explained: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        components: int = 32,
        scale: int = 1 << 16,
        zero_point: int = 0,
    ) -> "Whitening":
        """Fit the model on the ``embedding`` column, including duplicates. No other column is read.

        A vector is skipped if it is null or empty, contains a value that is null, non-finite or over 61 bits once
        quantised, or does not have the most common length (ties go to the longer). Zero-variance components
        are dropped, so there may be fewer than requested, and none for an empty table or identical vectors.
        The components of a repeated eigenvalue are an arbitrary but deterministic basis of its eigenspace.
        """
        length_counts = (
            _filter_valid_vectors(vectors, scale)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
        grid = QuantisationGrid(
            most_common.length if most_common else 0, scale, zero_point
        )

        gram_matrix = _sum_outer_products(
            _filter_valid_vectors(vectors, scale, grid.dimensions), grid
        )
        count = gram_matrix[0, 0]
        sums = gram_matrix[0, 1:]
        scatter = count * gram_matrix[1:, 1:] - np.outer(sums, sums)
        eigvals, eigvecs = largest_eigenpairs(vectors.sparkSession, scatter, components)
        return cls(
            grid,
            count,
            sums.tolist(),
            eigvecs,
            eigvals / float(count) ** 2,
            eigvals / float(scatter.trace()),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(
            spark,
            path,
            **vars(self) | {"sums": np.array(list(map(str, self.sums)), str)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        arrays = load_arrays(spark, path)
        grid, count, sums = (
            arrays.pop(name).tolist() for name in ("grid", "count", "sums")
        )
        return cls(QuantisationGrid(*grid), count, list(map(int, sums)), **arrays)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add or replace the ``whitened`` and ``deviation`` columns, dropping rows that :meth:`fit` would skip.

        ``whitened`` has one value per component. ``deviation`` is the squared distance of the levels from their
        mean, multiplied by ``count`` squared to make it an integer. It is exact, or null if it exceeds 63 bits.
        No shuffle is needed, and an empty input returns no rows.
        """
        whiten = F.arrow_udf(
            lambda embeddings: self._whitened(embeddings),
            "whitened array<double>, deviation long",
        )
        return expand_struct(
            _filter_valid_vectors(vectors, self.grid.scale, self.grid.dimensions),
            whiten("embedding"),
        )

    def _whitened(self, embeddings: pa.Array) -> pa.StructArray:
        mean_floor, remainders = np.array(
            [divmod(total, self.count) for total in self.sums], np.int64
        ).T
        offsets = self.grid.levels(embeddings) - mean_floor
        centred = offsets - remainders / self.count
        whitened = centred @ self.components.T / np.sqrt(self.variances)

        # Integer arithmetic wraps, so the sum is exact whenever it fits. A float estimate detects large overflows.
        deviations = np.square(self.count * offsets - remainders).sum(axis=1)
        overflow_mask = (deviations < 0) | (
            np.square(self.count * centred).sum(axis=1) > 1.5 * 2.0**63
        )
        return to_struct_array(
            whitened=to_list_array(
                whitened.ravel(), np.full(len(whitened), len(self.components))
            ),
            deviation=pa.array(deviations, mask=overflow_mask),
        )


def identity_error(df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity (0 if empty)."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        augmented = (
            _prepend_ones(flatten_lists(batch[0])[0].reshape(len(batch), -1))
            for batch in batches
        )
        if np.ndim(total := sum(vectors.T @ vectors for vectors in augmented)):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "addend": total.ravel()}
            )

    partials = df.select("whitened").mapInArrow(
        compute_partial_sums, "cell long, addend double"
    )
    sums = (
        partials.groupBy("cell")
        .agg(F.sum("addend"))
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    if len(sums) <= 1:
        return 0.0
    # The vectors are already centred, so subtracting the residual mean causes no catastrophic cancellation.
    moments = sums.reshape(round(len(sums) ** 0.5), -1) / sums[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(abs(covariance - np.eye(len(covariance))).max())


def _filter_valid_vectors(
    vectors: DataFrame, scale: int, dimensions: int | None = None
) -> DataFrame:
    has_valid_size = (
        F.size("embedding") > 0
        if dimensions is None
        else F.size("embedding") == (dimensions or None)
    )
    # Spark treats NaN as larger than any number, so the bound also rejects NaN.
    return vectors.filter(
        has_valid_size & F.forall("embedding", lambda x: F.abs(x) < _MAX_LEVEL / scale)
    )


def _prepend_ones(vectors: np.ndarray) -> np.ndarray:
    """Prepend a column of ones so that the Gram matrix also contains the row count and column sums."""
    return np.insert(vectors, 0, 1, axis=1)


def _split_into_digits(
    values: np.ndarray, bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Decompose integers into ``(shift, digits)`` pairs in base ``2**bits``. Only the top digit can be negative."""
    max_shift = max(int(abs(values).max()).bit_length() - 1, 0) // bits * bits
    for shift in range(0, max_shift, bits):
        yield shift, values >> shift & (1 << bits) - 1
    yield max_shift, values >> max_shift


def _sum_outer_products(vectors: DataFrame, grid: QuantisationGrid) -> np.ndarray:
    """Sum the outer products of the quantised vectors, each prefixed with a 1, as exact Python integers."""
    size = grid.dimensions + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, object)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                levels = _prepend_ones(
                    grid.levels(batch[0].slice(start, _ROWS_AT_ONCE))
                )
                limbs = [
                    (shift, limb.astype(float))
                    for shift, limb in _split_into_digits(levels, _LIMB_BITS)
                ]
                for (left_shift, left), (right_shift, right) in product(
                    limbs, repeat=2
                ):
                    total += (left.T @ right).ravel().astype(np.int64).astype(
                        object
                    ) << left_shift + right_shift
        for shift, digits in _split_into_digits(total, _DIGIT_BITS):
            cells = np.flatnonzero(digits)
            addends = digits[cells].astype(np.int64)
            yield pa.record_batch(
                {"cell": cells, "shift": np.full(len(cells), shift), "addend": addends}
            )

    partials = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "cell long, shift long, addend long"
    )
    cells, shifts, sums = (
        column.to_numpy()
        for column in partials.groupBy("cell", "shift").sum("addend").toArrow()
    )
    gram_matrix = np.zeros(size * size, object)
    np.add.at(gram_matrix, cells, sums.astype(object) << shifts.astype(object))
    return gram_matrix.reshape(size, size)
