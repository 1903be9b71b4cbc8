"""Find the largest eigenvalues of a positive semidefinite integer matrix from its exact characteristic polynomial.

The polynomial is computed modulo many primes by Hessenberg reduction and reconstructed with the Chinese
remainder theorem. It gives the exact rank. Its roots are isolated by exact root counting, so tiny, clustered
and repeated eigenvalues lose no precision. Inverse iteration then finds the eigenvectors.

Spark parallelises over the primes, then over the eigenvalues. Matrices hold Python integers, and
polynomial coefficients are listed in ascending order of degree.
"""

import math
from collections.abc import Callable, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Products of two residues fit in 63 bits.
_PRIME_BITS = 31
# Roots are accurate to _ROOT_BITS bits. Inverse iteration offsets each root by a relative 2**-_SHIFT_BITS so that
# the linear system is never singular and roots closer together than the offset are treated as equal.
_ROOT_BITS, _SHIFT_BITS = 96, 80
_GUARD_DIGITS = 60
_ITERATIONS = 2


def largest_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` positive eigenvalues in descending order, with their eigenvectors.

    The eigenvectors are orthonormal rows, each signed so that its largest-magnitude entry is positive.
    """
    polynomial = characteristic_polynomial(spark, matrix)

    def compute_eigenpair(rank: int) -> list[float]:
        root = largest_root(polynomial, rank)
        return [float(root), *null_vector(matrix, root, seed=rank)]

    if not (count := min(count, count_roots_above(polynomial, Fraction(0)))):
        return np.empty(0), np.empty((0, len(matrix)))
    pairs = np.array(
        _parallel_map(spark, compute_eigenpair, range(1, count + 1), "double")
    )
    # A repeated eigenvalue yields random vectors from its eigenspace, so they still need orthogonalising.
    vectors = np.linalg.qr(pairs[:, 1:].T).Q.T
    return (
        pairs[:, 0],
        vectors
        * np.sign(vectors[np.arange(count), abs(vectors).argmax(axis=1)])[:, None],
    )


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(x I - matrix)``."""
    # The coefficients' magnitudes sum to the product of (1 + eigenvalue), which is largest if all eigenvalues are equal.
    bits = len(matrix) * (matrix.trace() // max(len(matrix), 1) + 2).bit_length() + 2
    primes = _generate_primes(math.ceil(bits / (_PRIME_BITS - 1)))
    residues = np.array(
        _parallel_map(
            spark, lambda prime: polynomial_modulo(matrix, prime), primes, "long"
        ),
        object,
    )

    modulus = math.prod(primes)
    crt_basis = np.array(
        [modulus // prime * pow(modulus // prime, -1, prime) for prime in primes],
        object,
    )
    return ((crt_basis @ residues + modulus // 2) % modulus - modulus // 2).tolist()


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the characteristic polynomial modulo ``prime`` by reduction to upper Hessenberg form."""
    hessenberg = (matrix % prime).astype(np.int64)
    size = len(matrix)
    for row in range(1, size - 1):
        if len(pivots := np.flatnonzero(hessenberg[row:, row - 1])):
            swap = [row, row + pivots[0]]
            hessenberg[swap] = hessenberg[swap[::-1]]
            hessenberg[:, swap] = hessenberg[:, swap[::-1]]
            factors = (
                hessenberg[row + 1 :, row - 1]
                * pow(int(hessenberg[row, row - 1]), -1, prime)
                % prime
            )
            hessenberg[row + 1 :] = (
                hessenberg[row + 1 :] - np.outer(factors, hessenberg[row])
            ) % prime
            hessenberg[:, row] = (
                hessenberg[:, row]
                + (hessenberg[:, row + 1 :] * factors % prime).sum(axis=1)
            ) % prime

    # Each leading minor's polynomial follows from the smaller ones by expansion along its last column.
    minors = np.eye(size + 1, dtype=np.int64)
    subdiagonal_products = np.ones(size, np.int64)
    for col in range(size):
        subdiagonal_products[:col] = (
            subdiagonal_products[:col] * hessenberg[col, col - 1] % prime
        )
        weights = hessenberg[: col + 1, col] * subdiagonal_products[: col + 1] % prime
        expansion = (minors[: col + 1] * weights[:, None] % prime).sum(axis=0)
        minors[col + 1] = (np.roll(minors[col], 1) - expansion) % prime
    return minors[-1].tolist()


def count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count the roots above ``point``, with multiplicity. Descartes' rule of signs is exact when all roots are real."""
    signs, quotient = [], _clear_denominator(polynomial, point)
    while quotient:
        *quotient, coefficient = _horner(quotient, point)
        signs += [coefficient > 0] * (coefficient != 0)
    return sum(previous != current for previous, current in pairwise(signs))


def largest_root(polynomial: Sequence[int], rank: int) -> Fraction:
    """Find the ``rank``-th largest positive root (1-based) by bisection.

    Once the root is isolated, each step only needs the sign of the polynomial at the midpoint.
    """
    low, high = Fraction(0), Fraction(-polynomial[-2])
    above_low = count_roots_above(polynomial, low)
    above_high = 0
    while (high - low) * 2**_ROOT_BITS > high:
        mid = (low + high) / 2
        if above_low - above_high > 1:
            above_mid = count_roots_above(polynomial, mid)
        else:
            value = _horner(_clear_denominator(polynomial, mid), mid)[-1]
            above_mid = above_low if value * (-1) ** rank > 0 else above_high
        if above_mid >= rank:
            low, above_low = mid, above_mid
        else:
            high, above_high = mid, above_mid
    return high


def null_vector(matrix: np.ndarray, root: Fraction, seed: int) -> np.ndarray:
    """Find a random unit vector in the null space of ``matrix - root I`` by inverse iteration in decimal arithmetic."""
    size = len(matrix)
    with localcontext(prec=_GUARD_DIGITS + len(str(matrix.trace() // root))):
        shift = (
            Decimal(root.numerator)
            / root.denominator
            * (1 + Decimal(2) ** -_SHIFT_BITS)
        )
        lu = matrix - np.eye(size, dtype=object) * shift
        permutation = np.arange(size)
        for row in range(size):
            swap = [row, row + abs(lu[row:, row]).argmax()]
            lu[swap], permutation[swap] = lu[swap[::-1]], permutation[swap[::-1]]
            lu[row + 1 :, row] /= lu[row, row]
            lu[row + 1 :, row + 1 :] -= np.outer(lu[row + 1 :, row], lu[row, row + 1 :])

        vector = np.array(
            [
                Decimal(entry)
                for entry in np.random.default_rng(seed).standard_normal(size)
            ]
        )
        for _ in range(_ITERATIONS):
            vector = vector[permutation]
            for row in range(size):
                vector[row + 1 :] -= lu[row + 1 :, row] * vector[row]
            for row in reversed(range(size)):
                vector[row] /= lu[row, row]
                vector[:row] -= lu[:row, row] * vector[row]
            vector /= (vector @ vector).sqrt()
    return vector.astype(float)


def _clear_denominator(polynomial: Sequence[int], point: Fraction) -> list[int]:
    """Scale the polynomial's roots by ``point.denominator`` and return the coefficients, highest degree first."""
    return [
        coefficient * point.denominator**power
        for power, coefficient in enumerate(reversed(polynomial))
    ]


def _horner(coefficients: Sequence[int], point: Fraction) -> list[int]:
    """Divide a polynomial (highest degree first) by ``x - numerator``; return the quotient, then the remainder."""
    numerator = point.numerator
    return list(
        accumulate(coefficients, lambda acc, coefficient: acc * numerator + coefficient)
    )


def _generate_primes(count: int) -> list[int]:
    # About one in 21 integers is prime in this range.
    is_prime = np.ones(40 * count + 1000, bool)
    start = (1 << _PRIME_BITS) - len(is_prime)
    for divisor in range(2, math.isqrt(1 << _PRIME_BITS) + 1):
        is_prime[-start % divisor :: divisor] = False
    return (start + np.flatnonzero(is_prime))[-count:].tolist()


def _parallel_map(
    spark: SparkSession,
    func: Callable[[int], list],
    inputs: Sequence[int],
    element_type: str,
) -> list[list]:
    def map_batch(indices: pa.Array) -> pa.Array:
        return pa.array([func(inputs[index]) for index in indices.to_pylist()])

    index_df = spark.range(
        len(inputs),
        numPartitions=min(len(inputs), spark.sparkContext.defaultParallelism),
    )
    return [
        result
        for _, result in sorted(
            index_df.select(
                "id", F.arrow_udf(map_batch, f"array<{element_type}>")("id")
            ).collect()
        )
    ]
