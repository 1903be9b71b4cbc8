import math
from fractions import Fraction

import numpy as np
import pytest

from shopstrata.llm import queries
from shopstrata.llm.eigen import (
    characteristic_polynomial,
    largest_eigenpairs,
    largest_root,
    polynomial_modulo,
)
from shopstrata.llm.whitening import Whitening, identity_error
from tests.llm.samples import with_conflicting_columns
from tests.support import get_executed_plan, make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial's coefficients with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[0] * np.eye(len(matrix), dtype=object))
        coefficients.insert(0, -power.trace() // step)
    return coefficients


def reference_whitening(
    quantised: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    centred = quantised - quantised.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / len(quantised))
    top_variances = variances[::-1][:n_components]
    eigenvectors = eigenvectors[:, ::-1][:, :n_components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[abs(eigenvectors).argmax(axis=0), np.arange(n_components)]
    )
    return (
        centred @ eigenvectors / np.sqrt(top_variances),
        top_variances / variances.sum(),
    )


@pytest.mark.parametrize("prime", [2, 3, 2**31 - 1])
def test_polynomial_modulo_handles_zero_pivots(prime):
    for seed in range(40):
        matrix = (
            np.random.default_rng(seed)
            .integers(-1, 2, (seed % 8 + 1,) * 2)
            .astype(object)
        )
        assert polynomial_modulo(matrix, prime) == [
            coefficient % prime
            for coefficient in reference_characteristic_polynomial(matrix)
        ]


def test_characteristic_polynomial_is_exact_beyond_64_bits(spark):
    factor = np.random.default_rng(0).integers(-(2**50), 2**50, (9, 12)).astype(object)
    polynomial = characteristic_polynomial(spark, factor.T @ factor)
    assert polynomial == reference_characteristic_polynomial(factor.T @ factor)
    assert polynomial[:3] == [0, 0, 0] and polynomial[3].bit_length() > 900


def test_repeated_close_and_small_roots_have_96_bit_precision():
    roots = [10**25 + 1, 10**25, 4096, 4096, 4096, 1, 0]
    polynomial = np.array([1], object)
    for root in roots:
        polynomial = np.append(0, polynomial) - root * np.append(polynomial, 0)
    for rank, root in enumerate(roots[:-1], 1):
        assert (
            0 <= largest_root(polynomial.tolist(), rank) - root <= Fraction(root, 2**95)
        )


def test_repeated_eigenvalue_yields_orthonormal_basis(spark):
    matrix = 10**30 * np.ones((6, 6), object) + 7 * np.eye(6, dtype=object)
    eigenvalues, eigenvectors = largest_eigenpairs(spark, matrix, 10)
    assert eigenvalues.tolist() == [6e30, 7, 7, 7, 7, 7]
    assert eigenvectors @ eigenvectors.T == pytest.approx(np.eye(6), abs=1e-14)
    assert eigenvectors[0] == pytest.approx(np.full(6, 6**-0.5), abs=1e-15)


def test_whitened_embeddings_match_numpy_reference(spark, medium_export):
    ids, vectors = zip(
        *collect_sorted_rows(
            queries.read_table(spark, medium_export, "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    quantised = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    expected_values, expected_ratios = reference_whitening(quantised, 32)
    deviations = np.square(len(ids) * quantised - quantised.sum(axis=0)).sum(axis=1)

    result_df = queries.whitened_embeddings(spark, medium_export)
    actual = collect_sorted_rows(result_df)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    expected_integer_fields = [
        (vec_id, component, len(ids), deviation)
        for vec_id, deviation in zip(ids, deviations)
        for component in range(1, 33)
    ]
    assert [row[:4] for row in actual] == expected_integer_fields
    values, variance_ratios, errors = np.array([row[4:] for row in actual]).T
    assert (
        abs(values - expected_values.ravel()).max() < 1e-9
        and abs(variance_ratios / np.tile(expected_ratios, len(ids)) - 1).max() < 1e-12
    )
    assert 0 < errors.min() == errors.max() < 1e-12


def test_whitening_ignores_invalid_vectors_and_row_order(spark):
    valid_rows = [
        (seed % 35 or None, np.random.default_rng(seed).normal(size=3).tolist())
        for seed in range(40)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 5000,
        *([1.0, 2.0, value] for value in (None, math.nan, -math.inf, 1e300)),
    ]
    rows = [*valid_rows, valid_rows[1], *((99, vector) for vector in invalid_vectors)]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "whitened", "length"
    )
    model = Whitening.fit(vectors_df, scale=64)
    reordered_model = Whitening.fit(
        make_df(spark, VECTORS_SCHEMA, rows[::-1]).repartition(7), scale=64
    )
    assert model.count == 41 and np.array_equal(
        model.components, reordered_model.components
    )

    whitened_df = model.transform(vectors_df)
    actual = whitened_df.collect()
    expected, _ = reference_whitening(
        np.floor(64 * np.array([row.embedding for row in actual])), 3
    )
    assert np.array([row.whitened for row in actual]) == pytest.approx(
        expected, abs=1e-10
    )
    assert {row.length for row in actual} == {
        "length"
    } and "Exchange" not in get_executed_plan(whitened_df)


def test_whitens_ill_conditioned_data_with_large_mean_and_drops_zero_variance_components(
    spark,
):
    high_variance, low_variance = np.random.default_rng(1).integers(-5, 6, (2, 300)) * [
        [10**10],
        [1],
    ]
    embeddings = np.column_stack(
        [
            high_variance + low_variance - 10**15,
            high_variance - low_variance,
            2 * high_variance,
            np.full(300, 3),
        ]
    ).astype(float)
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(embeddings.tolist())))
    model = Whitening.fit(vectors_df, scale=1)
    whitened_df = model.transform(vectors_df)
    assert len(model.components) == 2 and model.explained[1] < 1e-20
    assert identity_error(whitened_df) < 1e-5
    assert whitened_df.filter("deviation IS NOT NULL").isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]]
)
def test_zero_variance_input_yields_no_components(spark, rows):
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    whitened_df = Whitening.fit(vectors_df).transform(vectors_df)
    assert collect_sorted_rows(whitened_df.drop("embedding")) == [
        (vec_id, [], 0) for vec_id, vector in rows if vector
    ]
    assert identity_error(whitened_df) == 0
