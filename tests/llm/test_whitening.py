"""Test the spectral divide-and-conquer eigensolver on known spectra, and whitening against NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import queries, spectral, whitening
from loanlens.runtime import create_small_table
from tests.llm.support import write_data_dir, with_clashing_columns
from tests.support import sample_table, collect_sorted

SCHEMA = "vec_id long, embedding array<double>"
EIGENVALUES = st.one_of(
    st.sampled_from([0, 1e-9, 1, 1 + 1e-13, 2, 1e6]), st.integers(-5, 5)
)


def assert_eigenpairs(matrix, n_pairs):
    values, vectors = spectral.leading_eigenpairs(matrix, n_pairs)
    tolerance = 1e-13 * np.linalg.norm(matrix)
    np.testing.assert_allclose(
        values, np.linalg.eigvalsh(matrix)[::-1][:n_pairs], 0, tolerance
    )
    np.testing.assert_allclose(matrix @ vectors, vectors * values, 0, tolerance)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), 0, 1e-13)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(EIGENVALUES, min_size=1, max_size=24), st.integers(1, 30))
def test_recovers_spectrum_with_repeated_and_zero_eigenvalues(spectrum, n_pairs):
    basis = np.linalg.qr(
        np.random.default_rng(n_pairs).normal(size=(len(spectrum),) * 2)
    ).Q
    matrix = basis * spectrum @ basis.T
    assert_eigenpairs((matrix + matrix.T) / 2, n_pairs)


def test_small_integer_matrices_with_shifts_equal_to_eigenvalues():
    rng = np.random.default_rng(0)
    for size in rng.integers(1, 7, 300):
        matrix = rng.integers(-1, 2, (size, size)) * (rng.random((size, size)) < 0.5)
        assert_eigenpairs((matrix + matrix.T).astype(float), size)


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(1).normal(size=(30, 30))
    left, _, right = np.linalg.svd(matrix + matrix.T)
    np.testing.assert_allclose(
        spectral.polar_factor(matrix + matrix.T), left @ right, atol=1e-11
    )


def test_whitens_sample_embeddings_with_duplicates_and_invalid_rows(
    spark, tmp_path, many_partitions
):
    vectors = sample_table("sf0.01", "embeddings")["embedding"].to_pylist()
    vectors += [vectors[0]] * 250
    invalid_vectors = [
        None,
        [],
        [None] * 64,
        [math.nan] * 64,
        [0.0] * 63 + [-math.inf],
        [1e300] * 64,
    ]
    df = with_clashing_columns(
        create_small_table(spark, list(enumerate(vectors + invalid_vectors)), SCHEMA)
    )
    result = queries.whitened_embeddings(
        spark, write_data_dir(df, tmp_path, "embeddings")
    )
    actual = result.toPandas().pivot(index="vec_id", columns="component")

    points = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(points, axis=0)
    n, totals = len(distinct), distinct.sum(axis=0)
    variances, components = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(distinct.T, ddof=0))
    )
    expected = (n * points - totals) / n @ components[:, :16] / np.sqrt(variances[:16])
    signs = np.sign(expected[0] * actual["whitened"].iloc[0].to_numpy())

    assert [dtype for _, dtype in result.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert actual.index.tolist() == list(range(len(vectors))) and (
        actual["n"] == n
    ).all(axis=None)
    assert (
        actual["deviation", 16].tolist()
        == np.square(n * points - totals).sum(axis=1).tolist()
    )
    np.testing.assert_allclose(actual["whitened"], expected * signs, atol=1e-10)
    np.testing.assert_allclose(
        actual["explained"].iloc[0], variances[:16] / variances.sum()
    )
    assert actual["identity_error"].max(axis=None) < 1e-12


def test_whitening_handles_zero_variance_equal_variances_and_mixed_dimensions(spark):
    square_rows = [
        (1, [5, 5, 7]),
        (2, [5, -5, 7]),
        (3, [-5, 5, 7]),
        (None, [-5, -5, 7]),
    ]
    low_dim_rows = [
        (5, [1e9 + 1]),
        (5, [1e9 + 1]),
        (6, [1e9 - 1]),
        (7, [1e9 - 1]),
        (8, [3, 4]),
    ]
    train_df = with_clashing_columns(
        create_small_table(spark, square_rows + low_dim_rows, SCHEMA)
    )
    models = whitening.fit_whitening(train_df, n_components=16)
    variances = {dim: model.variances.tolist() for dim, model in models.items()}
    assert variances == {1: [1], 2: [], 3: [25, 25]}
    assert whitening.identity_errors(train_df, models) == {1: 0, 2: 0, 3: 0}

    test_df = create_small_table(
        spark, [*square_rows[::3], *low_dim_rows, (9, [1, 2, 3, 4]), (10, None)], SCHEMA
    )
    assert collect_sorted(whitening.whiten(test_df, models)) == [
        (None, [-1, -1]),
        (1, [1, 1]),
        *[(5, [1])] * 2,
        *[(6, [-1]), (7, [-1]), (8, []), (9, None)],
    ]


def test_save_and_load_preserves_whitening_output(spark, tmp_path):
    # This offset makes the sums exceed both double precision and the 64-bit integer range.
    vectors = (
        np.random.default_rng(2).integers(-99, 99, (40, 5)) + 2**61
    ).tolist() + [[3, 4]]
    df = create_small_table(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<long>"
    )
    models = whitening.fit_whitening(df, n_components=3)
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        whitening.load_whitening(spark, model_dir)
    assert [
        whitening.save_whitening(spark, fit, model_dir) for fit in (models, {})
    ] == [0, 1]
    assert whitening.load_whitening(spark, model_dir) == {}

    loaded = whitening.load_whitening(spark, model_dir, version=0)
    assert loaded[5].explained.tolist() == models[5].explained.tolist()
    assert collect_sorted(whitening.whiten(df, loaded)) == collect_sorted(
        whitening.whiten(df, models)
    )
    assert whitening.identity_errors(df, loaded)[5] < 1e-12


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    df = create_small_table(spark, [(1, [1e12]), (2, [-1e12])], SCHEMA)
    result = queries.whitened_embeddings(
        spark, write_data_dir(df, tmp_path, "embeddings")
    )
    assert [row[:4] for row in collect_sorted(result)] == [
        (1, 1, 2, None),
        (2, 1, 2, None),
    ]


def test_accepts_empty_input_and_rejects_too_many_dimensions(spark, tmp_path):
    data_dir = write_data_dir(
        create_small_table(spark, [], SCHEMA), tmp_path, "embeddings"
    )
    assert queries.whitened_embeddings(spark, data_dir).collect() == []
    with pytest.raises(ValueError, match="too large"):
        whitening.fit_whitening(
            create_small_table(spark, [(1, [1.0] * 5000)], SCHEMA), 1
        )
