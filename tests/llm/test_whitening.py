"""Test bit-sliced moments against matrix products, and whitening against exact arithmetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from ledgerloom.llm import whitening
from ledgerloom.llm.bit_slices import compute_moment_matrix
from ledgerloom.llm.queries import whitened_embeddings
from ledgerloom.llm.whitening import (
    Scatter,
    Whitening,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTORS = [
    None,
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1e30, 0.0, 0.0],
]


def make_vector_table(vectors, ids=None):
    return pa.table(
        {
            "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )


def make_vectors_df(spark, vectors, ids=None):
    return spark.createDataFrame(make_vector_table(vectors, ids)).coalesce(2)


def make_correlated_vectors(num_rows, dim):
    rng = np.random.default_rng(num_rows)
    return (rng.normal(size=(num_rows, dim)) @ rng.normal(size=(dim, dim))).tolist()


def reference_whitening(vectors):
    """Return deviations, whitened coordinates and explained variance ratios.

    Vectors are quantized and shifted by a large offset before centering.
    """
    quantized = np.array(
        [[math.floor(1024 * c) + 100_000 for c in row] for row in vectors], object
    )
    scaled = len(quantized) * quantized - quantized.sum(axis=0)
    centered = (scaled / len(quantized)).astype(float)
    u, singular_values, _ = np.linalg.svd(centered, full_matrices=False)
    return (
        (scaled**2).sum(axis=1),
        u * len(quantized) ** 0.5,
        singular_values**2 / (singular_values**2).sum(),
    )


def assert_same_up_to_signs(actual, expected):
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-8)


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 130), st.integers(0, 3)),
        elements=st.integers(-9, 9) | st.integers(1 - 2**62, 2**62 - 1),
    )
)
def test_moment_matrix_matches_exact_matrix_product(values):
    with_ones = np.insert(values, 0, 1, axis=1).astype(object)
    assert compute_moment_matrix(values).tolist() == (with_ones.T @ with_ones).tolist()


@pytest.mark.parametrize(
    "rows, largest", [(70_000, 3), (64, 2**28 - 1), (64, 2**29 - 1)]
)
def test_moment_matrix_is_exact_near_integer_overflow(rows, largest):
    values = np.insert(np.full((rows - 1, 2), largest), 0, 0, axis=0)
    assert (
        compute_moment_matrix(values)[1:, 1:].tolist()
        == [[(rows - 1) * largest**2] * 2] * 2
    )


def test_partition_moments_are_independent_of_block_size(monkeypatch):
    vectors = [
        *make_correlated_vectors(70, 2),
        *make_correlated_vectors(90, 5),
        *make_correlated_vectors(40, 3),
    ]
    batches = (
        make_vector_table(vectors).select(["embedding"]).to_batches(max_chunksize=16)
    )
    (expected,) = whitening._compute_partition_moments(1024, iter(batches))
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 700)
    assert list(whitening._compute_partition_moments(1024, iter(batches))) == [expected]


def test_reloaded_model_whitens_all_components_of_high_dimensional_vectors(
    spark, tmp_path
):
    vectors = np.random.default_rng(1).normal(size=(900, 256)) * np.linspace(
        0.1, 2, 256
    )
    vectors_df = make_vectors_df(
        spark, [*vectors.tolist(), *[vectors[0].tolist()] * 450]
    )
    model = fit_whitening(vectors_df)
    model.save(spark, str(tmp_path / "fit"))
    reloaded = Whitening.load(spark, str(tmp_path / "fit"))
    whitened_df = whiten(vectors_df, reloaded)
    assert whitened_df.toArrow() == whiten(vectors_df, model).toArrow()
    assert (
        len(reloaded.variances) == 256 and identity_error(whitened_df, reloaded) < 1e-9
    )

    drifted_df = whiten(make_vectors_df(spark, (2 * vectors + 1).tolist()), reloaded)
    covariance = np.cov(
        drifted_df.toArrow()["whitened"].to_pylist(), rowvar=False, bias=True
    )
    assert identity_error(drifted_df, model) == pytest.approx(
        np.abs(covariance - np.eye(256)).max()
    )


def test_incremental_update_of_saved_scatter_exactly_matches_full_refit(
    spark, tmp_path
):
    retained = make_correlated_vectors(60, 3)
    added = [*make_correlated_vectors(50, 4), *INVALID_VECTORS]
    removed = [[1e14, -1e14, 3.0]] * 55
    Scatter.of(make_vectors_df(spark, retained + removed)).save(
        spark, str(tmp_path / "scatter")
    )
    added_scatter, removed_scatter = (
        Scatter.of(make_vectors_df(spark, vectors)) for vectors in (added, removed)
    )
    incremental_model = (
        Scatter.load(spark, str(tmp_path / "scatter")) + added_scatter - removed_scatter
    ).fit()

    refit_model = fit_whitening(make_vectors_df(spark, retained + added))
    assert (incremental_model.count, incremental_model.sums) == (110, refit_model.sums)
    assert np.array_equal(incremental_model.axes, refit_model.axes)
    assert np.array_equal(incremental_model.variances, refit_model.variances)
    assert len((added_scatter - added_scatter).fit().variances) == 0
    with pytest.raises(ValueError, match="taken out"):
        added_scatter - removed_scatter
    with pytest.raises(ValueError, match="different grids"):
        added_scatter + Scatter(added_scatter.products, 512)


def test_whitened_embeddings_match_reference(spark, small_dir):
    input_table = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    deviations, whitened, explained = reference_whitening(
        input_table["embedding"].to_pylist()
    )
    result = (
        whitened_embeddings(spark, small_dir).orderBy("vec_id", "component").toArrow()
    )

    def to_matrix(column):
        return result[column].to_numpy().reshape(-1, 8)

    assert (to_matrix("vec_id").T == input_table["vec_id"].to_numpy()).all()
    assert (to_matrix("component") == np.arange(1, 9)).all() and (
        to_matrix("n") == len(input_table)
    ).all()
    assert (to_matrix("deviation").T == deviations).all()
    assert_same_up_to_signs(to_matrix("whitened"), whitened[:, :8])
    assert np.allclose(to_matrix("explained"), explained[:8], rtol=1e-10, atol=0)
    assert (
        0
        < to_matrix("identity_error").min()
        == to_matrix("identity_error").max()
        < 1e-10
    )


def test_fit_preserves_precision_with_large_mean_and_is_independent_of_partitioning(
    spark,
):
    vectors = (np.array(make_correlated_vectors(300, 4)) + 1e12).tolist()
    vectors_df = make_vectors_df(spark, vectors)
    model = fit_whitening(vectors_df)
    repartitioned_model = fit_whitening(vectors_df.repartition(5))
    assert model.sums == repartitioned_model.sums and np.array_equal(
        model.axes, repartitioned_model.axes
    )
    result = whiten(vectors_df, model).orderBy("vec_id").collect()
    deviations, whitened, _ = reference_whitening(vectors)
    assert [row.deviation for row in result] == deviations.tolist()
    assert_same_up_to_signs(np.array([row.whitened for row in result]), whitened)


def test_drops_invalid_vectors_and_keeps_duplicate_short_and_null_id_vectors(spark):
    valid_vectors = [*make_correlated_vectors(20, 3), *[[1.0, 2.0, 3.0]] * 10]
    vectors_df = make_vectors_df(
        spark, [*valid_vectors, [5.0], [], *INVALID_VECTORS], [*range(20), *[None] * 17]
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "whitened", "Deviation", "one", "low"
    )
    model = fit_whitening(vectors_df)
    whitened_df = whiten(vectors_df, model)
    deviations, _, _ = reference_whitening([*valid_vectors, [5.0, 0.0, 0.0], [0.0] * 3])
    assert sorted(row.deviation for row in whitened_df.collect()) == sorted(deviations)
    assert identity_error(whitened_df, model) < 1e-10
    assert whitened_df.first()["a.b"] == whitened_df.first()["low"] == "mine"


def test_deviations_beyond_64_bits_stay_exact(spark, tmp_path):
    vectors = [[3e9, 0.0], [-3e9, 1e9], [0.0, -2e9]]
    pq.write_table(make_vector_table(vectors), tmp_path / "embeddings.parquet")
    rows = (
        whitened_embeddings(spark, str(tmp_path))
        .filter("component = 1")
        .sort("vec_id")
        .collect()
    )
    assert [row.wide_deviation for row in rows] == reference_whitening(vectors)[
        0
    ].tolist()
    assert [row.deviation for row in rows] == [None] * 3


@pytest.mark.parametrize(
    ("vectors", "axes"),
    [
        ([], 0),
        (INVALID_VECTORS, 0),
        ([[], []], 0),
        ([[0.5, 2.0]] * 3, 0),
        ([[x, 2.0 * x, 7.0] for x in (0.0, 1.0, 5.0)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_drops_zero_variance_components_and_keeps_ties(spark, tmp_path, vectors, axes):
    pq.write_table(make_vector_table(vectors), tmp_path / "embeddings.parquet")
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == axes * len(vectors)
    assert all(
        row.identity_error < 1e-10 and math.isclose(row.explained, 1 / axes)
        for row in rows
    )
