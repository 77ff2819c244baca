"""Test shifted CholeskyQR whitening against an in-memory decomposition of the full matrix."""

import math

import numpy as np
import pytest

from gaugeline.llm import queries, whitening
from gaugeline.llm.whitening import (
    fit_whitening,
    identity_error,
    solve_triangular,
    whitened,
)
from tests.llm.samples import make_documents_df
from tests.support import assert_same_rows, collect_rows


def make_vectors_df(spark, rows):
    return make_documents_df(
        spark, enumerate(rows), "id bigint, `the vector` array<double>"
    )


def expected_rows(rows: list[tuple]) -> list[tuple]:
    quantized = [
        (vec_id, tuple(math.floor(64 * entry) + 10**6 for entry in vector))
        for vec_id, vector in rows
    ]
    distinct_vectors = np.array(sorted({vector for _, vector in quantized}))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct_vectors.T - 10**6, bias=True))
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(len(axes))])
    components = [
        (variance, axis)
        for variance, axis in zip(variances.tolist(), axes.T)
        if variance > 1e-9
    ][::-1]
    trace = float(variances.sum())
    return [
        (
            vec_id,
            rank,
            n,
            int(centered @ centered),
            float(centered @ axis) / n / math.sqrt(variance),
            variance / trace,
            0.0,
        )
        for vec_id, centered in (
            (vec_id, n * np.array(vector) - sums) for vec_id, vector in quantized
        )
        for rank, (variance, axis) in enumerate(components[:16], start=1)
    ]


def test_solve_triangular_inverts_matrix_product():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(9, 7))
    upper = np.triu(rng.normal(size=(7, 7))) + 3 * np.eye(7)
    assert solve_triangular(rows @ upper, upper) == pytest.approx(rows)


def test_whitening_matches_reference_for_stored_duplicate_and_invalid_vectors(
    spark, tables, stored
):
    valid_rows = [row for row in stored("embeddings", "vec_id", "embedding") if row[1]]
    first_vector = valid_rows[0][1]
    valid_rows += [
        *((9000 + n, first_vector) for n in range(300)),
        (None, first_vector),
        valid_rows[1],
    ]
    invalid_values = (None, math.nan, math.inf, -math.inf, 3e38)
    invalid_rows = [
        (-1, None),
        (-2, []),
        (-3, first_vector[:5]),
        *((-4, [value, *first_vector[1:]]) for value in invalid_values),
    ]
    assert_same_rows(
        queries.whitened_embeddings(
            spark, tables(embeddings=valid_rows + invalid_rows)
        ),
        expected_rows(valid_rows),
    )


def test_component_count_is_limited_by_rank(spark, tables, stored):
    rows = [row for row in stored("embeddings", "vec_id", "embedding") if row[1]][:4]
    assert len(expected_rows(rows)) == 4 * 3
    assert_same_rows(
        queries.whitened_embeddings(spark, tables(embeddings=rows)), expected_rows(rows)
    )
    assert queries.whitened_embeddings(spark, tables(embeddings=rows[:1] * 3)).isEmpty()


def test_recovers_small_variances_lost_by_covariance_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    rows = rng.normal(size=(3000, 12)) * np.logspace(0, -11, 12) @ rotation
    svd_variances = np.linalg.svd(
        rows - rows.mean(axis=0), compute_uv=False
    ) ** 2 / len(rows)
    assert np.linalg.eigvalsh(np.cov(rows.T, bias=True))[0] != pytest.approx(
        svd_variances[-1], rel=0.5, abs=0
    )
    vectors_df = make_vectors_df(spark, rows.tolist())
    model = fit_whitening(vectors_df, "the vector")
    assert model.variances == pytest.approx(svd_variances, rel=1e-4, abs=0)
    assert identity_error(vectors_df, "the vector", model) < 1e-4
    assert (
        identity_error(
            vectors_df, "the vector", model._replace(variances=2 * model.variances)
        )
        > 0.49
    )


def test_well_conditioned_input_takes_two_passes(spark, monkeypatch):
    passes, original_gram = [], whitening._gram
    monkeypatch.setattr(
        whitening, "_gram", lambda *args: passes.append(1) or original_gram(*args)
    )
    fit_whitening(
        make_vectors_df(spark, np.random.default_rng(2).normal(size=(200, 8)).tolist()),
        "the vector",
    )
    assert len(passes) == 2


def test_constant_and_collinear_dimensions_add_no_component_and_invalid_vectors_return_null(
    spark,
):
    rows = [[x, 7.0, 2 * x] for x in (-1.0, -1.0, 1.0, 1.0)]
    vectors_df = make_vectors_df(
        spark, [*rows, None, [1.0], [1.0, None, 1.0], [1e200, 0.0, 0.0]]
    )
    model = fit_whitening(vectors_df, "the vector")
    assert (model.n, model.sums, model.explained.tolist()) == (
        4,
        [0, 28, 0],
        pytest.approx([1]),
    )
    actual = [
        row[0]
        for row in collect_rows(
            vectors_df.sort("id").select(whitened("the vector", model))
        )
    ]
    assert actual == [*(pytest.approx(row[:1]) for row in rows), None, None, None, None]


def test_whitens_components_with_equal_variances(spark):
    vectors_df = make_vectors_df(spark, np.vstack([np.eye(5), -np.eye(5)]).tolist())
    model = fit_whitening(vectors_df, "the vector")
    assert model.explained == pytest.approx([0.2] * 5)
    assert identity_error(vectors_df, "the vector", model) < 1e-12
