"""Whiten embeddings using a shifted CholeskyQR factorisation of the centred rows.

Forming the covariance matrix squares the condition number, so its eigenvectors lose every direction whose
standard deviation is below 1e-8 of the largest. The R factor of the rows avoids this, and shifted CholeskyQR
(Fukaya et al., 2020) computes it from Gram matrices alone, which can be summed across partitions.

Each pass solves the rows against the triangular factors found so far and computes the result's Gram matrix.
Its Cholesky factor becomes the next factor; a small diagonal shift keeps the factorisation from failing. Once
the result is nearly orthonormal, the product of the factors is R, whose singular vectors are the components.
Rows are never shuffled, and only one upper triangle of sums per pass is collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.text import quote_identifier
from gaugeline.llm.arrays import sizes_to_offsets

_UNIT_ROUNDOFF = 2.0**-53
# Larger entries could overflow a sum of squares.
_MAX_ABS_ENTRY = 1e100
# Each shifted pass gains several digits, so rows still not orthonormal after this many are rank-deficient.
_MAX_SHIFTED_PASSES = 4
# Unshifted Cholesky is accurate to rounding error when the Gram matrix's condition number is below this.
_MAX_CONDITION_NUMBER = 16


class WhiteningModel(NamedTuple):
    """PCA whitening model for ``n`` vectors: sums, mean, components, and per-component and total variance.

    ``components`` has one unit-length row per principal axis, in descending order of variance, each with its
    largest-magnitude entry positive. For integer input, ``sums`` are exact, or None on overflow.
    """

    n: int
    sums: list[int | float | None]
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors, project them onto the components and scale to unit variance."""
        return (vectors - self.mean) @ (self.components.T / np.sqrt(self.variances))


def _is_valid_vector(vector_sql: str, width: int | None = None) -> str:
    """Return a SQL predicate: the vector has length ``width`` (non-empty if None) and all entries in range."""
    size_check = (
        f"size({vector_sql}) > 0"
        if width is None
        else f"size({vector_sql}) = {width:d}"
    )
    return f"coalesce({size_check} AND forall({vector_sql}, it -> abs(double(it)) < {_MAX_ABS_ENTRY}D), false)"


def _as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, width)
    )


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``X @ upper = rows`` for ``X`` by recursive block substitution."""
    mid = len(upper) // 2
    if not mid:
        return rows / upper
    left = solve_triangular(rows[:, :mid], upper[:mid, :mid])
    right = solve_triangular(
        rows[:, mid:] - left @ upper[:mid, mid:], upper[mid:, mid:]
    )
    return np.hstack([left, right])


def _orthogonalise(
    mean: np.ndarray, factors: Sequence[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    return reduce(solve_triangular, factors, rows - mean)


def _gram(
    vectors: DataFrame, width: int, image: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the Gram matrix of the rows transformed by ``image``, summing one upper triangle per partition."""
    output_width = image(np.zeros((0, width))).shape[1]

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((output_width, output_width))
        for batch in batches:
            rows = image(_as_matrix(batch["vector"], width))
            partial_gram += rows.T @ rows
        flat_indices = np.flatnonzero(np.triu(partial_gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": partial_gram.ravel()[flat_indices]}
        )

    partial_sums = vectors.mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    upper = np.zeros((output_width, output_width))
    upper.flat[sums["cell"].to_numpy()] = sums["product"].to_numpy()
    return upper + np.triu(upper, 1).T


def _shifted_cholesky(gram: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the upper Cholesky factor of ``gram`` after a diagonal shift that exceeds its rounding error."""
    width = len(gram)
    shift = 11 * (math.sqrt(n_rows) + width + 1) * _UNIT_ROUNDOFF * np.trace(gram)
    shift -= 2 * min(np.linalg.eigvalsh(gram)[0], 0)
    return np.linalg.cholesky(gram + shift * np.eye(width), upper=True)


def compute_r_factor(vectors: DataFrame, mean: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the R factor of the QR factorisation of the ``vector`` column, centred on ``mean``.

    Well-conditioned data takes two passes. If the rows are rank-deficient, so is R.
    """
    factors = []
    while True:
        gram = _gram(vectors, len(mean), partial(_orthogonalise, mean, tuple(factors)))
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        if factors and eigenvalues[0] * _MAX_CONDITION_NUMBER > eigenvalues[-1]:
            final_factor = np.linalg.cholesky(gram, upper=True)
        elif len(factors) == _MAX_SHIFTED_PASSES or not gram.any():
            final_factor = np.linalg.qr(
                (eigenvectors * np.sqrt(eigenvalues.clip(0))).T, mode="r"
            )
        else:
            factors.append(_shifted_cholesky(gram, n_rows))
            continue
        return reduce(np.matmul, reversed(factors), final_factor)


def _select_valid_vectors(
    df: DataFrame, column: str, width: int | None = None
) -> DataFrame:
    return df.selectExpr(f"{quote_identifier(column)} AS vector").filter(
        _is_valid_vector("vector", width)
    )


def fit_whitening(
    df: DataFrame, column: str, n_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model to the valid vectors in ``column``, duplicates included, by population covariance.

    A vector is valid if it has the most frequent length (ties go to the longest) and no entry that is
    null, NaN or at least 1e100 in magnitude. Directions whose variation is within rounding error are
    dropped, so there can be fewer than ``n_components``, and none for an empty input or a single vector.
    The order of components with equal variance is unspecified. Other columns are ignored.
    """
    width_counts = (
        _select_valid_vectors(df, column)
        .groupBy(F.size("vector").alias("width"))
        .count()
    )
    n, width = width_counts.selectExpr("max(struct(count, width))").first()[0] or (0, 0)
    if not n:
        return WhiteningModel(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors = _select_valid_vectors(df, column, width)
    entries = vectors.selectExpr("posexplode(vector) AS (dimension, entry)")
    dim_stats = sorted(
        entries.groupBy("dimension").agg(F.try_sum("entry"), F.avg("entry")).collect()
    )
    mean = np.array(
        [average if total is None else total / n for _, total, average in dim_stats],
        float,
    )

    _, singular_values, axes = np.linalg.svd(compute_r_factor(vectors, mean, n))
    rank_tolerance = (
        16
        * _UNIT_ROUNDOFF
        * (width * singular_values[0] + math.sqrt(n) * np.linalg.norm(mean))
    )
    axes = axes[singular_values > rank_tolerance][:n_components]
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    variances = singular_values**2 / n
    sums = [total for _, total, _ in dim_stats]
    return WhiteningModel(
        n, sums, mean, axes * signs, variances[: len(axes)], float(variances.sum())
    )


def whitened(column: str, model: WhiteningModel) -> Column:
    """Return the whitened coordinates of the vector in ``column``, or null if the vector is invalid."""
    vector_sql = quote_identifier(column)
    width = len(model.mean)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(
            vectors.is_valid().to_numpy(False) * len(model.variances)
        )
        values = model.apply(_as_matrix(vectors, width)).ravel()
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values, mask=vectors.is_null()
        )

    return project(
        F.expr(f"IF({_is_valid_vector(vector_sql, width)}, {vector_sql}, NULL)")
    )


def identity_error(df: DataFrame, column: str, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the fitted rows' whitened covariance and the identity."""
    if not len(model.variances):
        return 0.0

    def whiten_with_intercept(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(rows)), model.apply(rows)])

    gram = _gram(
        _select_valid_vectors(df, column, len(model.mean)),
        len(model.mean),
        whiten_with_intercept,
    )
    moments = gram / gram[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())
