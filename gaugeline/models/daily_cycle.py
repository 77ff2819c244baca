"""Fit a linear trend and a daily sinusoid to each series by least squares."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.timeline import days_between, timestamp_literal
from gaugeline.operators.joins import join_lookup
from gaugeline.operators.moments import nullify_non_finite
from gaugeline.storage import materialize

# Regression terms: time (t), its daily cosine (c) and sine (s), and the reading (y).
_TERMS = "tcsy"
_COEFFICIENT_COLUMNS = ("intercept", "slope_per_day", "cos_weight", "sin_weight")

# Below this fraction of the variance, an MSE computed by subtraction is dominated by rounding error.
_EXACT_FIT_TOLERANCE = 1e-6


def _solve_normal_equations(covariances: DataFrame) -> DataFrame:
    """Solve the normal equations by partialling time out of the other terms, which leaves a 2x2 system."""
    partial_cov_exprs = [
        f"{a}{b} - t{a} * t{b} / tt AS {a}{b}_t"
        for a, b in combinations_with_replacement(_TERMS[1:], 2)
    ]
    determinant = "cc_t * ss_t - cs_t * cs_t"
    return (
        covariances.selectExpr("*", *partial_cov_exprs)
        .selectExpr(
            "*",
            f"try_divide(cy_t * ss_t - sy_t * cs_t, {determinant}) AS cos_weight",
            f"try_divide(sy_t * cc_t - cy_t * cs_t, {determinant}) AS sin_weight",
        )
        .selectExpr(
            "*",
            "(ty - cos_weight * tc - sin_weight * ts) / tt AS slope_per_day",
            "yy_t - cos_weight * cy_t - sin_weight * sy_t AS mse",
        )
        .selectExpr(
            "*", "y - slope_per_day * t - cos_weight * c - sin_weight * s AS intercept"
        )
        .selectExpr(
            "instrument_id",
            "n",
            *_COEFFICIENT_COLUMNS,
            f"IF(mse > {_EXACT_FIT_TOLERANCE} * yy, mse, NULL) AS mse",
        )
    )


def fit_daily_cycle(
    readings: DataFrame, origin: str, min_readings: int = 48, min_hours: int = 6
) -> DataFrame:
    """Fit ``intercept + slope_per_day * t + cos_weight * cos(2*pi*t) + sin_weight * sin(2*pi*t)``.

    ``t`` is in days since ``origin``. A series must be non-constant and cover ``min_hours`` distinct hours of
    the day. One aggregation yields the fit and its MSE; only near-exact fits need a second pass for the MSE.
    """
    elapsed_df = readings.selectExpr(
        "*", f"{days_between(timestamp_literal(origin), 'timestamp')} AS t"
    )
    terms = elapsed_df.selectExpr(
        "*", "cos(2 * pi() * t) AS c", "sin(2 * pi() * t) AS s", "reading AS y"
    )
    agg_exprs = (
        "count(*) AS n",
        "min(y) < max(y) AS varies",
        "bit_count(bit_or(shiftleft(1, hour(timestamp)))) AS n_hours",
        *(f"avg({term}) AS {term}" for term in _TERMS),
        *(
            f"covar_pop({a}, {b}) AS {a}{b}"
            for a, b in combinations_with_replacement(_TERMS, 2)
        ),
    )
    covariances = (
        terms.groupBy("instrument_id")
        .agg(*map(F.expr, agg_exprs))
        .filter(f"varies AND n >= {min_readings:d} AND n_hours >= {min_hours:d}")
    )
    fits = materialize(_solve_normal_equations(covariances))
    near_exact_fits = fits.filter("mse IS NULL").select(
        "instrument_id", *_COEFFICIENT_COLUMNS
    )
    if not near_exact_fits.isEmpty():
        residual_sql = (
            "y - intercept - slope_per_day * t - cos_weight * c - sin_weight * s"
        )
        mse_df = (
            join_lookup(terms, near_exact_fits, ["instrument_id"], "inner")
            .groupBy("instrument_id")
            .agg(F.expr(f"avg(pow({residual_sql}, 2)) AS measured"))
        )
        fits = fits.join(mse_df, "instrument_id", "left").withColumn(
            "mse", F.coalesce("mse", "measured")
        )
    result_df = fits.selectExpr(
        "instrument_id",
        "n",
        *_COEFFICIENT_COLUMNS,
        "hypot(cos_weight, sin_weight) AS amplitude",
        "sqrt(mse) AS rmse",
    )
    return nullify_non_finite(result_df, *_COEFFICIENT_COLUMNS, "amplitude", "rmse")
