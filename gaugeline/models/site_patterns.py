"""Detect buckets in which a site's instruments deviate from their usual correlation pattern.

Each site has a single-factor model: in every bucket, an instrument's standardised score is its loading
times the site's factor, plus noise. Loadings may be negative or near zero. They are fitted by alternating
least squares, where each step is an aggregation, so the cost is linear in the size of the site.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.joins import join_lookup
from gaugeline.operators.ordering import top_n_per_group
from gaugeline.operators.scoring import is_flagged
from gaugeline.parameters import DEFAULTS
from gaugeline.storage import materialize

_SITE_BUCKET_KEYS = ["site", "timestamp"]
_MIN_INSTRUMENTS = 3
_MIN_BUCKETS = 12


def _standardise_scores(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Clip the scores, remove hour-of-day seasonality and scale each series to unit variance."""
    window = Window.partitionBy("instrument_id")
    hour_window = Window.partitionBy("instrument_id", F.hour("timestamp"))
    return (
        scored_df.filter("NOT is_warmup")
        .withColumn(
            "clipped", F.expr(f"greatest(-{threshold}D, least({threshold}D, robust_z))")
        )
        .withColumn("unusual", F.col("clipped") - F.avg("clipped").over(hour_window))
        .withColumns(
            {
                "spread": F.stddev_pop("unusual").over(window),
                "n": F.count("*").over(window),
            }
        )
        .filter(f"spread > 1e-6 AND n >= {_MIN_BUCKETS}")
        .select(
            *_SITE_BUCKET_KEYS,
            "instrument_id",
            F.expr("unusual / spread AS movement"),
            is_flagged(threshold).alias("is_flagged"),
        )
    )


def _with_factor_sums(scores_with_loadings: DataFrame) -> DataFrame:
    """Add the numerator (``pull``) and denominator (``weight``) of the least-squares factor per site and bucket."""
    sums = scores_with_loadings.groupBy(*_SITE_BUCKET_KEYS).agg(
        F.expr("sum(loading * movement) AS pull"),
        F.expr("sum(loading * loading) AS weight"),
    )
    return join_lookup(scores_with_loadings, sums, _SITE_BUCKET_KEYS)


def find_pattern_breaks(
    scored_df: DataFrame,
    per_site: int = 3,
    threshold: float = DEFAULTS.anomaly_z,
    n_iterations: int = 2,
) -> DataFrame:
    """Return each site's ``per_site`` worst-fitting buckets among those with no flagged instrument.

    An instrument's ``misfit`` is its leave-one-out residual, predicted from the site's other instruments and
    divided by its own RMS residual. ``pattern_score`` is the RMS of these values within a bucket, normally
    about 1, and ``straying_instrument`` is the instrument with the largest absolute value.
    """
    scores = materialize(_standardise_scores(scored_df, threshold))
    # Vary the initial loadings so that two anti-correlated halves of a site do not cancel exactly.
    scores_with_loadings = scores.withColumn(
        "loading", F.expr("1 + pmod(hash(instrument_id), 64) / 32")
    )
    for _ in range(n_iterations):
        loadings = (
            _with_factor_sums(scores_with_loadings)
            .withColumn("factor", F.expr("try_divide(pull, weight)"))
            .groupBy("instrument_id")
            .agg(
                F.expr(
                    "try_divide(sum(movement * factor), sum(factor * factor)) AS loading"
                )
            )
        )
        scores_with_loadings = join_lookup(scores, loadings, ["instrument_id"])

    window = Window.partitionBy("instrument_id")
    leave_one_out_factor_sql = (
        "try_divide(pull - loading * movement, weight - loading * loading)"
    )
    slope = F.try_divide(
        F.expr("sum(movement * others)").over(window),
        F.expr("sum(others * others)").over(window),
    )
    residuals = (
        _with_factor_sums(scores_with_loadings)
        .withColumn("others", F.expr(leave_one_out_factor_sql))
        .withColumn("error", F.col("movement") - slope * F.col("others"))
        .withColumn(
            "misfit",
            F.try_divide("error", F.sqrt(F.expr("avg(error * error)").over(window))),
        )
    )
    unflagged_df = (
        residuals.groupBy(*_SITE_BUCKET_KEYS)
        .agg(
            F.expr("count(misfit) AS n_instruments"),
            F.expr("sqrt(avg(misfit * misfit)) AS pattern_score"),
            F.expr("max(struct(abs(misfit) AS size, instrument_id, misfit)) AS worst"),
            F.expr("bool_or(is_flagged) AS any_flagged"),
        )
        .filter(f"NOT any_flagged AND n_instruments >= {_MIN_INSTRUMENTS}")
    )
    return top_n_per_group(
        unflagged_df, ["site"], [F.desc("pattern_score"), "timestamp"], per_site
    ).selectExpr(
        "site",
        "position",
        "timestamp",
        "n_instruments",
        "pattern_score",
        "worst.instrument_id AS straying_instrument",
        "worst.misfit AS straying_misfit",
    )
