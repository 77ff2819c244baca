"""Approximate statistics from mergeable sketches, whose size does not grow with the series length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.scoring import robust_z, with_residual
from gaugeline.parameters import DEFAULTS

PERCENTILES = (1, 25, 50, 75, 99)


def estimate_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of each series' readings to within ``n / accuracy`` ranks."""
    sketch = F.percentile_approx("reading", [p / 100 for p in percentiles], accuracy)
    percentile_exprs = [
        f"estimates[{index}] AS p{p:02d}" for index, p in enumerate(percentiles)
    ]
    return (
        readings.groupBy("instrument_id")
        .agg(F.expr("count(*) AS n"), sketch.alias("estimates"))
        .selectExpr("instrument_id", "n", *percentile_exprs)
    )


def estimate_scales(
    buckets: DataFrame,
    window: int = DEFAULTS.rolling_window,
    threshold: float = DEFAULTS.anomaly_z,
    accuracy: int = 500,
) -> DataFrame:
    """Estimate each series' median residual and MAD, and count the buckets flagged with those estimates."""
    series_window = Window.partitionBy("instrument_id")
    abs_deviation = F.expr("abs(residual - median_residual)")
    abs_score = F.expr(f"abs({robust_z()})")
    return (
        with_residual(buckets, window)
        .filter("NOT is_warmup")
        .withColumn(
            "median_residual",
            F.percentile_approx("residual", 0.5, accuracy).over(series_window),
        )
        .withColumn(
            "mad", F.percentile_approx(abs_deviation, 0.5, accuracy).over(series_window)
        )
        .groupBy("instrument_id")
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("max(median_residual) AS median_residual"),
            F.expr("max(mad) AS mad"),
            F.count_if(abs_score >= threshold).alias("n_flagged"),
        )
    )


def estimate_active_instruments(
    readings: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate the distinct instrument count for each day with readings and its trailing seven days.

    One HyperLogLog sketch is built per day, and weekly counts come from their unions. The default sketch
    size gives a relative error of about 0.8%.
    """
    daily_sketches_df = readings.groupBy(F.expr("cast(timestamp AS date) AS day")).agg(
        F.expr("count(*) AS n"),
        F.hll_sketch_agg("instrument_id", lg_config_k).alias("ids"),
    )
    return (
        daily_sketches_df.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.expr("date_add(day, age) AS day"))
        .agg(
            F.expr("max(n) FILTER (WHERE age = 0) AS n_readings"),
            F.expr(
                "max(hll_sketch_estimate(ids)) FILTER (WHERE age = 0) AS active_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(ids)) AS active_week"),
        )
        .filter("n_readings IS NOT NULL")
    )
