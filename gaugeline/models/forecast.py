"""Forecast each series one bucket ahead.

A single linear model is shared by all instruments. Its features are lagged bucket means and an hour-of-day
seasonal term, normalised by the series' recent level and scale and clipped to limit the influence of
spikes. To avoid leakage, a bucket's features use only data from before its start.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import finite_or_null
from gaugeline.models.linear import linear_predictor_sql, build_training_data
from gaugeline.operators.buckets import BUCKET_KEYS, series_window, with_rolling_mean

NUM_LAGS = 8
_NAIVE_WINDOW = 4
_SCALE_WINDOW = 24
_CLIP_LIMIT = 3

_LAG_NAMES = [f"lag_{lag}" for lag in range(1, NUM_LAGS + 1)]
_FEATURES = [*_LAG_NAMES, "habit"]


def _scale_and_clip(deviation_sql: str) -> str:
    return f"greatest(-{_CLIP_LIMIT}, least({_CLIP_LIMIT}, coalesce(try_divide({deviation_sql}, scatter), 0)))"


def with_features(buckets: DataFrame) -> DataFrame:
    """Build features for buckets with at least ``NUM_LAGS`` earlier ones; ``naive`` averages the previous four."""
    window = series_window()
    hour_window = Window.partitionBy("instrument_id", F.hour("timestamp")).orderBy(
        "timestamp"
    )
    recent_lags_sql = ", ".join(_LAG_NAMES[:_NAIVE_WINDOW])
    return (
        with_rolling_mean(buckets, _NAIVE_WINDOW)
        .withColumns(
            {
                "naive": F.lag("rolling_mean").over(window),
                **{
                    name: F.lag("mean", lag).over(window)
                    for lag, name in enumerate(_LAG_NAMES, start=1)
                },
            }
        )
        .withColumn("recent", F.expr(f"sort_array(array({recent_lags_sql}))"))
        .withColumns(
            {
                "level": F.expr(
                    f"IF(bucket_no > {_NAIVE_WINDOW}, recent[1] / 2 + recent[2] / 2, NULL)"
                ),
                "scatter": F.expr("avg(abs(mean - naive))").over(
                    window.rowsBetween(-_SCALE_WINDOW, -1)
                ),
            }
        )
        .withColumn(
            "label", F.expr(f"nvl2(level, {_scale_and_clip('mean - level')}, NULL)")
        )
        .withColumn(
            "habit",
            F.avg("label").over(hour_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(f"bucket_no > {NUM_LAGS}")
        .selectExpr(
            *BUCKET_KEYS,
            "mean AS actual",
            "naive",
            "level",
            "scatter",
            "label",
            "coalesce(habit, 0) AS habit",
            *(f"{_scale_and_clip(f'{name} - level')} AS {name}" for name in _LAG_NAMES),
        )
    )


def train(features_df: DataFrame) -> LinearRegressionModel:
    """Fit the model with the normal-equation solver, which needs only one pass over the data."""
    training_df = build_training_data(features_df, _FEATURES, anchors=(-1.0, 1.0))
    return LinearRegression(solver="normal", regParam=1e-4).fit(training_df)


def predict(model: LinearRegressionModel, features_df: DataFrame) -> DataFrame:
    """Return each bucket's ``actual`` mean, ``naive`` baseline forecast and ``predicted`` value."""
    prediction_sql = finite_or_null(
        f"level + scatter * {linear_predictor_sql(model, _FEATURES)}"
    )
    return features_df.selectExpr(
        *BUCKET_KEYS,
        "actual",
        "naive",
        f"coalesce({prediction_sql}, naive) AS predicted",
    )


def evaluate(forecasts: DataFrame) -> dict[str, float | int | None]:
    """Return the number of series evaluated and their median ratio of model MAE to naive baseline MAE."""
    mae_df = forecasts.groupBy("instrument_id").agg(
        F.expr("avg(abs(predicted - actual)) AS model"),
        F.expr("avg(abs(naive - actual)) AS naive"),
    )
    median_ratio_sql = finite_or_null("percentile_approx(model / naive, 0.5)")
    metrics_df = mae_df.filter("naive >= 1e-9").selectExpr(
        "count(*) AS n_instruments", f"{median_ratio_sql} AS median_error_ratio"
    )
    return metrics_df.first().asDict()
