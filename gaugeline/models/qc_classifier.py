"""Predict which readings quality control (QC) would drop, using upstream QC results as labels.

Features measure a reading's deviation from its neighbours in time and from its series' median,
normalised by that series' own scale. A single model therefore works for any measurement unit and
generalises to unseen instruments.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.models.linear import linear_predictor_sql, build_training_data
from gaugeline.operators.joins import skew_aware_join

# Maps each feature name to its distance expression and the scale column that normalises it.
_FEATURES = {
    "off_local_level": ("abs(reading - local_level)", "local_scatter"),
    "off_both_neighbours": (
        "least(abs(reading - before), abs(reading - after))",
        "local_scatter",
    ),
    "off_usual_level": ("abs(reading - usual_level)", "usual_scatter"),
}

# Features are bounded to [0, 1], reaching 0.5 at this multiple of the scale, so no outlier dominates a fit.
_HALF_SATURATION = 8
_NEIGHBOUR_OFFSETS = (-3, -2, -1, 1, 2, 3)


def _compute_neighbourhood_stats(sliced_df: DataFrame) -> DataFrame:
    """Compute neighbourhood statistics per time slice, representing each slice by its first reading."""
    window = Window.partitionBy("instrument_id")
    neighbours = {
        offset: F.lead("probe", offset).over(window.orderBy("slice"))
        for offset in _NEIGHBOUR_OFFSETS
    }
    median_sql = "get(around, int((size(around) - 1) / 2)) / 2 + get(around, int(size(around) / 2)) / 2"
    return (
        sliced_df.groupBy("instrument_id", "slice")
        .agg(F.expr("min(struct(timestamp, reading)).reading AS probe"))
        .withColumns(
            {
                "before": neighbours[-1],
                "after": neighbours[1],
                "around": F.sort_array(F.array_compact(F.array(*neighbours.values()))),
                "usual_level": F.percentile_approx("probe", 0.5, 500).over(window),
            }
        )
        .withColumn("local_level", F.expr(median_sql))
        .withColumns(
            {
                f"{prefix}_scatter": F.expr(
                    f"percentile_approx(abs(probe - {prefix}_level), 0.5, 500)"
                ).over(window)
                for prefix in ("local", "usual")
            }
        )
        .drop("probe", "around")
    )


def with_features(readings: DataFrame) -> DataFrame:
    """Add the feature columns. They use only ids, timestamps and readings, so QC labels cannot leak."""
    sliced_df = readings.withColumn(
        "slice", F.window("timestamp", "15 minutes")["start"]
    )
    feature_exprs = (
        f"""nanvl(coalesce(try_divide({distance}, {distance} + {_HALF_SATURATION} * {scale}), 0), 1)
            AS {name}"""
        for name, (distance, scale) in _FEATURES.items()
    )
    joined_df = skew_aware_join(
        sliced_df, _compute_neighbourhood_stats(sliced_df), ["instrument_id", "slice"]
    )
    return joined_df.selectExpr(*readings.columns, *feature_exprs)


def _select_labelled_rows(features_df: DataFrame) -> DataFrame:
    labelled_df = features_df.filter("qc_status IN ('kept', 'dropped')")
    return labelled_df.withColumn("label", F.expr("double(qc_status = 'dropped')"))


def train(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the rows whose ``qc_status`` is ``kept`` or ``dropped``."""
    training_df = build_training_data(
        _select_labelled_rows(features_df), list(_FEATURES), anchors=(0.0, 1.0)
    )
    return LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(training_df)


def score(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Add ``drop_score``, the estimated probability that QC would drop the reading."""
    return features_df.selectExpr(
        "*", f"1 / (1 + exp(-{linear_predictor_sql(model, _FEATURES)})) AS drop_score"
    )


def quality(scored_df: DataFrame) -> dict[str, float | int | None]:
    """Return the class counts and, if both classes are present, the area under the ROC curve."""
    labelled_df = _select_labelled_rows(scored_df)
    counts = labelled_df.selectExpr(
        "count_if(label = 0) AS n_kept", "count_if(label = 1) AS n_dropped"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="drop_score")
    return counts.asDict() | {
        "area_under_roc": evaluator.evaluate(labelled_df) if all(counts) else None
    }
