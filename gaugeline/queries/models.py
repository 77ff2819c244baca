"""Queries that fit models to the typed feed and to upstream QC labels."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.timeline import timestamp_literal
from gaugeline.models import clusters, forecast, qc_classifier
from gaugeline.models.daily_cycle import fit_daily_cycle
from gaugeline.models.robust_trend import fit_robust_trend
from gaugeline.operators.buckets import resample
from gaugeline.operators.cleaning import select_valid_readings
from gaugeline.queries.inputs import load_feed
from gaugeline.sources.tables import load_table
from gaugeline.storage import materialize, new_shared_path, write_text_atomically

logger = logging.getLogger(__name__)


def _write_quality_report(spark: SparkSession, output_dir: str, metrics: dict) -> None:
    logger.info("quality on held-out rows, saved in %s: %s", output_dir, metrics)
    write_text_atomically(
        spark, f"{output_dir}/quality.json", json.dumps(metrics, allow_nan=False)
    )


def robust_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear trend to each series."""
    return fit_robust_trend(load_feed(spark, data_dir))


def daily_cycle_model(
    spark: SparkSession, data_dir: str, origin: str = "2025-03-01"
) -> DataFrame:
    """Fit trend and daily seasonality jointly, so that periodic variation is not treated as noise."""
    return fit_daily_cycle(load_feed(spark, data_dir), origin)


def instrument_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the instruments into four groups by their daily profiles."""
    return clusters.cluster_profiles(
        clusters.build_daily_profiles(load_feed(spark, data_dir))
    )


def bucket_forecast(
    spark: SparkSession, data_dir: str, holdout: str = "2025-03-24"
) -> DataFrame:
    """Train on the buckets before ``holdout``, forecast the rest and write the error metrics."""
    features_df = materialize(
        forecast.with_features(resample(load_feed(spark, data_dir)))
    )
    is_holdout = F.expr(f"timestamp >= {timestamp_literal(holdout)}")
    forecasts_df = forecast.predict(
        forecast.train(features_df.filter(~is_holdout)), features_df.filter(is_holdout)
    )
    _write_quality_report(
        spark, new_shared_path(spark, "forecast"), forecast.evaluate(forecasts_df)
    )
    return forecasts_df


def qc_verdict_classifier(
    spark: SparkSession, data_dir: str, holdout: str = "2025-03-01"
) -> DataFrame:
    """Train a classifier on the QC labels before ``holdout``, save it and score every valid QC reading."""
    labelled_df = select_valid_readings(
        load_table(spark, data_dir, "qc_flags"), keep=["flag_id", "qc_status"]
    )
    split_df = labelled_df.selectExpr(
        "*", f"timestamp >= {timestamp_literal(holdout)} AS is_holdout"
    )
    features_df = materialize(qc_classifier.with_features(split_df))
    model = qc_classifier.train(features_df.filter("NOT is_holdout"))
    scored_df = qc_classifier.score(model, features_df)
    output_dir = new_shared_path(spark, "qc-classifier")
    model.save(f"{output_dir}/model")
    _write_quality_report(
        spark, output_dir, qc_classifier.quality(scored_df.filter("is_holdout"))
    )
    return scored_df.select("flag_id", "is_holdout", "drop_score")
