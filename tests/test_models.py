"""Test models and pairwise statistics on synthetic series with known ground truth."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from gaugeline.models import forecast, qc_classifier
from gaugeline.models.daily_cycle import fit_daily_cycle
from gaugeline.models.site_patterns import find_pattern_breaks
from gaugeline.operators import refinement, sites
from gaugeline.operators.buckets import resample
from gaugeline.storage import materialize, create_local_df
from tests.support import (
    START,
    assert_same_rows,
    at_hour,
    make_readings_df,
    collect_rows,
)


def make_buckets_df(spark, series: dict):
    rows = [
        (key, 6 * step, value)
        for key, values in series.items()
        for step, value in enumerate(values)
        if value is not None
    ]
    return resample(make_readings_df(spark, rows))


def test_removes_spike_but_keeps_subsequent_buckets(spark):
    values = [1e300 if step == 12 else 10 + step * step % 7 / 10 for step in range(30)]
    removed_df = refinement.remove_spikes_iteratively(
        make_buckets_df(spark, {"A": values, "short": [1, 2], "flat": [3] * 9})
    )
    assert collect_rows(removed_df.drop("robust_z")) == [("A", 1, at_hour(72), 1e300)]


def test_detects_level_shifts_at_any_magnitude(spark):
    series = {
        "A": [0] * 8 + [5] * 9 + [1] * 8,
        "B": [-1.7e308] * 8 + [1.7e308] * 8,
        "C": [0] * 8 + [1e-10] * 8,
    }
    segments_df = refinement.split_at_level_shifts(make_buckets_df(spark, series))
    expected = [
        ("A", 8, 0.0),
        ("A", 9, 5.0),
        ("A", 8, 1.0),
        ("B", 8, -1.7e308),
        ("B", 8, 1.7e308),
    ]
    assert_same_rows(
        segments_df.select("instrument_id", "n_buckets", "level"),
        [*expected, ("C", 16, 5e-11)],
    )


def test_correlation_uses_only_shared_buckets(spark):
    series = {
        "A": [1, 2, 4],
        "B": [1e9 - 1, 1e9 - 2, 1e9 - 4, -1e300],
        "C": [7, 7, 7, None, 9],
        "D": [1, 2],
    }
    correlations_df = sites.correlate_within_sites(
        make_buckets_df(spark, series).withColumn("site", F.lit("s"))
    )
    assert_same_rows(
        correlations_df,
        [("A", "B", "s", 3, -1.0), ("A", "C", "s", 3, None), ("B", "C", "s", 3, None)],
    )


def test_fits_noiseless_daily_cycle_with_zero_error(spark):
    def model(t):
        return (
            100
            + 900 * t
            + 300 * math.cos(2 * math.pi * t)
            - 400 * math.sin(2 * math.pi * t)
        )

    readings_df = make_readings_df(
        spark, [("A", hour, model(hour / 24)) for hour in range(100)]
    )
    fit_df = fit_daily_cycle(readings_df, START.isoformat())
    assert_same_rows(fit_df, [("A", 100, 100.0, 900.0, 300.0, -400.0, 500.0, 0.0)])


def test_instrument_deviating_from_site_pattern_ranks_first(spark):
    rng = np.random.default_rng(5)
    common_factor = rng.uniform(-2, 2, 80)
    common_factor[50] = 2
    loadings = {"A": 1, "B": -1, "C": 1, "D": -1, "E": 0.8}
    scores = {
        key: loading * common_factor + rng.normal(0, 0.1, 80)
        for key, loading in loadings.items()
    }
    scores["C"][50] *= -1
    rows = [
        ("s", key, at_hour(6 * step), False, z)
        for key in scores
        for step, z in enumerate(scores[key])
    ]
    schema = "site string, instrument_id string, timestamp timestamp_ntz, is_warmup boolean, robust_z double"
    top_break_df = find_pattern_breaks(create_local_df(spark, rows, schema), per_site=1)
    assert collect_rows(top_break_df.select("timestamp", "straying_instrument")) == [
        (at_hour(300), "C")
    ]


def test_forecast_has_no_leakage_from_current_or_future_buckets(spark):
    history = [10 + step % 4 + step * step % 7 / 10 for step in range(24)]
    buckets_df = make_buckets_df(spark, {"A": [*history, 1, 2], "B": [*history, 1e300]})
    features_df = materialize(forecast.with_features(buckets_df))
    model = forecast.train(
        features_df.filter(F.col("timestamp") < F.lit(at_hour(144).isoformat()))
    )
    predictions = {
        row[:2]: row.predicted for row in forecast.predict(model, features_df).collect()
    }
    assert (
        predictions["A", at_hour(144)]
        == predictions["B", at_hour(144)]
        == pytest.approx(10.2, abs=0.7)
    )


def test_saved_classifier_scores_unseen_instrument(spark, tmp_path):
    def make_features_df(key, scale):
        values = (
            (hour, 50 if hour % 20 == 9 else hour * hour % 7) for hour in range(60)
        )
        return qc_classifier.with_features(
            make_readings_df(spark, [(key, h, v * scale) for h, v in values])
        )

    labeled_df = make_features_df("A", 1).withColumn(
        "qc_status", F.expr("IF(reading = 50, 'dropped', 'kept')")
    )
    qc_classifier.train(materialize(labeled_df)).save(str(tmp_path / "model"))
    scored_df = qc_classifier.score(
        LogisticRegressionModel.load(str(tmp_path / "model")),
        make_features_df("B", 1e-4),
    )
    assert_same_rows(
        scored_df.filter("drop_score > 0.5").select("timestamp"),
        [(at_hour(9),), (at_hour(29),), (at_hour(49),)],
    )
