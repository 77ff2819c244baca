"""Tests for withdrawing readings from a persisted analysis."""

import pytest

from gaugeline.plans.withdrawals import RevisableAnalysis
from gaugeline.sources.versioned import VersionedTable
from gaugeline.storage import create_local_df
from tests.brute_force.analysis import classify_buckets
from tests.support import assert_same_rows, at_hour, collect_rows

SCHEMA = "flag_id bigint, timestamp timestamp_ntz, instrument_id string, reading double, qc_reason string"
SPIKE, LONER = 100, 200
ROWS = [
    *(
        (step, at_hour(6 * step), "A", 10 + step * step % 7 / 10, None)
        for step in range(20)
    ),
    (SPIKE, at_hour(61), "A", 90.0, "spike"),
    (LONER, at_hour(0), "B", 1.0, "operator"),
    (300, at_hour(0), "C", 1.0, None),
]


@pytest.fixture
def analysis(spark, tmp_path) -> RevisableAnalysis:
    revisable_analysis = RevisableAnalysis(spark, str(tmp_path))
    revisable_analysis.load(create_local_df(spark, ROWS, SCHEMA))
    return revisable_analysis


def ids(spark, *flag_ids):
    return create_local_df(spark, list(zip(flag_ids)), "flag_id bigint")


def assert_matches_full_recompute(
    analysis: RevisableAnalysis, *withdrawn_ids: int
) -> None:
    expected_buckets = classify_buckets(
        row[1:4] for row in ROWS if row[0] not in withdrawn_ids
    )
    scores_df = analysis.buckets().select("instrument_id", "timestamp", "robust_z")
    assert_same_rows(
        scores_df, [(*bucket, score) for bucket, (_, score) in expected_buckets.items()]
    )
    reasons_df = analysis.withdrawn().select("flag_id", "qc_reason")
    assert_same_rows(
        reasons_df, [(row[0], row[4]) for row in ROWS if row[0] in withdrawn_ids]
    )


def test_withdrawals_accumulate_and_ignore_duplicate_or_unknown_ids(spark, analysis):
    changes_df = analysis.withdraw(ids(spark, SPIKE, SPIKE, LONER, 999, None))
    assert_same_rows(
        changes_df.drop("mean", "min", "max", "rolling_mean", "robust_z"),
        [
            ("A", at_hour(60), "reduced", 1, 1, True, False),
            *(
                ("A", at_hour(hour), "resmoothed", 0, 1, True, False)
                for hour in (66, 72, 78)
            ),
            ("B", at_hour(0), "deleted", 1, 0, False, False),
        ],
    )
    assert collect_rows(changes_df.filter("change = 'reduced'").select("max")) == [
        (10.2,)
    ]
    assert analysis.withdraw(ids(spark, SPIKE, 999)).isEmpty()
    emptied_buckets_df = analysis.withdraw(ids(spark, 10)).filter("n_withdrawn > 0")
    assert collect_rows(emptied_buckets_df.select("change")) == [("deleted",)]
    assert_matches_full_recompute(analysis, SPIKE, LONER, 10)


def test_interrupted_withdrawal_is_not_committed_and_can_be_retried(
    spark, tmp_path, analysis, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "_complete", raise_interrupt)
        analysis.withdraw(ids(spark, SPIKE, LONER))
    reopened = RevisableAnalysis(spark, str(tmp_path))
    assert_matches_full_recompute(reopened)
    reopened.withdraw(ids(spark, SPIKE))
    assert_matches_full_recompute(reopened, SPIKE)
