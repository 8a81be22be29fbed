"""Scores, thresholds, coverage, confusion matrices and the leaderboard on hand-made rows."""

from __future__ import annotations

from tabflow.operators import scoring


def test_threshold_drops_ties_and_coverage_reports_them(spark):
    probs = spark.createDataFrame([(1, 0, 0.8), (1, 1, 0.2), (2, 0, 0.5), (2, 1, 0.5), (1, 0, 0.8)],
                                  "passenger_id long, prediction int, probability double")
    scores = scoring.batch_scores(probs)
    assert scores.count() == 4
    assert {round(r["cost"], 9) for r in scores.collect()} == {0.2, 0.8, 0.5}
    kept = [tuple(r) for r in scoring.threshold(scores).collect()]
    assert kept == [(1, 0)]
    cases = spark.createDataFrame([(1,), (2,), (2,)], "passenger_id long")
    assert [r[0] for r in scoring.uncovered(cases, scoring.threshold(scores)).collect()] == [2]
