"""Evaluation with no matching pairs, and consistency between sweep, grid and single-threshold metrics."""

import datetime as dt

from pyspark.sql import functions as F

from paysift.functions.metrics import NO_PAIRS_ERROR
from paysift.operators import evaluate as V
from paysift.sources import tables


def _decisions(spark, rows):
    return spark.createDataFrame(rows, "tx_id string, run_id bigint, risk_score int, verdict string, decided_at timestamp")


def test_no_pairs_gives_error_row_and_no_sweep(spark, sf0001):
    payments = tables.payments(spark, sf0001)
    # Made-up decisions for transactions that are not stored.
    decisions = _decisions(spark, [("nope-1", 2002, 90, "BLOCK", dt.datetime(2026, 3, 2)),
                                   ("nope-2", 2002, None, None, dt.datetime(2026, 3, 2))])
    pairs = V.eval_pairs(decisions, payments, 2002)
    assert pairs.count() == 0
    row = V.evaluate_run(pairs, tables.scoring_runs(spark, sf0001), 2002, 60).first()
    assert row.error == NO_PAIRS_ERROR and row.TP is None and row.total_cost_usd is None
    assert row.experiment_name is not None and row.threshold == 60
    assert V.sweep(pairs).count() == 0
    assert V.best_threshold(V.sweep(pairs)).count() == 0
    assert V.threshold_tune(pairs).count() == 0
    assert V.cutoff_grid(pairs).count() == 0


def test_sweep_grid_and_single_threshold_agree(spark, sf001):
    pairs = V.eval_pairs(tables.decision_log(spark, sf001), tables.payments(spark, sf001), 2002).cache()
    sweep = {r.threshold: r for r in V.sweep(pairs).collect()}
    grid = V.cutoff_grid(pairs).collect()
    n = pairs.count()
    for r in grid:
        assert r.total_cost_usd == sweep[r.high].total_cost_usd
        assert r.blocked == sweep[r.high].TP + sweep[r.high].FP + pairs.filter(
            (F.col("risk_score") >= r.high) & ~F.col("y_true").isin(0, 1)).count()
        assert 0 <= r.challenge_rate <= 1 and r.challenged <= n
    for t in (30, 60, 90):
        one = V.metrics_at(pairs, t).first()
        assert one.asDict() | {"error": None} == {"threshold": t, **{k: sweep[t][k] for k in V.METRIC_COLUMNS}, "error": None}
    # Scores only take the values the weights allow.
    assert {r.risk_score for r in pairs.select("risk_score").distinct().collect()} <= set(range(0, 101))
