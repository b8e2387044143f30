"""Score drift against a brute-force PSI; fraud model measured on held-out rows; hybrid blend."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from paysift.operators.drift import PSI_FLOOR, score_drift
from paysift.operators.evaluate import latest_labels
from paysift.operators.model import cross_fitted_scores, train_and_score
from paysift.plans import batch
from paysift.session import materialize
from paysift.sources import tables


def _auc(labels, scores):
    ranks = pd.Series(scores).rank(method="average").values
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_score_drift_matches_brute_force(spark, sf001):
    got = score_drift(tables.decision_log(spark, sf001), reference_days=7).toPandas()
    d = pd.read_parquet(f"{sf001}/decision_log.parquet")
    d["day"] = d.decided_at.dt.tz_convert("UTC").dt.floor("D").dt.date
    d["bin"] = np.where(d.risk_score.isna(), -1, np.clip(np.floor(d.risk_score.fillna(0) / 10), 0, 10)).astype(int)
    start = d.day.min()
    ref = d[d.day < start + pd.Timedelta(days=7)]
    q = {b: max((ref.bin == b).mean(), PSI_FLOOR) for b in range(-1, 11)}
    live = d[d.day >= start + pd.Timedelta(days=7)]
    want = {}
    for (run, day), g in live.groupby(["run_id", "day"]):
        psi = 0.0
        for b in range(-1, 11):
            p = max((g.bin == b).mean(), PSI_FLOOR)
            psi += (p - q[b]) * (math.log(p) - math.log(q[b]))
        want[(run, day)] = (len(g), psi)
    assert len(got) == len(want)
    for r in got.itertuples():
        n, psi = want[(r.run_id, r.day)]
        assert r.decisions == n and math.isclose(r.psi, psi, rel_tol=1e-9, abs_tol=1e-12)
        assert r.alert == (psi > 0.2)


def test_fraud_model_beats_chance_on_held_out_rows(spark, sf001):
    out = batch.fraud_model_train(spark, sf001).toPandas()
    test = out[out.split == "test"]
    assert len(test) > 0 and test.fraud_probability.between(0, 1).all()
    auc = _auc(test.is_fraud.values, test.fraud_probability.values)
    assert auc > 0.7, auc


def test_no_label_reaches_its_own_cross_fitted_score(spark, sf0001):
    enriched = batch.tx_enriched(spark, sf0001)
    even = F.pmod(F.xxhash64("tx_id"), F.lit(2)) == 0
    flipped = enriched.withColumn("is_fraud", F.when(even, 1 - F.col("is_fraud")).otherwise(F.col("is_fraud")))
    before, after = (cross_fitted_scores(rows).withColumn("even", even).toPandas().sort_values("tx_id", ignore_index=True)
                     for rows in (enriched, flipped))
    assert len(before) == enriched.count() and before.tx_id.equals(after.tx_id)
    same = np.isclose(before.fraud_probability, after.fraud_probability)
    assert same[before.even].all() and not same[~before.even].any()


def test_hybrid_score_blends_rule_and_model(spark, sf0001):
    out = batch.hybrid_score(spark, sf0001).toPandas()
    expected = np.floor(0.6 * out.risk_score + 0.4 * 100 * out.fraud_probability + 0.5).astype(int)
    assert (np.abs(out.hybrid_score - expected) <= 1).all()
    assert set(out.verdict) <= {"BLOCK", "CHALLENGE_OTP", "ALLOW"}
    assert ((out.hybrid_score >= 60) == (out.verdict == "BLOCK")).all()


def test_model_scores_after_the_session_observed_metrics(spark, sf0001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    enriched = batch.tx_enriched(spark, sf0001)
    for scored in (train_and_score(enriched), cross_fitted_scores(enriched)):
        assert scored.where("fraud_probability BETWEEN 0 AND 1").count() == enriched.count()


def test_cross_fitting_joins_the_labels_once(spark, sf0001):
    enriched = batch.tx_enriched(spark, sf0001)
    scores = cross_fitted_scores(enriched, latest_labels(tables.payments(spark, sf0001)))
    assert "Join" not in scores._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [batch.fraud_model_train, batch.hybrid_score])
def test_models_store_only_what_they_read(spark, sf0001, monkeypatch, query):
    stored = []
    monkeypatch.setattr(batch, "materialize", lambda df, *purpose: stored.append(set(df.columns)) or materialize(df, *purpose))
    query(spark, sf0001)
    assert stored and not set().union(*stored) & {"lat", "lon", "device_id", "ip", "user_id", "event_time"}
