"""JSON-lines reader, YAML settings, and the jobs that write tables and reports."""

import datetime as dt
import json
import os
import tempfile

import pytest
import yaml
from pyspark.sql import functions as F

from paysift.config import FALLBACK_AMOUNT_RATIO_LIMIT, LIVE_DECISION, RuleSet
from paysift.config_files import load_decision, load_rules
from paysift.plans import batch, jobs
from paysift.sources.jsonl import read_transactions_jsonl

# Made-up transactions for the test.
ROWS = [
    {"tx_id": "a", "timestamp": "2026-03-01T00:00:01.5", "user_id": "u", "amount_usd": 1.0, "country": "US",
     "lat": 1.0, "lon": 2.0, "device_id": "d", "ip": "i", "is_fraud": 0, "fraud_type": "none"},
    {"tx_id": "b", "timestamp": 1772323201000, "user_id": "u", "amount_usd": 2.5, "country": "US",
     "lat": 1.0, "lon": 2.0, "device_id": None, "ip": "i", "is_fraud": 1, "fraud_type": "card_testing"},
]


def test_jsonl_reader_parses_both_time_forms(spark):
    d = tempfile.mkdtemp(prefix="paysift-jsonl-")
    with open(os.path.join(d, "part.jsonl"), "w") as f:
        for r in ROWS:
            f.write(json.dumps(r) + "\n")
    got = {r.tx_id: r for r in read_transactions_jsonl(spark, d).collect()}
    assert got["a"].event_time == dt.datetime(2026, 3, 1, 0, 0, 1, 500000)
    assert got["b"].event_time == dt.datetime(2026, 3, 1, 0, 0, 1)
    assert got["b"].device_id is None


def test_jsonl_reader_fails_on_a_bad_line(spark):
    d = tempfile.mkdtemp(prefix="paysift-jsonl-")
    with open(os.path.join(d, "part.jsonl"), "w") as f:
        f.write(json.dumps(ROWS[0]) + "\n{not json\n")
    with pytest.raises(Exception):
        read_transactions_jsonl(spark, d).collect()


def test_yaml_settings_with_fallbacks(tmp_path):
    rules = tmp_path / "rules.yaml"
    rules.write_text(yaml.safe_dump({"experiment_name": "Heuristic", "rule_version": "v9",
                                     "thresholds": {"geo_speed_limit": 1000},
                                     "weights": {"impossible_travel": 50, "new_device": 10}}))
    name, rs = load_rules(str(rules))
    assert name == "Heuristic"
    assert rs == RuleSet("v9", 1000.0, FALLBACK_AMOUNT_RATIO_LIMIT, 50, 10, 0)
    assert load_decision(str(tmp_path / "missing.yaml")) == LIVE_DECISION
    dec = tmp_path / "decision.yaml"
    dec.write_text("high_risk_threshold: 80\nmedium_risk_threshold: 50\n")
    assert (load_decision(str(dec)).high_risk_threshold, load_decision(str(dec)).medium_risk_threshold) == (80, 50)


def test_scoring_job_keeps_tagged_history(spark, sf0001):
    out = tempfile.mkdtemp(prefix="paysift-scores-")
    first = jobs.scoring_job(spark, sf0001, out, "Behaviour Rules")
    second = jobs.scoring_job(spark, sf0001, out, "Behaviour Rules")
    assert (first["experiment"], first["rule_version"], first["run_number"]) == ("Behaviour_Rules", "v1_0", 1)
    assert second["run_number"] == 2
    latest = spark.read.parquet(f"{out}/latest")
    hist = spark.read.parquet(f"{out}/history")
    assert latest.count() == hist.filter(F.col("run_number") == 2).count()
    assert sorted(latest.columns) == ["risk_score", "tx_id", "verdict"]


def test_threshold_tune_job_merges_decision_config(spark, sf001):
    out = tempfile.mkdtemp(prefix="paysift-reports-")
    cfg_root = os.path.join(tempfile.mkdtemp(prefix="paysift-cfg-"), "decision")
    spark.createDataFrame([(60, 31, "transactions_stream")],
                          "high_risk_threshold int, medium_risk_threshold int, stream_name string") \
        .coalesce(1).write.json(f"{cfg_root}/version=1")
    tuned = jobs.threshold_tune_job(spark, sf001, out, cfg_root).first()
    want = batch.threshold_tune(spark, sf001).first()
    assert tuned == want
    cfg = jobs.read_decision_config(spark, cfg_root).first()
    assert cfg.version == 2 and cfg.stream_name == "transactions_stream"
    assert (cfg.high_risk_threshold, cfg.medium_risk_threshold) == (want.high_risk_threshold, want.medium_risk_threshold)
    sweep = spark.read.json(f"{out}/threshold_sweep")
    assert sweep.count() == 13


def test_reports_are_written(spark, sf0001):
    out = tempfile.mkdtemp(prefix="paysift-reports-")
    jobs.evaluation_report(spark, sf0001, out, 2002)
    jobs.validation_job(spark, sf0001, out)
    jobs.rule_baseline_job(spark, sf0001, out)
    jobs.rule_comparison_job(spark, sf0001, out)
    assert spark.read.json(f"{out}/metrics").first().run_id == 2002
    assert spark.read.json(f"{out}/validation/payments").first().table_validated == "payments"
    assert spark.read.json(f"{out}/rule_baseline").first().rule_version == "v1.0"
    assert spark.read.parquet(f"{out}/rule_comparison").count() == spark.read.parquet(f"{sf0001}/rule_sets.parquet").count()


def test_parse_job_writes_both_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="paysift-parse-")
    parsed, rejected = jobs.parse_job(spark, sf0001, out)
    total = spark.read.parquet(f"{sf0001}/tx_stream.parquet").count()
    assert parsed.count() + rejected.count() == total
    assert set(rejected.columns) == {"entry_id", "seq", "reason", "data"}


def test_threshold_tune_job_starts_a_config(spark, sf0001):
    out = tempfile.mkdtemp(prefix="paysift-reports-")
    cfg_root = os.path.join(tempfile.mkdtemp(prefix="paysift-cfg-"), "decision")
    tuned = jobs.threshold_tune_job(spark, sf0001, out, cfg_root).first()
    cfg = jobs.read_decision_config(spark, cfg_root).first()
    assert cfg.version == 1
    assert (cfg.high_risk_threshold, cfg.medium_risk_threshold) == (tuned.high_risk_threshold, tuned.medium_risk_threshold)
    assert tuned.medium_risk_threshold == int(tuned.high_risk_threshold * 0.7)
