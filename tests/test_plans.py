"""Batch plans stay in the JVM: no Python UDF or pandas step in any batch job's physical plan."""

import pytest

from paysift.plans import batch
from paysift.sources import stream_messages, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas", "AggregateInPandas")

JOBS = ["clean_payments", "prev_event", "amount_features", "geo_features", "identity_features",
        "country_change", "country_features", "user_state", "country_state", "_enriched", "_scored",
        "user_velocity",
        "rule_hits", "reason_codes", "rule_baseline", "rule_version_compare", "eval_pairs",
        "threshold_sweep", "best_threshold", "threshold_pair", "threshold_tune", "loss_by_fraud_type",
        "cutoff_grid", "evaluate_run", "run_scorecard", "verdict_mix", "verdict_shift",
        "score_distribution", "match_counts", "tx_parse", "tx_quarantine", "merge_union",
        "dedup_keep_first", "score_drift", "schema_missing", "schema_types", "validation_report",
        "effective_rules", "next_run_number"]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_batch_plan(spark, sf0001, name):
    df = getattr(batch, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_tx_parse_reads_only_needed_columns(spark, sf0001):
    plan = stream_messages.tx_parse(tables.tx_stream(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<entry_id:string,seq:bigint,data:string>" in plan


def test_enrichment_uses_two_exchanges(spark, sf0001):
    plan = batch._enriched(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # One exchange by user for every per-user window, one by (country, arrival bucket).
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "hashpartitioning(user_id" in plan and "hashpartitioning(_ck" in plan
