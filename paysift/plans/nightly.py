"""Jobs over the stored enriched table: refresh, validation, and the whole nightly cycle."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.config import BASELINE_RULES, LIVE_DECISION, DecisionConfig
from paysift.operators import evaluate as V
from paysift.operators.validate import column_report
from paysift.plans import jobs
from paysift.plans.enriched_store import EnrichedStore, land_messages
from paysift.session import materialize, scratch_dir
from paysift.sources import tables

CONTRACT = "enriched"


def validate_store(store: EnrichedStore, contract: DataFrame, out_root: str) -> DataFrame:
    """Check the table against its contract from counts taken while it was written; writes the report."""
    nulls: Counter = Counter()
    for commit in store.commits():
        nulls.update(commit.nulls or {})
    report = materialize(column_report(store.table(), contract, CONTRACT, nulls, sum(c.rows for c in store.commits())), "report")
    report.coalesce(1).write.mode("overwrite").json(f"{out_root.rstrip('/')}/validation/{CONTRACT}")
    return report


def refreshed_store(spark: SparkSession, data_dir: str, root: str) -> EnrichedStore:
    """A store with the stored payments, brought up to date from the landed messages."""
    store = EnrichedStore(spark, f"{root}/enriched")
    stored = jobs.read_or_none(lambda: tables.payments(spark, data_dir))
    if stored is not None:
        store.load(stored)
    land_messages(tables.tx_stream(spark, data_dir), f"{root}/landing", "tx_stream")
    store.refresh(f"{root}/landing")
    validate_store(store, tables.column_contract(spark, data_dir), root)
    return store


def enriched_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table after taking in the landed messages, each transaction once."""
    return refreshed_store(spark, data_dir, scratch_dir(spark, "store")).table()


def enriched_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation report of the enriched table, column by column."""
    root = scratch_dir(spark, "store")
    refreshed_store(spark, data_dir, root)
    return spark.read.schema("column_name string, position int, present boolean, null_count long, record_count long, validation_status boolean").json(
        f"{root}/validation/{CONTRACT}")


def nightly_report(store: EnrichedStore, out_root: str, config_root: str, valid: bool) -> DataFrame:
    """Score, evaluate and retune over the whole table; one row for the live thresholds and one for the tuned ones."""
    spark, out = store.spark, out_root.rstrip("/")
    table = store.table()
    jobs.write_scores(table.select("tx_id", "risk_score", "verdict"), out, "Nightly", BASELINE_RULES.rule_version)
    V.rule_baseline(table, BASELINE_RULES.rule_version).coalesce(1).write.mode("append").json(f"{out}/rule_baseline")
    amount = F.when(F.isnan("amount_usd"), F.lit(0.0)).otherwise(F.col("amount_usd"))
    pairs = table.select(F.coalesce("is_fraud", F.lit(0)).alias("y_true"), "risk_score", amount.alias("amount"))
    hist = materialize(V.score_histogram(pairs), "histogram")  # at most a few hundred rows
    counted = hist.where(F.col("y_true").isin(0, 1)).select("risk_score", "y_true", "_n", "_amount")
    sweep = materialize(V.sweep_histogram(counted), "sweep")
    sweep.coalesce(1).write.mode("overwrite").json(f"{out}/threshold_sweep")
    best = V.best_threshold(sweep).first()
    tuned = DecisionConfig(best.threshold, int(best.threshold * 0.7)) if best else LIVE_DECISION
    if best:
        jobs.merge_decision_config(spark, config_root, tuned)
    presets = [("default", LIVE_DECISION), ("tuned", tuned)]
    chosen = F.array(*[F.struct(F.lit(name).alias("preset"), F.lit(d.high_risk_threshold).alias("high_risk_threshold"),
                                F.lit(d.medium_risk_threshold).alias("medium_risk_threshold")) for name, d in presets])
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("long")
    high, medium, score = F.col("high_risk_threshold"), F.col("medium_risk_threshold"), F.col("risk_score")
    # A table without rows still has both presets.
    spread = spark.range(1).select(F.inline(chosen)).join(hist, F.lit(True), "left")
    mix = spread.groupBy("preset", high, medium).agg(
        count(F.lit(True)).alias("record_count"), count(score >= high).alias("blocked"), count((score >= medium) & (score < high)).alias("challenged"))
    money = ("precision", "recall", "expected_loss_usd", "review_cost_usd", "total_cost_usd")
    report = materialize(mix.join(sweep, high == F.col("threshold"), "left").select(
        "preset", high, medium, "record_count", F.lit(valid).alias("validation_status"), "blocked", "challenged",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in money]), "report")
    report.coalesce(1).write.mode("append").json(f"{out}/metrics")
    return report


def nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in landed payments, enrich, validate and score everything, evaluate the scores and retune the thresholds."""
    root = scratch_dir(spark, "nightly")
    store = refreshed_store(spark, data_dir, root)
    status = spark.read.json(f"{root}/validation/{CONTRACT}")
    valid = "validation_status" not in status.columns or status.first().validation_status
    return nightly_report(store, f"{root}/reports", f"{root}/decision", valid)
