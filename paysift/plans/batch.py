"""Batch jobs over the stored tables.

Every function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame (small planning jobs, such as the statistics that
shape partitioning, may run first). Defaults follow the live setup: rule set
v1.0, thresholds 60/31, evaluated run 2002.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.config import (
    BASELINE_RULES, DEFAULT_SCALE, LIVE_DECISION, MAX_RECORDS_TO_KEEP, ScaleConfig,
)
from paysift.functions.cleaning import clean_transactions
from paysift.operators import behaviour as B
from paysift.operators import cases as K
from paysift.operators import enrich as E
from paysift.operators import evaluate as V
from paysift.operators import investigate as I
from paysift.operators import rules as R
from paysift.operators import validate as C
from paysift.operators import warehouse as W
from paysift.operators.history import stored_history, user_history, with_user_features
from paysift.plans import jobs
from paysift.session import materialize, scratch_dir
from paysift.sources import stream_messages as M
from paysift.sources import tables

EVALUATED_RUN = 2002
EVALUATION_THRESHOLD = 60


# ---------------------------------------------------------------- history

def _history(spark: SparkSession, data_dir: str, scale: ScaleConfig = DEFAULT_SCALE):
    return E.history_of_payments(tables.payments(spark, data_dir), scale)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row (repeats included) with the cleaning defaults applied."""
    p = tables.payments(spark, data_dir)
    return clean_transactions(p).select("tx_id", "seq", "amount_usd", "lat", "lon", "device_id", "ip")


def prev_event(spark: SparkSession, data_dir: str) -> DataFrame:
    uh = user_history(_history(spark, data_dir))
    return uh.select("tx_id", "prev_lat", "prev_lon", "prev_time", "prev_country")


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    uh = with_user_features(user_history(_history(spark, data_dir)))
    return uh.select("tx_id", "amount_level", "amount_ratio")


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    uh = with_user_features(user_history(_history(spark, data_dir)))
    return uh.select("tx_id", "geo_distance", "elapsed_hours", "geo_speed", "impossible_travel")


def identity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    uh = user_history(_history(spark, data_dir))
    return uh.select("tx_id", "is_new_device", "is_new_ip", "device_switch_count", "ip_switch_count")


def country_change(spark: SparkSession, data_dir: str) -> DataFrame:
    uh = with_user_features(user_history(_history(spark, data_dir)))
    return uh.select("tx_id", "country_change")


def country_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from paysift.operators.history import with_country_features
    hist = _history(spark, data_dir)
    return with_country_features(hist.rows, hist).select("tx_id", "country_avg_amount", "user_country_ratio")


def tx_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched payments as written to a new enriched table."""
    return jobs.write_enriched(spark, data_dir, scratch_dir(spark, "enriched"))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.enrich(_history(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.score(_enriched(spark, data_dir), BASELINE_RULES, LIVE_DECISION).select("tx_id", "risk_score", "verdict")


def tx_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest scores table, as a scoring run writes it beside its history copy."""
    out = scratch_dir(spark, "scores")
    jobs.scoring_job(spark, data_dir, out, "Behaviour Rules")
    return spark.read.parquet(f"{out}/latest")


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.rule_hits(_enriched(spark, data_dir), BASELINE_RULES)


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.reason_codes(_enriched(spark, data_dir), BASELINE_RULES)


def verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored stored transactions per verdict (live thresholds)."""
    s = E.score(_enriched(spark, data_dir), BASELINE_RULES, LIVE_DECISION)
    return s.groupBy("verdict").agg(F.count(F.lit(1)).alias("transactions"))


def user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from paysift.operators.state import user_state_from_history
    return user_state_from_history(user_history(_history(spark, data_dir)))


def country_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from paysift.operators.state import country_state_from_history
    return country_state_from_history(stored_history(tables.payments(spark, data_dir)))


# ------------------------------------------------------------- evaluation

def _pairs(spark: SparkSession, data_dir: str, run_id: int = EVALUATED_RUN) -> DataFrame:
    return V.eval_pairs(tables.decision_log(spark, data_dir), tables.payments(spark, data_dir), run_id)


def eval_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir).select("tx_id", "y_true", "risk_score", "amount")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.sweep(_pairs(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.best_threshold(V.sweep(_pairs(spark, data_dir)))


def threshold_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.threshold_pair(best_threshold(spark, data_dir))


def threshold_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold pair that tuning merges into the decision config, after writing its sweep report."""
    out = scratch_dir(spark, "tuning")
    pair = jobs.threshold_tune_job(spark, data_dir, out, f"{out}/decision", EVALUATED_RUN)
    return V.threshold_tune(_pairs(spark, data_dir)) if pair is None else pair


def loss_by_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.loss_by_fraud_type(_pairs(spark, data_dir), EVALUATION_THRESHOLD)


def cutoff_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.cutoff_grid(_pairs(spark, data_dir))


def evaluate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics record of a run, as appended to the metrics report."""
    return jobs.evaluation_report(spark, data_dir, scratch_dir(spark, "reports"), EVALUATED_RUN, EVALUATION_THRESHOLD).drop("evaluated_at")


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.run_scorecard(tables.decision_log(spark, data_dir), tables.payments(spark, data_dir),
                           tables.scoring_runs(spark, data_dir))


def rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision of the current rules, as appended to the baseline report."""
    return jobs.rule_baseline_job(spark, data_dir, scratch_dir(spark, "reports")).drop("evaluated_at")


def rule_version_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rule versions on the same history, as stored in the comparison's run table."""
    table = jobs.rule_comparison_job(spark, data_dir, scratch_dir(spark, "reports"), EVALUATION_THRESHOLD)
    return table.select("rule_version", "threshold", *V.METRIC_COLUMNS)


def effective_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.effective_rules(tables.rule_sets(spark, data_dir))


def next_run_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.next_run_number(tables.rule_sets(spark, data_dir), tables.scoring_runs(spark, data_dir))


def verdict_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.verdict_mix(tables.decision_log(spark, data_dir))


def verdict_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.verdict_shift(tables.decision_log(spark, data_dir), _scored(spark, data_dir), EVALUATED_RUN)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.score_distribution(tables.decision_log(spark, data_dir))


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.match_counts(tables.decision_log(spark, data_dir), tables.payments(spark, data_dir))


# ------------------------------------------------------- stream messages

def tx_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions of the stream messages; rejects go to a quarantine table beside them."""
    return jobs.parse_job(spark, data_dir, scratch_dir(spark, "parsed"))[0]


def tx_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table that decoding the stream messages writes."""
    return jobs.parse_job(spark, data_dir, scratch_dir(spark, "parsed"))[1]


# --------------------------------------------------------------- warehouse

def merge_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.merge_union(tables.payments(spark, data_dir), M.tx_parse(tables.tx_stream(spark, data_dir)))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dedup_keep_first(merge_union(spark, data_dir))


def tail_cap(spark: SparkSession, data_dir: str, n: int = MAX_RECORDS_TO_KEEP) -> DataFrame:
    return W.tail_cap(materialize(dedup_keep_first(spark, data_dir)), n)


# -------------------------------------------------------------- validation

def schema_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.schema_missing(tables.read_table(spark, data_dir, "payments"), tables.column_contract(spark, data_dir))


def schema_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.schema_types(tables.read_table(spark, data_dir, "payments"), tables.column_contract(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of the stored payments against the raw contract, as written to the report."""
    return jobs.validation_job(spark, data_dir, scratch_dir(spark, "reports"))


# ------------------------------------------------------- versioned warehouse

def _warehouse_run(spark: SparkSession, data_dir: str) -> tuple[jobs.Warehouse, DataFrame]:
    """Sync the landed messages into the stored payments and publish the training snapshot."""
    wh = jobs.Warehouse(spark, scratch_dir(spark, "warehouse"))
    jobs.window_sync_job(wh, "transactions", M.tx_parse(tables.tx_stream(spark, data_dir)), "tx_stream",
                         stored=jobs.read_or_none(lambda: tables.payments(spark, data_dir)))
    return wh, jobs.publish_snapshot(wh, "transactions", f"{wh.root}/snapshot")


def window_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed stream messages into stored payments; the new version is the training snapshot."""
    wh, _ = _warehouse_run(spark, data_dir)
    table = wh.read("transactions")
    if table is None:
        table = spark.createDataFrame([], tables.PAYMENT_SCHEMA).withColumn("origin", F.lit(None).cast("string"))
    return table.select(*W.WAREHOUSE_COLUMNS)


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the sync published a training snapshot, and its rows."""
    return _warehouse_run(spark, data_dir)[1]


# ---------------------------------------------------------- account behaviour

def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and amount of a user's payments in the hour before each payment."""
    return B.user_velocity(_history(spark, data_dir).rows)


def device_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and addresses that three or more accounts pay from on one day, over both payment tables."""
    return B.device_sharing(tables.payments(spark, data_dir), tables.read_table(spark, data_dir, "wallet_payments"))


def mule_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts that shared devices connect, over both payment tables."""
    return B.mule_rings(tables.payments(spark, data_dir), tables.read_table(spark, data_dir, "wallet_payments"))


# -------------------------------------------------------- cases and decisions

# Finer than needed at most sizes, so that the cuts and what they carry over can be looked at.
REPORTED_SEGMENTS = DEFAULT_SCALE.with_(hot_user_rows=1_000, segment_rows=500)


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's blocked and challenged payments, grouped into cases for review."""
    return K.alert_cases(E.score(_enriched(spark, data_dir)))


def cost_based_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments flagged because the loss expected from them exceeds the cost of a review."""
    return K.cost_based_verdicts(E.score(_enriched(spark, data_dir)), _pairs(spark, data_dir))


def user_history_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accounts' histories are cut for parallel work, with the state carried over."""
    return K.user_history_segments(_history(spark, data_dir, REPORTED_SEGMENTS))


def threshold_sweep_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold sweep of every logged run."""
    return V.sweep_by_run(tables.decision_log(spark, data_dir), tables.payments(spark, data_dir))


def tuned_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored payments scored with the thresholds tuned on the evaluated run."""
    out = scratch_dir(spark, "tuned")
    return jobs.tuned_scoring_job(spark, data_dir, out, f"{out}/decision", EVALUATED_RUN)


def attack_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each attack on an account took before the rules first blocked one of its payments."""
    return I.attack_losses(E.score(_enriched(spark, data_dir)), tables.payments(spark, data_dir))


def challenger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one scoring run costs less than another on the payments that both scored."""
    return I.challenger_test(tables.decision_log(spark, data_dir), tables.payments(spark, data_dir), tables.scoring_runs(spark, data_dir))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shared devices lie between each account and the nearest one with confirmed fraud."""
    return I.fraud_proximity(tables.payments(spark, data_dir), tables.read_table(spark, data_dir, "wallet_payments"))


def rule_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest rule weights for every pair of rule limits; the best rule set is written as a rule config."""
    return jobs.rule_tuning_job(spark, data_dir, scratch_dir(spark, "rules"))


# ------------------------------------------------------- drift and models

def fraud_model_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the fraud classifier on payments it was not trained on."""
    from paysift.operators.model import evaluate_model
    return evaluate_model(_enriched(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from paysift.operators.drift import score_drift as drift
    return drift(tables.decision_log(spark, data_dir))


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What models and their blend with the rules read of the enriched payments, stored once."""
    scored = E.score(_enriched(spark, data_dir), BASELINE_RULES, LIVE_DECISION)
    return materialize(scored.select("tx_id", "amount_usd", *E.FEATURE_COLUMNS, "risk_score"), "model-rows")


def fraud_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    from paysift.operators.model import train_and_score
    return train_and_score(_model_rows(spark, data_dir), V.latest_labels(tables.payments(spark, data_dir)))


def hybrid_score(spark: SparkSession, data_dir: str) -> DataFrame:
    from paysift.operators.model import cross_fitted_scores, hybrid_score as blend
    rows = _model_rows(spark, data_dir)
    return blend(rows, cross_fitted_scores(rows, V.latest_labels(tables.payments(spark, data_dir))))
