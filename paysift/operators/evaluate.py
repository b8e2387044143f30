"""Evaluation of logged scores against stored labels, and threshold tuning.

Pairs join a run's logged decisions (repeats kept) to the label, amount and
fraud type of each transaction's latest stored version. Sweeps and grids
read the pairs once into a score histogram (a few hundred rows at most) and
evaluate every threshold on that; no threshold table is joined to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.config import COST_PER_REVIEW, SWEEP_THRESHOLDS
from paysift.functions.metrics import (
    METRIC_COLUMNS, NO_PAIRS_ERROR, cell_aggregates, metric_columns, null_metric_columns,
)
from paysift.operators.history import last_arrivals

GRID_MEDIUM_START = 20


def latest_labels(payments: DataFrame) -> DataFrame:
    """tx_id -> is_fraud, amount_usd, fraud_type of the highest-seq stored row."""
    return last_arrivals(payments.select("tx_id", "seq", "is_fraud", "amount_usd", "fraud_type"),
                         "is_fraud", "amount_usd", "fraud_type")


def eval_pairs(decisions: DataFrame, payments: DataFrame, run_id: int | None = None,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """tx_id, y_true, risk_score, amount, fraud_type (+ keep) for every matched decision row.

    Null scores count as 0 and null amounts as 0.0. The label side is one row
    per tx_id after a partial aggregate, so the join key has no hot value.
    """
    d = decisions if run_id is None else decisions.filter(F.col("run_id") == F.lit(run_id))
    d = d.select("tx_id", "risk_score", *keep)
    if run_id is not None:
        # Only the run's transactions need their latest version: the semi-join
        # and the window share the exchange on tx_id, and the sort shrinks.
        payments = payments.join(d.select("tx_id"), "tx_id", "left_semi")
    return (d.join(latest_labels(payments), "tx_id", "inner")
            .select(
                "tx_id",
                F.col("is_fraud").alias("y_true"),
                F.coalesce(F.col("risk_score"), F.lit(0)).cast("int").alias("risk_score"),
                F.coalesce(F.col("amount_usd"), F.lit(0.0)).alias("amount"),
                "fraud_type",
                *keep))


def score_histogram(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pairs and summed amounts per (risk_score, label) and ``by``: one pass over the pairs.

    Scores lie in 0..100 and labels are few, so the result has at most a
    few hundred rows whatever the number of pairs; thresholds are evaluated
    on it instead of on the pairs.
    """
    return pairs.groupBy(*by, "risk_score", "y_true").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))


def _count_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")


def sweep(pairs: DataFrame, thresholds=SWEEP_THRESHOLDS, by: tuple[str, ...] = ()) -> DataFrame:
    """Metrics at every threshold, for each value of ``by``, from one pass over the pairs. No pairs, no rows."""
    return sweep_histogram(score_histogram(pairs, by), thresholds, by)


def sweep_histogram(histogram: DataFrame, thresholds=SWEEP_THRESHOLDS, by: tuple[str, ...] = ()) -> DataFrame:
    """As ``sweep``, from a score histogram."""
    hist = histogram.withColumn(
        "threshold", F.explode(F.array(*[F.lit(t) for t in thresholds])))
    flag = F.col("risk_score") >= F.col("threshold")
    pos, neg = F.col("y_true") == F.lit(1), F.col("y_true") == F.lit(0)
    cells = hist.groupBy(*by, "threshold").agg(
        F.sum("_n").alias("_pairs"),
        _count_where(pos & flag).alias("TP"), _count_where(neg & flag).alias("FP"),
        _count_where(neg & ~flag).alias("TN"), _count_where(pos & ~flag).alias("FN"),
        F.coalesce(F.sum(F.when(pos & ~flag, F.col("_amount"))), F.lit(0.0)).alias("_loss"))
    return cells.select(*by, F.col("threshold").cast("int"), *metric_columns())


def sweep_by_run(decisions: DataFrame, payments: DataFrame) -> DataFrame:
    """The sweep of every logged run at once, over its pairs labelled 0 or 1."""
    pairs = eval_pairs(decisions, payments, keep=("run_id",)).where(F.col("y_true").isin(0, 1))
    return sweep(pairs, by=("run_id",))


def best_threshold(sweep_rows: DataFrame) -> DataFrame:
    """The sweep row with the least 2-decimal total cost; ties go to the lowest threshold."""
    cols = ["threshold", *METRIC_COLUMNS]
    best = sweep_rows.agg(F.min_by(F.struct(*cols), F.struct("total_cost_usd", "threshold")).alias("_b"))
    return best.filter(F.col("_b").isNotNull()).select("_b.*")


def medium_from_high(high: Column) -> Column:
    """int(high * 0.7) in binary floating point (30..90 -> 21, 24, 28, ..., 62)."""
    return (high.cast("double") * F.lit(0.7)).cast("int")


def threshold_pair(best: DataFrame) -> DataFrame:
    return best.select(F.col("threshold").alias("high_risk_threshold"),
                       medium_from_high(F.col("threshold")).alias("medium_risk_threshold"))


def threshold_tune(pairs: DataFrame) -> DataFrame:
    best = best_threshold(sweep(pairs))
    return best.select(F.col("threshold").alias("high_risk_threshold"),
                       medium_from_high(F.col("threshold")).alias("medium_risk_threshold"),
                       "total_cost_usd")


def cutoff_grid(pairs: DataFrame, highs=SWEEP_THRESHOLDS, medium_start: int = GRID_MEDIUM_START) -> DataFrame:
    """Cost of blocking at `high` plus the share challenged between `medium` and `high`."""
    points = [(h, m) for h in highs for m in range(medium_start, h, 5)]
    hist = score_histogram(pairs).withColumn("_p", F.explode(F.array(*[
        F.struct(F.lit(h).alias("high"), F.lit(m).alias("medium")) for h, m in points])))
    score, high, medium = F.col("risk_score"), F.col("_p.high"), F.col("_p.medium")
    g = hist.groupBy(high.alias("high"), medium.alias("medium")).agg(
        F.sum("_n").alias("_pairs"),
        _count_where(score >= high).alias("blocked"),
        _count_where((score >= medium) & (score < high)).alias("challenged"),
        _count_where((F.col("y_true") == F.lit(0)) & (score >= high)).alias("_fp"),
        F.coalesce(F.sum(F.when((F.col("y_true") == F.lit(1)) & (score < high), F.col("_amount"))),
                   F.lit(0.0)).alias("_loss"))
    cost = F.round(F.col("_loss") + F.col("_fp").cast("double") * F.lit(COST_PER_REVIEW), 2)
    return g.select(F.col("high").cast("int"), F.col("medium").cast("int"), cost.alias("total_cost_usd"),
                    "blocked", "challenged", (F.col("challenged") / F.col("_pairs")).alias("challenge_rate"))


def metrics_at(pairs: DataFrame, threshold: int) -> DataFrame:
    """One row: pair count and metrics at the threshold (metrics null without pairs)."""
    cells = cell_aggregates(F.col("risk_score"), F.col("y_true"), F.col("amount"), F.lit(threshold))
    one = pairs.agg(F.count(F.lit(1)).alias("_pairs"), *[c.alias(k) for k, c in cells.items()])
    has = F.col("_pairs") > 0
    return one.select(
        F.lit(threshold).cast("int").alias("threshold"),
        *null_metric_columns(has),
        F.when(has, F.lit(None).cast("string")).otherwise(F.lit(NO_PAIRS_ERROR)).alias("error"))


def evaluate_run(pairs: DataFrame, runs: DataFrame, run_id: int, threshold: int) -> DataFrame:
    m = metrics_at(pairs, threshold).withColumn("run_id", F.lit(run_id).cast("long"))
    info = runs.filter(F.col("run_id") == F.lit(run_id)).select(
        "run_id", "experiment_name", "rule_version", "run_number")
    return info.join(m, "run_id", "inner").select(
        "run_id", "experiment_name", "rule_version", "run_number", "threshold", *METRIC_COLUMNS, "error")


def run_scorecard(decisions: DataFrame, payments: DataFrame, runs: DataFrame) -> DataFrame:
    """Every registered run scored at its own blocking threshold."""
    cutoffs = runs.select("run_id", F.col("high_risk_threshold").alias("_t"))
    tagged = decisions.join(cutoffs, "run_id", "inner")
    pairs = eval_pairs(tagged, payments, keep=("run_id", "_t"))
    cells = cell_aggregates(F.col("risk_score"), F.col("y_true"), F.col("amount"), F.col("_t"))
    per_run = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("_pairs"), *[c.alias(k) for k, c in cells.items()])
    joined = runs.select("run_id", "rule_version", "high_risk_threshold").join(per_run, "run_id", "left")
    has = F.coalesce(F.col("_pairs"), F.lit(0)) > 0
    return joined.select(
        "run_id", "rule_version", F.col("high_risk_threshold").cast("int").alias("threshold"),
        *null_metric_columns(has),
        F.when(has, F.lit(None).cast("string")).otherwise(F.lit(NO_PAIRS_ERROR)).alias("error"))


def loss_by_fraud_type(pairs: DataFrame, threshold: int) -> DataFrame:
    caught = F.col("risk_score") >= F.lit(threshold)
    frauds = pairs.filter(F.col("y_true") == 1)
    g = frauds.groupBy("fraud_type").agg(
        F.count(F.lit(1)).alias("frauds"),
        F.count_if(caught).alias("caught"),
        F.coalesce(F.sum(F.when(~caught, F.col("amount"))), F.lit(0.0)).alias("_missed_amount"))
    return g.select(
        "fraud_type", "frauds", "caught", (F.col("frauds") - F.col("caught")).alias("missed"),
        F.round("_missed_amount", 2).alias("missed_amount_usd"),
        (F.col("caught") / F.col("frauds")).alias("recall"))


def rule_baseline(scored: DataFrame, rule_version: str, threshold: int = 60) -> DataFrame:
    """Recall and precision of the rule score on labelled rows, unrounded."""
    pred = F.col("risk_score") >= F.lit(threshold)
    pos = F.coalesce(F.col("is_fraud") == F.lit(1), F.lit(False))
    one = scored.agg(F.count_if(pos & pred).alias("tp"), F.count_if(pos & ~pred).alias("fn"),
                     F.count_if(~pos & pred).alias("fp"))
    return one.select(
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(F.lit(0.0)).alias("recall"),
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(F.lit(0.0)).alias("precision"),
        F.lit(rule_version).alias("rule_version"))


def verdict_mix(decisions: DataFrame) -> DataFrame:
    g = decisions.groupBy("run_id", "verdict").agg(F.count(F.lit(1)).alias("decisions"))
    per_run = Window.partitionBy("run_id")
    return g.select("run_id", "verdict", "decisions",
                    (F.col("decisions") / F.sum("decisions").over(per_run)).alias("share"))


def score_distribution(decisions: DataFrame) -> DataFrame:
    """Decisions per run, UTC day of decided_at and logged score (null is a group)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("decided_at") / F.lit(86_400_000_000)).cast("int"))
    return (decisions.groupBy("run_id", day.alias("day"), "risk_score")
            .agg(F.count(F.lit(1)).alias("decisions")))


def match_counts(decisions: DataFrame, payments: DataFrame) -> DataFrame:
    stored_ids = payments.select("tx_id").distinct()
    marked = decisions.select("run_id", "tx_id").join(
        stored_ids.withColumn("_m", F.lit(1)), "tx_id", "left")
    g = marked.groupBy("run_id").agg(F.count(F.lit(1)).alias("decisions"), F.count("_m").alias("matched"))
    features = stored_ids.select(F.count(F.lit(1))).scalar()
    return g.select("run_id", "decisions", "matched",
                    (F.col("decisions") - F.col("matched")).alias("unmatched"),
                    features.alias("features"))


def verdict_shift(decisions: DataFrame, scored: DataFrame, run_id: int) -> DataFrame:
    d = decisions.filter(F.col("run_id") == F.lit(run_id)).select("tx_id", F.col("verdict").alias("logged_verdict"))
    s = scored.select("tx_id", F.col("verdict").alias("new_verdict"))
    return (d.join(s, "tx_id", "inner").groupBy("logged_verdict", "new_verdict")
            .agg(F.count(F.lit(1)).alias("decisions")))
