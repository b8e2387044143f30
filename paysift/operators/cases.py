"""What reviewers and analysts work with: alert cases, verdicts by expected loss, history segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.config import ALLOW, BASELINE_RULES, COST_PER_REVIEW, RuleSet
from paysift.functions import scoring
from paysift.operators.groups import DAY_US, sessions
from paysift.operators.history import History, user_history


def alert_cases(scored: DataFrame, rules: RuleSet = BASELINE_RULES, span_us: int = 30 * DAY_US) -> DataFrame:
    """One row per case: an account's blocked and challenged payments with at most a day between neighbours."""
    alerts = scored.where(F.col("verdict") != ALLOW).select(
        "user_id", "event_time", "amount_usd", (F.col("verdict") == "BLOCK").cast("long").alias("_blocked"), scoring.reason_codes(rules).alias("_codes"))
    codes = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_set(column))))
    found = sessions(alerts, "user_id", "event_time", span_us=span_us,
                     totals={"alerts": F.count(F.lit(1)), "blocked": F.sum("_blocked"), "amount": F.sum("amount_usd"), "codes": codes("_codes")},
                     merged={"alerts": F.sum("alerts"), "blocked": F.sum("blocked"), "amount": F.sum("amount"), "codes": codes("codes")})
    return found.select("user_id", F.col("start").alias("case_start"), F.col("end").alias("case_end"), "alerts", "blocked",
                        F.round("amount", 2).alias("amount_usd"), F.col("codes").alias("reason_codes"))


def cost_based_verdicts(scored: DataFrame, pairs: DataFrame, cost_per_review: float = COST_PER_REVIEW) -> DataFrame:
    """Flag a payment when the fraud share of its score times its amount exceeds the cost of a review.

    ``pairs`` are logged scores with labels. Scores lie in 0 to 100, so the
    shares are a table of at most 101 rows.
    """
    labelled = pairs.where(F.col("y_true").isin(0, 1))
    share = labelled.groupBy("risk_score").agg(F.avg("y_true").alias("_share"))
    overall = labelled.select(F.coalesce(F.avg("y_true"), F.lit(0.0))).scalar()
    known = scored.join(F.broadcast(share), "risk_score", "left").withColumn("fraud_share", F.coalesce("_share", overall))
    loss = F.round(F.col("fraud_share") * F.col("amount_usd"), 6)
    return known.select("tx_id", "risk_score", "fraud_share", loss.alias("expected_loss_usd"),
                        (~F.isnan(loss) & (loss > cost_per_review)).alias("flagged"))


def user_history_segments(hist: History) -> DataFrame:
    """How each account's history is cut for parallel work, and the state carried over each cut."""
    rows = user_history(hist).withColumn("_after", (F.col("amount_level") + F.col("amount_usd")) / 2)
    cut = rows.groupBy("user_id", "_seg").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("tx_count"),
        F.min_by("amount_level", "seq").alias("level_before"), F.min_by("device_switch_count", "seq").alias("devices_before"),
        F.max_by("_after", "seq").alias("level_after"))
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("_seg"))
    return cut.select("user_id", number.alias("segment"), "first_seq", "last_seq", "tx_count", "level_before", "devices_before", "level_after")
