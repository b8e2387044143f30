"""Drift of the logged score distribution against a reference period.

Scores are binned by tens (0-9, ..., 90-99, 100, plus a bin for missing
scores). For every (run, day) after the reference period, the population
stability index (PSI) compares the day's bin shares with the pooled shares
of the reference period; a day is flagged when PSI exceeds the alert level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_BINS = tuple(range(-1, 11))   # -1 = missing score, 0..10 = floor(score / 10)
PSI_ALERT = 0.2
PSI_FLOOR = 1e-4                    # share used for empty bins, so the log stays finite


def _day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _bin(score: Column) -> Column:
    return F.when(score.isNull(), F.lit(-1)).otherwise(F.least(F.greatest(F.floor(score / 10), F.lit(0)), F.lit(10))).cast("int")


def score_drift(decisions: DataFrame, reference_days: int = 7, alert: float = PSI_ALERT) -> DataFrame:
    """run_id, day, decisions, mean_score, psi, alert for every day after the reference period."""
    d = decisions.select("run_id", _day(F.col("decided_at")).alias("day"), _bin(F.col("risk_score")).alias("bin"),
                         F.col("risk_score"))
    start = d.select(F.min("day")).first()[0]
    if start is None:
        return decisions.sparkSession.createDataFrame(
            [], "run_id bigint, day date, decisions bigint, mean_score double, psi double, alert boolean")
    ref_end = F.date_add(F.lit(start), reference_days)
    # The reference distribution has one share per bin: a dozen numbers.
    ref_counts = {r["bin"]: r["n"] for r in d.filter(F.col("day") < ref_end).groupBy("bin")
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
    ref_total = sum(ref_counts.values()) or 1
    ref_share = {b: max(ref_counts.get(b, 0) / ref_total, PSI_FLOOR) for b in SCORE_BINS}
    live = d.filter(F.col("day") >= ref_end)
    per_day = live.groupBy("run_id", "day").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.avg("risk_score").alias("mean_score"),
        *[F.count_if(F.col("bin") == F.lit(b)).alias(f"_b{b + 1}") for b in SCORE_BINS])
    terms = []
    for b in SCORE_BINS:
        p = F.greatest(F.col(f"_b{b + 1}") / F.col("decisions"), F.lit(PSI_FLOOR))
        q = ref_share[b]
        terms.append((p - F.lit(q)) * (F.log(p) - F.lit(math.log(q))))
    psi = terms[0]
    for t in terms[1:]:
        psi = psi + t
    return per_day.select("run_id", "day", "decisions", "mean_score", psi.alias("psi"),
                          (psi > F.lit(alert)).alias("alert"))
