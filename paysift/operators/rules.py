"""Stored rule sets, run registry and rule-version comparison."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.config import (
    FALLBACK_AMOUNT_RATIO_LIMIT, FALLBACK_GEO_SPEED_LIMIT, FALLBACK_WEIGHT, RuleSet,
)
from paysift.functions.metrics import metric_columns


def _fill(col: str, default, typ: str):
    c = F.col(col)
    if typ == "double":
        c = F.when(F.isnan(c), None).otherwise(c)
    return F.coalesce(c.cast(typ), F.lit(default).cast(typ)).alias(col)


def effective_rules(rule_sets: DataFrame) -> DataFrame:
    """Limits and weights the scorer uses, gaps filled with its fallbacks."""
    return rule_sets.select(
        "rule_version", "experiment_name",
        _fill("geo_speed_limit", FALLBACK_GEO_SPEED_LIMIT, "double"),
        _fill("amount_ratio_limit", FALLBACK_AMOUNT_RATIO_LIMIT, "double"),
        _fill("w_impossible_travel", FALLBACK_WEIGHT, "int"),
        _fill("w_new_device", FALLBACK_WEIGHT, "int"),
        _fill("w_high_risk_merchant", FALLBACK_WEIGHT, "int"),
    )


def load_rule_sets(rule_sets: DataFrame) -> list[RuleSet]:
    """Rule sets are configuration: their rows are read to the driver."""
    return [RuleSet(r["rule_version"], r["geo_speed_limit"], r["amount_ratio_limit"],
                    r["w_impossible_travel"], r["w_new_device"], r["w_high_risk_merchant"])
            for r in effective_rules(rule_sets).collect()]


def _limits_below(value: Column, limits: list[float]) -> Column:
    """How many of the sorted limits lie below a value; none for a missing one."""
    below = F.size(F.filter(F.from_json(F.lit(json.dumps(limits)), "array<double>"), lambda limit: limit < value))
    return F.when(value.isNotNull() & ~F.isnan(value), below).otherwise(F.lit(0))


def rule_version_compare(enriched: DataFrame, rule_sets: list[RuleSet], threshold: int = 60) -> DataFrame:
    """Metrics of every rule set over the same enriched rows, read once.

    Every enriched row is a pair: label is_fraud, amount the cleaned amount.
    Rows that lie between the same limits score alike under every version, so
    they are summed into such cells first and versions are judged on the
    cells. The result carries each version's limits and weights so it can be
    stored as a run table.
    """
    speeds, ratios = (sorted({getattr(r, name) for r in rule_sets}) for name in ("geo_speed_limit", "amount_ratio_limit"))
    cells = enriched.groupBy(
        _limits_below(F.col("geo_speed"), speeds).alias("speed"), _limits_below(F.col("amount_ratio"), ratios).alias("ratio"),
        F.coalesce(F.col("is_new_device") == 1, F.lit(False)).alias("device"), F.col("is_fraud").alias("label"),
    ).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("amount"))
    versions = [{"number": i, "speed_at": speeds.index(r.geo_speed_limit), "ratio_at": ratios.index(r.amount_ratio_limit),
                 "travel": r.w_impossible_travel, "merchant": r.w_high_risk_merchant, "new": r.w_new_device} for i, r in enumerate(rule_sets)]
    fields = "array<struct<number:int,speed_at:int,ratio_at:int,travel:int,merchant:int,new:int>>"
    scored = cells.select("*", F.inline(F.from_json(F.lit(json.dumps(versions)), fields)))
    weight = lambda hit, name: F.when(hit, F.col(name)).otherwise(F.lit(0))
    score = F.least(F.lit(100), weight(F.col("speed") > F.col("speed_at"), "travel") + weight(F.col("ratio") > F.col("ratio_at"), "merchant")
                    + weight(F.col("device"), "new"))
    flag, fraud, clean = score >= F.lit(threshold), F.col("label") == 1, F.col("label") == 0
    total = lambda condition, value, zero: F.coalesce(F.sum(F.when(condition, F.col(value))), zero)
    sums = scored.groupBy("number").agg(
        F.sum("n").alias("_pairs"), total(fraud & flag, "n", F.lit(0)).alias("TP"), total(clean & flag, "n", F.lit(0)).alias("FP"),
        total(clean & ~flag, "n", F.lit(0)).alias("TN"), total(fraud & ~flag, "n", F.lit(0)).alias("FN"),
        total(fraud & ~flag, "amount", F.lit(0.0)).alias("_loss"))
    known = enriched.sparkSession.createDataFrame(
        [(i, r.rule_version, r.geo_speed_limit, r.amount_ratio_limit, r.w_impossible_travel, r.w_new_device, r.w_high_risk_merchant)
         for i, r in enumerate(rule_sets)],
        "number int, rule_version string, geo_speed_limit double, amount_ratio_limit double, w_impossible_travel int, w_new_device int, w_high_risk_merchant int")
    rows = known.join(sums, "number", "left").fillna(0, ["_pairs", "TP", "FP", "TN", "FN", "_loss"])
    return rows.select("rule_version", F.lit(threshold).cast("int").alias("threshold"), *metric_columns(),
                       "geo_speed_limit", "amount_ratio_limit", "w_impossible_travel", "w_new_device",
                       "w_high_risk_merchant")


def sanitized_experiment(c):
    return F.replace(c, F.lit(" "), F.lit("_"))


def sanitized_version(c):
    return F.replace(c, F.lit("."), F.lit("_"))


def next_run_number(rule_sets: DataFrame, runs: DataFrame) -> DataFrame:
    """Next free run number per (experiment, rule version), 1 when none ran."""
    wanted = rule_sets.select("experiment_name", "rule_version").distinct().select(
        sanitized_experiment(F.col("experiment_name")).alias("experiment"),
        sanitized_version(F.col("rule_version")).alias("version"))
    done = runs.groupBy(
        sanitized_experiment(F.col("experiment_name")).alias("experiment"),
        sanitized_version(F.col("rule_version")).alias("version")).agg(F.max("run_number").alias("_last"))
    return wanted.join(done, ["experiment", "version"], "left").select(
        "experiment", "version", (F.coalesce(F.col("_last"), F.lit(0)) + 1).cast("int").alias("next_run_number"))
