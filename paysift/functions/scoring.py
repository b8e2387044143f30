"""Weighted rules, capped risk score, verdicts and reason codes.

Rules compare the 2-decimal feature values with strict inequalities. A NaN
feature never fires a rule (Spark orders NaN above every number, so the
guard is explicit).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.config import ALLOW, BLOCK, CHALLENGE, DecisionConfig, RuleSet

# Reason codes, in the order they are listed: speed rule, amount rule, device rule.
REASON_IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"
REASON_AMOUNT_SPIKE = "AMOUNT_SPIKE"
REASON_NEW_DEVICE = "NEW_DEVICE"


def _above(c: Column, limit: float) -> Column:
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > F.lit(float(limit))), F.lit(False))


def speed_hit(rules: RuleSet, geo_speed: Column | None = None) -> Column:
    return _above(F.col("geo_speed") if geo_speed is None else geo_speed, rules.geo_speed_limit)


def amount_hit(rules: RuleSet, amount_ratio: Column | None = None) -> Column:
    return _above(F.col("amount_ratio") if amount_ratio is None else amount_ratio, rules.amount_ratio_limit)


def device_hit(is_new_device: Column | None = None) -> Column:
    c = F.col("is_new_device") if is_new_device is None else is_new_device
    return F.coalesce(c == F.lit(1), F.lit(False))


def risk_score(rules: RuleSet, geo_speed: Column | None = None,
               amount_ratio: Column | None = None,
               is_new_device: Column | None = None) -> Column:
    """min(100, sum of the weights of the rules that fire), as int."""
    total = (
        F.when(speed_hit(rules, geo_speed), F.lit(rules.w_impossible_travel)).otherwise(F.lit(0))
        + F.when(amount_hit(rules, amount_ratio), F.lit(rules.w_high_risk_merchant)).otherwise(F.lit(0))
        + F.when(device_hit(is_new_device), F.lit(rules.w_new_device)).otherwise(F.lit(0))
    )
    return F.least(F.lit(100), total).cast("int")


def verdict(score: Column, decision: DecisionConfig) -> Column:
    return (F.when(score >= F.lit(decision.high_risk_threshold), F.lit(BLOCK))
            .when(score >= F.lit(decision.medium_risk_threshold), F.lit(CHALLENGE))
            .otherwise(F.lit(ALLOW)))


def reason_codes(rules: RuleSet) -> Column:
    """Codes of the rules that fired, in rule order; empty when none fired."""
    return F.array_compact(F.array(
        F.when(speed_hit(rules), F.lit(REASON_IMPOSSIBLE_TRAVEL)),
        F.when(amount_hit(rules), F.lit(REASON_AMOUNT_SPIKE)),
        F.when(device_hit(), F.lit(REASON_NEW_DEVICE)),
    ))
