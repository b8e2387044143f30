"""Batch enrichment and scoring of stored payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.config import BASELINE_RULES, DEFAULT_SCALE, LIVE_DECISION, DecisionConfig, RuleSet, ScaleConfig
from paysift.functions import scoring
from paysift.operators.history import (
    History, prepare_history, stored_history, user_history, with_country_features, with_user_features,
)
from paysift.sources.tables import PAYMENT_COLUMNS

FEATURE_COLUMNS = (
    "amount_ratio", "geo_distance", "geo_speed", "impossible_travel",
    "is_new_device", "is_new_ip", "device_switch_count", "ip_switch_count",
    "country_change", "country_avg_amount", "user_country_ratio",
)

ENRICHED_COLUMNS = PAYMENT_COLUMNS + FEATURE_COLUMNS


def enriched_internal(hist: History) -> DataFrame:
    """H with all features plus the unrounded internals (amount_level, elapsed_hours, country_mean)."""
    return with_country_features(with_user_features(user_history(hist)), hist)


def enrich(hist: History) -> DataFrame:
    """Cleaned raw columns plus the eleven behavioural features."""
    return enriched_internal(hist).select(*ENRICHED_COLUMNS)


def history_of_payments(payments: DataFrame, scale: ScaleConfig = DEFAULT_SCALE) -> History:
    return prepare_history(stored_history(payments), scale)


def score(enriched: DataFrame, rules: RuleSet = BASELINE_RULES,
          decision: DecisionConfig = LIVE_DECISION) -> DataFrame:
    """Add risk_score and verdict; a projection, no shuffle."""
    s = enriched.withColumn("risk_score", scoring.risk_score(rules))
    return s.withColumn("verdict", scoring.verdict(F.col("risk_score"), decision))


def rule_hits(enriched: DataFrame, rules: RuleSet = BASELINE_RULES) -> DataFrame:
    return enriched.select(
        "tx_id",
        scoring.speed_hit(rules).alias("speed_hit"),
        scoring.amount_hit(rules).alias("amount_hit"),
        scoring.device_hit().alias("device_hit"),
    )


def reason_codes(enriched: DataFrame, rules: RuleSet = BASELINE_RULES) -> DataFrame:
    return enriched.select(
        "tx_id",
        scoring.risk_score(rules).alias("risk_score"),
        scoring.reason_codes(rules).alias("reason_codes"),
    )
