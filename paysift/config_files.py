"""Rule and decision settings read from YAML files on the driver.

A rule file names an experiment and a rule version and holds ``thresholds``
(geo_speed_limit, amount_ratio_limit) and ``weights`` (impossible_travel,
new_device, high_risk_merchant); missing entries take the scorer's
fallbacks. A decision file holds high_risk_threshold and
medium_risk_threshold; a missing file means the live defaults.
"""

from __future__ import annotations

import os

import yaml

from paysift.config import LIVE_DECISION, DecisionConfig, RuleSet


def rules_from_mapping(cfg: dict) -> tuple[str, RuleSet]:
    """(experiment_name, RuleSet) from a parsed rule file."""
    limits = cfg.get("thresholds") or {}
    weights = cfg.get("weights") or {}
    rules = RuleSet.resolved(
        str(cfg.get("rule_version", "unknown")),
        limits.get("geo_speed_limit"), limits.get("amount_ratio_limit"),
        weights.get("impossible_travel"), weights.get("new_device"), weights.get("high_risk_merchant"))
    return str(cfg.get("experiment_name", "default")), rules


def load_rules(path: str) -> tuple[str, RuleSet]:
    with open(path, encoding="utf-8") as f:
        return rules_from_mapping(yaml.safe_load(f) or {})


def load_decision(path: str) -> DecisionConfig:
    if not os.path.exists(path):
        return LIVE_DECISION
    with open(path, encoding="utf-8") as f:
        cfg = yaml.safe_load(f) or {}
    return DecisionConfig(int(cfg.get("high_risk_threshold", LIVE_DECISION.high_risk_threshold)),
                          int(cfg.get("medium_risk_threshold", LIVE_DECISION.medium_risk_threshold)))
