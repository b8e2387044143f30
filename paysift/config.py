"""Rule, decision and scale settings.

Rule and decision settings are small driver-side values that become literals
in Column expressions, so Catalyst folds them into generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Limits the scorer falls back to when a rule set leaves one out.
FALLBACK_GEO_SPEED_LIMIT = 900.0
FALLBACK_AMOUNT_RATIO_LIMIT = 5.0
FALLBACK_WEIGHT = 0

# Speed above which a move between two payments counts as impossible travel
# (km/h, compared with the unrounded speed).
IMPOSSIBLE_TRAVEL_KMH = 900.0

# Review cost per false alarm, in USD.
COST_PER_REVIEW = 2.0

# Cleaning defaults for missing identities.
UNKNOWN_DEVICE = "unknown_device"
UNKNOWN_IP = "0.0.0.0"

# Verdict names.
BLOCK = "BLOCK"
CHALLENGE = "CHALLENGE_OTP"
ALLOW = "ALLOW"

# Blocking thresholds swept when tuning: 30, 35, ..., 90.
SWEEP_THRESHOLDS = tuple(range(30, 91, 5))

# Rows the warehouse keeps after a sync.
MAX_RECORDS_TO_KEEP = 400_000


@dataclass(frozen=True)
class RuleSet:
    """Limits and weights of the three weighted rules.

    The amount-ratio rule is paid with the weight named after high-risk
    merchants, as the stored rule sets name it.
    """

    rule_version: str = "v1.0"
    geo_speed_limit: float = 1050.0
    amount_ratio_limit: float = 3.0
    w_impossible_travel: int = 70
    w_new_device: int = 20
    w_high_risk_merchant: int = 20

    @staticmethod
    def resolved(rule_version, geo_speed_limit, amount_ratio_limit,
                 w_impossible_travel, w_new_device, w_high_risk_merchant) -> "RuleSet":
        """Fill missing values with the scorer's fallbacks."""

        def _num(v, default):
            return default if v is None or v != v else v

        return RuleSet(
            rule_version=rule_version,
            geo_speed_limit=float(_num(geo_speed_limit, FALLBACK_GEO_SPEED_LIMIT)),
            amount_ratio_limit=float(_num(amount_ratio_limit, FALLBACK_AMOUNT_RATIO_LIMIT)),
            w_impossible_travel=int(_num(w_impossible_travel, FALLBACK_WEIGHT)),
            w_new_device=int(_num(w_new_device, FALLBACK_WEIGHT)),
            w_high_risk_merchant=int(_num(w_high_risk_merchant, FALLBACK_WEIGHT)),
        )


# The production rule set.
BASELINE_RULES = RuleSet()


@dataclass(frozen=True)
class DecisionConfig:
    """Score cutoffs: >= high blocks, >= medium asks for a one-time password."""

    high_risk_threshold: int = 60
    medium_risk_threshold: int = 31


LIVE_DECISION = DecisionConfig(60, 31)
STRICT_DECISION = DecisionConfig(80, 50)


@dataclass(frozen=True)
class ScaleConfig:
    """Knobs that shape partitioning, not results.

    hot_user_rows: users with more stored rows than this are split into
        arrival-ordered segments so that no single task holds a whole hot
        account; state is carried across segment borders.
    segment_rows: target rows per segment of a hot user and per
        (country, arrival bucket) group of the country running mean.
    level_window: prior rows folded for the running amount level. Older rows
        weigh at most 2**-level_window relative, below double precision.
    """

    hot_user_rows: int = 200_000
    segment_rows: int = 100_000
    level_window: int = 64

    def with_(self, **kw) -> "ScaleConfig":
        return replace(self, **kw)


DEFAULT_SCALE = ScaleConfig()
