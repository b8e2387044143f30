"""Rule score domain, verdict presets, reason codes and rule fallbacks."""

from paysift.config import BASELINE_RULES, LIVE_DECISION, STRICT_DECISION, RuleSet
from paysift.operators import enrich as E
from paysift.operators.rules import effective_rules, load_rule_sets
from paysift.sources import tables


def test_scores_verdicts_and_reason_codes(spark, sf0001):
    enriched = E.enrich(E.history_of_payments(tables.payments(spark, sf0001))).cache()
    live = E.score(enriched, BASELINE_RULES, LIVE_DECISION).toPandas()
    assert set(live.risk_score) <= {0, 20, 40, 70, 90, 100}
    expected = live.risk_score.map(lambda s: "BLOCK" if s >= 60 else "CHALLENGE_OTP" if s >= 31 else "ALLOW")
    assert (live.verdict == expected).all()
    strict = E.score(enriched, BASELINE_RULES, STRICT_DECISION).toPandas()
    expected = strict.risk_score.map(lambda s: "BLOCK" if s >= 80 else "CHALLENGE_OTP" if s >= 50 else "ALLOW")
    assert (strict.verdict == expected).all()
    codes = E.reason_codes(enriched).toPandas()
    assert ((codes.risk_score == 0) == (codes.reason_codes.map(len) == 0)).all()
    weights = {"IMPOSSIBLE_TRAVEL": 70, "AMOUNT_SPIKE": 20, "NEW_DEVICE": 20}
    assert (codes.reason_codes.map(lambda c: min(100, sum(weights[x] for x in c))) == codes.risk_score).all()


def test_rule_fallbacks(spark, sf0001):
    rows = {r.rule_version: r for r in effective_rules(tables.rule_sets(spark, sf0001)).collect()}
    raw = {r.rule_version: r for r in tables.rule_sets(spark, sf0001).collect()}
    for v, r in rows.items():
        src = raw[v]
        assert r.geo_speed_limit == (900.0 if src.geo_speed_limit is None else src.geo_speed_limit)
        assert r.amount_ratio_limit == (5.0 if src.amount_ratio_limit is None else src.amount_ratio_limit)
        assert r.w_impossible_travel == (src.w_impossible_travel or 0)
    sets = load_rule_sets(tables.rule_sets(spark, sf0001))
    assert all(isinstance(s, RuleSet) for s in sets) and len(sets) == len(rows)
    assert any(s.rule_version == "v1.0" and s == BASELINE_RULES for s in sets)


def test_nan_feature_fires_no_rule(spark):
    df = spark.createDataFrame([(float("nan"), float("nan"), 0)], "geo_speed double, amount_ratio double, is_new_device int")
    from paysift.functions import scoring
    row = df.select(scoring.risk_score(BASELINE_RULES).alias("s"),
                    scoring.speed_hit(BASELINE_RULES).alias("hit")).first()
    assert row.s == 0 and row.hit is False
