"""Account rings, alert cases, history segments, model quality and the nightly cycle on small made-up rows and stored tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from paysift.config import LIVE_DECISION, ScaleConfig
from paysift.operators import cases as K
from paysift.operators.enrich import history_of_payments
from paysift.operators.groups import connected, sessions
from paysift.operators.model import ranking_quality
from paysift.operators.investigate import attack_losses, fraud_proximity
from paysift.operators.rule_search import cheapest_rules, tune_rules
from paysift.plans import batch, jobs, nightly
from paysift.session import scratch_dir
from paysift.sources import tables

HOUR = 3_600_000_000


def test_a_chain_of_accounts_is_one_group(spark):
    pick = random.Random(2)
    chain = [(f"u{i:03}", f"u{i + 1:03}") for i in range(40)]
    links = [pair if pick.random() < 0.5 else pair[::-1] for pair in chain] + [("x", "y"), ("y", "x"), ("z", "z"), (None, "u001")]
    pick.shuffle(links)
    got = {r.node: r.group for r in connected(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {f"u{i:03}": "u000" for i in range(41)} | {"x": "x", "y": "x", "z": "z"}
    assert connected(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("span", [HOUR // 2, 5 * HOUR, 10**15])
def test_sessions_equal_a_plain_loop(spark, span):
    pick = random.Random(6)
    times = {k: sorted(pick.randrange(200 * HOUR // 10) * 10 for _ in range(n)) for k, n in (("a", 60), ("b", 300), ("c", 1))}
    want = set()
    for key, row in times.items():
        start = row[0]
        for now, then in zip(row, [*row[1:], None]):
            if then is None or then - now > HOUR:
                want.add((key, start, now, sum(start <= t <= now for t in row)))
                start = then
    events = spark.createDataFrame([(k, t) for k, row in times.items() for t in row], "k string, us long").withColumn("at", F.timestamp_micros("us"))
    found = sessions(events, "k", "at", {"n": F.count(F.lit(1))}, {"n": F.sum("n")}, gap_us=HOUR, span_us=span)
    assert {tuple(r) for r in found.select("k", F.unix_micros("start"), F.unix_micros("end"), "n").collect()} == want


def test_ranking_quality_equals_comparing_all_pairs(spark):
    pick = random.Random(9)
    rows = [(float(pick.random() < 0.3), round(pick.random(), 2)) for _ in range(300)]
    pairs = [(p > q) + (p == q) / 2 for a, p in rows if a for b, q in rows if not b]
    frame = spark.createDataFrame(rows, "label double, probability double")
    for ranges in (1, 7, 1000):
        assert ranking_quality(frame, ranges).first().auc == pytest.approx(sum(pairs) / len(pairs))
    assert ranking_quality(frame.where("label = 1")).first().auc is None


def test_segments_carry_the_state_over(spark, sf0001):
    scale = ScaleConfig(hot_user_rows=30, segment_rows=20)
    segments = K.user_history_segments(history_of_payments(tables.payments(spark, sf0001), scale)).toPandas().sort_values(["user_id", "segment"])
    history = batch.amount_features(spark, sf0001)
    assert segments.tx_count.sum() == history.count()
    assert segments.segment.max() > 1
    state = {r.user_id: r for r in batch.user_state(spark, sf0001).select("user_id", "avg_amount").collect()}
    for user, rows in segments.groupby("user_id"):
        assert rows.segment.tolist() == list(range(1, len(rows) + 1))
        assert (rows.first_seq.values[1:] > rows.last_seq.values[:-1]).all()
        assert rows.level_before.values[1:] == pytest.approx(rows.level_after.values[:-1], nan_ok=True)
        assert rows.level_after.values[-1] == pytest.approx(state[user].avg_amount, nan_ok=True)


def test_model_quality_beats_the_rule_score(spark, sf001):
    row = batch.fraud_model_eval(spark, sf001).first()
    scored = K.scoring.risk_score(K.BASELINE_RULES)
    number = F.conv(F.substring(F.md5(F.col("tx_id").cast("binary")), 1, 8), 16, 10).cast("long")
    rules = batch.tx_enriched(spark, sf001).where(number % 5 == 0).select(
        (F.col("is_fraud") == 1).cast("double").alias("label"), (scored / 100).alias("probability"))
    assert row.test_rows == rules.count() == row.TP + row.FP + row.TN + row.FN
    assert row.TP + row.FN == row.test_frauds
    assert row.auc > ranking_quality(rules).first().auc


def test_nightly_cycle_reports_both_presets(spark, sf0001):
    rows = {r.preset: r for r in nightly.nightly_cycle(spark, sf0001).collect()}
    table = nightly.enriched_refresh(spark, sf0001).toPandas()
    assert set(rows) == {"default", "tuned"}
    assert (rows["default"].high_risk_threshold, rows["default"].medium_risk_threshold) == (LIVE_DECISION.high_risk_threshold, LIVE_DECISION.medium_risk_threshold)
    label, amount = table.is_fraud.fillna(0), table.amount_usd.fillna(0.0)
    cost = {t: round(amount[(label == 1) & (table.risk_score < t)].sum() + 2.0 * ((label == 0) & (table.risk_score >= t)).sum(), 2) for t in range(30, 91, 5)}
    assert rows["tuned"].high_risk_threshold == min(cost, key=lambda t: (cost[t], t))
    for r in rows.values():
        assert r.record_count == len(table) and r.validation_status
        assert r.total_cost_usd == pytest.approx(cost[r.high_risk_threshold])
        assert r.blocked == (table.risk_score >= r.high_risk_threshold).sum()
        assert r.challenged == ((table.risk_score >= r.medium_risk_threshold) & (table.risk_score < r.high_risk_threshold)).sum()


def test_enriched_validation_counts_nulls_of_each_column(spark, odd_dir):
    report = nightly.enriched_validation(spark, odd_dir).collect()
    table = nightly.enriched_refresh(spark, odd_dir)
    for r in report:
        assert r.present == (r.column_name in table.columns)
        assert r.record_count == table.count()
        assert r.null_count == (table.where(F.col(r.column_name).isNull()).count() if r.present else None)
    assert len({r.column_name for r in report}) == len(report) > 0


def test_distance_to_fraud_along_a_chain(spark):
    start = dt.datetime(2026, 3, 1, 12)
    pay = lambda i, user, day, device, fraud=0: (f"t{i}-{day}", 100 * i + day, start + dt.timedelta(days=day), user, 1.0, device, None, fraud)
    # Each day's device joins three accounts; neighbouring days share one of them.
    rows = [pay(i, f"u{2 * day + i:03}", day, f"dev-{day}", int(day == i == 0)) for day in range(20) for i in range(3)]
    rows += [pay(9, "far", 0, "own"), pay(8, "alone", 1, "own", 1), pay(8, "alone", 1, "own", 1)]
    table = spark.createDataFrame(rows, "tx_id string, seq long, event_time timestamp, user_id string, amount_usd double, device_id string, ip string, is_fraud int")
    got = {r.user_id: (r.hops, r.nearest_fraud_account) for r in fraud_proximity(table, table.drop("is_fraud").limit(0)).collect()}
    assert got == {f"u{n:03}": ((n + 1) // 2, "u000") for n in range(41)} | {"alone": (0, "alone")}
    assert fraud_proximity(table.limit(0)).count() == 0


def test_attacks_do_not_depend_on_the_cuts(spark, sf0001):
    scored, payments = batch.E.score(batch.tx_enriched(spark, sf0001)), tables.payments(spark, sf0001)
    whole, cut = (sorted(map(str, attack_losses(scored, payments, span).collect())) for span in (10**15, 3 * HOUR))
    assert whole == cut and whole


def test_tuned_rules_reach_the_scorer(spark, sf0001):
    path = scratch_dir(spark, "rules")
    tuned = jobs.rule_tuning_job(spark, sf0001, path)
    experiment, rules = jobs.read_rule_config(spark, path)
    assert rules == cheapest_rules(tuned, rules.rule_version)
    out = scratch_dir(spark, "scores")
    jobs.scoring_job(spark, sf0001, out, experiment, rules=rules)
    blocked = spark.read.parquet(f"{out}/latest").where("risk_score >= 60").count()
    best = tuned.where("cheapest").first()
    assert blocked == best.TP + best.FP
    empty = tune_rules(batch.tx_enriched(spark, sf0001).limit(0)).collect()
    assert len(empty) == 29 * 19 and sum(r.cheapest for r in empty) == 1
    assert {tuple(r)[2:8] for r in empty} == {(0, 0, 0, 0, 0, 0.0)}
