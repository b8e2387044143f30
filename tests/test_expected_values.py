"""Jobs on small made-up tables, against results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from paysift.functions.exact import half_away_quotient
from paysift.operators.rules import rule_version_compare
from paysift.config import RuleSet
from paysift.plans import batch, jobs
from paysift.sources import tables
from paysift.sources.stream_messages import decode_messages

START = dt.datetime(2026, 3, 1, 12)


def payment(seq, amount=10.0, user="u1", tx=None, minutes=0, **more):
    row = {"tx_id": tx or f"t{seq:04d}", "seq": seq, "event_time": START + dt.timedelta(minutes=minutes), "user_id": user, "amount_usd": float(amount),
           "country": "US", "lat": 1.0, "lon": 1.0, "device_id": "d1", "ip": "1.1.1.1", "is_fraud": 0, "fraud_type": "none"} | more
    return tuple(row[f.name] for f in tables.PAYMENT_SCHEMA)


def message(seq, text):
    return (f"{seq}-0", seq, START, text)


def good(tx, **more):
    return json.dumps({"tx_id": tx, "timestamp": "2026-03-01T12:00:00", "user_id": "u9", "amount_usd": 5} | more)


@pytest.fixture
def write(spark, tmp_path):
    def table(name, rows, schema=tables.PAYMENT_SCHEMA):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return table


def test_level_behind_many_zeros_still_shows_a_spike(spark, write):
    rows = [payment(0, 100)] + [payment(i, 0) for i in range(1, 67)] + [payment(67, 50)]
    folder = write("payments", rows)
    last = batch.amount_features(spark, folder).where("tx_id = 't0067'").first()
    assert last.amount_level == pytest.approx(100 * 2.0 ** -66) and last.amount_ratio > 1e6
    assert batch.tx_scored(spark, folder).where("tx_id = 't0067'").first().risk_score == 20


def test_empty_landing_keeps_table_and_snapshot(spark, write):
    write("payments", [payment(i) for i in range(7)])
    folder = write("tx_stream", [], tables.STREAM_MESSAGE_SCHEMA)
    assert batch.window_sync(spark, folder).count() == 7
    assert tuple(batch.snapshot_publish(spark, folder).first()) == (True, 7)


def test_sync_without_a_stored_table_takes_the_landing(spark, write):
    folder = write("tx_stream", [message(1, good("a")), message(2, good("b"))], tables.STREAM_MESSAGE_SCHEMA)
    assert {r.tx_id for r in batch.window_sync(spark, folder).collect()} == {"a", "b"}


def test_landing_counts_once(spark, tmp_path):
    wh, landed = jobs.Warehouse(spark, f"{tmp_path}/wh"), spark.createDataFrame([payment(1)], tables.PAYMENT_SCHEMA)
    assert [jobs.window_sync_job(wh, "t", landed, "monday").status for _ in range(2)] == ["written", "skipped"]


def test_cap_with_equal_seq_keeps_exactly_n(spark, write):
    write("payments", [payment(5, tx="a"), payment(5, tx="b"), payment(5, tx="c"), payment(6, tx="d")])
    folder = write("tx_stream", [], tables.STREAM_MESSAGE_SCHEMA)
    assert {r.tx_id for r in batch.tail_cap(spark, folder, 2).collect()} == {"c", "d"}


def test_only_one_json_object_is_a_message(spark):
    texts = [good("a"), good("b") + " xyz", good("c") + good("d"), good("e") + ',"end"', good("f")[:-1] + ', "tx_id": "last"}', good("g", user_id="\t\n"), "", "[1]"]
    rows = decode_messages(spark.createDataFrame([message(i, t) for i, t in enumerate(texts)], tables.STREAM_MESSAGE_SCHEMA)).orderBy("seq").collect()
    assert [r.reject_reason for r in rows] == [None, "not_json", "not_json", "not_json", None, "missing_user_id", "not_json", "not_json"]
    assert rows[4]._tx_id == "last"


def test_contract_checks_look_at_the_table_itself(spark, tmp_path):
    spark.createDataFrame([("t", 1, "x")], "tx_id string, IP int, extra string").write.parquet(f"{tmp_path}/payments.parquet")
    declared = [("raw", "tx_id", "object", 1), ("raw", "ip", "object", 2), ("raw", "extra", "int64", 3)]
    spark.createDataFrame(declared, "contract_name string, column_name string, declared_type string, position int").write.parquet(f"{tmp_path}/column_contract.parquet")
    assert [r.column_name for r in batch.schema_missing(spark, str(tmp_path)).collect()] == ["ip"]
    assert {r.column_name: r.compatible for r in batch.schema_types(spark, str(tmp_path)).collect()} == {"tx_id": True, "extra": False}
    report = batch.validation_report(spark, str(tmp_path)).first()
    assert (report.validation_status, report.record_count, report.missing_columns) == (False, 1, ["ip"])


def test_a_thousand_rule_versions(spark):
    rows = [(500.0, 1.0, 0, 0, 1.0), (2000.0, 4.0, 1, 1, 20.0), (None, 9.0, 0, 1, 7.5), (float("nan"), 1.0, 1, 0, 3.0)]
    enriched = spark.createDataFrame(rows, "geo_speed double, amount_ratio double, is_new_device int, is_fraud int, amount_usd double")
    versions = [RuleSet(f"v{i}", float(i), 3.0, 70, 0, 20) for i in range(1000)] + [RuleSet("strict", 5000.0, 3.0, 70, 0, 60)]
    got = {r.rule_version: (r.TP, r.FP, r.TN, r.FN, r.total_cost_usd) for r in rule_version_compare(enriched, versions).collect()}
    assert len(got) == 1001 and got["strict"] == (2, 0, 2, 0, 0.0)
    assert got["v499"] == (1, 1, 1, 1, 9.5) and got["v500"] == (1, 0, 2, 1, 7.5)


def test_tuned_thresholds_reach_scoring(spark, write, tmp_path):
    folder = write("payments", [payment(1), payment(2, 90)])
    spark.createDataFrame([(15, 10)], "high_risk_threshold int, medium_risk_threshold int").write.json(f"{tmp_path}/decision/version=1")
    jobs.scoring_job(spark, folder, f"{tmp_path}/scores", "x", config_root=f"{tmp_path}/decision")
    assert {r.tx_id: r.verdict for r in spark.read.parquet(f"{tmp_path}/scores/latest").collect()}["t0002"] == "BLOCK"


def test_payments_in_the_last_hour(spark, write):
    rows = [payment(1, 5, minutes=0), payment(2, 7, minutes=350), payment(3, -2, minutes=365), payment(4, 1, minutes=350), payment(5, 9, "u2", minutes=351), payment(6, 3, minutes=410)]
    got = {r.tx_id: (r.payments_last_hour, r.amount_last_hour) for r in batch.user_velocity(spark, write("payments", rows)).collect()}
    assert got == {"t0001": (0, 0.0), "t0002": (0, 0.0), "t0003": (1, 7.0), "t0004": (1, 7.0), "t0005": (0, 0.0), "t0006": (3, 6.0)}


def test_devices_shared_over_both_tables(spark, write):
    write("payments", [payment(1, user="a"), payment(2, user="b"), payment(3, user="b", device_id="D1")])
    folder = write("wallet_payments", [payment(9, 4, user="c", tx="w", ip=""), payment(10, 4, user="c", tx="w", ip="")])
    assert [tuple(r) for r in batch.device_sharing(spark, folder).collect()] == [("device", "d1", START.date(), 3, 3, 24.0)]


@pytest.mark.parametrize("num, den, expected", [
    (5, 1000, 0.01), (-5, 1000, -0.01), (5, -1000, -0.01), (4, 1000, 0.0), (0, 3, 0.0),
    (2 ** 62 // 200 - 1, 10 ** 12, 23058.43), (2 ** 62, 10 ** 15, 4611.69), (10 ** 25, 10 ** 18, 10_000_000.0)])
def test_quotients_round_half_away_from_zero_at_any_size(spark, num, den, expected):
    whole = lambda n: F.lit(str(n)).cast("decimal(38,0)")
    assert spark.range(1).select(half_away_quotient(whole(num), whole(den))).first()[0] == expected
