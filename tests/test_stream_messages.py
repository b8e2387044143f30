"""Decoding raw stream messages: typed fields, rejects and their first reason."""

import datetime as dt

import pytest

from paysift.sources import tables
from paysift.sources.stream_messages import tx_parse, tx_quarantine

GOOD = ('{"tx_id": "t1", "timestamp": "2026-03-30T21:33:34.046009+00:00", "user_id": "u1", '
        '"amount_usd": 12.5, "country": "US", "lat": 1.5, "lon": -2.25, "device_id": "d1", '
        '"ip": "10.0.0.1", "is_fraud": 0, "fraud_type": "none"}')

# Made-up messages for the test, including deliberately broken payloads.
MESSAGES = [
    ("e01", 1, GOOD),
    ("e02", 2, '{"tx_id": "t2", "timestamp": 1774886861606, "user_id": " u2 ", "amount_usd": "241.86", '
               '"lat": "abc", "lon": "1.0d", "is_fraud": "1", "device_id": "", "country": "é"}'),
    ("e03", 3, '{"tx_id": "t3", "timestamp": "2026-03-31T10:38:39", "user_id": "u3", "amount_usd": "", '
               '"is_fraud": "x", "ip": null}'),
    ("e04", 4, '{"tx_id": "t4", "timestamp": "n/a", "user_id": "u4"}'),
    ("e05", 5, '{"tx_id": "t5", "user_id": "u5"}'),
    ("e06", 6, '{"tx_id": "t6", "timestamp": "2026-02-30T00:00:00", "user_id": "u6"}'),
    ("e07", 7, '{"tx_id": 123, "timestamp": "2026-03-31T10:38:39", "user_id": "u7"}'),
    ("e08", 8, '{"tx_id": "", "timestamp": "2026-03-31T10:38:39", "user_id": "u8"}'),
    ("e09", 9, '{"tx_id": "t9", "timestamp": "2026-03-31T10:38:39", "user_id": "   "}'),
    ("e10", 10, '{"tx_id": "t10", "timestamp": "2026-03-31T10:38:39", "user_id": "u10"'),
    ("e11", 11, "heartbeat"),
    ("e12", 12, ""),
    ("e13", 13, "[1, 2]"),
    ("e14", 14, '{"tx_id": "t14", "timestamp": "1774886861606", "user_id": "u14"}'),
    ("e15", 15, '{"timestamp": "n/a"}'),
    ("e16", 16, '{"tx_id": "t16", "timestamp": "2026-03-31T10:38:39.5Z", "user_id": "u16", "amount_usd": -3}'),
]


@pytest.fixture(scope="module")
def messages(spark):
    ts = dt.datetime(2026, 3, 31)
    return spark.createDataFrame([(e, s, ts, d) for e, s, d in MESSAGES],
                                 "entry_id string, seq bigint, received_at timestamp, data string")


def test_rejects_and_reasons(messages):
    got = {r.entry_id: r.reason for r in tx_quarantine(messages).collect()}
    assert got == {
        "e04": "bad_timestamp", "e05": "bad_timestamp", "e06": "bad_timestamp",
        "e07": "missing_tx_id", "e08": "missing_tx_id", "e09": "missing_user_id",
        "e10": "not_json", "e11": "not_json", "e12": "not_json", "e13": "not_json",
        "e14": "bad_timestamp", "e15": "missing_tx_id",
    }


def test_parse_and_quarantine_partition_the_messages(messages):
    parsed = {r.entry_id for r in tx_parse(messages).collect()}
    rejected = {r.entry_id for r in tx_quarantine(messages).collect()}
    assert parsed.isdisjoint(rejected)
    assert parsed | rejected == {e for e, _, _ in MESSAGES}


def test_typed_fields(messages):
    rows = {r.entry_id: r for r in tx_parse(messages).collect()}
    r1 = rows["e01"]
    assert r1.event_time == dt.datetime(2026, 3, 30, 21, 33, 34, 46009)
    assert (r1.amount_usd, r1.lat, r1.lon, r1.is_fraud) == (12.5, 1.5, -2.25, 0)
    r2 = rows["e02"]
    assert r2.event_time == dt.datetime(2026, 3, 30, 16, 7, 41, 606000)
    assert r2.user_id == " u2 "          # kept exactly, not trimmed
    assert r2.amount_usd == 241.86       # plain numeral string
    assert r2.lat is None and r2.lon is None   # "abc" and "1.0d" are not plain numerals
    assert r2.is_fraud == 1 and r2.device_id == "" and r2.country == "é"
    r3 = rows["e03"]
    assert r3.event_time == dt.datetime(2026, 3, 31, 10, 38, 39)   # no offset means UTC
    assert r3.amount_usd is None and r3.is_fraud is None and r3.ip is None and r3.country is None
    r16 = rows["e16"]
    assert r16.event_time == dt.datetime(2026, 3, 31, 10, 38, 39, 500000)
    assert r16.amount_usd == -3.0


def test_filter_on_decoded_fields_parses_each_message_once(spark, sf0001):
    plan = tx_parse(tables.tx_stream(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1, plan
