"""Enrichment and scoring on small hand-built histories with odd rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

import sequential_model as M
from paysift.config import ScaleConfig
from paysift.operators import enrich as E
from paysift.sources.tables import PAYMENT_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _rows():
    """Made-up payments for the test: odd values on purpose."""
    r = []

    def add(tx, seq, minutes, user, amount, country, lat, lon, device, ip, fraud=0):
        r.append((tx, seq, T0 + dt.timedelta(minutes=minutes), user, amount, country, lat, lon,
                  device, ip, fraud, "none" if not fraud else "card_testing"))

    add("a1", 1, 0, "u1", 10.0, "US", 40.0, -74.0, "d1", "10.0.0.1")
    add("a2", 2, 0, "u1", 10.005, "US", 40.0, -74.0, "d1", "10.0.0.1")   # equal time
    add("a3", 3, 5, "u1", 0.0, "us", 48.85, 2.35, "", None)                 # empty device, null ip
    add("a4", 4, 6, "u1", -20.0, None, -40.0, 106.0, None, "")              # null country, refund
    add("a5", 5, 7, "u1", None, None, None, None, "d1", "10.0.0.1")         # null amount and position
    add("a6", 6, 3, "u1", 500.0, "GB", 0.0, 0.0, "d2", "10.0.0.2", 1)       # late: earlier time, later seq
    add("a6", 9, 3, "u1", 999.0, "GB", 0.0, 0.0, "d2", "10.0.0.2", 0)       # later corrected copy: ignored
    add("a6", 6, 3, "u1", 500.0, "GB", 0.0, 0.0, "d2", "10.0.0.2", 1)       # written twice
    add("b1", 7, 1, "u2", 0.0, "US", 45.0, 0.0, "d9", "10.0.0.9")
    add("b2", 8, 2, "u2", 0.0, "US", -45.0, 180.0, "d9", "10.0.0.9")        # near-antipodal move
    add("b3", 10, 2, "u2", 5.0, "US", -45.0, 180.0, "d9", "10.0.0.9")
    for i in range(70):                                                      # long run of one user
        add(f"c{i}", 100 + i, 10 + i, "u3", float((i % 7) * 3), "DE", 50.0 + i / 100, 8.0, f"d{i % 3}",
            "10.1.1.1")
    return r


COLUMNS = ["amount_ratio", "geo_distance", "geo_speed", "impossible_travel", "is_new_device", "is_new_ip",
           "device_switch_count", "ip_switch_count", "country_change", "country_avg_amount",
           "user_country_ratio", "amount_level", "elapsed_hours"]


@pytest.mark.parametrize("scale", [ScaleConfig(), ScaleConfig(hot_user_rows=5, segment_rows=4)],
                         ids=["one segment", "split users"])
def test_odd_rows_match_sequential_model(spark, scale):
    rows = _rows()
    payments = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    got = E.enriched_internal(E.history_of_payments(payments, scale)).toPandas()
    pdf = pd.DataFrame(rows, columns=PAYMENT_SCHEMA.fieldNames())
    exp, _, _ = M.enrich_sequential(M.clean_first_arrivals(pdf))
    m = exp.merge(got, on="tx_id", suffixes=("_e", "_g"))
    assert len(m) == len(exp) == len(got) == len(set(pdf.tx_id))
    for c in COLUMNS:
        a = m[c + "_e"].astype(float).values
        b = m[c + "_g"].astype(float).values
        ok = np.isclose(a, b, rtol=1e-9, atol=1e-9) | (np.isnan(a) & np.isnan(b))
        assert ok.all(), (c, m.loc[~ok, ["tx_id", c + "_e", c + "_g"]].values.tolist())
    first = got.set_index("tx_id")
    assert first.loc["a6", "amount_usd"] == 500.0          # lowest seq wins over the correction
    assert first.loc["a2", "elapsed_hours"] == 0.0001       # equal times
    assert first.loc["a3", "device_id"] == "unknown_device" and first.loc["a3", "ip"] == "0.0.0.0"
    assert first.loc["a3", "country_change"] == 1           # 'us' differs from 'US'


def test_empty_history_gives_empty_results(spark):
    payments = spark.createDataFrame([], PAYMENT_SCHEMA)
    enriched = E.enrich(E.history_of_payments(payments))
    assert enriched.count() == 0
    assert E.score(enriched).count() == 0
