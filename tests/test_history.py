"""Behavioural features against a one-row-at-a-time model, including the hot-user split path."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import sequential_model as M
from paysift.config import ScaleConfig
from paysift.operators import enrich as E
from paysift.operators.state import country_state_from_history, user_state_from_history
from paysift.operators.history import prepare_history, user_history
from paysift.sources import tables

FEATURES = ["prev_lat", "prev_lon", "amount_level", "amount_ratio", "geo_distance", "elapsed_hours",
            "geo_speed", "impossible_travel", "is_new_device", "is_new_ip", "device_switch_count",
            "ip_switch_count", "country_change", "country_avg_amount", "user_country_ratio"]


def _check(got: pd.DataFrame, payments: pd.DataFrame):
    h = M.clean_first_arrivals(payments)
    exp, _, _ = M.enrich_sequential(h)
    m = exp.merge(got, on="tx_id", suffixes=("_e", "_g"))
    assert len(m) == len(exp) == len(got)
    for c in FEATURES:
        a = m[c + "_e"].astype(float).values
        b = m[c + "_g"].astype(float).values
        bad = ~(np.isclose(a, b, rtol=1e-9, atol=1e-9) | (np.isnan(a) & np.isnan(b)))
        assert bad.sum() == 0, (c, m.loc[bad, ["tx_id", c + "_e", c + "_g"]].head(3).values.tolist())
    assert (m.prev_time_e.values == m.prev_time_g.values).all()
    same_country = (m.prev_country_e == m.prev_country_g) | (m.prev_country_e.isna() & m.prev_country_g.isna())
    assert same_country.all()


SPLITS = {
    "single segment": ScaleConfig(),
    # Tiny thresholds force many users into many segments with carried state.
    "hot users split": ScaleConfig(hot_user_rows=50, segment_rows=200),
    "hot users in many small segments": ScaleConfig(hot_user_rows=30, segment_rows=25),
}


@pytest.mark.parametrize("name", sorted(SPLITS))
def test_enrichment_matches_sequential_model(spark, sf001, name):
    hist = E.history_of_payments(tables.payments(spark, sf001), SPLITS[name])
    got = E.enriched_internal(hist).toPandas()
    _check(got, pd.read_parquet(f"{sf001}/payments.parquet"))


def test_split_accounts_have_the_same_levels_to_the_last_bit(spark, sf001):
    levels = [user_history(E.history_of_payments(tables.payments(spark, sf001), scale)).select("tx_id", "amount_level")
              .toPandas().set_index("tx_id").amount_level.sort_index() for scale in SPLITS.values()]
    for other in levels[1:]:
        pd.testing.assert_series_equal(levels[0], other, check_exact=True)


def test_no_task_needs_a_whole_large_account(spark):
    payments = spark.range(400_000).select(
        F.col("id").cast("string").alias("tx_id"), F.col("id").alias("seq"), F.timestamp_seconds("id").alias("event_time"), F.lit("shop").alias("user_id"),
        F.lit(5.0).alias("amount_usd"), F.lit("DE").alias("country"), F.lit(50.0).alias("lat"), F.lit(9.0).alias("lon"),
        F.lit("till").alias("device_id"), F.lit("10.0.0.1").alias("ip"))
    parts = [r["count"] for r in user_history(prepare_history(payments)).groupBy("_seg").count().collect()]
    assert sum(parts) == 400_000 and max(parts) <= 200_000


@pytest.mark.parametrize("name", sorted(SPLITS))
def test_enrichment_on_odd_rows(spark, odd_dir, name):
    hist = E.history_of_payments(tables.payments(spark, odd_dir), SPLITS[name])
    got = E.enriched_internal(hist).toPandas()
    _check(got, pd.read_parquet(f"{odd_dir}/payments.parquet"))


def test_user_and_country_state_match_model(spark, sf0001):
    hist = E.history_of_payments(tables.payments(spark, sf0001), ScaleConfig(hot_user_rows=20, segment_rows=100))
    users = user_state_from_history(user_history(hist)).toPandas().set_index("user_id")
    h = M.clean_first_arrivals(pd.read_parquet(f"{sf0001}/payments.parquet"))
    _, model_users, model_countries = M.enrich_sequential(h)
    assert set(users.index) == set(model_users)
    for uid, st in model_users.items():
        row = users.loc[uid]
        assert list(row.devices) == st["devices"]
        assert list(row.ips) == st["ips"]
        assert row.device_switch_count == len(st["devices"])
        assert np.isclose(row.avg_amount, st["level"], rtol=1e-12)
        assert row.last_lat == st["last"][0] and row.last_country == st["last"][3]
    countries = country_state_from_history(hist.rows).toPandas()
    assert countries.tx_count.sum() == len(h)
    assert len(countries) == len(model_countries)


def test_plan_uses_one_exchange_for_all_user_windows(spark, sf0001):
    hist = E.history_of_payments(tables.payments(spark, sf0001))
    plan = user_history(hist)._jdf.queryExecution().executedPlan().toString()
    # Windows over (user, segment, ...) all reuse the hash exchange on (user_id, _seg).
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
