"""Per-user and per-country state after a history, as the live engine keeps it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.exact import cents


def _first_use_order(flag: str, value: str):
    """Distinct values in order of first use, built from first-use rows only."""
    return F.transform(
        F.sort_array(F.collect_list(F.when(F.col(flag) == 1, F.struct(F.col("seq"), F.col(value))))),
        lambda s: s[value])


def user_state_from_history(uh: DataFrame) -> DataFrame:
    """One row per user from the output of user_history.

    Partial aggregation keeps a hot user's rows from meeting in one task;
    only its first-use rows are collected into the device and address lists.
    """
    last = F.max_by(F.struct("lat", "lon", "event_time", "country", "amount_level", "amount_usd"), F.col("seq"))
    g = uh.groupBy("user_id").agg(
        last.alias("_last"),
        _first_use_order("is_new_device", "device_id").alias("devices"),
        _first_use_order("is_new_ip", "ip").alias("ips"))
    return g.select(
        "user_id",
        F.col("_last.lat").alias("last_lat"),
        F.col("_last.lon").alias("last_lon"),
        F.col("_last.event_time").alias("last_time"),
        F.col("_last.country").alias("last_country"),
        ((F.col("_last.amount_level") + F.col("_last.amount_usd")) / F.lit(2.0)).alias("avg_amount"),
        "devices", "ips",
        F.size("devices").cast("long").alias("device_switch_count"),
        F.size("ips").cast("long").alias("ip_switch_count"))


def country_state_from_history(h: DataFrame) -> DataFrame:
    """Per-country total (summed exactly in cents) and row count; null country is one group."""
    g = h.groupBy("country").agg(
        F.sum(cents(F.col("amount_usd"))).alias("_c"),
        F.count_if(F.isnan("amount_usd")).alias("_nan"),
        F.count(F.lit(1)).alias("tx_count"))
    return g.select("country",
                    F.when(F.col("_nan") > 0, F.lit(float("nan")))
                     .otherwise(F.coalesce(F.col("_c"), F.lit(0)).cast("double") / F.lit(100.0)).alias("total_amount"),
                    "tx_count")
