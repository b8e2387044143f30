"""What accounts do together and in short time: shared devices and payment bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.config import UNKNOWN_DEVICE, UNKNOWN_IP
from paysift.operators.groups import connected
from paysift.operators.history import first_by
from paysift.session import materialize

HOUR_US = 3_600_000_000
_SPAN_US = 6 * HOUR_US  # an account's rows are cut into such spans of event time
LEAST_ACCOUNTS = 3


def user_velocity(history: DataFrame) -> DataFrame:
    """payments_last_hour and amount_last_hour of each payment, from rows of its user that arrived before it.

    An account is cut into spans of time, so a busy one is many tasks; the
    last hour of a span goes to the next one too, where it only counts.
    """
    at = F.unix_micros("event_time")
    span = F.floor(at / F.lit(_SPAN_US))
    rows = history.select("tx_id", "user_id", "seq", "amount_usd", at.alias("at"), F.explode(F.array_distinct(
        F.array(span, F.floor((at + HOUR_US) / F.lit(_SPAN_US))))).alias("span"))
    hour = Window.partitionBy("user_id", "span").orderBy("at").rangeBetween(-HOUR_US, 0)
    earlier = F.filter(F.collect_list(F.struct("seq", "amount_usd")).over(hour), lambda x: x["seq"] < F.col("seq"))
    return (rows.withColumn("earlier", earlier).where(F.col("span") == F.floor(F.col("at") / F.lit(_SPAN_US)))
            .select("tx_id", F.size("earlier").cast("long").alias("payments_last_hour"),
                    F.round(F.aggregate("earlier", F.lit(0.0), lambda total, x: total + x["amount_usd"]), 2).alias("amount_last_hour")))


def _uses(*payments: DataFrame) -> DataFrame:
    """Rows (kind, identity, day, user_id, n, amount): each account's use of a device or address on a UTC day.

    Sums are per account first, so a gateway that serves a large share of all
    payments meets in one task only as one row per account.
    """
    used = None
    for table in payments:
        first = first_by(table.select("tx_id", "seq", "event_time", "user_id", "amount_usd", "device_id", "ip"), "tx_id", F.col("seq"))
        used = first if used is None else used.unionByName(first)
    names = F.array(F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("identity")), F.struct(F.lit("ip").alias("kind"), F.col("ip").alias("identity")))
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(24 * HOUR_US)).cast("int"))
    uses = (used.select("user_id", day.alias("day"), F.coalesce("amount_usd", F.lit(0.0)).alias("amount"), F.inline(names))
            .where(F.col("identity").isNotNull() & ~F.col("identity").isin("", UNKNOWN_DEVICE, UNKNOWN_IP)))
    return uses.groupBy("kind", "identity", "day", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))


def device_sharing(*payments: DataFrame) -> DataFrame:
    """One row per device or address and UTC day with LEAST_ACCOUNTS or more paying accounts."""
    return (_uses(*payments).groupBy("kind", "identity", "day")
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("payment_count"), F.round(F.sum("amount"), 2).alias("amount_usd"))
            .where(F.col("accounts") >= LEAST_ACCOUNTS))


def shared_devices(*payments: DataFrame) -> DataFrame:
    """Rows (identity, day, user_id, least) of devices with LEAST_ACCOUNTS or more accounts that day, and the least of them; stored."""
    uses = materialize(_uses(*payments).where("kind = 'device'").select("identity", "day", "user_id"), "device-uses")
    shared = uses.groupBy("identity", "day").agg(F.count(F.lit(1)).alias("accounts"), F.min("user_id").alias("least")).where(F.col("accounts") >= LEAST_ACCOUNTS)
    return materialize(uses.join(shared, ["identity", "day"]).select("identity", "day", "user_id", "least"), "device-links")


def mule_rings(*payments: DataFrame) -> DataFrame:
    """Accounts connected through shared devices: user_id, ring_id, accounts, devices.

    Each account that used a shared device is linked to the least of them
    that day, which connects the same accounts as linking all of them.
    """
    linked = shared_devices(*payments)
    rings = connected(linked.select("user_id", "least"))
    devices = (linked.join(rings, F.col("user_id") == F.col("node")).select("group", "identity").distinct()
               .groupBy("group").agg(F.count(F.lit(1)).alias("devices")))
    sizes = rings.groupBy("group").agg(F.count(F.lit(1)).alias("accounts")).join(devices, "group")
    return rings.join(sizes, "group").select(F.col("node").alias("user_id"), F.col("group").alias("ring_id"), "accounts", "devices")
