"""Group rows that belong together: linked accounts, and events close in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import materialize

DAY_US = 86_400_000_000


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, group) for every node of a link table; the group is its least node.

    Every node takes the least label among its neighbours, then the label of
    that label, so labels cross a chain in ever longer leaps. Each step is
    stored: a lost executor repeats one step.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = materialize(links.union(links.select("b", "a")).distinct(), "links")
    labels = materialize(links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("group")), "labels")
    while True:
        near = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near"))
        closer = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("group", "near").alias("next"), "group")
        leap = labels.select(F.col("node").alias("next"), F.col("group").alias("further"))
        step = materialize(closer.join(leap, "next").select("node", F.least("next", "further").alias("next"), "group"), "labels")
        labels = step.select("node", F.col("next").alias("group"))
        if step.where("next < group").isEmpty():
            return labels


def _cut(events: DataFrame, key: str, time: str, gap_us: int, span_us: int) -> DataFrame:
    """The events with the number of their span of time and of their part, a run of events inside the span."""
    at = F.unix_micros(time)
    by_time = Window.partitionBy(key, "_span").orderBy("_at")
    starts = F.coalesce(F.col("_at") - F.lag("_at").over(by_time) > gap_us, F.lit(True)).cast("int")
    return (events.withColumns({"_at": at, "_span": F.floor(at / F.lit(span_us))}).withColumn("_new", starts)
            .withColumn("_part", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0))).drop("_at", "_new"))


def _runs(parts: DataFrame, key: str, gap_us: int) -> DataFrame:
    """The parts with the number of the session each belongs to."""
    by_start = Window.partitionBy(key).orderBy("start")
    apart = F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_start)) > gap_us
    return (parts.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))).drop("_new"))


def sessions(events: DataFrame, key: str, time: str, totals: dict, merged: dict, gap_us: int = DAY_US, span_us: int = 30 * DAY_US) -> DataFrame:
    """One row per run of a key's events with at most ``gap_us`` between neighbours: key, start, end and totals.

    ``totals`` aggregates events and ``merged`` those totals, by the same
    names. A key's events are cut into spans of time, so a busy one is many
    tasks; runs that cross a cut are joined from their few parts.
    """
    cut = _cut(events, key, time, gap_us, span_us)
    parts = cut.groupBy(key, "_span", "_part").agg(F.min(time).alias("start"), F.max(time).alias("end"), *[c.alias(n) for n, c in totals.items()])
    return (_runs(parts, key, gap_us)
            .groupBy(key, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"), *[c.alias(n) for n, c in merged.items()])
            .drop("_run"))


def session_starts(events: DataFrame, key: str, time: str, gap_us: int = DAY_US, span_us: int = 30 * DAY_US) -> DataFrame:
    """The events, each with ``session_start``, the time of the first event of its session as in ``sessions``."""
    cut = materialize(_cut(events, key, time, gap_us, span_us), "events")
    parts = cut.groupBy(key, "_span", "_part").agg(F.min(time).alias("start"), F.max(time).alias("end"))
    first = F.min("start").over(Window.partitionBy(key, "_run"))
    starts = _runs(parts, key, gap_us).select(key, "_span", "_part", first.alias("session_start"))
    return cut.join(starts, [key, "_span", "_part"]).select(*events.columns, "session_start")
