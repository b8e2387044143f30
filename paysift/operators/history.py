"""Behavioural history of stored payments.

H is the stored payments table reduced to the first arrival (lowest seq) of
every transaction, cleaned. Each user's rows are taken in arrival (seq)
order; every feature reads only strictly earlier rows.

Layout of the work
------------------
All per-user features come out of ONE hash exchange keyed by
``(user_id, segment)``. Ordinary users form a single segment. A user whose
row count exceeds ``ScaleConfig.hot_user_rows`` (a shared business account
can hold a large share of all rows) is split into arrival-ordered segments
by seq range, so no task sorts a whole hot account. What a segment needs
from its user's earlier segments is carried in explicitly:

* the last row of the previous segment (previous location, time, country);
* the last ``level_window`` amounts before the segment, so that the amount
  level is folded from the same numbers as without a split;
* the amount level at the segment start, for rows behind a long run of
  zeros. It is composed from per-segment summaries: the level recursion
  L = (L + a) / 2 is affine, so a segment of n rows maps L_in to
  L_in * 2**-n + c, where c folds the segment from zero;
* devices and addresses already seen: for each hot (user, device) pair the
  segments after its first one receive a marker row that sorts first, so
  the first-use test inside a segment also sees earlier segments;
* the number of distinct devices and addresses seen before the segment.

The summaries hold one row per hot segment (bounded by rows / segment_rows)
and are joined back on ``(user_id, segment)``; Spark broadcasts them when
they are small and shuffles them otherwise.

The per-country running mean uses a two-level prefix: sums per
(country, arrival bucket) are prefixed over buckets on a small table and
joined to a window inside each (country, bucket) group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.config import DEFAULT_SCALE, IMPOSSIBLE_TRAVEL_KMH, ScaleConfig
from paysift.functions.cleaning import clean_transactions
from paysift.functions.exact import cents, country_mean_features
from paysift.functions.geo import elapsed_hours, haversine_km
from paysift.session import materialize
from paysift.sources.tables import PAYMENT_COLUMNS

_PREV_FIELDS = ("lat", "lon", "event_time", "country")
_STORED = -1  # the segment of a hot account that stands for its stored history
_PREV_TYPE = "struct<lat:double,lon:double,event_time:timestamp,country:string>"


def first_by(df: DataFrame, key: str, *order) -> DataFrame:
    """One row per key: the first in the given order.

    A window over the key: one hash exchange and one sort. Copies of a key
    are few, so map-side partial aggregation would save little, and the
    row-valued min_by it would need runs as a sort-based aggregate with two
    sorts.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def first_arrivals(payments: DataFrame) -> DataFrame:
    """One row per tx_id: its lowest-seq arrival (rows that share a seq are copies)."""
    return first_by(payments.select(*PAYMENT_COLUMNS), "tx_id", F.col("seq"))


def last_arrivals(payments: DataFrame, *cols: str) -> DataFrame:
    """One row per tx_id with the given columns of its highest-seq arrival."""
    return first_by(payments.select("tx_id", "seq", *cols), "tx_id", F.col("seq").desc()).select("tx_id", *cols)


def stored_history(payments: DataFrame) -> DataFrame:
    """H: first arrival of every transaction with cleaning defaults applied."""
    return clean_transactions(first_arrivals(payments))


@dataclass(frozen=True)
class SeqStats:
    rows: int
    min_seq: int
    max_seq: int
    max_user_rows: int = 0

    def buckets(self, rows_per_bucket: int) -> int:
        return max(1, math.ceil(self.rows / max(1, rows_per_bucket)))

    def bucket_of(self, seq: Column, n_buckets: int) -> Column:
        """Equal-width seq range bucket in [0, n_buckets)."""
        if n_buckets <= 1 or self.max_seq <= self.min_seq:
            return F.lit(0).cast("long")
        width = (float(self.max_seq) - float(self.min_seq) + 1.0) / n_buckets
        b = F.floor((seq.cast("double") - F.lit(float(self.min_seq))) / F.lit(width)).cast("long")
        return F.least(F.greatest(b, F.lit(0).cast("long")), F.lit(n_buckets - 1).cast("long"))


def _per_user(h: DataFrame) -> DataFrame:
    return h.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_lo"), F.max("seq").alias("_hi"))


def _largest_user(h: DataFrame) -> int:
    return int(h.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0)


@dataclass
class History:
    """H materialized, with the statistics that shape its partitioning."""

    rows: DataFrame
    stats: SeqStats
    scale: ScaleConfig


def prepare_history(h: DataFrame, scale: ScaleConfig = DEFAULT_SCALE, persist: bool = True) -> History:
    """Materialize H once; every later stage reads it instead of re-running the dedup shuffle.

    Row count and seq range come from a scan of the seq column; the largest
    user's row count needs its own small job only when the table is big
    enough to hold a user above the split threshold.
    """
    rows = materialize(h, "history") if persist else h
    m = rows.agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    n = int(m["n"] or 0)
    top = _largest_user(rows) if n > scale.hot_user_rows else n
    return History(rows, SeqStats(n, int(m["lo"] or 0), int(m["hi"] or 0), top), scale)


def _segmented(hist: History) -> tuple[DataFrame, DataFrame | None]:
    """Attach ``_seg`` to every row; return (rows, hot users or None).

    A hot user's seq range is cut into ceil(rows / segment_rows) equal-width
    segments of its own, so segments hold about segment_rows rows each
    whatever the account's size.
    """
    h, scale = hist.rows, hist.scale
    if hist.stats.max_user_rows <= scale.hot_user_rows:
        return h.withColumn("_seg", F.lit(0).cast("long")), None
    # At most rows / hot_user_rows users qualify, so the broadcast is bounded.
    hot = (_per_user(h).filter(F.col("_n") > F.lit(max(1, scale.hot_user_rows)))
           .select("user_id", F.lit(True).alias("_hot"),
                   F.ceil(F.col("_n") / F.lit(max(1, scale.segment_rows))).alias("_nseg"),
                   "_lo", "_hi"))
    tagged = h.join(F.broadcast(hot), "user_id", "left")
    width = (F.col("_hi").cast("double") - F.col("_lo").cast("double") + F.lit(1.0)) / F.col("_nseg").cast("double")
    own = F.floor((F.col("seq").cast("double") - F.col("_lo").cast("double")) / width).cast("long")
    bounded = F.least(F.greatest(own, F.lit(0).cast("long")), (F.col("_nseg") - 1).cast("long"))
    seg = F.when(F.col("_hot"), bounded).otherwise(F.lit(0).cast("long"))
    return (tagged.withColumn("_seg", seg).drop("_hot", "_nseg", "_lo", "_hi"),
            hot.select("user_id", "_hot"))


def _last(values: Column, n: int) -> Column:
    """The last n elements of an array, or all of a shorter one."""
    return F.slice(values, F.greatest(F.size(values) - F.lit(n), F.lit(0)) + 1, F.lit(n))


def _hot_carry(rows: DataFrame, hot: DataFrame, window: int, carried: CarriedState | None = None) -> tuple[DataFrame, DataFrame]:
    """Carry-in state per (user, segment) and marker rows for earlier devices/addresses.

    What a stored history carries into a hot account is a segment before its
    first one; all other users take it over unchanged.
    """
    hot_rows = rows.join(F.broadcast(hot), "user_id", "inner").filter(F.col("_hot"))
    by_seg_desc = Window.partitionBy("user_id", "_seg").orderBy(F.col("seq").desc())
    ranked = hot_rows.select(
        "user_id", "_seg", "seq", "amount_usd", *_PREV_FIELDS,
        F.row_number().over(by_seg_desc).alias("_k"))
    summary = ranked.groupBy("user_id", "_seg").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*_PREV_FIELDS), F.col("seq")).alias("carry_prev"),
        F.min_by("amount_usd", F.col("seq")).alias("_first_amount"),
        # Fold of the segment from zero: sum of a_j * 2**-(rows from the end).
        F.sum(F.col("amount_usd") * F.pow(F.lit(2.0), -F.col("_k"))).alias("_c"),
        F.max(F.isnan("amount_usd").cast("int")).alias("_nan"),
        F.transform(F.sort_array(F.collect_list(F.when(F.col("_k") <= window, F.struct("seq", "amount_usd")))),
                    lambda s: s["amount_usd"]).alias("_tail"))

    if carried is not None:
        is_hot = F.broadcast(hot)
        stored_pairs = carried.identities.join(is_hot, "user_id", "left_semi").withColumn("_seg", F.lit(_STORED).cast("long"))
    markers = []
    firsts = {}
    for col, kind in (("device_id", "dev"), ("ip", "ip")):
        pairs = hot_rows.select("user_id", col, "_seg")
        if carried is not None:
            pairs = pairs.union(stored_pairs.where(F.col("_kind") == F.lit(kind)).select("user_id", col, "_seg"))
        seen = pairs.groupBy("user_id", col).agg(
            F.min("_seg").alias("_first_seg"), F.collect_set("_seg").alias("_segs"))
        markers.append(seen.select(
            "user_id", col,
            F.explode(F.filter("_segs", lambda s: s > F.col("_first_seg"))).alias("_seg"),
            F.lit(kind).alias("_kind")))
        firsts[kind] = seen.groupBy("user_id", F.col("_first_seg").alias("_seg")).agg(
            F.count(F.lit(1)).alias(f"_new_{kind}"))

    s = (summary.join(firsts["dev"], ["user_id", "_seg"], "left")
         .join(firsts["ip"], ["user_id", "_seg"], "left"))
    if carried is not None:
        # So many rows that nothing before them is left in the amount level.
        s = s.unionByName(carried.users.join(is_hot, "user_id", "left_semi").select(
            "user_id", F.lit(_STORED).cast("long").alias("_seg"), F.lit(4096).cast("long").alias("_n"), "carry_prev",
            F.lit(0.0).alias("_first_amount"), F.col("carry_level").alias("_c"), F.col("carry_nan").cast("int").alias("_nan"),
            F.col("carry_amounts").alias("_tail"), F.col("carry_devices").alias("_new_dev"), F.col("carry_ips").alias("_new_ip")))
    by_seg = Window.partitionBy("user_id").orderBy("_seg")
    before = by_seg.rowsBetween(Window.unboundedPreceding, -1)
    recent = by_seg.rowsBetween(-window, -1)
    carry = s.select(
        "user_id", "_seg",
        F.lag("carry_prev").over(by_seg).alias("carry_prev"),
        F.first("_first_amount").over(by_seg.rowsBetween(Window.unboundedPreceding, 0)).alias("_x1"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.collect_list(F.struct("_n", "_c")).over(recent).alias("_frame"),
        _last(F.flatten(F.collect_list("_tail").over(recent)), window).alias("carry_amounts"),
        (F.coalesce(F.max("_nan").over(before), F.lit(0)) > 0).alias("carry_nan"),
        F.coalesce(F.sum("_new_dev").over(before), F.lit(0)).alias("carry_devices"),
        F.coalesce(F.sum("_new_ip").over(before), F.lit(0)).alias("carry_ips"))
    frame_rows = F.aggregate("_frame", F.lit(0).cast("long"), lambda a, e: a + e["_n"])
    start = F.col("_x1") * F.pow(F.lit(2.0), -(F.col("_rows_before") - frame_rows))
    carry = carry.withColumn(
        "carry_level",
        F.aggregate("_frame", start, lambda acc, e: acc * F.pow(F.lit(2.0), -e["_n"]) + e["_c"]),
    ).withColumn(
        "carry_zeros",
        F.aggregate("carry_amounts", F.lit(0), lambda n, a: F.when(a != F.lit(0.0), F.lit(0)).otherwise(n + 1)),
    ).drop("_x1", "_rows_before", "_frame")
    marker_rows = markers[0].unionByName(markers[1], allowMissingColumns=True)
    if carried is not None:
        whole = lambda df: df.join(is_hot, "user_id", "left_anti").withColumn("_seg", F.lit(0).cast("long"))
        carry = carry.where(F.col("_seg") != F.lit(_STORED)).unionByName(whole(carried.users))
        marker_rows = marker_rows.unionByName(whole(carried.identities))
    return carry, marker_rows


@dataclass(frozen=True)
class CarriedState:
    """What rows that continue a stored history need from it.

    ``users`` has one row per user with the carry columns of a segment border,
    ``identities`` the (user, device) and (user, address) pairs already seen
    among those of the new rows, and ``countries`` the totals so far.
    """

    users: DataFrame
    identities: DataFrame
    countries: DataFrame


def user_history(hist: History, carried: CarriedState | None = None) -> DataFrame:
    """H plus the user-ordered state read before each row.

    With ``carried``, the rows continue a stored history instead of starting
    one.

    Adds prev_lat, prev_lon, prev_time, prev_country (a first row takes its
    own values), amount_level (unrounded level before the row; the row's own
    amount for a first row), is_new_device, is_new_ip, device_switch_count,
    ip_switch_count.
    """
    W = hist.scale.level_window
    rows, hot = _segmented(hist)
    base = rows.withColumn("_kind", F.lit("row"))
    carry, marker_rows = (None, None) if carried is None else (carried.users, carried.identities)
    if hot is not None:
        carry, marker_rows = _hot_carry(rows, hot, W, carried)
    if marker_rows is not None:
        base = base.unionByName(marker_rows, allowMissingColumns=True)

    # The one exchange every per-user window below reuses. Without split
    # users the segment is a constant, which must stay out of the key: a
    # literal in the hash key would not satisfy the windows' clustering.
    keys = ["user_id"] if hot is None else ["user_id", "_seg"]
    base = base.repartition(*keys)
    is_row = F.col("_kind") == F.lit("row")
    rank = F.when(is_row, F.lit(1)).otherwise(F.lit(0))
    by_device = Window.partitionBy(*keys, F.col("_kind") == F.lit("ip"), "device_id").orderBy(rank, "seq")
    by_ip = Window.partitionBy(*keys, F.col("_kind") == F.lit("dev"), "ip").orderBy(rank, "seq")
    flagged = (base
               .withColumn("is_new_device", (is_row & (F.row_number().over(by_device) == 1)).cast("int"))
               .withColumn("is_new_ip", (is_row & (F.row_number().over(by_ip) == 1)).cast("int"))
               .filter(is_row)
               .drop("_kind"))

    by_seq = Window.partitionBy(*keys).orderBy("seq")
    before = by_seq.rowsBetween(Window.unboundedPreceding, -1)
    own = F.struct(*_PREV_FIELDS)
    hist_cols = flagged.select(
        "*",
        F.lag(own).over(by_seq).alias("_lag"),
        F.row_number().over(by_seq).alias("_rn"),
        F.collect_list("amount_usd").over(by_seq.rowsBetween(-W, -1)).alias("_recent"),
        F.max(F.isnan("amount_usd").cast("int")).over(before).alias("_nan"),
        F.sum("is_new_device").over(before).alias("_dev_before"),
        F.sum("is_new_ip").over(before).alias("_ip_before"),
    )
    if carry is not None:
        hist_cols = hist_cols.join(carry, keys, "left").withColumn(
            "_recent", F.when(F.col("carry_amounts").isNull() | (F.size("_recent") == W), F.col("_recent"))
            .otherwise(_last(F.concat("carry_amounts", "_recent"), W)))
    else:
        hist_cols = hist_cols.withColumns({
            "carry_prev": F.lit(None).cast(_PREV_TYPE),
            "carry_level": F.lit(None).cast("double"),
            "carry_zeros": F.lit(0),
            "carry_nan": F.lit(False),
            "carry_devices": F.lit(0).cast("long"),
            "carry_ips": F.lit(0).cast("long"),
        })

    prev = F.coalesce(F.col("_lag"), F.col("carry_prev"), own)
    seed = F.coalesce(F.get(F.col("_recent"), 0), F.col("amount_usd"))
    folded = F.aggregate("_recent", seed, lambda a, x: (a + x) / F.lit(2.0))
    # Zeros only halve the level. Behind more of them than the fold spans, it
    # continues from the last other amount, or from the carried level.
    hist_cols = hist_cols.withColumn("_folded", folded)
    moved = F.when(F.col("amount_usd") != F.lit(0.0), F.struct(((F.col("_folded") + F.col("amount_usd")) / F.lit(2.0)).alias("level"), "_rn"))
    hist_cols = hist_cols.withColumn("_moved", F.last(moved, ignorenulls=True).over(before))
    since = F.col("_rn") - 1 - F.coalesce(F.col("_moved")["_rn"], F.lit(0))
    zeros = since + F.when(F.col("_moved").isNull(), F.coalesce(F.col("carry_zeros"), F.lit(0))).otherwise(0)
    level = F.when(zeros < F.lit(W), F.col("_folded")).otherwise(
        F.coalesce(F.col("_moved")["level"], F.col("carry_level"), F.lit(0.0)) * F.pow(F.lit(2.0), -since))
    nan_before = (F.coalesce(F.col("_nan"), F.lit(0)) > 0) | F.coalesce(F.col("carry_nan"), F.lit(False))
    out_cols = [c for c in hist.rows.columns]
    return hist_cols.select(
        *out_cols,
        "_seg",
        prev["lat"].alias("prev_lat"),
        prev["lon"].alias("prev_lon"),
        prev["event_time"].alias("prev_time"),
        prev["country"].alias("prev_country"),
        F.when(nan_before, F.lit(float("nan"))).otherwise(level).alias("amount_level"),
        "is_new_device",
        "is_new_ip",
        (F.coalesce(F.col("_dev_before"), F.lit(0)) + F.coalesce(F.col("carry_devices"), F.lit(0))).cast("long").alias("device_switch_count"),
        (F.coalesce(F.col("_ip_before"), F.lit(0)) + F.coalesce(F.col("carry_ips"), F.lit(0))).cast("long").alias("ip_switch_count"),
    )


def _positive(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(0.0))


def amount_ratio(amount: Column, level: Column) -> Column:
    return F.when(_positive(level), F.round(amount / level, 2)).otherwise(F.lit(1.0))


def with_user_features(uh: DataFrame) -> DataFrame:
    """Derive the user-level features from the carried state columns."""
    dist = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    hours = elapsed_hours(F.col("prev_time"), F.col("event_time"))
    return (uh.withColumns({"_dist": dist, "elapsed_hours": hours})
            .withColumn("_speed", F.col("_dist") / F.col("elapsed_hours"))
            .withColumns({
                "amount_ratio": amount_ratio(F.col("amount_usd"), F.col("amount_level")),
                "geo_distance": F.round("_dist", 2),
                "geo_speed": F.round("_speed", 2),
                "impossible_travel": F.coalesce(
                    (~F.isnan("_speed") & (F.col("_speed") > F.lit(IMPOSSIBLE_TRAVEL_KMH))).cast("int"), F.lit(0)),
                "country_change": (~F.col("country").eqNullSafe(F.col("prev_country"))).cast("int"),
            })
            .drop("_dist", "_speed"))


def country_totals(rows: DataFrame) -> DataFrame:
    """Rows (country, cents, rows, nans): exact totals per country."""
    return rows.groupBy("country").agg(
        F.coalesce(F.sum(cents(F.col("amount_usd"))), F.lit(0)).alias("cents"),
        F.count(F.lit(1)).alias("rows"), F.count_if(F.isnan("amount_usd")).alias("nans"))


def with_country_features(df: DataFrame, hist: History, before: DataFrame | None = None) -> DataFrame:
    """country_avg_amount and user_country_ratio from all earlier rows of the country.

    ``before`` has the totals (see ``country_totals``) of rows that came
    before all of these.

    Rows are grouped by (country, arrival bucket); totals of earlier buckets
    come from a small prefix table, the rest from a window inside the group.
    Totals are integer cents, so the split does not change any result. A
    null country is its own group.
    """
    n_buckets = hist.stats.buckets(hist.scale.segment_rows)
    d = df.withColumns({
        "_ck": F.coalesce(F.col("country"), F.lit("")),
        "_cn": F.col("country").isNull(),
        "_cb": hist.stats.bucket_of(F.col("seq"), n_buckets),
        "_cents": cents(F.col("amount_usd")),
        "_isnan": F.isnan("amount_usd").cast("long"),
    })
    w = Window.partitionBy("_ck", "_cn", "_cb").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumns({
        "_in_sum": F.sum("_cents").over(w),
        "_in_cnt": F.count(F.lit(1)).over(w),
        "_in_nan": F.sum("_isnan").over(w),
    })
    if n_buckets > 1:
        # Bucket totals straight from the materialized history: same rows and
        # amounts, without the per-user exchange upstream of `df`.
        totals = (hist.rows
                  .select(F.coalesce(F.col("country"), F.lit("")).alias("_ck"),
                          F.col("country").isNull().alias("_cn"),
                          hist.stats.bucket_of(F.col("seq"), n_buckets).alias("_cb"),
                          cents(F.col("amount_usd")).alias("_cents"),
                          F.isnan("amount_usd").cast("long").alias("_isnan"))
                  .groupBy("_ck", "_cn", "_cb").agg(
                      F.sum("_cents").alias("_bs"), F.count(F.lit(1)).alias("_bc"), F.sum("_isnan").alias("_bn")))
        wb = Window.partitionBy("_ck", "_cn").orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            "_ck", "_cn", "_cb",
            F.sum("_bs").over(wb).alias("_off_sum"), F.sum("_bc").over(wb).alias("_off_cnt"),
            F.sum("_bn").over(wb).alias("_off_nan"))
        d = d.join(offsets, ["_ck", "_cn", "_cb"], "left")
    else:
        d = d.withColumns({"_off_sum": F.lit(None).cast("long"), "_off_cnt": F.lit(None).cast("long"),
                           "_off_nan": F.lit(None).cast("long")})
    if before is not None:
        d = d.join(before.select(F.coalesce(F.col("country"), F.lit("")).alias("_ck"), F.col("country").isNull().alias("_cn"),
                                 F.col("cents").alias("_old_sum"), F.col("rows").alias("_old_cnt"), F.col("nans").alias("_old_nan")),
                   ["_ck", "_cn"], "left")
    old = ["_old"] if before is not None else []
    so_far = lambda name: sum((F.coalesce(F.col(f"{part}_{name}"), F.lit(0)) for part in ["_off", "_in", *old]), F.lit(0))
    total, cnt, nan = so_far("sum"), so_far("cnt"), so_far("nan") > 0
    feats = country_mean_features(F.col("amount_usd"), total, cnt, nan)
    return (d.withColumns(feats)
            .drop("_ck", "_cn", "_cb", "_cents", "_isnan", "_in_sum", "_in_cnt", "_in_nan",
                  "_off_sum", "_off_cnt", "_off_nan", "_old_sum", "_old_cnt", "_old_nan"))
