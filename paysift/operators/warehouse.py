"""Stored-table maintenance: merge newly landed rows, keep first versions, cap.

The cap keeps the newest N rows in merge order (stored before new, then
seq) without a global sort or a driver-side limit: bucketed counts narrow
the position of the N-th newest row in a few aggregate passes, and the rows
above that cutoff are kept with a plain filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.history import first_by
from paysift.sources.tables import PAYMENT_COLUMNS

ORIGIN_STORED = "stored"
ORIGIN_NEW = "new"
WAREHOUSE_COLUMNS = PAYMENT_COLUMNS + ("origin",)

_PROBE_BUCKETS = 1024


def merge_union(stored: DataFrame | None, new: DataFrame | None) -> DataFrame:
    """Stored rows then newly landed rows, by column name, tagged with their origin."""
    parts = []
    if stored is not None:
        parts.append(stored.withColumn("origin", F.lit(ORIGIN_STORED)))
    if new is not None:
        parts.append(new.drop("entry_id").withColumn("origin", F.lit(ORIGIN_NEW)))
    if not parts:
        raise ValueError("nothing to merge: neither a stored table nor new rows")
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    cols = [c for c in WAREHOUSE_COLUMNS if c in merged.columns]
    cols += [c for c in merged.columns if c not in cols]
    return merged.select(*cols)


def _origin_rank() -> Column:
    return F.when(F.col("origin") == F.lit(ORIGIN_STORED), F.lit(0)).otherwise(F.lit(1))


def dedup_keep_first(merged: DataFrame) -> DataFrame:
    """One row per tx_id: stored beats new, then the lowest seq (identical repeats are one)."""
    return first_by(merged, "tx_id", _origin_rank(), F.col("seq"))


def _seq_cutoff(rows: DataFrame, quota: int, lo: int, hi: int) -> int:
    """Largest seq with `quota` or more rows at or above it."""
    while True:
        if lo >= hi:
            return lo
        span = hi - lo + 1
        n_buckets = min(_PROBE_BUCKETS, span)
        width = -(-span // n_buckets)
        part = rows.filter((F.col("seq") >= F.lit(lo)) & (F.col("seq") <= F.lit(hi)))
        bucket = ((F.col("seq").cast("decimal(38,0)") - F.lit(lo).cast("decimal(38,0)"))
                  / F.lit(width).cast("decimal(38,0)")).cast("long")
        counts = (part.groupBy(bucket.alias("b"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
                  .collect())
        above = 0
        for r in sorted(counts, key=lambda r: r["b"], reverse=True):
            if above + r["n"] == quota:
                return int(r["lo"])
            if above + r["n"] > quota:
                quota -= above
                lo, hi = int(r["lo"]), int(r["hi"])
                break
            above += r["n"]
        else:
            return lo


def tail_cap_counted(kept: DataFrame, n: int) -> tuple[DataFrame, int]:
    """The last n rows in (origin, seq) order (all rows when there are fewer), and their count.

    `kept` should be materialized: it is scanned by a few small counting
    jobs before the final filter.
    """
    if n <= 0:
        return kept.limit(0), 0
    stats = {r["o"]: r for r in kept.groupBy(_origin_rank().alias("o")).agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect()}
    total = sum(r["n"] for r in stats.values())
    if total <= n:
        return kept, total
    quota = n
    keep: list[Column] = []
    for o in (1, 0):
        r = stats.get(o)
        if r is None:
            continue
        in_origin = _origin_rank() == F.lit(o)
        if r["n"] <= quota:
            keep.append(in_origin)
            quota -= r["n"]
            if quota == 0:
                break
            continue
        cutoff = _seq_cutoff(kept.filter(in_origin), quota, int(r["lo"]), int(r["hi"]))
        newer = F.col("seq") > F.lit(cutoff)
        at_cutoff = kept.filter(in_origin & (F.col("seq") == F.lit(cutoff)))
        left = quota - kept.filter(in_origin & newer).count()
        # Rows of several landings can share the cutoff seq; the last tx_ids of them stay.
        first = at_cutoff.select("tx_id").orderBy(F.desc("tx_id")).limit(left).agg(F.min("tx_id")).first()[0]
        keep.append(in_origin & (newer | ((F.col("seq") == F.lit(cutoff)) & (F.col("tx_id") >= F.lit(first)))))
        break
    cond = keep[0]
    for c in keep[1:]:
        cond = cond | c
    return kept.filter(cond), n


def tail_cap(kept: DataFrame, n: int) -> DataFrame:
    """The last n rows in (origin, seq) order; all rows when there are fewer."""
    return tail_cap_counted(kept, n)[0]
