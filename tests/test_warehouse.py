"""Merge, keep-first, tail cap and the versioned sync job."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysift.operators import warehouse as W
from paysift.plans import batch
from paysift.session import materialize
from paysift.sources import tables


def _brute_keep_first(merged: pd.DataFrame) -> pd.DataFrame:
    m = merged.assign(_o=(merged.origin != "stored").astype(int))
    return m.sort_values(["_o", "seq"], kind="mergesort").drop_duplicates("tx_id", keep="first")


def test_merge_union_counts(spark, sf0001):
    merged = batch.merge_union(spark, sf0001)
    n_pay = tables.payments(spark, sf0001).count()
    n_new = batch.tx_parse(spark, sf0001).count()
    assert merged.count() == n_pay + n_new
    assert merged.filter(F.col("origin") == "stored").count() == n_pay


def test_keep_first_matches_brute_force(spark, sf0001):
    merged = batch.merge_union(spark, sf0001)
    got = W.dedup_keep_first(merged).toPandas().set_index("tx_id").sort_index()
    want = _brute_keep_first(merged.toPandas()).set_index("tx_id").sort_index()
    assert list(got.index) == list(want.index)
    assert (got.seq == want.seq).all() and (got.origin == want.origin).all()
    # A stored transaction keeps its stored values even when resent.
    both = set(merged.filter("origin = 'stored'").toPandas().tx_id) & set(merged.filter("origin = 'new'").toPandas().tx_id)
    assert both and (got.loc[sorted(both)].origin == "stored").all()


@pytest.mark.parametrize("n", [1, 7, 150, 1000, 1100, 5000])
def test_tail_cap_matches_brute_force(spark, sf0001, n):
    kept = materialize(W.dedup_keep_first(batch.merge_union(spark, sf0001)))
    got = W.tail_cap(kept, n).toPandas()
    order = _brute_keep_first(kept.toPandas())
    order = order.assign(_o=(order.origin != "stored").astype(int)).sort_values(["_o", "seq"])
    want = order.tail(n)
    assert len(got) == min(n, len(order))
    assert set(got.tx_id) == set(want.tx_id)


@pytest.mark.parametrize("n", [1, 2, 500, 1000, 1001])
def test_tail_cap_with_lopsided_seq_values(spark, n):
    # Made-up rows: a dense run of seq values and one far outlier, both origins.
    rows = [(f"s{i}", i, "stored") for i in range(600)] + [("s-far", 10 ** 18, "stored")]
    rows += [(f"n{i}", 5 + i * 3, "new") for i in range(400)]
    kept = spark.createDataFrame(rows, "tx_id string, seq bigint, origin string")
    got = W.tail_cap(kept, n).toPandas()
    order = pd.DataFrame(rows, columns=["tx_id", "seq", "origin"])
    order = order.assign(_o=(order.origin != "stored").astype(int)).sort_values(["_o", "seq"])
    assert set(got.tx_id) == set(order.tail(n).tx_id)
