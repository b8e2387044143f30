"""Near-duplicate vectors by a subspace range join.

Vectors with cosine c or more have a distance of at most sqrt(2 - 2c) as unit
vectors, and no projection makes that longer. A task projects its vectors into
the subspace in which they differ most and sorts them by its widest dimension.
Vectors meet those within range in that dimension, and pairs within range in
the subspace are checked on the whole vectors.

The vectors of a label are one part, or an odd number of equal parts if there are
many. Then every two parts meet in a task of their own, in rounds in which each
part is sent to two tasks. So neither a task's memory nor a round's shuffle
grows with the label, whatever its vectors look like.

Equal vectors are one point with a weight. Tasks return link counts and one tree
per cluster, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.llm.components import connected_components
from paysift.llm.frames import materialize, read_table

COSINE = 0.98
_SUBSPACE = 14  # dimensions
_PROBE = 512
_PART = 100_000  # vectors per part if they have 64 dimensions; fewer longer ones
_ROUNDING = 1e-5


def _distinct(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal vectors as one: the place of one of them, their smallest id and their number, by id."""
    keys = np.stack([rows["key"].to_numpy(), rows["key2"].to_numpy()], axis=1).view("V16").ravel()
    _, place, which = np.unique(keys, return_index=True, return_inverse=True)
    ids, weight = np.full(len(place), np.iinfo(np.int64).max), np.zeros(len(place), np.int64)
    np.minimum.at(ids, which, rows["id"].to_numpy())
    np.add.at(weight, which, rows["weight"].to_numpy())
    order = np.argsort(ids, kind="stable")
    return place[order], ids[order], weight[order]


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal vectors of a batch as one row, so that a crowd of copies stays small."""
    for batch in batches:
        place, ids, weight = _distinct(batch)
        kept = batch.take(pa.array(place))
        yield pa.record_batch([pa.array(ids), pa.array(weight), *kept.columns[2:]], names=batch.schema.names)


def _units(table: pa.Table, place: np.ndarray) -> np.ndarray:
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)[place].astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1)[:, None]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return vectors


def _shadows(units: np.ndarray) -> np.ndarray:
    """The vectors in the subspace of their greatest variance, widest dimension first."""
    return units @ np.linalg.eigh(np.cov(units.T).reshape(units.shape[1], -1))[1][:, ::-1][:, :_SUBSPACE]


def _join(root: np.ndarray, rows: np.ndarray, columns: np.ndarray, link: np.ndarray) -> None:
    """Let all that hangs together by a link matrix have one root, the smallest."""

    def top(points: np.ndarray) -> np.ndarray:
        at = root[points]
        while (root[at] != at).any():
            at = root[at]
        root[points] = at
        return at

    a, b = np.concatenate([rows, rows[link.argmax(axis=0)]]), np.concatenate([columns[link.argmax(axis=1)], columns])
    while len(a):
        a, b = top(a), top(b)
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        i, j = np.nonzero(link & (top(rows)[:, None] != top(columns)[None, :]))
        a, b = rows[i], columns[j]


def _links(cosine: float):
    """Link counts of a task's vectors, and every linked one with the smallest id it is joined to.

    The searching vectors are compared with the others, and with each other if
    the task is marked for that.
    """
    square = max(2 - 2 * cosine, 0)
    reach = square ** 0.5 + _ROUNDING

    def compare(table: pa.Table) -> pa.Table:
        place, ids, weight = _distinct(table)
        units = _units(table, place)
        searching = table["searching"].to_numpy()[place]
        shadows = _shadows(units) if len(units) > 1 else units
        order = np.argsort(shadows[:, 0], kind="stable")
        here, there = order[searching[order]], order[~searching[order] | table["inside"][0].as_py()]
        # The product of two rows is minus half the squared distance of their shadows.
        half, one = (shadows * shadows).sum(axis=1, keepdims=True) / -2, np.ones((len(ids), 1))
        left, right = np.hstack([shadows, half, one]).astype(np.float32), np.hstack([shadows, one, half]).astype(np.float32)[there]
        at, count, root = shadows[there, 0], np.zeros(len(ids), np.int64), np.arange(len(ids))
        place_there = np.full(len(ids), -1)
        place_there[there] = np.arange(len(there))
        for lo in range(0, len(here), _PROBE):
            probe = here[lo:lo + _PROBE]
            start, stop = np.searchsorted(at, [shadows[probe[0], 0] - reach, shadows[probe[-1], 0] + reach])
            near = left[probe] @ right[start:stop].T >= square / -2 - _ROUNDING
            own = np.flatnonzero((place_there[probe] >= start) & (place_there[probe] < stop))
            near[own, place_there[probe[own]] - start] = False
            rows, columns = probe[near.any(axis=1)], there[start:stop][near.any(axis=0)]
            link = units[rows] @ units[columns].T >= cosine
            link &= ids[rows][:, None] != ids[columns][None, :]
            rows, columns, link = rows[link.any(axis=1)], columns[link.any(axis=0)], link[link.any(axis=1)][:, link.any(axis=0)]
            if len(rows):
                count[rows] += (link @ weight[columns].astype(np.float64)).astype(np.int64)
                back = ~searching[columns]
                count[columns[back]] += (weight[rows].astype(np.float64) @ link[:, back]).astype(np.int64)
                _join(root, rows, columns, link)
        while (root[root] != root).any():
            root = root[root]
        told = (count > 0) | (weight > 1)
        key, key2 = (table[name].to_numpy()[place][told] for name in ("key", "key2"))
        return pa.table({"key": key, "key2": key2, "id": ids[told], "weight": weight[told], "links": count[told], "root": ids[root[told]]})

    return compare


def _meetings(points: DataFrame, number: int) -> DataFrame:
    """Each vector once for either task in which its part meets another, ``number`` places apart.

    In the first round the vectors of a part also meet each other, and a label of
    one part has its only task.
    """
    task = lambda here, searching: F.struct(here.cast("int").alias("here"), F.lit(searching).alias("searching"))
    search, wait = task(F.col("part"), True), task(F.pmod(F.col("part") - number, F.col("parts")), False)
    tasks = F.when(F.col("parts") > 2 * number, F.array(search, wait)).when(F.lit(number == 1), F.array(search))
    return points.select("*", F.inline(tasks), F.lit(number == 1).alias("inside"))


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                 cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors``: id, n_links, component_id (smallest id reachable by links), kept (id is that).

    Vectors of one label and one length are linked at ``cosine`` or more. Null,
    empty and zero vectors, those with null or non-finite components, and those
    without a label or id are linked with nothing. Repeated rows link each
    other. Ids are integers. Other columns are ignored.
    """
    single = isinstance(vectors.schema[vector_column].dataType.elementType, T.FloatType)
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                            F.col(vector_column).cast("array<float>" if single else "array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is above infinity here
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    key = lambda *first: F.when(usable, F.xxhash64(*first, "label", F.transform("vector", lambda x: x + F.lit(0.0))))
    source = source.withColumns({"key": key(), "key2": key(F.lit(1))})  # 128 bits that stand for label and vector
    points = source.where("key IS NOT NULL").select("id", F.lit(1).cast("long").alias("weight"), "label", F.size("vector").alias("dims"), "key", "key2", "vector")
    # At most one label in _PART rows qualifies, so the broadcast is bounded.
    full = F.count(F.lit(1)) * F.greatest(F.col("dims") / 64, F.lit(1)) / _PART
    crowds = materialize(points.groupBy("label", "dims").agg(full.alias("full")).where("full > 1")
                         .select("label", "dims", (2 * F.ceil((F.col("full") - 1) / 2) + 1).cast("int").alias("parts")), "crowds")
    rounds = max(1, (crowds.agg(F.max("parts")).first()[0] or 1) // 2)
    points = points.mapInArrow(_combined, points.schema).join(F.broadcast(crowds), ["label", "dims"], "left")
    points = points.withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.pmod("key", "parts").cast("int"))
    found = []
    for number in range(1, rounds + 1):
        links = _meetings(points, number).groupBy("label", "dims", "here").applyInArrow(
            _links(cosine), "key long, key2 long, id long, weight long, links long, root long")
        found.append(materialize(links, "links"))
    found = reduce(DataFrame.union, found)
    component = connected_components(found.where("id != root").select("id", "root").distinct())
    groups = (found.groupBy("key", "key2").agg(F.min("id").alias("first"), (F.sum("links") + F.max("weight") - 1).alias("n_links"))
              .join(component.withColumnRenamed("node", "first"), "first", "left")
              .select("key", "key2", "n_links", F.coalesce("component", "first").alias("component")))
    return (source.select("id", "key", "key2").join(groups, ["key", "key2"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
