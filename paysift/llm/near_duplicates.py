"""Near-duplicate documents by MinHash signatures, confirmed on their full shingle sets.

Documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold, and grouped by connected components.

Method: a signature holds the minima of many universal hash functions over a
document's shingles. Documents that agree on a band of minima share a bucket
and may be similar. Documents with equal sets are one node from the start.

A bucket can hold a large share of all documents, so its pairs are never
listed. Its members are compared with one centre first, the member whose
buckets are fullest: in a family of edited copies that is the original. Only
buckets that still hold several components go on. There the overlaps of all
shingle sets are counted at once, as a matrix product, in parts of bounded
size; what leaves a part is one tree per group of linked documents. So no link
between two components is missed among documents that share a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.components import connected_components
from paysift.llm.frames import materialize, read_table
from paysift.llm.words import Powers, slices, spans_hashed, words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8  # smallest similarity that links, unless a caller sets another

# 24 bands of 6 minima find a pair of similarity 0.85 with probability 1 - 1e-5, of 0.8 with 1 - 7e-4.
BANDS, ROWS = 24, 6
_SLACK = 4.5  # standard errors by which a signature may underrate a similar pair
_PART = 500  # members of an open bucket per part; two parts meet in one task
_COLUMNS = 4096  # shingles of the overlap matrix taken at once
_PAIRS_PER_TASK = 256  # members compared with one centre in one group

_WORDS = Powers(0x8EBC6AF09C88C6E3)
_RANDOM = np.random.default_rng(20240229)
_FACTORS = (_RANDOM.integers(0, 1 << 63, BANDS * ROWS, np.uint64) << np.uint64(1)) | np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, BANDS * ROWS, np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its different shingles: A-Z lower-cased, words between blanks.

    A text with fewer words than a shingle has its whole word sequence as the only one.
    """
    words = words_of(texts, lower=True)
    at = np.arange(len(words.hashes))
    hashes = spans_hashed(words.hashes, at, np.minimum(at + SHINGLE_WORDS, len(at)), _WORDS)
    for lo, hi in zip(words.first.tolist(), words.first[1:].tolist()):
        if 0 < hi - lo < SHINGLE_WORDS:
            yield spans_hashed(words.hashes[lo:hi], np.zeros(1, int), np.array([hi - lo]), _WORDS)
        else:
            yield np.unique(hashes[lo:max(lo, hi - SHINGLE_WORDS + 1)])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The minima; shingles are taken a few thousand at a time."""
    low = np.full(len(_FACTORS), ~np.uint64(0))
    for i in range(0, len(shingles), 4096):
        low = np.minimum(low, (_FACTORS[:, None] * shingles[None, i:i + 4096] + _SHIFTS[:, None]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sizes, prints, minima = [], [], []
        for shingles in shingle_sets(part["text"]):
            sizes.append(len(shingles))
            prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            minima.append(_signature(shingles).tobytes() if len(shingles) else None)
        yield pa.record_batch([part["id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(minima, pa.binary())],
                              names=["id", "n_shingles", "print", "minima"])


def _buckets(nodes: DataFrame) -> DataFrame:
    """Rows (bucket, id, fullness) for buckets of two or more nodes, stored."""
    width = 4 * ROWS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("minima", 1 + i * width, width)) for i in range(BANDS)])
    member = nodes.select("id", F.explode(keys).alias("bucket"))
    size = member.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    member = materialize(member.join(size, "bucket"), "buckets")
    fullness = member.groupBy("id").agg(F.sum("size").alias("fullness"))
    return materialize(member.join(fullness, "id").select("bucket", "id", "fullness"), "buckets")


def _alike(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose signatures agree often enough for the threshold."""
    least = threshold - _SLACK * (threshold * (1 - threshold) / len(_FACTORS)) ** 0.5

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[x].to_pylist()), np.uint32).reshape(batch.num_rows, -1) for x in ("minima", "other"))
                yield batch.select(["centre", "id"]).filter(pa.array((a == b).mean(axis=1) >= least))

    kind = nodes.schema["id"].dataType.simpleString()
    return (pairs.join(nodes.select("id", "minima"), "id")
            .join(nodes.select(F.col("id").alias("centre"), F.col("minima").alias("other")), "centre")
            .mapInArrow(agree, f"centre {kind}, id {kind}"))


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold; a centre's text travels once per group of members."""
    groups = pairs.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / _PAIRS_PER_TASK).alias("groups"))
    pairs = pairs.join(groups, "centre").select("centre", "id", F.pmod(F.xxhash64("id"), "groups").alias("part"))
    wanted = pairs.select("centre", "part", "id").union(pairs.select("centre", "part", F.col("centre").alias("id")).distinct())
    percent = round(100 * threshold)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, text = table["id"], table["text"]
        at = pc.index(ids, table["centre"][0]).as_py()
        centre = next(shingle_sets(text.slice(at, 1).combine_chunks()))
        linked = []
        for part in slices(iter([pa.record_batch({"text": text.combine_chunks()})]), "text"):
            for other in shingle_sets(part["text"]):
                common = len(np.intersect1d(centre, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(centre) + len(other) - common))
        linked[at] = False
        return table.select(["centre", "id"]).filter(pa.array(linked))

    kind = pairs.schema["id"].dataType.simpleString()
    return wanted.join(texts, "id").groupBy("centre", "part").applyInArrow(compare, f"centre {kind}, id {kind}")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from the shingles that two or more sets hold."""
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[shingle]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int((count > 1).sum()), _COLUMNS):
        i, j = np.searchsorted(column, [lo, lo + _COLUMNS])
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[row[i:j], column[i:j] - lo] = 1
        common += holds @ holds.T
    return common


def _finished(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (centre, id) that join the components in open buckets; ``members`` has bucket, id, component."""
    percent = round(100 * threshold)
    sizes = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / _PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    split = (members.join(sizes, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "component"))

    def link(table: pa.Table) -> pa.Table:
        component = np.unique(table["component"].to_numpy(zero_copy_only=False), return_inverse=True)[1]
        text = table["text"].combine_chunks()
        sets = [s for part in slices(iter([pa.record_batch({"text": text})]), "text") for s in shingle_sets(part["text"])]
        size, common = np.array([len(s) for s in sets]), _overlaps(sets)
        linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        group = component
        while True:  # the smallest component number spreads along links and inside components
            low = np.minimum(np.where(linked, group[None, :], len(component)).min(axis=1), group)
            least = np.full(len(component), len(component))
            np.minimum.at(least, component, low)
            if (least[component] == group).all():
                break
            group = least[component]
        changed = np.flatnonzero(group != component)
        first = np.full(len(component), -1)
        first[component[::-1]] = np.arange(len(component))[::-1]
        ids = table["id"].combine_chunks()
        return pa.table({"centre": ids.take(pa.array(first[group[changed]])), "id": ids.take(pa.array(changed))})

    kind = members.schema["id"].dataType.simpleString()
    return split.join(texts, "id").groupBy("bucket", "low", "high").applyInArrow(link, f"centre {kind}, id {kind}")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id (smallest linked id), kept (id is that).

    The threshold counts in whole percent. Null, empty and blank texts have an
    empty set and are linked with nothing, rows without an id neither. Rows
    that repeat an id should repeat its text. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    described = materialize(source.mapInArrow(_described, f"id {kind}, n_shingles long, print binary, minima binary"), "shingle-sets")
    usable = described.where("print IS NOT NULL AND id IS NOT NULL")
    nodes = materialize(usable.groupBy("print").agg(F.min("id").alias("id"), F.min("minima").alias("minima")), "nodes")
    buckets = _buckets(nodes)
    near = buckets.select("id").distinct()
    # Shuffled at every size, so that the disk a run needs follows the input.
    texts = materialize(source.join(near.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "texts")
    centres = buckets.groupBy("bucket").agg(F.min(F.struct(-F.col("fullness"), "id"))["id"].alias("centre"))
    pairs = buckets.join(centres, "bucket").where("id != centre").select("centre", "id").distinct()
    links = materialize(_confirmed(materialize(_alike(pairs, nodes, threshold), "pairs"), texts, threshold), "links")
    component = connected_components(links)
    members = buckets.join(component.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    members = materialize(members, "members")
    still_open = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"),
                                                F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
                  .where("low != high").groupBy("low", "high", "size", "members").agg(F.min("bucket").alias("bucket")).select("bucket"))
    more = materialize(_finished(members.join(still_open, "bucket"), texts, threshold), "links")
    component = connected_components(links.union(more))
    group = (nodes.join(component.withColumnRenamed("node", "id"), "id", "left")
             .select("print", F.coalesce("component", "id").alias("component")))
    return (described.select("id", "n_shingles", "print").join(group, "print", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingle sets overlap by 85 % or more."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), threshold=0.85)
