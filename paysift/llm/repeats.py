"""Remove word passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one text. Every word that
lies in a window occurring anywhere else, in the same text too, is removed.

Method: each window has a minimiser, the smallest hash among its short word
groups. Consecutive windows that share it form one run, which travels as one
packed string to the bucket of that minimiser; equal windows therefore meet
in one bucket, where sorting the windows finds those that occur again. The
answer returns as one bit per window.

Texts are kept in stored blocks of a few MB. A block sends each different run
once, so copies of a text add nothing, and bits return to blocks, not to
documents. Word groups that many texts share rank last among the candidates
for a minimiser: a window around a common line or inside an edited copy goes
by its own rare words, and windows without any are equal and few. Which
groups are common is estimated from a sample of blocks; it decides only where
windows meet, never the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.frames import materialize, pack, read_table, shuffle_partitions, unpack
from paysift.llm.words import Powers, Words, positions_within, slices, spans_hashed, words_of

WINDOW = 35
GROUP = 4  # words of the groups among which a minimiser is chosen
BLOCK_BYTES = 2 << 20
COMMON_SHARE = 0.005  # of the sampled texts; a group in more of them is common
SAMPLED_BLOCKS = 64

_WORDS = Powers(0xA0761D6478BD642F)
_CHECK = Powers(0xE7037ED1A0B428DB)
_LAST = np.uint64(1 << 63)


def text_blocks(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows (block, texts): ids and texts packed a few MB at a time, stored."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in slices(batches, "text", BLOCK_BYTES):
            yield pa.record_batch([pa.array([block], pa.int64()),
                                   pa.array([pack({"id": part["id"], "text": part["text"]})], pa.binary())],
                                  names=["block", "texts"])
            block += 1

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return materialize(source.mapInArrow(blocks, "block long, texts binary"), "text-blocks")


@dataclass
class Runs:
    """The different runs of a block in sending order, and the run of every window."""

    words: Words
    windows: np.ndarray  # first word of every window
    run_of: np.ndarray  # run of every window, an index into the arrays below
    within: np.ndarray  # place of every window in its run
    lo: np.ndarray  # first word of every different run
    count: np.ndarray  # windows in it
    bucket: np.ndarray
    again: np.ndarray  # whether the block holds the run more than once


def _groups(words: Words) -> np.ndarray:
    """Hash of the GROUP words from each word on; the last few are cut short and unused."""
    at = np.arange(len(words.hashes))
    return spans_hashed(words.hashes, at, np.minimum(at + GROUP, len(at)), _WORDS)


def _runs(words: Words, window: int, buckets: int, common: np.ndarray) -> Runs:
    windows = positions_within(words.first, window)
    rank = _groups(words) >> np.uint64(1)
    if len(common):
        found = common[np.minimum(np.searchsorted(common, rank), len(common) - 1)] == rank
        rank = rank | np.where(found, _LAST, np.uint64(0))
    low, width, groups = rank, 1, window - GROUP + 1
    while 2 * width <= groups:  # smallest of the next `width` groups, by doubling
        low = np.minimum(low, np.concatenate([low[width:], np.full(min(width, len(low)), ~np.uint64(0))])[:len(low)])
        width *= 2
    least = np.minimum(low[windows], low[windows + groups - width])
    new = np.ones(len(windows), bool)
    new[1:] = (least[1:] != least[:-1]) | (windows[1:] != windows[:-1] + 1)
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(windows)))
    lo = windows[begin]
    prints = spans_hashed(words.hashes, lo, lo + count + window - 1, _WORDS) + count.astype(np.uint64)
    bucket = (least[begin] % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((prints, bucket))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (prints[order[1:]] != prints[order[:-1]]) | (bucket[order[1:]] != bucket[order[:-1]])
    number = np.cumsum(fresh) - 1
    run_of = np.empty(len(order), np.int64)
    run_of[order] = number
    kept = order[fresh]
    return Runs(words, windows, np.repeat(run_of, count), np.arange(len(windows)) - np.repeat(begin, count),
                lo[kept], count[kept], bucket[kept], np.bincount(number, minlength=len(kept)) > 1)


def _plain_bytes(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words joined by single spaces, with each word's span."""
    length = words.ends - words.starts
    ends = np.cumsum(length + 1) - 1
    starts = ends - length
    out = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    shift = np.repeat(starts - words.starts, length)
    place = np.arange(len(shift)) + np.repeat(words.starts - (np.cumsum(length) - length), length)
    out[place + shift] = words.data[place]
    return out.tobytes(), starts, ends


def _sent(blocks: DataFrame, window: int, buckets: int, common) -> DataFrame:
    """Rows (bucket, block, runs): the different runs of each block, packed by bucket."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                runs = _runs(words_of(unpack(texts.as_buffer())["text"]), window, buckets, common.value)
                if not len(runs.lo):
                    continue
                plain, starts, ends = _plain_bytes(runs.words)
                a, b = starts[runs.lo].tolist(), ends[runs.lo + runs.count + window - 2].tolist()
                edges = np.append(np.flatnonzero(np.diff(runs.bucket, prepend=-1)), len(a)).tolist()
                packed = [pack({"text": pa.array([plain[x:y] for x, y in zip(a[i:j], b[i:j])], pa.binary()).cast(pa.large_string()),
                                "again": pa.array(runs.again[i:j])}) for i, j in zip(edges, edges[1:])]
                yield pa.record_batch([pa.array(runs.bucket[edges[:-1]]), pa.array([block] * len(packed), pa.int64()),
                                       pa.array(packed, pa.binary())], names=["bucket", "block", "runs"])

    return blocks.mapInArrow(send, "bucket long, block long, runs binary")


def _seen_again(sent: DataFrame, window: int) -> DataFrame:
    """Rows (block, bucket, bits): for every window that a block sent, whether it occurs again."""

    def count(table: pa.Table) -> pa.Table:
        parts = [unpack(x.as_buffer()) for x in table["runs"]]
        run = pa.concat_tables([pa.Table.from_batches([p]) for p in parts]).combine_chunks()
        words = words_of(run["text"].chunk(0))
        windows = positions_within(words.first, window)
        first, check = (spans_hashed(words.hashes, windows, windows + window, p) for p in (_WORDS, _CHECK))
        order = np.argsort(first)
        first, check = first[order], check[order]
        same = (first[1:] == first[:-1]) & (check[1:] == check[:-1])
        again = np.repeat(run["again"].chunk(0).to_numpy(zero_copy_only=False), np.diff(words.first) - window + 1)
        twice = again[order]
        twice[1:] |= same
        twice[:-1] |= same
        # A run sent once may hold a window that another sends as repeated: `same` covers both.
        again[order] = twice
        ends = np.cumsum([p.num_rows for p in parts])
        edge = np.concatenate([[0], np.cumsum(np.diff(words.first) - window + 1)])[np.concatenate([[0], ends])]
        bits = [np.packbits(again[i:j]).tobytes() if again[i:j].any() else None for i, j in zip(edge, edge[1:])]
        out = pa.table({"block": table["block"], "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})
        return out.filter(pc.is_valid(out["bits"]))

    return sent.groupBy("bucket").applyInArrow(count, "block long, bucket long, bits binary")


def _common_groups(blocks: DataFrame, stored: int) -> np.ndarray:
    """Word groups in more than COMMON_SHARE of the texts of some blocks, sorted.

    At most (groups per text) / COMMON_SHARE values, whatever the corpus size.
    """

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch["texts"]:
                words = words_of(unpack(texts.as_buffer())["text"])
                text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                rank = _groups(words) >> np.uint64(1)
                order = np.lexsort((text, rank))
                rank, text = rank[order], text[order]
                new = np.append(True, (rank[1:] != rank[:-1]) | (text[1:] != text[:-1]))[:len(rank)]
                values, texts_with = np.unique(rank[new], return_counts=True)
                often = texts_with > 1
                yield pa.record_batch([pa.array(np.append(values[often].astype(np.int64), -1)),
                                       pa.array(np.append(texts_with[often], len(words.first) - 1))], names=["rank", "texts"])

    counts = materialize(blocks.sample(min(1.0, SAMPLED_BLOCKS / max(stored, 1)), seed=1)
                         .mapInArrow(seen, "rank long, texts long").groupBy("rank").agg(F.sum("texts").alias("texts")), "common-groups")
    total = counts.where("rank = -1").first()
    least = max(4, COMMON_SHARE * (total.texts if total else 0))
    found = counts.where((F.col("rank") >= 0) & (F.col("texts") > least)).select("rank").toPandas()["rank"]
    return np.sort(found.to_numpy().astype(np.uint64))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: the id, n_words, n_removed, and the kept words joined by spaces.

    Null and empty texts have no words and keep an empty text; texts shorter
    than a window lose nothing. Repeated rows count as repeats of each other.
    Other columns are ignored, whatever their names.
    """
    if window < GROUP:
        raise ValueError(f"a window needs at least {GROUP} words")
    spark = docs.sparkSession
    blocks = text_blocks(docs, id_column, text_column)
    stored = blocks.count()
    buckets = 4 * max(shuffle_partitions(spark), stored // 16)
    common = spark.sparkContext.broadcast(_common_groups(blocks, stored))
    bits = (_seen_again(_sent(blocks, window, buckets, common), window)
            .groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("found")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, found in zip(batch["texts"], batch["found"].to_pylist()):
                part = unpack(texts.as_buffer())
                runs = _runs(words_of(part["text"]), window, buckets, common.value)
                words = runs.words
                edge = np.concatenate([[0], np.cumsum(runs.count)])
                again = np.zeros(edge[-1], bool)
                for x in found or []:
                    i, j = edge[np.searchsorted(runs.bucket, [x["bucket"], x["bucket"] + 1])]
                    again[i:j] = np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=j - i)
                hit = runs.windows[again[edge[runs.run_of] + runs.within]]
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(cover, hit, 1)
                np.add.at(cover, hit + window, -1)
                gone = np.cumsum(cover[:-1]) > 0
                removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
                plain, starts, ends = _plain_bytes(words)
                kept = [plain[starts[i]:ends[j - 1]] if j > i and not r else
                        b" ".join([plain[a:b] for a, b in zip(starts[i:j][~gone[i:j]].tolist(), ends[i:j][~gone[i:j]].tolist())])
                        for i, j, r in zip(words.first.tolist(), words.first[1:].tolist(), np.diff(removed).tolist())]
                yield pa.record_batch([part["id"], pa.array(np.diff(words.first)), pa.array(np.diff(removed)),
                                       pa.array(kept, pa.binary()).cast(pa.string())], names=[id_column, "n_words", "n_removed", "kept"])

    kind = docs.schema[id_column].dataType.simpleString()
    return blocks.join(bits, "block", "left").mapInArrow(cut, f"`{id_column}` {kind}, n_words long, n_removed long, kept string")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 35 words that occur more than once, as a digest of what stays."""
    return (remove_repeats(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))
