"""Find passages of test items in documents with a positional inverted index.

Each task indexes the documents it holds: for every word that occurs in a test
item, the sorted places where it stands. A window of an item is found from its
rarest word: that word's places, moved back by its offset in the window, are
intersected with those of the next rarest words. What remains is a phrase
match; places that fit within a few words are a proximity match. Documents
never move between tasks, and words of no item are not indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.frames import materialize, read_table
from paysift.llm.words import LETTERS_AND_DIGITS, positions_within, slices, words_of

WINDOW = 10
NEAR = 2  # words by which a word of a proximity match may stand off its place
ITEM_BYTES = 8 << 20  # item text searched for in one pass over the documents
_FILTER = (1 << 22) - 1


@dataclass
class Windows:
    """Windows of some items, as indexes into the sorted hashes of their words."""

    terms: np.ndarray
    ids: list[str]
    groups: list[tuple[np.ndarray, np.ndarray]]  # for each window length: terms by place, and item of each window


def item_windows(ids: list[str], texts: list[str | None], window: int) -> Windows:
    words = words_of(pa.array(texts, pa.string()), LETTERS_AND_DIGITS, lower=True)
    terms, place = np.unique(words.hashes, return_inverse=True)
    sizes, groups = np.diff(words.first), []
    item = np.repeat(np.arange(len(sizes)), sizes)
    for length in [window, *sorted({int(n) for n in sizes if 0 < n < window})]:
        start = positions_within(words.first, length)
        if length < window:
            start = start[sizes[item[start]] == length]
        if len(start):
            groups.append((place[start[:, None] + np.arange(length)], item[start]))
    return Windows(terms, ids, groups)


def _matches(places: np.ndarray, term: np.ndarray, text: np.ndarray, n_terms: int, windows: np.ndarray,
             near: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, start, exact) of all matches. ``places`` and ``term``: the indexed words; ``text``: text of every word."""
    length, stride = windows.shape[1], len(text) + 2 * near + 2
    order = np.argsort(term, kind="stable")
    index = term[order].astype(np.int64) * stride + places[order]
    count = np.bincount(term, minlength=n_terms)
    begin = np.concatenate([[0], np.cumsum(count)])
    alive = np.flatnonzero(count[windows].min(axis=1) > 0)
    rare_first = np.argsort(count[windows[alive]], axis=1, kind="stable")
    rarest = windows[alive, rare_first[:, 0]]
    found = np.repeat(np.arange(len(alive)), count[rarest])
    posting = np.arange(len(found)) - np.repeat(np.cumsum(count[rarest]) - count[rarest], count[rarest]) + begin[rarest][found]
    start = index[posting] - rarest[found] * stride - rare_first[found, 0]
    exact = np.ones(len(found), bool)
    inside = (start >= 0) & (start + length <= len(text))
    found, start, exact = found[inside], start[inside], exact[inside]
    inside = text[start] == text[start + length - 1]
    found, start, exact = found[inside], start[inside], exact[inside]
    for k in range(1, length):
        offset = rare_first[found, k]
        wanted = windows[alive[found], offset] * np.int64(stride) + start + offset
        at = np.searchsorted(index, wanted)
        off = np.minimum(np.abs(index[np.minimum(at, len(index) - 1)] - wanted), np.abs(index[np.maximum(at, 1) - 1] - wanted))
        fits = off <= near
        found, start, exact = found[fits], start[fits], (exact & (off == 0))[fits]
    return alive[found], start, exact


def _search(part: pa.RecordBatch, items: Windows, known: np.ndarray, near: int) -> dict[str, pa.Array]:
    words = words_of(part["text"], LETTERS_AND_DIGITS, lower=True)
    text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
    places = np.flatnonzero(known[(words.hashes & np.uint64(_FILTER)).astype(np.int64)])
    term = np.searchsorted(items.terms, words.hashes[places])
    real = items.terms[np.minimum(term, len(items.terms) - 1)] == words.hashes[places] if len(items.terms) else np.zeros(0, bool)
    places, term = places[real], term[real]
    edge = np.zeros(len(text) + 1, np.int64)
    exact_pairs, near_pairs = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
    for windows, item in items.groups if len(places) else []:
        window, start, exact = _matches(places, term, text, len(items.terms), windows, near)
        np.add.at(edge, start[exact], 1)
        np.add.at(edge, start[exact] + windows.shape[1], -1)
        pairs = np.stack([text[start], item[window]], axis=1)
        exact_pairs.append(pairs[exact])
        near_pairs.append(pairs[~exact])
    hit = np.cumsum(edge[:-1]) > 0

    def listed(pairs: list[np.ndarray]) -> pa.Array:
        pairs = np.unique(np.concatenate(pairs), axis=0)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], np.arange(part.num_rows + 1)), pa.int32()),
                                        pa.array([items.ids[i] for i in pairs[:, 1]], pa.string()))

    bits = [np.packbits(hit[a:b]).tobytes() for a, b in zip(words.first.tolist(), words.first[1:].tolist())]
    return {"n_words": pa.array(np.diff(words.first), pa.int64()), "hits": pa.array(bits, pa.binary()),
            "items": listed(exact_pairs), "near_items": listed(near_pairs)}


def find_contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW, near: int = NEAR) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_hit (words inside a phrase match), items and near_items.

    ``items`` holds the ids, as strings in order, of items with a phrase match;
    ``near_items`` those with a window that matches but for shifts of up to
    ``near`` words. An item of fewer words than a window is one window. Null
    and empty texts have no words and match nothing; an item without an id is
    listed as "". Items of any total size are searched for in passes of a few
    MB of item text, so what a task holds is bounded.
    """
    spark = docs.sparkSession
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = found.schema["id"].dataType.simpleString()
    items = items.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("id"), F.col(item_text_column).cast("string").alias("text"))
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text", "id"), F.lit(passes)) == k).collect()
        wanted = spark.sparkContext.broadcast(item_windows([r.id for r in rows], [r.text for r in rows], window))
        last = k == passes - 1

        def search(batches: Iterator[pa.RecordBatch], wanted=wanted, first=k == 0, last=last) -> Iterator[pa.RecordBatch]:
            known = np.zeros(_FILTER + 1, bool)
            known[(wanted.value.terms & np.uint64(_FILTER)).astype(np.int64)] = True
            for part in slices(batches, "text"):
                done = _search(part, wanted.value, known, near)
                if not first:
                    done["hits"] = pa.array([(int.from_bytes(a) | int.from_bytes(b)).to_bytes(len(a))
                                             for a, b in zip(part["hits"].to_pylist(), done["hits"].to_pylist())], pa.binary())
                    for column in ("items", "near_items"):
                        done[column] = pa.array([a + b for a, b in zip(part[column].to_pylist(), done[column].to_pylist())], pa.list_(pa.string()))
                if last:
                    done["n_hit"] = pa.array([int.from_bytes(b).bit_count() for b in done.pop("hits").to_pylist()], pa.int64())
                yield pa.record_batch({"id": part["id"], **({} if last else {"text": part["text"]}), **done})

        found = (materialize(found, "matches") if k else found).mapInArrow(
            search, f"id {kind}, {'' if last else 'text string, '}n_words long, {'' if last else 'hits binary, '}"
                    f"items array<string>, near_items array<string>{', n_hit long' if last else ''}")
    return found.select(F.col("id").alias(id_column), "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"),
                        F.array_sort(F.array_distinct("near_items")).alias("near_items"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of 10 words taken from benchmark items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
