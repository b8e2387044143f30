"""Group the spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one
into the other. A rare word next to a much more frequent one is taken for a
variant of it.

Method: pivotal grams. All pairs of letters (bigrams) are ranked, rare ones
first. The prefix of a word holds its three rarest bigrams; two of them that
share no letter are its pivots, chosen by dynamic programming so that they
are as rare as can be. One edit leaves one pivot untouched, so of two near
words one has a pivot among the other's prefix. Untouched means more: the
edit lies behind the pivot or before it, so the words agree from their start
through the pivot, or from the pivot to their end, and on all but one
piece of the rest. A join on these places finds few candidates, which an edit
distance confirms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.expressions import ascii_lower
from paysift.llm.frames import materialize

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
SHORTEST = 7  # characters; shorter words have too many neighbours by chance
LEAST_COUNT = 2
PIECES = 3
FREQUENT = 10  # a form occurs at least so many times as often as its variant
_CLASSES = 1 << 16  # bigrams are ranked by class, so the ranking has a fixed size


def word_counts(docs: DataFrame, text_column: str = "text", shortest: int = SHORTEST, least: int = LEAST_COUNT) -> DataFrame:
    """Rows (word, n): the longer words of all texts, A-Z folded, that occur often enough."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(LETTERS), F.lit(0))).alias("found"))
    return (found.where(F.length("found") >= shortest).select(ascii_lower(F.col("found")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))


def _bigrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the words of each length: their places in the column, and the class of each bigram."""
    text = np.array(words.to_pylist(), dtype=np.str_)
    length = np.char.str_len(text)
    points = text.view(np.uint32).reshape(len(text), -1).astype(np.uint64)
    grams = (points[:, :-1] * np.uint64(0x9E3779B1) + points[:, 1:] * np.uint64(0x85EBCA77)) % np.uint64(65521)
    for n in np.unique(length):
        at = np.flatnonzero(length == n)
        yield at, grams[at, :n - 1].astype(np.int64)


def _ranking(words: DataFrame) -> np.ndarray:
    """Rank of every bigram class, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CLASSES, np.int64)
        for batch in batches:
            for _, grams in _bigrams(batch["word"]):
                total += np.bincount(grams.ravel(), minlength=_CLASSES)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    counts = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(_CLASSES, np.int64)
    total[counts["gram"]] = counts["n"]
    rank = np.empty(_CLASSES, np.int64)
    rank[np.argsort(total, kind="stable")] = np.arange(_CLASSES)
    return rank


def choose_pivots(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length, given the rank of each bigram: which are in the prefix, and the two pivots.

    The prefix takes every bigram that ranks no higher than the third rarest,
    so equal ones are in it together. Of each first pivot, the cheapest second
    one begins two or more letters earlier; the best pair has the least sum.
    """
    prefix = ranks <= np.sort(ranks, axis=1)[:, 2:3]
    cost = np.where(prefix, ranks, 4 * _CLASSES)
    best = np.minimum.accumulate(cost, axis=1)  # the cheapest bigram up to each place
    second = 2 + np.argmin(cost[:, 2:] + best[:, :-2], axis=1)
    place = np.where(np.arange(cost.shape[1]) <= second[:, None] - 2, cost, 8 * _CLASSES)
    return prefix, np.stack([np.argmin(place, axis=1), second], axis=1)


def _grams(words: DataFrame, rank) -> DataFrame:
    """Rows (word, n, at, pivot): where the bigrams of each word's prefix begin, and whether they are pivots."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grams in _bigrams(batch["word"]):
                prefix, pivots = choose_pivots(rank.value[grams])
                word, at = np.nonzero(prefix)
                part = batch.take(pa.array(rows[word]))
                yield pa.record_batch([part["word"], part["n"], pa.array(at.astype(np.int32)), pa.array((pivots[word] == at[:, None]).any(axis=1))],
                                      names=["word", "n", "at", "pivot"])

    return words.mapInArrow(choose, "word string, n long, at int, pivot boolean")


def _places(same: Column, edited: Column, side: str) -> list[Column]:
    """Where two near words meet that agree on ``same`` and differ by one edit in ``edited``.

    The shorter ``edited`` of the two has n letters, the other one n or n + 1.
    Cut into PIECES, all but one piece of it stand at the start or end of the other.
    """
    places = []
    for n in (F.length(edited), F.length(edited) - 1):
        edge = [F.floor(n * i / PIECES).cast("int") for i in range(PIECES + 1)]
        for i, (lo, hi) in enumerate(zip(edge, edge[1:])):
            wanted = (n >= 0) & ((lo < hi) | (n == 0)) if i == 0 else lo < hi
            places.append(F.when(wanted, F.xxhash64(F.lit(f"{side}{i}"), n, same, F.left(edited, lo), F.right(edited, n - hi))))
    return places


def near_words(words: DataFrame) -> DataFrame:
    """Rows (a, n_a, b, n_b): every pair of near words once, a before b. Words have four characters or more."""
    rank = words.sparkSession.sparkContext.broadcast(_ranking(words))
    cut = lambda start, length: F.substring("word", start, length)
    behind = _places(cut(F.lit(1), F.col("at") + 2), cut(F.col("at") + 3, F.length("word")), "behind")
    before = _places(cut(F.col("at") + 1, F.length("word")), cut(F.lit(1), F.col("at")), "before")
    grams = materialize(_grams(words, rank), "grams")
    placed = grams.select("word", "n", "pivot", F.explode(F.array_compact(F.array(*behind, *before))).alias("place"))
    pivots = placed.where("pivot").select("place", F.col("word").alias("p"), F.col("n").alias("n_p"))
    others = placed.select("place", F.col("word").alias("o"), F.col("n").alias("n_o"))
    close = (F.abs(F.length("p") - F.length("o")) <= 1) & (F.col("p") != F.col("o"))
    pairs = pivots.join(others, "place").where(close).where(F.levenshtein("p", "o", 1) == 1)
    first = F.col("p") < F.col("o")
    pick = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return pairs.select(pick("p", "o").alias("a"), pick("n_p", "n_o").alias("n_a"), pick("o", "p").alias("b"), pick("n_o", "n_p").alias("n_b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root): forms followed to the last one, twice as far each time.

    Every form is ``FREQUENT`` times as frequent as its variant, so even the
    longest chain has fewer links than the largest count has digits.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """One row per word of (word, n): word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word, if it occurs ``frequent`` times
    as often as the word; equally frequent ones go by code point order.
    ``root`` is the last form of the chain, or the word itself. ``words``
    has different words of four characters or more; an empty table gives an
    empty one.
    """
    words = materialize(words.select("word", "n"), "words")
    pairs = near_words(words)
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))))
    near = (pairs.select(both.alias("x")).select("x.*").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")))
    is_variant: Column = -F.col("best.order") >= frequent * F.col("n")
    table = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("best.near")).alias("form"), F.when(is_variant, -F.col("best.order")).alias("form_n")), "variants")
    roots = _roots(table.where("form IS NOT NULL"))
    return (table.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
