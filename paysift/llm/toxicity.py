"""Score texts for toxicity by their nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors. The terms are
words and word beginnings, so inflected and disguised forms of a word meet;
they are known by 64-bit hashes. Terms whose link with the label chance doesn't
explain weigh more than the others, or the many harmless rare words of a long
text would outweigh one insult.

Method: the examples lie in an inverted index cut into blocks. For every term
and block the index knows the largest weight, so the sum over a text's terms
bounds its cosine with any example of the block. Blocks that can't hold a
neighbour are skipped, and the cosines of the others are computed in full. The
nearest examples vote by their cosine and are the evidence for a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.frames import read_table
from paysift.llm.words import BYTES, LETTERS, mix, slices, spans_hashed, words_of

CUTOFF = 0.7
NEIGHBOURS = 25
FLOOR = 0.2  # examples less similar than this are no neighbours
EXAMPLES = 3_000  # most labelled texts learned from
LONGEST = 1 << 20  # bytes; longer texts are scored, but not learned from
LEAST_EXAMPLES = 2  # a term of fewer examples is left out, and one that says nothing and stands in
MOST_SHARE = 0.05  # more than this share of them
UNTELLING = 0.1  # weight of a term that says nothing about the label
BLOCK = 32  # examples
_BEGINNINGS = (4, 5)  # letters
_AGAIN = (2, 4)  # said so often, a term counts as a further one
_EVIDENCE = 5


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different terms of every text: text numbers in ascending order, and term hashes."""
    words = words_of(texts, LETTERS, lower=True)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    row, term = [text], [words.hashes]
    for n in _BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > n)
        row.append(text[longer])
        for lo in range(0, len(longer), 1 << 16):
            at = words.starts[longer[lo:lo + (1 << 16)]]
            part = words.data[at[0]:at[-1] + n].astype(np.uint64) + np.uint64(1)
            term.append(mix(spans_hashed(part, at - at[0], at - at[0] + n, BYTES) + np.uint64(n)))
    row, term = np.concatenate(row), np.concatenate(term)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[:len(row)])
    times = np.diff(np.append(first, len(row)))
    row, term = row[first], term[first]
    more = [times >= n for n in _AGAIN]
    all_rows = np.concatenate([row, *(row[m] for m in more)])
    all_terms = np.concatenate([term, *(mix(term[m] + np.uint64(n)) for m, n in zip(more, _AGAIN))])
    order = np.argsort(all_rows, kind="stable")
    return all_rows[order], all_terms[order]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Vocabulary:
    """Known terms, and whether each tells something about the label."""

    terms: np.ndarray  # sorted hashes
    telling: np.ndarray

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``text_terms``, with the numbers of known terms."""
        row, term = text_terms(texts)
        if not len(self.terms):
            return row[:0], row[:0]
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term
        return row[known], at[known]


def learn_vocabulary(labels: np.ndarray, row: np.ndarray, term: np.ndarray, least: int = LEAST_EXAMPLES, share: float = MOST_SHARE) -> Vocabulary:
    """Terms of labelled texts. A likelihood ratio tells which ones lean to label 1 more than chance would among all terms."""
    terms, number, having = np.unique(term, return_inverse=True, return_counts=True)
    ones = np.bincount(number, labels[row], minlength=len(terms))
    telling, base = np.zeros(len(terms), bool), labels.mean() if len(labels) else 0.0
    if 0 < base < 1:
        toxic = ones / having
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.nan_to_num(ones * np.log(toxic / base)) + np.nan_to_num((having - ones) * np.log((1 - toxic) / (1 - base)))
        telling = (gain > np.log(10 * len(terms))) & (toxic > base)
    kept = (having >= least) & (telling | (having <= max(least, share * len(labels))))
    return Vocabulary(terms[kept], telling[kept])


@dataclass
class NeighbourIndex:
    """Labelled examples in a block-max inverted index."""

    ids: list
    labels: np.ndarray
    idf: np.ndarray  # weight of each term
    prior: float  # share of label 1
    alone: float  # the same among examples without a telling term
    floor: float = FLOOR
    norms: np.ndarray = field(init=False)

    def build(self, row: np.ndarray, term: np.ndarray) -> NeighbourIndex:
        """``row`` and ``term`` list the terms of every example. Examples with like terms of great weight share blocks."""
        n = len(self.labels)
        squares = np.bincount(row, self.idf[term] ** 2, minlength=n)
        self.norms = np.sqrt(np.where(squares > 0, squares, 1))
        order = np.lexsort((term, -self.idf[term], row))
        heaviest = np.full(n, -1)
        heaviest[row[order[::-1]]] = term[order[::-1]]
        place = np.empty(n, np.int64)
        place[np.lexsort((heaviest, self.labels))] = np.arange(n)
        order = np.lexsort((place[row], term))
        term, at = term[order], place[row[order]]
        self.examples = row[order].astype(np.int32)
        new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (at[1:] // BLOCK != at[:-1] // BLOCK))[:len(term)])
        self.first = np.append(new, len(term)).astype(np.int32)  # examples of each pair of term and block
        self.block = (at[new] // BLOCK).astype(np.int32)
        most = np.maximum.reduceat(1 / self.norms[self.examples], new) if len(new) else np.zeros(0)
        self.most = most.astype(np.float32) * np.float32(1.000001)  # rounding must not lower a bound
        self.starts = np.searchsorted(term[new], np.arange(len(self.idf) + 1)).astype(np.int32)
        return self

    def nearest(self, terms: np.ndarray, most: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, nearest first; all that are as near as the last one count."""
        weights = self.idf[terms]
        weights = weights * weights / np.linalg.norm(weights)
        sizes = self.starts[terms + 1] - self.starts[terms]
        pairs, weight = _ranges(self.starts[terms], sizes), np.repeat(weights, sizes)
        block = self.block[pairs]
        bounds = np.bincount(block, weight * self.most[pairs], minlength=-(-len(self.labels) // BLOCK))
        cosines, least = np.zeros(len(self.labels)), self.floor
        hopeful = np.flatnonzero(bounds >= least)
        hopeful = hopeful[np.argsort(-bounds[hopeful])]
        for part in (hopeful[:4], hopeful[4:]):
            wanted = np.zeros(len(bounds), bool)
            wanted[part[bounds[part] >= least]] = True
            chosen = np.flatnonzero(wanted[block])
            count = self.first[pairs[chosen] + 1] - self.first[pairs[chosen]]
            found = self.examples[_ranges(self.first[pairs[chosen]], count)]
            cosines += np.bincount(found, np.repeat(weight[chosen], count), minlength=len(cosines)) / self.norms
            if len(cosines) > most:
                least = max(self.floor, np.partition(cosines, -most)[-most] - 1e-9)
        near = np.flatnonzero(cosines >= least)
        near = near[np.lexsort((near, -cosines[near].round(12)))]
        return near, cosines[near]

    def scores(self, texts: int, row: np.ndarray, term: np.ndarray) -> list[tuple[float, list[tuple[object, int, float]]]]:
        """For each text the share of label 1 in the votes, one vote at the general share included, and the nearest examples."""
        scored = [(self.alone, [])] * texts
        edge = np.searchsorted(row, np.arange(texts + 1))
        for i in np.flatnonzero(np.diff(edge)):
            examples, cosines = self.nearest(term[edge[i]:edge[i + 1]])
            if len(examples):
                score = (cosines @ self.labels[examples] + self.prior) / (cosines.sum() + 1)
                scored[i] = float(score), [(self.ids[e], int(self.labels[e]), float(c)) for e, c in zip(examples[:_EVIDENCE], cosines)]
        return scored


def fit_neighbours(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", most: int = EXAMPLES) -> tuple[NeighbourIndex, Vocabulary]:
    """An index of labelled examples and its terms.

    ``labels`` has an id and a label, 0 or 1; rows with another label or none
    are left out. At most ``most`` examples are learned from, drawn by a hash
    of the id; that bounds the index. Document frequencies cover all documents.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    labelled = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
                .where("label IN (0, 1) AND id IS NOT NULL").dropDuplicates(["id"]))
    drawn = labelled.orderBy(F.xxhash64("id"), "id").limit(most)
    examples = source.where(F.octet_length("text") <= LONGEST).join(F.broadcast(drawn), "id").select("id", "label", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, term = text_terms(part["text"])
            offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([part["id"], part["label"], pa.ListArray.from_arrays(offsets, pa.array(term.view(np.int64)))], names=["id", "label", "terms"])

    kind = source.schema["id"].dataType.simpleString()
    table = examples.mapInArrow(read, f"id {kind}, label int, terms array<long>").dropDuplicates(["id"]).toArrow().sort_by("id").combine_chunks()
    lists = table["terms"].combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    term, toxic = lists.flatten().to_numpy().view(np.uint64), table["label"].to_numpy().astype(float)
    vocabulary = learn_vocabulary(toxic, row, term)
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = len(shared.value.terms)
        having = np.zeros(known + 1, np.int64)  # the last one counts the documents
        for part in slices(batches, "text"):
            having[:-1] += np.bincount(shared.value.find(part["text"])[1], minlength=known)
            having[-1] += part.num_rows
        yield pa.record_batch([pa.array(np.arange(known + 1)), pa.array(having)], names=["term", "having"])

    counts = source.select("text").mapInArrow(count, "term long, having long").groupBy("term").agg(F.sum("having").alias("having")).toArrow()
    having = np.zeros(len(vocabulary.terms) + 1)
    having[counts["term"].to_numpy()] = counts["having"].to_numpy()
    idf = (np.log((1 + having[-1]) / (1 + having[:-1])) + 1) * np.where(vocabulary.telling, 1, UNTELLING)
    at = np.searchsorted(vocabulary.terms, term)
    known = np.append(vocabulary.terms, np.uint64(0))[at] == term if len(vocabulary.terms) else np.zeros(len(term), bool)
    row, at = row[known], at[known]
    silent = np.bincount(row, vocabulary.telling[at], minlength=len(toxic)) == 0
    prior = toxic.mean() if len(toxic) else 0.0
    index = NeighbourIndex(table["id"].to_pylist(), toxic, idf, prior, (toxic[silent].sum() + prior) / (silent.sum() + 1))
    return index.build(row, at), vocabulary


def _scored(index: NeighbourIndex, vocabulary: Vocabulary, texts: pa.Array) -> list[tuple[float, list[tuple[object, int, float]]]]:
    return index.scores(len(texts), *vocabulary.find(texts))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", most: int = EXAMPLES) -> DataFrame:
    """One row per row of ``docs``: id, score (0 to 1) and evidence, the nearest examples with label and cosine.

    Texts without a neighbour, null and empty ones among them, score as the
    examples without a telling term do; without labels all scores are 0.
    Equally near examples all vote. Repeated rows score alike. Other columns are never
    looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_neighbours(docs, labels, id_column, text_column, label_column, most))
    source = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    kind = source.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.rename_columns(["id", "text"])
            for part in slices(iter([batch]), "text"):
                scored = _scored(*shared.value, part["text"])
                evidence = [[{"id": i, "label": label, "cosine": c} for i, label, c in near] for _, near in scored]
                yield pa.record_batch([part["id"], pa.array([s for s, _ in scored], pa.float64()),
                                       pa.array(evidence, pa.list_(pa.struct([("id", part["id"].type), ("label", pa.int32()), ("cosine", pa.float64())])))],
                                      names=[id_column, "score", "evidence"])

    return source.mapInArrow(score, f"`{id_column}` {kind}, score double, evidence array<struct<id:{kind},label:int,cosine:double>>")


def drop_toxic(docs: DataFrame, labels: DataFrame, cutoff: float = CUTOFF, id_column: str = "doc_id", text_column: str = "text",
               label_column: str = "toxic", most: int = EXAMPLES) -> DataFrame:
    """The rows of ``docs`` that score below the cutoff, with all their columns; no row moves between tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_neighbours(docs, labels, id_column, text_column, label_column, most))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            yield part.filter(pa.array([score < cutoff for score, _ in _scored(*shared.value, part[text_column])], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_column: str = "doc_id"):
    """Whether a row's labels are kept for evaluation: a third of all ids, by their checksum."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
