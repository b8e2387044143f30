"""Find stretches of a text that repeat themselves, and keep one copy of what repeats.

A run is a stretch of consecutive words in which words a fixed distance apart
are the same; the smallest such distance is its period. It is as long as it
can be, at least twice its period, and at least ``MIN_WORDS`` words.

Method: block convolution. At every power of two B, the texts are cut into
blocks of B words. A run whose period lies between 2B - 1 and 4B - 2 words
holds a whole block and the block's next copy, one period on. The sum of
squared differences between a block and each place of the window behind it is
zero where a copy stands; all places are summed at once by number-theoretic
transforms, which are exact. Words enter as numbers modulo a prime, so a zero
can also be chance. Each zero therefore only names a distance; comparing the
words on both sides of the block gives the run, or refutes it.

Words that occur once in their text belong to no run. Most texts of ordinary
length have too many of them to hold any, and cost little more than a sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.words import joined, mix, slices, words_of

MIN_WORDS = 12
PRIME = 7 * 2**20 + 1  # sums of 64 products of two residues stay exact in doubles
ROOT = 3
LONGEST = 2**20  # longest transform that the prime allows; longer windows are cut
_MATRIX = 64
_AT_ONCE = 2**18  # numbers transformed, or places compared, at once
_RUNS = "array<struct<start:long,length:long,period:long>>"


def _reduced(x: np.ndarray) -> np.ndarray:
    """Residues between -PRIME/2 and PRIME/2 of whole numbers held as doubles, in place."""
    x -= np.rint(x * (1.0 / PRIME)) * PRIME
    return x


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers 0 to size - 1 of a root of unity of that order."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.int64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return powers


@cache
def _matrix(rows: int, columns: int, size: int, inverse: bool, scale: int = 1) -> np.ndarray:
    """The root of unity of order ``size`` to the power row * column, times ``scale``."""
    at = np.outer(np.arange(rows), np.arange(columns)) % size
    return _reduced((_roots(size, inverse)[at] * scale % PRIME).astype(float))


def transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row; values come in an order that ``restored`` expects."""
    rows, size = x.shape
    if size <= _MATRIX:
        return _reduced(x @ _matrix(size, size, size, False))
    rest = size // _MATRIX
    x = _reduced(np.matmul(_matrix(_MATRIX, _MATRIX, _MATRIX, False), x.reshape(rows, _MATRIX, rest)))
    x = _reduced(x * _matrix(_MATRIX, rest, size, False))
    return transform(x.reshape(-1, rest)).reshape(rows, size)


def restored(x: np.ndarray) -> np.ndarray:
    """Inverse of ``transform``."""
    rows, size = x.shape
    if size <= _MATRIX:
        return _reduced(x @ _matrix(size, size, size, True, pow(size, -1, PRIME)))
    rest = size // _MATRIX
    x = restored(x.reshape(-1, rest)).reshape(rows, _MATRIX, rest)
    x = _reduced(x * _matrix(_MATRIX, rest, size, True))
    return _reduced(np.matmul(_matrix(_MATRIX, _MATRIX, _MATRIX, True, pow(_MATRIX, -1, PRIME)), x)).reshape(rows, size)


def _copies(values: np.ndarray, squares: np.ndarray, blocks: np.ndarray, width: int, near: int, far: int):
    """Pairs (block, distance) at which the squared differences to a block of ``width`` values sum to zero.

    ``squares`` is the running sum of the squared values, one entry longer.
    """
    size = 1 << int(far - near + width - 1).bit_length()
    step = max(1, _AT_ONCE // size)
    for i in range(0, len(blocks), step):
        at = blocks[i:i + step, None]
        pattern = np.zeros((len(at), size))
        pattern[:, -np.arange(width)] = values[at + np.arange(width)]
        window = values[np.minimum(at + near + np.arange(size), len(values) - 1)]
        products = restored(_reduced(transform(pattern) * transform(window)))[:, :far - near + 1]
        place = np.minimum(at + np.arange(near, far + 1), len(values) - width)
        sums = squares[at + width] - squares[at] + squares[place + width] - squares[place]
        row, column = np.nonzero((sums - 2 * products.astype(np.int64)) % PRIME == 0)
        yield blocks[i + row], near + column


class _Stretches:
    """Compares stretches of a word sequence by fingerprints modulo two primes."""

    PRIMES = (2**31 - 1, 2**31 - 19)

    def __init__(self, words: np.ndarray):
        self.n, self.tables = len(words), []
        for prime in self.PRIMES:
            powers = np.ones(1, np.int64)
            while len(powers) <= self.n:
                powers = np.concatenate([powers, powers * pow(1_000_003, len(powers), prime) % prime])
            sums = np.zeros(self.n + 1, np.int64)
            np.cumsum((words % np.uint64(prime)).astype(np.int64) * powers[:self.n] % prime, out=sums[1:])
            self.tables.append((prime, powers, sums))

    def same(self, lo: np.ndarray, hi: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether words lo to hi equal those ``distance`` further on."""
        out = np.ones(len(lo), bool)
        for prime, powers, sums in self.tables:
            out &= (sums[hi] - sums[lo]) % prime * powers[distance] % prime == (sums[hi + distance] - sums[lo + distance]) % prime
        return out

    def around(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around each place whose words equal those ``distance`` further on."""
        lo, hi = at.copy(), at.copy()
        for k in range(self.n.bit_length(), -1, -1):
            end = hi + (1 << k)
            fits = np.flatnonzero(end + distance <= self.n)
            good = fits[self.same(hi[fits], end[fits], distance[fits])]
            hi[good] = end[good]
            start = lo - (1 << k)
            fits = np.flatnonzero(start >= 0)
            good = fits[self.same(start[fits], lo[fits], distance[fits])]
            lo[good] = start[good]
        return lo, hi


def periodic_runs(words: np.ndarray, first: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` holds the word hashes of several texts one after the other, and
    ``first`` where each text begins, with the total at its end.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = mix(words ^ mix(text.astype(np.uint64) + np.uint64(1)))  # texts share no word
    n = len(words)
    order = np.argsort(words)
    new = np.append(True, words[order[1:]] != words[order[:-1]])[:n]
    alone = np.zeros(n, bool)
    alone[order] = new & np.append(new[1:], True)[:n]
    breaks = np.unique(np.concatenate([first, np.flatnonzero(alone), np.flatnonzero(alone) + 1]))
    length = np.diff(breaks)
    length[alone[breaks[:-1]]] = 0  # stretches without a word of its own
    if not len(length) or length.max() < MIN_WORDS:
        return np.zeros((0, 3), np.int64)
    end, room = np.repeat(breaks[1:], np.diff(breaks)), np.repeat(length, np.diff(breaks))
    values = _reduced((words % np.uint64(PRIME)).astype(float))
    squares = np.zeros(n + 1, np.int64)
    np.cumsum((values * values % PRIME).astype(np.int64), out=squares[1:])
    stretches = _Stretches(words)
    found = np.zeros((0, 3), np.int64)
    block = 2
    while length.max() >= max(MIN_WORDS, 4 * block - 2) or block == 2:
        near, far = (1 if block == 2 else 2 * block - 1), 4 * block - 2
        width, reach = min(block, longest // 4), longest // 2
        at = np.arange(0, n, block)
        at = at[(room[at] >= max(MIN_WORDS, 2 * near)) & (end[at] >= at + block + near)]
        # Inside a known run whose period fits in a block, copies stand only whole periods apart.
        known = np.zeros(n, np.int64)
        short = found[found[:, 2] <= block]
        np.maximum.at(known, short[:, 0], short[:, 0] + short[:, 1])
        at = at[np.maximum.accumulate(known)[at] < at + far + block]
        for lo in range(near, far + 1, reach):
            for where, distance in _copies(values, squares, at, width, lo, min(far, lo + reach - 1)):
                fits = where + distance + width <= end[where]
                found = np.concatenate([found, _extended(stretches, where[fits], distance[fits])])
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]]
        block *= 2
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _extended(stretches: _Stretches, where: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Different runs around places whose words stand again ``distance`` words on."""
    out = [np.zeros((0, 3), np.int64)]
    for i in range(0, len(where), _AT_ONCE):
        period = distance[i:i + _AT_ONCE]
        lo, hi = stretches.around(where[i:i + _AT_ONCE], period)
        length = hi - lo + period
        runs = np.stack([lo, length, period], axis=1)
        out.append(np.unique(runs[(hi > lo) & (length >= np.maximum(MIN_WORDS, 2 * period))], axis=0))
    return np.concatenate(out)


def collapse_periodic(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, n_words, its runs, and the text without what they repeat.

    ``runs`` lists start (number of the first word, from 0), length and
    period in words, by start and period. ``collapsed`` joins by single
    spaces the words that no run contains behind its first period. Null,
    empty and blank texts have no words, no runs and an empty text. Words
    are separated by blanks and compare exactly. Repeated rows are handled
    one by one; other columns are ignored, whatever their names.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = words_of(part["text"])
            runs = periodic_runs(words.hashes, words.first)
            text = np.searchsorted(words.first, runs[:, 0], "right") - 1
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
            np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
            fields = [pa.array(x) for x in (runs[:, 0] - words.first[text], runs[:, 1], runs[:, 2])]
            lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32),
                                             pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.record_batch([part["id"], pa.array(np.diff(words.first)), lists, joined(words, np.cumsum(cover[:-1]) == 0)],
                                  names=[id_column, "n_words", "runs", "collapsed"])

    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return source.mapInArrow(collapse, f"`{id_column}` {kind}, n_words long, runs {_RUNS}, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """The longest run of every text, and digests of all its runs and of its collapsed text."""
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), 0)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapsed.withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    F.col("_longest.start").alias("start"), F.col("_longest.length").alias("length"), F.col("_longest.period").alias("period"),
                    F.expr("1000 * _longest.length div _longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
