"""Words of Arrow string columns as 64-bit hashes, computed on whole buffers.

The operators that compare word sequences work on arrays of word hashes, so
no Python object is made per word. A word is a maximal run of bytes of one
class; texts are UTF-8, where every byte of a non-ASCII character is 0x80 or
more, so byte classes describe character classes that leave non-ASCII alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_SPAN = 1 << 18  # bytes hashed at once; bounds the temporary arrays


def _class(breaks: list[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[breaks] = False
    return table


# Words between spaces, tabs and line breaks.
BLANK_SEPARATED = _class([0x20, *range(0x09, 0x0E)])
# Words of digits, lower-case letters and non-ASCII characters.
LETTERS_AND_DIGITS = _class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Words of lower-case letters and non-ASCII characters.
LETTERS = _class([*range(0x00, 0x61), *range(0x7B, 0x80)])

_AS_IS = np.arange(256, dtype=np.uint8)
LOWER = _AS_IS.copy()
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of a few texts: hashes, byte spans in ``data``, and the first word of each text."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry per text and a last one: words of text i are first[i]:first[i + 1]


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base | 1, pow(base | 1, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, 2 * len(self.up))
            self.up, self.down = (np.full(size, b, np.uint64) for b in (self.base, self.inverse))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up, self.down


BYTES = Powers(_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def spans_hashed(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash of values[lo[i]:hi[i]] for every i, from one running sum; order counts."""
    up, down = powers.upto(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], dtype=np.uint64, out=total[1:])
    return mix((total[hi] - total[lo]) * down[lo])


def words_of(texts: pa.Array, is_word: np.ndarray = BLANK_SEPARATED, lower: bool = False) -> Words:
    """Words of a string column; null texts have none. ``lower`` folds A-Z."""
    texts = texts.cast(pa.large_string()) if texts.null_count == 0 else texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if n else None
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    mark = np.zeros(len(data) + 2, bool)
    mark[1:-1] = is_word[data]
    change = mark[1:] != mark[:-1]
    change[offsets] = True  # a text's first byte begins a word, its last byte ends one
    at = np.flatnonzero(change)
    starts = at[mark[at + 1]]
    ends = at[mark[at]]
    hashes = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + _SPAN, "right")))
        a, b = starts[lo], ends[hi - 1]
        hashes[lo:hi] = spans_hashed(data[a:b].astype(np.uint64) + np.uint64(1), starts[lo:hi] - a, ends[lo:hi] - a, BYTES)
        lo = hi
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of about ``most`` text bytes; one longer text is a range of its own."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        lo = 0
        while lo < batch.num_rows:
            done = size[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(size, done + most, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def positions_within(first: np.ndarray, length: int) -> np.ndarray:
    """Start positions of all runs of ``length`` consecutive words that stay inside one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The words of each text that ``keep`` marks, joined by single spaces."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    starts, ends = words.starts[keep], words.ends[keep]
    followed = np.append(text[1:] == text[:-1], False)[:len(text)]
    edge = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    kept = np.cumsum(edge, dtype=np.int8)[:-1].astype(bool)
    gaps = ends[followed]  # a word that isn't its text's last has a separator behind it
    kept[gaps] = True
    data = words.data.copy()
    data[gaps] = 0x20
    size = np.concatenate([[0], np.cumsum(ends - starts + followed)])
    offsets = size[np.searchsorted(text, np.arange(len(words.first)))]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept])).cast(pa.string())
