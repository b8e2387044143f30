"""Token counts of every prefix of a text.

For a byte-pair vocabulary with word ends, the tokens of each prefix of a word
follow from those of shorter prefixes: the last token of a prefix is the one
that ends there and may follow the last token of the prefix before it. So one
pass over a word gives the exact count at every place in it. The counts of a
whole text are kept as one signed step per character; truncation and budget
questions are answered from them, and no text is encoded a second time.

Places are counted in the normalised text: NFC form, lower case. For nearly
all texts these are the characters of the text itself.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.frames import read_table
from paysift.llm.words import slices

END = "</w>"
CONTEXT = 2048
_KEPT_WORDS = 500_000  # words remembered by a task before it starts afresh

# Pieces that the vocabulary's splitting rule makes, each with the blanks after it.
_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
_PIECES = regex.compile(rf"(?:{_PIECE})\p{{White_Space}}*|\p{{White_Space}}+")
_BARE = regex.compile(_PIECE)


def _visible_bytes() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PrefixCounter(dict):
    """Steps of the token count over the characters of a piece, by piece."""

    def __init__(self, definition: str):
        super().__init__()
        data = json.loads(definition)
        self.rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(data["model"]["merges"])}
        self.tokens = frozenset(data["model"]["vocab"])
        self.longest = max(len(t.removesuffix(END)) for t in self.tokens)
        self.bytes = _visible_bytes()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.prefixes: dict[str, tuple[str, int, int]] = {}
        special = [t["content"] for t in data["added_tokens"]]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    @staticmethod
    def _symbols(token: str) -> list[str]:
        body = token.removesuffix(END)
        return [*body[:-1], body[-1] + END] if token.endswith(END) and body else [*body]

    def _merged(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            ranks = [self.rank.get(p, 1 << 60) for p in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == 1 << 60:
                break
            at = ranks.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _follows(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are side by side; "" begins a word."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > 4 * _KEPT_WORDS:
                self.pairs.clear()
            wanted = [left, right] if left else [right]
            known = self.pairs[left, right] = ((left, right) not in self.rank
                                               and self._merged(self._symbols(left) + self._symbols(right)) == wanted)
        return known

    def _last(self, word: str, length: int, last: list[str]) -> str:
        """The last token of ``word``, of ``length`` bytes and perhaps a word end; ``last`` holds those
        of its shorter open prefixes. Exactly one token fits."""
        for begin in range(length - 1, max(-1, length - self.longest - 1), -1):
            token = word[begin:]
            if token in self.tokens:
                fits = self.pairs.get((last[begin], token))
                if fits or fits is None and self._follows(last[begin], token):
                    return token
        raise ValueError(f"no token ends {word[:80]!r}")

    def counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece without blanks, taken as a text of its own."""
        if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():  # a short ending splits when cut
            return [sum(self.counts(p)[-1] if p != piece else self._word(p)[-1] for p in _BARE.findall(piece[:i]))
                    for i in range(1, len(piece) + 1)]
        return self._word(piece)

    def _word(self, piece: str) -> list[int]:
        """Counts by dynamic programming over prefixes, which words share."""
        word, last, count, found = "", [""], [0], []
        for character in piece:
            for byte in character.encode():
                word += self.bytes[byte]
                known = self.prefixes.get(word)
                if known is None:
                    token = self._last(word, len(last), last)
                    closed = self._last(word + END, len(last), last)
                    known = (token, count[len(word) - len(token)] + 1, count[len(word) - len(closed) + len(END)] + 1)
                    if len(word) < 32:
                        self.prefixes[word] = known
                last.append(known[0])
                count.append(known[1])
            found.append(known[2])
        return found

    def __missing__(self, piece: str) -> bytes:
        if len(self) > _KEPT_WORDS or len(self.prefixes) > 2 * _KEPT_WORDS:
            self.clear()
            self.prefixes.clear()
        match = _BARE.match(piece)
        bare = match[0] if match else ""
        counts = self.counts(bare) if bare else []
        steps = bytes([(b - a) & 255 for a, b in zip([0, *counts], counts)]) + bytes(len(piece) - len(bare))
        if len(piece) < 64:
            self[piece] = steps
        return steps

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        text = text.lower() if "Σ" not in text else "".join([c.lower() for c in text])
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))

    def _mark(self, before: str, mark: str) -> bytes:
        """Steps inside a special string: until it is complete, it is ordinary text after ``before``."""
        tail = before[-64:]
        total = lambda text: int(np.frombuffer(self._plain(text), np.int8).sum(dtype=np.int64))
        base = total(tail)
        return np.diff([*(total(tail + mark[:i]) - base for i in range(1, len(mark))), 1], prepend=0).astype(np.int8).tobytes()

    def steps(self, text: str) -> bytes:
        """One signed step per character of the normalised text; their running sum is the token count."""
        if not self.special or "<|" not in text:
            return self._plain(text)
        parts = self.special.split(text)
        return b"".join([self._mark(parts[i - 1], part) if i % 2 else self._plain(part) for i, part in enumerate(parts)])


@lru_cache(maxsize=1)
def _counter(definition: str) -> PrefixCounter:
    """One counter for all tasks of a worker process."""
    return PrefixCounter(definition)


def prefix_token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, n_tokens, and ``prefix_steps``, the stored counts of all prefixes.

    ``tokenizer`` is the path of a JSON tokenizer file with word ends. Null
    texts count as empty: no bytes, no tokens. Special strings count as one
    token once complete. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for part in slices(batches, "text"):
            texts = [t or "" for t in part["text"].to_pylist()]
            steps = [counter.steps(t) for t in texts]
            yield pa.record_batch(
                [part["id"], pa.array([len(t) if t.isascii() else len(t.encode()) for t in texts], pa.int64()),
                 pa.array([int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps], pa.int64()),
                 pa.array([zlib.compress(s, 1) for s in steps], pa.binary())],
                names=[id_column, "n_bytes", "n_tokens", "prefix_steps"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long, prefix_steps binary")


def running_counts(steps: bytes) -> np.ndarray:
    """Token count after 0, 1, 2, ... characters."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(zlib.decompress(steps), np.int8), dtype=np.int64)])


def tokens_before(steps: Column, place: Column) -> Column:
    """Tokens of the first ``place`` characters, from stored counts."""
    return F.udf(lambda s, n: None if s is None or n is None else int(running_counts(s)[:max(n, 0) + 1][-1]), "long")(steps, place)


def longest_within(steps: Column, budget: Column) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens, from stored counts."""
    return F.udf(lambda s, n: None if s is None or n is None else int(np.flatnonzero(running_counts(s) <= max(n, 0))[-1]), "long")(steps, budget)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    counted = prefix_token_counts(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))
