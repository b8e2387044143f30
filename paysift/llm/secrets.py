"""Find credentials in texts by patterns, with a trigram index that spares most texts most patterns.

From each pattern follows a condition on trigrams that every match contains,
such as "has 'aki' and 'kia'". A task indexes the texts it holds by the
trigrams that occur in any condition, intersects and unites the postings as
each condition says, and runs the pattern on the remaining texts. A pattern
without necessary trigrams runs on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.frames import read_table
from paysift.llm.words import LOWER, slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Formats published by the issuers of the keys.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("payment", r"sk_live_[0-9a-zA-Z]{24,}"),
)

MASK = "[secret]"
_MOST = 64  # strings kept while deriving a condition
Condition = list[set[frozenset[str]]]  # all of: any of: all these trigrams


def _strings(node) -> set[str] | None:
    """All strings that part of a pattern matches, or None if there are many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        found = [_joined(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and value[1] != op.MAXREPEAT and value[1] <= 4:
        inner = _joined(value[2])
        return None if inner is None else {"".join(p) for n in range(value[0], value[1] + 1) for p in product(inner, repeat=n)}
    return None


def _joined(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > _MOST:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_condition(pattern: str) -> Condition:
    """Lower-case trigrams that a text must hold to match; an empty list if there are none."""
    condition: Condition = []

    def close(strings: set[str]) -> None:
        options = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in strings}
        options = {o for o in options if not any(p < o for p in options)}
        if frozenset() not in options:
            condition.append(options)

    strings = {""}
    for node in parser.parse(pattern):
        more = _strings(node)
        if more is None or len(strings) * len(more) > _MOST:
            close(strings)
            strings = more or {""}
        else:
            strings = {a + b for a in strings for b in more}
    close(strings)
    return condition


class TrigramIndex:
    """Postings of chosen trigrams over a few texts at a time."""

    def __init__(self, conditions: list[Condition]):
        self.number = {t: i for i, t in enumerate(sorted({t for c in conditions for o in c for s in o for t in s}))}
        self.known = np.zeros(1 << 24, np.uint8)  # number + 1 of a trigram, 0 if no condition has it
        for trigram, i in self.number.items():
            a, b, c = trigram.encode()
            self.known[a << 16 | b << 8 | c] = i + 1

    def index(self, texts: pa.Array) -> np.ndarray:
        """A row of flags over the texts for each trigram."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        data = LOWER[np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)].astype(np.uint32)
        postings = np.zeros((len(self.number), len(texts)), bool)
        if len(data) > 2:
            seen = self.known[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
            at = np.flatnonzero(seen)
            postings[seen[at] - 1, np.searchsorted(ends, at, "right")] = True
        return postings

    def candidates(self, condition: Condition, postings: np.ndarray) -> np.ndarray:
        """Texts that meet a condition."""
        left = np.ones(postings.shape[1], bool)
        for options in condition:
            left &= np.any([np.all([postings[self.number[t]] for t in trigrams], axis=0) for trigrams in options], axis=0)
        return np.flatnonzero(left)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))


class Scanner:
    """Secrets in a few texts at a time: (start, rule number, stop) for each text, in order."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)), trigram_condition(r.pattern)) for r in rules]
        self.index = TrigramIndex([condition for _, _, condition in self.rules])

    def scan(self, column: pa.Array) -> list[list[tuple[int, int, int]]]:
        texts, postings = column.to_pylist(), self.index.index(column)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (rule, pattern, condition) in enumerate(self.rules):
            for i in self.index.candidates(condition, postings).tolist():
                spans[i] += [(m.start(), number, m.end()) for m in pattern.finditer(texts[i] or "")
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [sorted(s) for s in spans]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: id and secrets, an array of (kind, start, stop) by start, then rule order.

    Places count code points, stops are exclusive. Matches of one kind don't
    overlap, those of different kinds may. Null texts count as empty and have
    no secrets. Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for part in slices(batches, "text"):
            found = [[{"kind": rules[k].kind, "start": a, "stop": b} for a, k, b in s] for s in scanner.scan(part["text"])]
            yield pa.record_batch([part["id"], pa.array(found, _SPANS)], names=[id_column, "secrets"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(search, f"`{id_column}` {kind}, secrets array<struct<kind:string,start:long,stop:long>>")


def _redacted(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    done, at = [], 0
    for start, _, stop in spans:
        if start >= at:
            done += [text[at:start], MASK]
        at = max(at, stop)
    return "".join([*done, text[at:]]) if spans else text


def redact_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` with every secret in the text replaced by a mask; overlapping ones become one."""

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for part in slices(batches, text_column):
            texts = [_redacted(t, s) for t, s in zip(part[text_column].to_pylist(), scanner.scan(part[text_column]))]
            at = part.schema.get_field_index(text_column)
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
                        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
