"""Repeating stretches, spelling variants and quality rules against plain versions. All texts are made up."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_rows import SCHEMA, documents
from paysift.llm.periodic import collapse_periodic, periodic_runs
from paysift.llm.quality import RULES, Rule, judge_quality
from paysift.llm.spelling import choose_pivots, spelling_variants, word_counts
from paysift.llm.words import words_of

BLANK = "\x20\x09-\x0D"


def plain_runs(words):
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(12, 2 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating_texts():
    pick = random.Random(3)
    a, b = "a", "ab"
    while len(b) < 600:
        a, b = b, b + a
    texts = [[], ["x"], list("abc") * 4, list("abc") * 3 + ["d"] * 13, ["s"] * 300, list(b),
             ["ab"[bin(i).count("1") & 1] for i in range(600)]]  # no three of a kind in a row, many squares
    for _ in range(60):
        n, k = pick.randrange(5, 200), pick.choice([2, 3, 40, 400])
        words = [f"w{pick.randrange(k)}" for _ in range(n)]
        at, period = pick.randrange(n), pick.randrange(1, 40)
        texts.append([words[i] if i < at else words[min(at + (i - at) % period, n - 1)] for i in range(n)])
    return texts


@pytest.mark.parametrize("longest", [2**20, 32])
def test_runs_equal_trying_every_period(longest):
    texts = repeating_texts()
    words = words_of(pa.array([" ".join(t) for t in texts]))
    got = [[] for _ in texts]
    for start, length, period in periodic_runs(words.hashes, words.first, longest).tolist():
        text = int(np.searchsorted(words.first, start, "right")) - 1
        got[text].append((start - int(words.first[text]), length, period))
    assert got == [plain_runs(t) for t in texts]


def test_collapsed_texts_keep_one_period(spark):
    rows = [*documents(), (50, "start " + "one two three " * 9 + "end", "en", "a", 0), (None, "go " * 20, None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS start", "'x' AS runs", "'y' AS id")
    got = {r.doc_id: r for r in collapse_periodic(docs).collect()}
    assert len(got) == len(rows)
    assert got[50].collapsed == "start one two three end"
    assert [tuple(r) for r in got[50].runs] == [(1, 27, 3)]
    assert got[None].collapsed == "go"
    for doc_id, text, *_ in documents():
        words = re.findall(f"[^{BLANK}]+", text or "")
        runs = plain_runs(words) if len(words) < 500 else [tuple(r) for r in got[doc_id].runs]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[doc_id].n_words == len(words)
        assert [tuple(r) for r in got[doc_id].runs] == runs
        assert got[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert collapse_periodic(docs.limit(0)).count() == 0


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def test_variants_equal_comparing_all_words(spark):
    pick = random.Random(8)
    counts = {}
    for _ in range(40):
        word = "".join(pick.choice("abcdeéß") for _ in range(pick.randrange(7, 11)))
        n = 5000
        while n:
            counts.setdefault(word, n)
            at = pick.randrange(len(word) + 1)
            word = pick.choice([word[:at] + pick.choice("abcé") + word[at:], word[:at] + "d" + word[at + 1:], word[:at] + word[at + 1:]])
            n //= pick.choice([1, 3, 11, 12])
            if len(word) < 7 or pick.random() < 0.1:
                break
    counts |= {"aaaaaaa": 4, "aaaaaaaa": 40, "aaaaaaab": 40, "aaaaaaaaa": 400, "bbbbbbb": 3}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == plain_variants(counts)
    assert got.count() == len(counts)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_pivots_share_no_letter_and_are_rarest():
    pick = np.random.default_rng(4)
    ranks = pick.integers(0, 9, (300, 8))
    prefix, pivots = choose_pivots(ranks)
    for row, inside, (a, b) in zip(ranks, prefix, pivots):
        assert inside.tolist() == (row <= sorted(row)[2]).tolist()
        places = np.flatnonzero(inside)
        assert b - a >= 2 and inside[a] and inside[b]
        assert row[a] + row[b] == min(row[x] + row[y] for x in places for y in places if y - x >= 2)


def test_word_counts_fold_ascii_only(spark):
    docs = spark.createDataFrame([("Another ANOTHER another short",), ("ÉCLAIRS ÉclairS éclairs x1y2z",), (None,), ("",)], "text string")
    assert {tuple(r) for r in word_counts(docs).collect()} == {("another", 3), ("Éclairs", 2)}
    assert {r.word for r in word_counts(docs, least=1).collect()} == {"another", "Éclairs", "éclairs"}


def plain_counts(text):
    words = re.findall(f"[^{BLANK}]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(f"[^{BLANK}]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_a_plain_version(spark):
    prose = "the cat sat on the mat and it was a good day for the old dog to be with his friend by the sea"
    texts = [t for _, t, *_ in documents() if len(t or "") < 9000]
    texts += [prose, prose + "\n" + prose, prose.upper(), "## " * 40, "a\nb\n\n \na\r\na\na", "one 😀 two\x00 three", " ".join(f"{w} {w} {w}" for w in prose.split())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS n_words", "'z' AS kept")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        want = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept == (not r.base_failed and not r.failed_rules)
    by_text = {t: got[i] for i, t in enumerate(texts)}
    assert by_text[prose].kept
    assert "stop_words" in by_text[prose.upper()].failed_rules
    assert judge_quality(docs.limit(0)).count() == 0


def test_other_thresholds_are_a_table(spark):
    docs = spark.createDataFrame([("a", " ".join(f"word{i}" for i in range(30)))], "name string, body string")
    row = judge_quality(docs, "name", "body", (Rule("long", "words", least=31), Rule("short", "words", most=30))).first()
    assert (row.name, row.failed_rules, row.kept) == ("a", ["long"], False)
    assert len({r.name for r in RULES}) == len(RULES)
