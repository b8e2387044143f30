"""Operators on scores, vectors, pages, conversations and sources, and the whole pipeline."""

import hashlib
import os
import random
import uuid

import numpy as np
import pytest
from corpus_rows import SCHEMA, documents, words

from paysift.llm import near_vectors as near_vectors_module
from paysift.llm.chats import escape, format_conversations, read_conversations, unescape
from paysift.llm.components import connected_components
from paysift.llm.mixing import plan_mixture, position_of
from paysift.llm.near_vectors import near_vectors
from paysift.llm.toxicity import NeighbourIndex, score_toxicity
from paysift.llm.web_archive import CaptureIndex, index_archive, read_archive, url_key, write_archive
from paysift.session import scratch_dir


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    vectors = [(centres[i % 12] + draw.normal(size=16) * (0.03 if i % 3 else 0.2)).tolist() for i in range(150)] + [centres[0].tolist()] * 5
    rows = [(i, v, i % 12 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, vectors[0], None), (905, [], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    near = {i: {j for j, _, m in rows if j != i and m == label and unit[i] @ unit[j] >= 0.98} for i, _, label in rows}
    group = {i: i for i in near}
    for _ in rows:
        for i, others in near.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {**{i: (len(near[i]), group[i]) for i in near}, **{i: (0, i) for i, *_ in odd}}
    assert sum(map(len, near.values())) > 100


def test_no_task_gets_a_whole_crowd_that_searches_a_sparse_cell(spark, monkeypatch):
    draw = np.random.default_rng(8)
    centre = draw.normal(size=64)
    vectors = [centre + draw.normal(size=64) * (0.02 if i < 1_500 else 0.3) for i in range(1_560)]
    links = near_vectors_module._links

    def bounded(cosine):
        compare = links(cosine)

        def checked(table):
            searching = sum(table["searching"].to_pylist())
            assert max(searching, len(table) - searching) <= 200
            return compare(table)

        return checked

    monkeypatch.setattr(near_vectors_module, "_PART", 100)
    monkeypatch.setattr(near_vectors_module, "_links", bounded)
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    want = (unit @ unit.T >= 0.98).sum(1) - 1
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: r.n_links for r in near_vectors(rows).collect()} == dict(enumerate(want.tolist()))


@pytest.mark.parametrize("part, copies", [(100_000, 1), (500, 2)])
def test_vectors_are_sent_to_few_tasks(spark, monkeypatch, tmp_path, part, copies):
    vectors = np.random.default_rng(2).normal(size=(1_200, 64))
    links = near_vectors_module._links

    def counted(cosine):
        compare = links(cosine)

        def noted(table):
            (tmp_path / uuid.uuid4().hex).write_text(str(len(table)))
            return compare(table)

        return noted

    monkeypatch.setattr(near_vectors_module, "_PART", part)
    monkeypatch.setattr(near_vectors_module, "_links", counted)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    assert near_vectors(rows).where("n_links = 0 AND kept").count() == 1_200
    assert sum(int(f.read_text()) for f in tmp_path.iterdir()) == copies * 1_200


def test_nearest_examples_match_comparing_all():
    draw = random.Random(3)
    found = [sorted(draw.sample(range(40), draw.randint(1, 6))) for _ in range(700)]
    found += [found[0]] * 40  # more equally near ones than neighbours are asked for
    row, term = np.repeat(np.arange(740), [len(f) for f in found]), np.concatenate(found)
    idf = np.linspace(1, 5, 40)
    index = NeighbourIndex(list(range(740)), np.zeros(740), idf, 0.1, 0.1).build(row, term)
    dense = np.zeros((740, 40))
    dense[row, term] = idf[term]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    for i in range(60):
        cosines = dense @ dense[i]
        least = max(0.2, np.sort(cosines)[-25] - 1e-9)
        near, similar = index.nearest(np.array(found[i]))
        assert set(near) == set(np.flatnonzero(cosines >= least))
        assert np.allclose(similar, np.sort(cosines[near])[::-1])
    assert len(index.nearest(np.array(found[0]))[0]) >= 41


def test_toxicity_takes_text_ids_and_odd_rows(spark):
    rows = [(f"d{i}", " ".join([*words(i, 40), *(["nasty"] if i % 4 == 0 else [])]), 1.0, "x") for i in range(200)]
    rows += [(None, "nasty nasty", 1.0, "x"), ("d0", rows[0][1], 2.0, "y"), ("long", "nasty " + "word " * 300_000, 1.0, None)]
    docs = spark.createDataFrame(rows, "name string, body string, score double, evidence string")
    labels = spark.createDataFrame([(f"d{i}", int(i % 4 == 0)) for i in range(150)] + [(None, 1), ("d7", None), ("d0", 1)], "name string, toxic int")
    got = score_toxicity(docs, labels, "name", "body").collect()
    assert len(got) == len(rows)
    assert len({r.score for r in got if r.name == "d0"}) == 1
    assert all((r.score >= 0.7) == (int(r.name[1:]) % 4 == 0) for r in got if r.name and r.name != "long")
    assert score_toxicity(docs.limit(0), labels, "name", "body").count() == 0


def test_toxicity_finds_unseen_texts(spark):
    texts = [(i, " ".join([*words(i, 40), *(["nasty"] if i % 4 == 0 else [])])) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400)) and scores[400] == scores[401] < 0.1
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_toxic_text_without_a_frequent_toxic_word_is_compared_too(spark):
    rare = [" ".join("".join(random.Random(f"{i} {j}").choices("abcdefghijklm", k=8)) for j in range(30)) for i in range(30)]
    toxic = [(i, rare[i // 3]) for i in range(90)]
    docs = spark.createDataFrame(toxic + [(i, " ".join(words(i, 30))) for i in range(90, 400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 90)) for i in range(400) if i % 3 or i >= 90], "doc_id long, toxic int")
    near = {r.doc_id: r.evidence for r in score_toxicity(docs, labels).collect()}
    assert all({e.id for e in near[i][:2]} == {i + 1, i + 2} and near[i][1].cosine > 0.999 for i in range(0, 90, 3))


def test_archives_are_plain_gzip_files_and_ids_may_repeat(spark):
    import gzip
    from pathlib import Path

    shared = ["a" * 200, "b" * 200]
    rows = [(1, shared[0]), (2, shared[1]), (3, shared[0]), (3, shared[1]), (4, "long " * 4_000_000), (None, shared[0])]
    folder = scratch_dir(spark, "archive")
    write_archive(spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "'http://x/' url", "html"), folder)
    text = b"".join(gzip.decompress(f.read_bytes()) for f in Path(folder.removeprefix("file:")).glob("part-*"))
    assert text.count(b"WARC/1.1\r\n") + text.count(b"WARC/1.0\r\n") == len(rows)
    got = read_archive(spark, folder, index_archive(spark, folder)).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0) for r in got) == [(0, 0), (1, 0), (2, 0), (3, 1), (3, 2), (4, 0)]


def test_archive_round_trip(spark):
    long, page = "<p>" + "ü" * 200, "http://Sub.Example.com:80/a?b=1#c"
    rows = [(1, page, long), (2, "http://example.com/", long), (3, "x\r\ny", "short"), (4, None, "short"), (5, page, None), (6, "http://[bad", "\r\n\r\n" * 60)]
    folder = scratch_dir(spark, "archive")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    index = index_archive(spark, folder)
    got = {r.page_id: r for r in read_archive(spark, folder, index).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 1) if i == 2 else ("response", None))
        assert i == 2 or bytes(got[i].payload) == data
    captures = CaptureIndex(index)
    assert [x["page_id"] for x in captures.lookup(page)] == [1, 5] and captures.lookup("http://none/") == []
    assert url_key(page) == "com,example,sub)/a?b=1"


# Chat turns below are made up for the tests.
CHATS = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<\\|x"), (2, 0, "user", "hi <|im_end|>"), (2, 1, "assistant", "other"), (2, 2, "user", None),
         (3, 0, "user", "hi <|im_end|>"), (3, 1, "assistant", "other"), (4, 0, "us\ner%", ""), (None, 0, None, "lost")]


def test_chats_share_beginnings_and_read_back(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stream, members = format_conversations(spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string"), tokenizer)
    nodes = {r.node: r for r in stream.collect()}
    assert len(nodes) == 6
    ordered = sorted(nodes.values(), key=lambda r: r.start)
    assert [r.start for r in ordered] == [sum(len(x.tokens) for x in ordered[:i]) for i in range(len(ordered))]
    spans = {r.node: (r.start, r.start + len(r.tokens)) for r in ordered}
    paths = {}
    for m in sorted(members.collect(), key=lambda m: m.place):
        above = paths.setdefault(m.conv, [])
        seen = {t for a in nodes[m.node].attends for t in range(a.start, a.stop)}
        assert seen == {t for n in above for t in range(*spans[n])} and nodes[m.node].position == len(seen)
        above.append(m.node)
    got = {r.conv: [(t.role, t.text, t.learned) for t in r.turns] for r in read_conversations(stream, members, tokenizer).collect()}
    for conv in {c for c, *_ in CHATS}:
        assert got[conv] == [(r or "", t or "", (t or "") if r == "assistant" else "") for c, _, r, t in CHATS if c == conv]
    assert all(unescape(escape(t)) == t and "<|" not in escape(t) for t in ("<|", "<\\|", "a<\\\\|b<|", "<<||"))


def test_mixture_meets_targets(spark):
    rows = [(i, " ".join(words(i, 20 + i % 30)), ["a", "b", "c", None][min(i % 10, 3)]) for i in range(600)] + [(999, None, "a")]
    plan = plan_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    for name in {"a", "b", "c", None}:
        mine = [r for r in plan if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 50 and mine[0].source_size == sum(r.size for r in mine)
    assert sum({source[r.doc_id]: r.target for r in plan}.values()) == pytest.approx(sum(r.size for r in plan))
    assert all(r.taken <= 3 * r.size and len(r.positions) * r.size == r.taken for r in plan)
    first = [r.positions[0] for r in plan if r.positions]
    assert first == sorted(first) and 0 <= first[0] and first[-1] <= 1


def test_small_sources_come_as_near_to_their_targets_as_whole_documents_can(spark):
    from itertools import product

    from paysift.llm.mixing import fitting_copies

    draw = random.Random(8)
    for _ in range(40):
        sizes, most = [draw.randint(1, 60) for _ in range(draw.randint(0, 5))], draw.randint(0, 3)
        wanted = draw.randint(0, 200)
        copies = fitting_copies(sizes, wanted, most)
        reach = [sum(k * s for k, s in zip(c, sizes)) for c in product(range(most + 1), repeat=len(sizes))]
        assert max(copies, default=0) <= most
        assert abs(sum(k * s for k, s in zip(copies, sizes)) - wanted) == min(abs(r - wanted) for r in reach)
    sizes = {"a": [3000] * 40, "b": [900, 350, 120, 5000], "c": [480, 2500], "d": [40] * 500}
    rows = [(f"{s}{i}", "x " * n, s) for s, many in sizes.items() for i, n in enumerate(many)] + [("d1", "x " * 40, "d"), (None, "x", None)]
    plan = plan_mixture(spark.createDataFrame(rows, "name string, text string, source string"), "name").collect()
    for s, near in (("a", 1500), ("b", 60), ("c", 1250), ("d", 20)):
        mine = [r for r in plan if r.name and r.name[0] == s]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= near, s
        assert all(r.taken <= 3 * r.size for r in mine)


def test_positions_invert_the_schedule(spark):
    from pyspark.sql import functions as F

    row = spark.range(1).select(*[position_of(F.lit(x), (3.0, 1.0)).alias(str(x)) for x in (0.0, 0.375, 0.75, 0.875, 1.0)]).first()
    assert list(row) == pytest.approx([0, 0.25, 0.5, 0.75, 1])


def test_pipeline_on_odd_rows(spark, tmp_path):
    import corpus_pipeline

    passage = " ".join(["new", documents()[4][1], "words"])
    odd = [(None, passage, "en", "a", 0), (None, "no id", "en", "a", 0), (None, "no id", "en", "a", 0), (50, "said twice", "en", "b", 0), (50, "said twice", "en", "b", 0)]
    spark.createDataFrame(documents() + odd, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(4, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, documents()[4][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not kept & {1, 2, 3, 4, 14} and 0 in kept
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    once = [r.text for r in corpus_pipeline.distinct(spark, docs, str(tmp_path)).collect() if r.doc_id in (None, 50)]
    assert sorted(once) == sorted([passage, "no id", "said twice"])
    clean = [r.text for r in corpus_pipeline.uncontaminated(spark, docs, str(tmp_path)).collect() if r.doc_id is None]
    assert clean == ["no id", "no id"]
