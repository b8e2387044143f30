"""Format conversations as one token stream in which shared beginnings stand once.

Conversations that begin with the same turns share these in a prefix tree. The
tree's turns are written depth-first. Each turn carries the position its tokens
have in their conversations, and the intervals of the stream that hold its
ancestors, which are all it may attend to besides itself. So a model trains on
every conversation as if it stood alone, but sees shared turns once.

A run of turns that the same conversations pass through is one branch. Branches
are sorted by their path from the root, which is depth-first order, and
numbered over all partitions; a beginning shared by most conversations is one
branch like any other, and a long conversation is one branch, not many.

Texts can hold the template's own marks. A backslash put into each of them,
``<|`` to ``<\\|``, keeps them apart and is taken out when reading back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.llm.frames import materialize

LEARNED_ROLE = "assistant"
_START, _END = "<|im_start|>", "<|im_end|>\n"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Opening, body and end of a turn; only the body of a learned role is under the loss mask."""
    name = escape(role.replace("%", "%25").replace("\n", "%0A"))
    return f"{_START}{name}\n", escape(text), _END


def parse_turn(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    name, _, body = turn.removeprefix(_START).partition("\n")
    return unescape(name).replace("%0A", "\n").replace("%25", "%"), unescape(body.removesuffix(_END))


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _definition(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def number_turns(conversations: DataFrame) -> DataFrame:
    """Rows (conv, place, role, text, node, parent), stored: turns in order, with the tree node they lead to.

    A node stands for a sequence of turns from the first on. Its name is a
    fingerprint of 128 bits, from running sums over the conversation.
    """
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    total = lambda salt: F.sum(F.xxhash64(F.lit(salt), "place", "role", "text").cast("decimal(20,0)")).over(running)
    turns = conversations.withColumn("place", F.row_number().over(order))
    turns = turns.withColumn("node", F.md5(F.concat_ws(":", "place", total(1), total(2)).cast("binary")))
    return materialize(turns.withColumn("parent", F.lag("node").over(order)).select("conv", "place", "role", "text", "node", "parent"), "turns")


def _branches(turns: DataFrame) -> DataFrame:
    """Rows (node, place, role, text, path), one per node; the path lists the first nodes of the branches to it."""
    nodes = materialize(turns.groupBy("node").agg(F.count(F.lit(1)).alias("visits"), F.min("parent").alias("parent"), F.min("place").alias("place"),
                                                  F.min("role").alias("role"), F.min("text").alias("text")), "nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("visits").alias("above"))
    heads = nodes.select("node", "parent", "visits").join(above, "parent", "left").select("node", (~F.col("visits").eqNullSafe(F.col("above"))).alias("head"))
    running = Window.partitionBy("conv").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    path = F.collect_list(F.when(F.col("head"), F.col("node"))).over(running)
    paths = turns.select("conv", "place", "node").join(heads, "node").select("node", path.alias("path")).groupBy("node").agg(F.min("path").alias("path"))
    return nodes.join(paths, "node").select("node", "place", "role", "text", "path")


def _offsets(branches: DataFrame) -> DataFrame:
    """Add ``start``: tokens of all branches before each one in path order, summed by range partition first."""
    parts = materialize(branches.repartitionByRange("path").withColumn("part", F.spark_partition_id()), "branches")
    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = parts.groupBy("part").agg(F.sum("tokens").alias("tokens")).withColumn("earlier", before(Window.orderBy("part"))).drop("tokens")
    return (parts.withColumn("within", before(Window.partitionBy("part").orderBy("path"))).join(sums, "part")
            .withColumn("start", F.col("earlier") + F.col("within")).drop("part", "earlier", "within"))


def format_conversations(conversations: DataFrame, tokenizer: str, conv_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """The token stream and the members of its tree.

    The stream has one row per node, in order: node, tokens, start (place in
    the stream), position (of its first token in its conversations), attends
    (intervals of the stream before it that it may see), learn_from and
    learn_to (its tokens under the loss mask). Members are rows (conv, place,
    node), one for each row of ``conversations``.

    Turns are taken in the order of turn, role and text; repeated rows are
    turns of their own. Null roles and texts count as empty; rows without a
    conversation id form one conversation. ``tokenizer`` is the path of a
    byte-level tokenizer file, so that tokens give back the exact text.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turns = number_turns(conversations.select(F.col(conv_column).alias("conv"), F.col(turn_column).alias("turn"),
                                              text(role_column).alias("role"), text(text_column).alias("text")))
    definition = _definition(conversations, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _tokenizer(definition.value)
        for batch in batches:
            parts = [format_turn(r, t) for r, t in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            ids = [[x.ids for x in tool.encode_batch([p[i] for p in parts], add_special_tokens=False)] for i in range(3)]
            learned = [r == LEARNED_ROLE for r in batch["role"].to_pylist()]
            yield pa.record_batch([batch["node"], batch["place"], batch["path"], pa.array([a + b + c for a, b, c in zip(*ids)], pa.list_(pa.int32())),
                                   pa.array([len(a) for a in ids[0]], pa.int32()),
                                   pa.array([len(a) + len(b) * k for a, b, k in zip(ids[0], ids[1], learned)], pa.int32())],
                                  names=["node", "place", "path", "tokens", "learn_from", "learn_to"])

    nodes = materialize(_branches(turns).mapInArrow(encode, "node string, place int, path array<string>, tokens array<int>, learn_from int, learn_to int"), "nodes")
    branches = materialize(_offsets(nodes.groupBy("path").agg(F.sum(F.size("tokens")).alias("tokens"))), "branches")
    known = branches.select(F.element_at("path", -1).alias("branch"), F.struct("start", (F.col("start") + F.col("tokens")).alias("stop")).alias("span"))
    above = (branches.select(F.element_at("path", -1).alias("own"), F.explode(F.slice("path", 1, F.size("path") - 1)).alias("branch")).join(known, "branch")
             .groupBy("own").agg(F.array_sort(F.collect_list("span")).alias("above"), F.sum(F.col("span.stop") - F.col("span.start")).alias("depth")))
    placed = branches.select(F.element_at("path", -1).alias("own"), F.col("start").alias("begin")).join(above, "own", "left")
    earlier = F.coalesce(F.sum(F.size("tokens")).over(Window.partitionBy("own").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stream = (nodes.withColumn("own", F.element_at("path", -1)).withColumn("earlier", earlier).join(placed, "own")
              .withColumn("start", F.col("begin") + F.col("earlier"))
              .select("node", "tokens", "start", (F.coalesce("depth", F.lit(0)) + F.col("earlier")).alias("position"),
                      F.concat(F.coalesce("above", F.array().cast("array<struct<start:bigint,stop:bigint>>")),
                               F.when(F.col("earlier") > 0, F.array(F.struct(F.col("begin").alias("start"), F.col("start").alias("stop"))))
                               .otherwise(F.array().cast("array<struct<start:bigint,stop:bigint>>"))).alias("attends"), "learn_from", "learn_to"))
    return stream.orderBy("start"), turns.select("conv", "place", "node")


def read_conversations(stream: DataFrame, members: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (conv, turns) read back from a stream; a turn has place, role, text, learned (its text under the loss mask) and chars."""
    definition = _definition(stream, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _tokenizer(definition.value)
        for batch in batches:
            tokens = batch["tokens"].to_pylist()
            whole = tool.decode_batch(tokens, skip_special_tokens=False)
            learned = tool.decode_batch([t[a:b] for t, a, b in zip(tokens, batch["learn_from"].to_pylist(), batch["learn_to"].to_pylist())], skip_special_tokens=False)
            roles, texts = zip(*map(parse_turn, whole)) if whole else ((), ())
            yield pa.record_batch([batch["node"], pa.array(roles, pa.string()), pa.array(texts, pa.string()),
                                   pa.array([unescape(t) for t in learned], pa.string()), pa.array([len(t) for t in whole], pa.int64())],
                                  names=["node", "role", "text", "learned", "chars"])

    turns = stream.select("node", "tokens", "learn_from", "learn_to").mapInArrow(decode, "node string, role string, text string, learned string, chars long")
    return (members.join(turns, "node").groupBy("conv")
            .agg(F.array_sort(F.collect_list(F.struct("place", "role", "text", "learned", "chars"))).alias("turns")))


def conversation_digests(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Size and digest of every conversation and of what is learned from it, read back from its formatted tokens."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    joined = lambda part: F.array_join(F.transform("turns", part), "")
    learned: Column = joined(lambda t: t["learned"])
    return read_conversations(*format_conversations(conversations, tokenizer), tokenizer).select(
        F.col("conv").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        digest(joined(lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), digest(learned).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["chars"]).alias("formatted_chars"))
