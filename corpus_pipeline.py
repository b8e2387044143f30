"""From raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, sf_dir), where ``docs`` has the columns of the
``documents`` table and ``sf_dir`` is the folder of the other tables, and works
on all rows that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.contamination import find_contamination
from paysift.llm.frames import materialize, read_table
from paysift.llm.mixing import in_training_order, plan_mixture
from paysift.llm.near_duplicates import near_duplicates
from paysift.llm.secrets import redact_secrets
from paysift.llm.toxicity import drop_toxic, held_out


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't read like those labelled toxic; held-out labels stay unseen."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels").where(~held_out()))


def _row() -> Column:
    """Tells documents apart by id and text, as ids may be missing or repeated; never null."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Of rows that repeat both id and text one stays. Documents without an id
    are near-duplicates of nothing but such repeats.
    """
    groups = near_duplicates(docs)
    kept = docs.join(groups.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = materialize(docs.groupBy(_row().alias("_repeated")).count().where("count > 1").select("_repeated"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, _row() == F.col("_repeated"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, _row() == F.col("_repeated"), "left_anti").unionByName(once)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item, with or without an id."""
    found = find_contamination(docs.select(_row().alias("row"), "text"), read_table(spark, sf_dir, "benchmark"), "row")
    return docs.join(found.where("n_hit > 0").select("row"), _row() == F.col("row"), "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their credentials masked."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources meet their targets."""
    return in_training_order(docs, plan_mixture(docs))


STAGES = [
    ("toxicity", harmless),
    ("near_duplicates", distinct),
    ("decontamination", uncontaminated),
    ("secrets", without_secrets),
    ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each one's result is stored and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
