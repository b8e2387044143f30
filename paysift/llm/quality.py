"""Rules that tell running text from junk, evaluated in one projection.

``RULES`` is a table of thresholds. Each row names a measure of a text and the
range in which running text keeps it. The table is compiled into one Spark
projection, without user functions and without a shuffle, so other tables of
thresholds cost no code.

A text that fails the base check (too few words, or too many of them in
repeated passages) is dropped whatever the table says.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.expressions import blank_separated, bound
from paysift.llm.frames import read_table

WINDOW = 8  # words of the passages whose repeats count
LEAST_WORDS = 20
REPEATED_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"

# The commonest function words of the languages in the corpus.
STOP_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he this are or his from at which but have an had they",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec ou son elle",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí",
}


@dataclass(frozen=True)
class Rule:
    """A text passes when ``measure`` lies between ``least`` and ``most``, both included."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("word_length", "chars_per_word", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("exclamations", "exclamations_per_word", most=0.3),
    Rule("capitals", "capital_share", most=0.5),
    Rule("stop_words", "stop_word_share", least=0.05),
    Rule("stutter", "stutter_share", most=0.3),
    Rule("repeated_lines", "repeated_line_share", most=0.6),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found twice or more; windows compare by 64-bit hashes."""
    single = F.transform(words, lambda w: F.xxhash64(w))
    windows = bound(single, lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                                                  lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        like = lambda p, x, i: F.coalesce(F.get(p, i)["hash"] == x["hash"], F.lit(False))
        twice = bound(placed, lambda p: F.filter(p, lambda x, i: like(p, x, i + 1) | like(p, x, i - 1)))
        steps = bound(F.sort_array(F.transform(twice, lambda x: x["at"])), lambda at: F.transform(
            at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    repeated = bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(repeated)


def _counts(text: Column) -> Column:
    """What is counted in a text, as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    stop_words = sorted({w for words in STOP_WORDS.values() for w in words.split()})
    found = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")

    def counts(words: Column, lines: Column) -> Column:
        stutter = F.filter(words, lambda w, i: F.coalesce(F.get(words, i - 1) == w, F.lit(False)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - found("[\\x20\\x09-\\x0D]")).alias("word_chars"),
            found(SYMBOLS).alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            found("!").alias("n_exclamations"),
            found("\\p{Lu}").alias("n_capitals"),
            F.size(F.filter(words, lambda w: w.isin(stop_words))).cast("long").alias("n_stop_words"),
            F.size(stutter).cast("long").alias("n_stutter"))

    return bound(F.struct(blank_separated(text).alias("words"), lines.alias("lines")), lambda x: counts(x["words"], x["lines"]))


def _measures(c: Column) -> dict[str, Column]:
    per = lambda a, b: F.coalesce(F.try_divide(c[a], c[b]), F.lit(0.0))
    return {
        "words": c["n_words"].cast("double"),
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "exclamations_per_word": per("n_exclamations", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "stop_word_share": per("n_stop_words", "n_words"),
        "stutter_share": per("n_stutter", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
    }


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: the id, counts, base_failed, the names of failed rules, and kept.

    Null, empty and blank texts have no words and fail the base check.
    Repeated rows are judged one by one; null ids stay null. Other columns
    are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))

    def judged(c: Column) -> Column:
        measures = _measures(c)
        failed = [F.when(~measures[r.measure].between(r.least, r.most), F.lit(r.name)) for r in rules]
        base = (c["n_words"] < LEAST_WORDS) | (100 * c["n_repeat_words"] > REPEATED_PERCENT * c["n_words"])
        return F.struct(*[c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                        base.alias("base_failed"), F.array_compact(F.array(*failed, F.lit(None).cast("string"))).alias("failed_rules"))

    found = docs.select(F.col(id_column).alias(id_column), F.inline(F.array(bound(_counts(text), judged))))
    return found.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their counts and whether the quality rules keep them."""
    return judge_quality(read_table(spark, data_dir, "documents"))
