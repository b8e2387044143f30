"""Mix documents of several sources to target shares, along a curriculum.

Each source gets a target number of words from its weight. A source whose
target exceeds its words is repeated, up to a limit. The weights change during
training: a source's schedule says how densely its words lie in each phase.
Its integral is the source's demand up to a time, and inverting that gives
every document its training position: the time at which the demand reaches
the words that come before it in the source. Documents are in random order
within a source, the same on every run.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.llm.frames import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Relative density in phases of equal length, by weight: heavy sources grow, light ones fade.
SCHEDULES = {5: (0.8, 1.0, 1.2), 2: (1.0, 1.0, 1.0), 1: (1.6, 0.8, 0.6)}
_PARTS = 1024  # parts of a source summed separately
_DOCS_PER_PART = 50_000
_SETTLING = 64  # documents of each source that bring it to its target
_STEPS = 1 << 20  # resolution of their sums; one step is at least a word


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Rows (source, source_size, weight, target) from rows (source, source_size), one per source.

    Sources in order of their code points, null last, take the weights in turn.
    Targets share the total size by weight but stop at ``most`` times a
    source's size; what exceeds that is shared out again by weight. A source
    stops if its limit per weight lies below the common level of the others,
    so the level follows from the sources in order of that limit.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))).cast("int") + 1)
    sources = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - before) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level).withColumn("place", F.row_number().over(by_limit))
    free = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.struct("place", "level"))
    level = F.min(free).over(whole)["level"]
    return sources.select("source", "source_size", "weight",
                          F.least(F.col("limit").cast("double"), F.coalesce(level * F.col("weight"), F.lit(0.0))).alias("target"))


def position_of(demand: Column, schedule: tuple[float, ...]) -> Column:
    """Time in 0..1 at which a source has delivered the share ``demand`` of its target."""
    phases, total, done, time = len(schedule), sum(schedule), 0.0, F.lit(0.0)
    for density in schedule:
        share = density / total
        time = time + F.least(F.greatest((demand - done) / share, F.lit(0.0)), F.lit(1.0)) / phases
        done += share
    return time


def fitting_copies(sizes: list[int], wanted: int, most: int) -> list[int]:
    """How often to take each of a few documents, 0 to ``most`` times, so that their words come nearest to ``wanted``.

    Second copies are only used where first ones can't do it, and so on.
    """
    unit = 1 + wanted // _STEPS
    goal = wanted // unit
    items = [(i, max(1, round(size / unit))) for _ in range(most) for i, size in enumerate(sizes)]
    reachable = [1]  # bit n: the first items can sum to n
    for _, size in items:
        reachable.append((reachable[-1] | reachable[-1] << size) & ((2 << 2 * goal) - 1))
    below = (reachable[-1] & ((2 << goal) - 1)).bit_length() - 1
    above = reachable[-1] >> goal + 1
    above = goal + (above & -above).bit_length() if above else 2 * goal + 1
    total = below if goal - below <= above - goal else above
    copies = [0] * len(sizes)
    for (i, size), before in zip(reversed(items), reversed(reachable[:-1])):
        if not before >> total & 1:
            copies[i] += 1
            total -= size
    return copies


def _settled(source: pd.DataFrame) -> pd.DataFrame:
    row = source.iloc[0]
    copies = fitting_copies([int(d["words"]) for d in row["settling"]], max(0, round(row["missing"])), int(row["copies"]))
    return pd.DataFrame({"source": [None if pd.isna(row["source"]) else row["source"]], "draws": [[int(d["draw"]) for d in row["settling"]]], "extra": [copies]})


def plan_mixture(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                 weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, schedules: dict[int, tuple[float, ...]] = SCHEDULES) -> DataFrame:
    """One row per row of ``docs``: id, size in words, source_size, target, taken (words, repeats counted), positions.

    ``positions`` holds one time in 0..1 for each repeat of the document; the
    rows are sorted by the first, those not taken last. Null and empty texts
    have size 0 and take nothing; a null source is one source. Equal rows are
    documents of their own, but share their positions. Documents are taken
    whole. A few of each source, drawn at random, are taken as often as brings
    it nearest to its target, so small sources meet theirs too if any choice does.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), size.alias("size"))
                        .withColumn("draw", F.xxhash64(F.lit("mixture"), "id", "source")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    first = F.row_number().over(Window.partitionBy("source").orderBy("draw"))
    settling = (sized.where("size > 0").groupBy("source", "draw").agg(F.sum("size").alias("words")).withColumn("place", first)
                .where(F.col("place") <= _SETTLING).groupBy("source")
                .agg(F.array_sort(F.collect_list(F.struct("draw", "words"))).alias("settling"), F.max("draw").alias("last"), F.sum("words").alias("words")))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = source_targets(totals.select("source", "source_size"), weights, most).withColumn("passes", passes).alias("t")
    targets = materialize(targets.join(settling.alias("s"), F.expr("t.source <=> s.source"), "left").select(
        "t.*", "settling", "last", "words", (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest")), "targets")
    parts = max(_PARTS, (totals.agg(F.max("docs")).first()[0] or 0) // _DOCS_PER_PART)
    sized = sized.withColumn("part", F.floor((F.col("draw") / 2.0 ** 64 + 0.5) * parts))
    earlier = (sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
               .withColumn("earlier", F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    within = Window.partitionBy("source", "part").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    # The settling documents come first in the draw. The others leave half of what those hold to be settled.
    other = (F.col("size") > 0) & (F.col("draw") > F.col("last"))
    placed = materialize(
        sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
        .join(earlier.alias("e"), F.expr("d.source <=> e.source AND d.part = e.part"))
        .join(targets.drop("settling").alias("t"), F.expr("d.source <=> t.source"))
        .withColumn("place", F.col("before") + F.col("earlier"))
        .withColumn("once_more", other & (F.col("place") + F.col("size") <= F.col("rest") + F.col("t.words") / 2))
        .select("d.id", "d.size", "d.source", "draw", "source_size", "weight", "target", "passes", other.alias("other"), "once_more", F.col("place").alias("before")), "places")
    taken = placed.where("once_more").groupBy("source").agg(F.sum("size").alias("taken"))
    missing = (targets.where("settling IS NOT NULL").alias("t").join(taken.alias("k"), F.expr("t.source <=> k.source"), "left")
               .select("t.source", "settling", (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("missing"), (most - F.col("passes")).alias("copies")))
    extra = materialize(missing.groupBy("source").applyInPandas(_settled, "source string, draws array<long>, extra array<long>")
                        .select("source", F.explode(F.arrays_zip("draws", "extra")).alias("x")).select("source", "x.draws", "x.extra"), "settled")
    placed = placed.alias("p").join(extra.alias("x"), F.expr("p.source <=> x.source AND p.draw = x.draws"), "left")
    once_more = F.when(F.col("other"), F.col("once_more").cast("long")).otherwise(F.coalesce("extra", F.lit(0)))
    placed = placed.select("p.*", F.when(F.col("size") > 0, F.col("passes") + once_more).otherwise(0).cast("long").alias("repeats"))
    # Copies of a settling document are spread evenly, those of others follow the passes through the source.
    spread = lambda k: (k + F.col("draw") / 2.0 ** 64 + 0.5) / F.col("repeats")
    demand = lambda k: F.when(F.col("other"), (k * F.col("source_size") + F.col("before")) / F.col("target")).otherwise(spread(k))
    times = lambda schedule: F.transform(F.sequence(F.lit(0), F.col("repeats") - 1), lambda k: position_of(demand(k), schedule))
    position = F.coalesce(*[F.when(F.col("weight") == w, times(s)) for w, s in schedules.items()], times((1.0,)))
    empty = F.array().cast("array<double>")
    return (placed.withColumn("positions", F.when(F.col("repeats") > 0, position).otherwise(empty))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), id_column))


def in_training_order(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as planned, sorted by training position over all partitions.

    Rows that share an id, or have none, share the plan of the one that is used latest.
    """
    places = (plan.groupBy(F.col(id_column).alias("_planned")).agg(F.max("positions").alias("positions"))
              .select("_planned", F.explode("positions").alias("_position")))
    return docs.join(places, F.col(id_column).eqNullSafe(F.col("_planned"))).orderBy("_position").drop("_planned", "_position")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of all sources takes from each document."""
    return plan_mixture(read_table(spark, data_dir, "documents")).drop("positions")
