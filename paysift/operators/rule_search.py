"""Search rule limits and weights for the rule set that costs least on labelled history.

A payment matters only by how many limits its speed and its amount ratio
exceed, whether its device is new, and its label. The history is summed into
that small table once; every pair of limits sorts its rows into eight classes
by the rules that fire, and weights matter only by the classes they flag.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.config import COST_PER_REVIEW, RuleSet

SPEED_LIMITS = [100.0 + 50 * i for i in range(29)]
RATIO_LIMITS = [1.0 + 0.5 * i for i in range(19)]
WEIGHTS = range(0, 101, 10)
_SPEED, _DEVICE, _RATIO = 1, 2, 4  # rules that fire, added up to a class


def flagging_weights(threshold: int) -> dict[tuple[int, ...], tuple[int, int, int]]:
    """Every set of classes that some weights flag, with the least such weights (impossible travel, new device, merchant)."""
    least: dict[tuple[int, ...], tuple[int, int, int]] = {}
    for weights in product(WEIGHTS, repeat=3):
        score = lambda fired: min(100, sum(w for rule, w in zip((_SPEED, _DEVICE, _RATIO), weights) if fired & rule))
        least.setdefault(tuple(fired for fired in range(8) if score(fired) >= threshold), weights)
    return least


def _exceeded(value: str, limits: list[float]) -> Column:
    """How many of the evenly spaced limits lie below the value; none for null and NaN."""
    steps = F.ceil((F.col(value) - limits[0]) / (limits[1] - limits[0]))
    return F.when(F.col(value).isNull() | F.isnan(value), 0).otherwise(F.greatest(F.lit(0), F.least(F.lit(len(limits)), steps))).cast("int")


def tune_rules(enriched: DataFrame, threshold: int = 60, cost_per_review: float = COST_PER_REVIEW) -> DataFrame:
    """One row per pair of limits with its cheapest weights; ``cheapest`` marks the best row of all.

    Equal costs go to the least weights and limits. Without payments all costs are 0.
    """
    amount = F.nanvl(F.coalesce("amount_usd", F.lit(0.0)), F.lit(0.0))
    fraud = (F.col("is_fraud") == 1).cast("long")
    sums = {"frauds": F.sum(fraud), "others": F.sum(1 - fraud), "amount": F.sum(fraud * amount)}
    summed = (enriched.where("is_fraud IN (0, 1)")
              .groupBy(_exceeded("geo_speed", SPEED_LIMITS).alias("speed"), _exceeded("amount_ratio", RATIO_LIMITS).alias("ratio"),
                       F.coalesce(F.col("is_new_device") == 1, F.lit(False)).alias("device")).agg(*[c.alias(n) for n, c in sums.items()]))
    nothing = enriched.sparkSession.range(1).selectExpr("0 speed", "0 ratio", "false device", "0L frauds", "0L others", "0D amount")
    numbered = lambda limits: F.posexplode(F.array(*map(F.lit, limits)))
    fired = (F.when(F.col("speed") > F.col("i"), _SPEED).otherwise(0) + F.when(F.col("device"), _DEVICE).otherwise(0)
             + F.when(F.col("ratio") > F.col("j"), _RATIO).otherwise(0))
    limits = ["geo_speed_limit", "amount_ratio_limit"]
    classes = (summed.union(nothing).select("*", numbered(SPEED_LIMITS).alias("i", limits[0])).select("*", numbered(RATIO_LIMITS).alias("j", limits[1]))
               .groupBy(*limits, fired.alias("fired")).agg(F.sum("frauds").alias("frauds"), F.sum("others").alias("others"), F.sum("amount").alias("amount")))
    names = ["w_impossible_travel", "w_new_device", "w_high_risk_merchant"]
    choices = F.array(*[F.struct(F.array(*map(F.lit, flagged)).cast("array<int>").alias("flagged"), *[F.lit(w).alias(n) for n, w in zip(names, weights)])
                        for flagged, weights in flagging_weights(threshold).items()])
    flagged = F.array_contains("flagged", F.col("fired"))
    tried = (classes.select("*", F.inline(choices)).groupBy(*limits, *names)
             .agg(F.sum(F.when(flagged, F.col("frauds")).otherwise(0)).alias("TP"), F.sum(F.when(flagged, F.col("others")).otherwise(0)).alias("FP"),
                  F.sum(F.when(flagged, 0.0).otherwise(F.col("amount"))).alias("loss"))
             .withColumn("total_cost_usd", F.round(F.col("loss") + F.col("FP") * F.lit(cost_per_review), 2)))
    best = tried.groupBy(*limits).agg(F.min(F.struct("total_cost_usd", *names, "TP", "FP")).alias("best")).select(*limits, "best.*")
    place = F.row_number().over(Window.partitionBy().orderBy("total_cost_usd", *limits))  # one row per pair of limits
    return best.select(*limits, *names, "TP", "FP", "total_cost_usd", (place == 1).alias("cheapest"))


def cheapest_rules(tuned: DataFrame, rule_version: str) -> RuleSet:
    """The best row of ``tune_rules`` as a rule set."""
    row = tuned.where("cheapest").first()
    return RuleSet(rule_version, row.geo_speed_limit, row.amount_ratio_limit, row.w_impossible_travel, row.w_new_device, row.w_high_risk_merchant)
