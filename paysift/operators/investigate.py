"""What investigators ask about fraud that got through, competing runs and neighbours of offenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.config import BLOCK, COST_PER_REVIEW
from paysift.operators.behaviour import shared_devices
from paysift.operators.groups import DAY_US, session_starts
from paysift.operators.history import last_arrivals
from paysift.session import scratch_dir

SIGNIFICANT = 1.96  # standard errors; chance alone exceeds them in one comparison of twenty


def _money(amount: str) -> Column:
    return F.nanvl(F.coalesce(F.col(amount), F.lit(0.0)), F.lit(0.0))


def attack_losses(scored: DataFrame, payments: DataFrame, span_us: int = 30 * DAY_US) -> DataFrame:
    """One row per attack on an account: its frauds, and those that passed before the first blocked one.

    Frauds with at most a day between neighbours are one attack. Labels and
    amounts are those of the latest stored version of a payment.
    """
    latest = last_arrivals(payments.select("tx_id", "seq", "is_fraud", "amount_usd", "fraud_type"), "is_fraud", "amount_usd", "fraud_type")
    frauds = (scored.select("tx_id", "user_id", "event_time", (F.col("verdict") == BLOCK).alias("blocked"))
              .join(latest.where("is_fraud = 1").select("tx_id", _money("amount_usd").alias("amount"), "fraud_type"), "tx_id"))
    frauds = session_starts(frauds, "user_id", "event_time", span_us=span_us)
    attack = ["user_id", "session_start"]
    blocks = frauds.where("blocked").groupBy(*attack).agg(F.min("event_time").alias("first_block"))
    passed = F.col("first_block").isNull() | (F.col("event_time") < F.col("first_block"))
    return (frauds.join(blocks, attack, "left").groupBy(*attack)
            .agg(F.max("event_time").alias("attack_end"), F.array_sort(F.collect_set("fraud_type")).alias("fraud_types"),
                 F.count(F.lit(1)).alias("frauds"), F.round(F.sum("amount"), 2).alias("amount_usd"), F.min("first_block").alias("first_block"),
                 F.count_if(passed).alias("passed"), F.round(F.sum(F.when(passed, F.col("amount")).otherwise(0.0)), 2).alias("passed_amount_usd"))
            .select("user_id", F.col("session_start").alias("attack_start"), "attack_end", "fraud_types", "frauds", "amount_usd",
                    "first_block", "passed", "passed_amount_usd"))


def challenger_test(decisions: DataFrame, payments: DataFrame, runs: DataFrame, cost_per_review: float = COST_PER_REVIEW) -> DataFrame:
    """Cost of every two runs on the payments both scored, and whether chance explains the difference.

    One account's payments aren't independent of each other, so the standard
    error is taken over accounts.
    """
    newest = Window.partitionBy("run_id", "tx_id").orderBy(F.desc("decided_at"), F.desc("risk_score"))
    logged = (decisions.select("run_id", "tx_id", "decided_at", F.coalesce("risk_score", F.lit(0)).alias("risk_score"))
              .join(runs.select("run_id", "high_risk_threshold"), "run_id")
              .withColumn("place", F.row_number().over(newest)).where("place = 1"))
    latest = last_arrivals(payments.select("tx_id", "seq", "is_fraud", "amount_usd", "user_id"), "is_fraud", "amount_usd", "user_id")
    flagged = F.col("risk_score") >= F.col("high_risk_threshold")
    cost = (F.when((F.col("is_fraud") == 1) & ~flagged, _money("amount_usd"))
            .when((F.col("is_fraud") == 0) & flagged, F.lit(cost_per_review)).otherwise(0.0))
    # A payment has one cost per run at most, so pairing them makes few rows of each.
    costs = (logged.join(latest.where("is_fraud IN (0, 1)"), "tx_id").groupBy("tx_id", "user_id")
             .agg(F.array_sort(F.collect_list(F.struct("run_id", cost.alias("cost")))).alias("runs")).where(F.size("runs") > 1))
    pairs = (costs.select("user_id", "runs", F.explode("runs").alias("a")).select("user_id", "a", F.explode("runs").alias("b"))
             .where("a.run_id < b.run_id").select("user_id", F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"),
                                                  F.col("a.cost").alias("cost_a"), F.col("b.cost").alias("cost_b")))
    both = ["run_a", "run_b"]
    accounts = pairs.groupBy(*both, "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("cost_a").alias("cost_a"), F.sum("cost_b").alias("cost_b"))
    totals = accounts.groupBy(*both).agg(F.sum("n").alias("payments"), F.count(F.lit(1)).alias("accounts"), F.sum("cost_a").alias("cost_a_usd"),
                                         F.sum("cost_b").alias("cost_b_usd"))
    totals = totals.withColumn("mean", (F.col("cost_b_usd") - F.col("cost_a_usd")) / F.col("payments"))
    apart = F.col("cost_b") - F.col("cost_a") - F.col("n") * F.col("mean")
    spread = accounts.join(totals.select(*both, "mean"), both).groupBy(*both).agg(F.sum(apart * apart).alias("squares"))
    error = F.when(F.col("accounts") > 1, F.sqrt("squares") / F.col("payments"))
    return totals.join(spread, both).select(
        *both, "payments", "accounts", F.round("cost_a_usd", 2).alias("cost_a_usd"), F.round("cost_b_usd", 2).alias("cost_b_usd"),
        F.round("mean", 6).alias("mean_difference"), F.round(error, 6).alias("std_error"),
        F.coalesce(F.abs("mean") > SIGNIFICANT * error, F.lit(False)).alias("significant"))


def fraud_proximity(payments: DataFrame, *others: DataFrame) -> DataFrame:
    """Accounts by the number of shared devices between them and the nearest account with confirmed fraud.

    ``payments`` have labels; ``others`` only add devices. The search moves
    outwards one link at a time from all fraud accounts at once. A step joins
    only the accounts that the last one reached, and stores those it finds.
    """
    spark = payments.sparkSession
    uses = shared_devices(payments, *others).select("identity", "day", "user_id")
    latest = last_arrivals(payments.select("tx_id", "seq", "is_fraud", "user_id"), "is_fraud", "user_id")
    folder, hops = scratch_dir(spark, "tables/proximity"), 0
    found = latest.where("is_fraud = 1").select("user_id", F.col("user_id").alias("nearest_fraud_account")).distinct()
    known = []  # neighbours of an account are one step nearer, as near, or new
    while True:
        for reached in known:
            found = found.join(reached.select("user_id"), "user_id", "left_anti")
        found.write.parquet(f"{folder}/hops={hops}")
        last = spark.read.schema(found.schema).parquet(f"{folder}/hops={hops}")
        if last.isEmpty():
            return spark.read.parquet(folder).select("user_id", F.col("hops").cast("int").alias("hops"), "nearest_fraud_account")
        places = uses.join(last, "user_id").groupBy("identity", "day").agg(F.min("nearest_fraud_account").alias("nearest_fraud_account"))
        found = uses.join(places, ["identity", "day"]).groupBy("user_id").agg(F.min("nearest_fraud_account").alias("nearest_fraud_account"))
        known, hops = [*known[-1:], last], hops + 1
