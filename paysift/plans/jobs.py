"""Jobs that write: warehouse sync and snapshot, scoring runs, reports and configs.

Tables are written as Parquet (reports and configs as JSON) under roots the
caller passes in. A new table version is always written in full before it
is recorded as committed, so a failed run leaves the previous version
intact.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.config import (
    BASELINE_RULES, LIVE_DECISION, MAX_RECORDS_TO_KEEP, STRICT_DECISION, SWEEP_THRESHOLDS, DecisionConfig, RuleSet,
)
from paysift.config_files import rules_from_mapping
from paysift.operators import enrich as E
from paysift.operators import evaluate as V
from paysift.operators import rule_search
from paysift.operators import rules as R
from paysift.operators import validate as C
from paysift.operators import warehouse as W
from paysift.session import materialize
from paysift.sources import stream_messages as M
from paysift.sources import tables


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_or_none(read) -> DataFrame | None:
    """Run a read; a missing path means 'no table yet', any other error propagates."""
    try:
        return read()
    except AnalysisException as e:
        if getattr(e, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(e):
            return None
        raise


# ---------------------------------------------------------------- warehouse

@dataclass(frozen=True)
class SyncResult:
    status: str          # "written" or "skipped"
    version: int | None
    rows: int


class Warehouse:
    """Versioned stored tables: ``<root>/<table>/version=<n>`` plus a commit log.

    A version counts only once its commit record exists; readers always take
    the highest committed version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_or_none(lambda: self.spark.read.schema(
            "table string, version long, rows long, committed_at timestamp").json(f"{self.root}/_commits"))

    def latest_version(self, table: str) -> int | None:
        log = self._log()
        if log is None:
            return None
        return log.filter(F.col("table") == table).select(F.max("version")).first()[0]

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        v = self.latest_version(table) if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{table}/version={v}")

    def commit(self, table: str, df: DataFrame, rows: int | None = None) -> tuple[int, int]:
        v = (self.latest_version(table) or 0) + 1
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/version={v}")
        if rows is None:
            rows = self.spark.read.parquet(f"{self.root}/{table}/version={v}").count()
        self.spark.createDataFrame([(table, v, rows, _now())],
                                   "table string, version long, rows long, committed_at timestamp") \
            .coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        return v, rows

    def mark_consumed(self, landing_id: str, table: str, version: int) -> None:
        self.spark.createDataFrame([(landing_id, table, version, _now())],
                                   "landing_id string, table string, version long, consumed_at timestamp") \
            .coalesce(1).write.mode("append").json(f"{self.root}/_consumed")

    def was_consumed(self, landing_id: str, table: str) -> bool:
        marks = self.consumed()
        return marks is not None and not marks.filter((F.col("landing_id") == landing_id) & (F.col("table") == table)).isEmpty()

    def consumed(self) -> DataFrame | None:
        return read_or_none(lambda: self.spark.read.json(f"{self.root}/_consumed"))


def sync(stored: DataFrame | None, new: DataFrame | None, n: int = MAX_RECORDS_TO_KEEP) -> tuple[DataFrame, int]:
    """Merge, keep the first version of each transaction, cap at the newest n rows; with the row count."""
    kept = materialize(W.dedup_keep_first(W.merge_union(stored, new)), "kept")
    return W.tail_cap_counted(kept, n)


def window_sync_job(wh: Warehouse, table: str, landed: DataFrame, landing_id: str,
                    stored: DataFrame | None = None, n: int = MAX_RECORDS_TO_KEEP) -> SyncResult:
    """Upsert landed transactions into the stored table as a new version.

    Skips the run when nothing landed or this landing was consumed before; a
    `stored` table that is not in the warehouse yet then becomes its first
    version unchanged. `stored` defaults to the latest committed version; a
    missing table means the landed rows alone.
    """
    if wh.was_consumed(landing_id, table) or landed.isEmpty():
        version = wh.latest_version(table)
        if version is None and stored is not None:
            version, _ = wh.commit(table, W.merge_union(stored, None))
        return SyncResult("skipped", version, 0)
    if stored is None:
        stored = wh.read(table)
        if stored is not None:
            stored = stored.drop("origin")
    result, count = sync(stored, landed, n)
    version, rows = wh.commit(table, result, count)
    wh.mark_consumed(landing_id, table, version)
    return SyncResult("written", version, rows)


def publish_snapshot(wh: Warehouse, table: str, snapshot_path: str) -> DataFrame:
    """Copy the latest version to the training snapshot; report status and row count.

    With no committed version the snapshot is an empty table and the status is false.
    """
    latest = wh.read(table)
    spark = wh.spark
    if latest is None:
        empty = spark.createDataFrame([], tables.PAYMENT_SCHEMA).withColumn("origin", F.lit(None).cast("string"))
        empty.write.mode("overwrite").parquet(snapshot_path)
        return spark.createDataFrame([(False, 0)], "sync_status boolean, record_count bigint")
    latest.write.mode("overwrite").parquet(snapshot_path)
    rows = spark.read.parquet(snapshot_path).count()
    return spark.createDataFrame([(True, rows)], "sync_status boolean, record_count bigint")


# ------------------------------------------------------------------ scoring

def scoring_job(spark: SparkSession, data_dir: str, out_root: str, experiment_name: str,
                rules: RuleSet = BASELINE_RULES, decision: DecisionConfig = LIVE_DECISION,
                config_root: str | None = None) -> dict:
    """Score all stored payments; overwrite the latest scores and keep a tagged history copy.

    With `config_root`, the thresholds of its latest decision config apply, as tuning wrote them.
    """
    tuned = read_decision_config(spark, config_root) if config_root else None
    if tuned is not None:
        row = tuned.first()
        decision = DecisionConfig(int(row["high_risk_threshold"]), int(row["medium_risk_threshold"]))
    scored = E.score(E.enrich(E.history_of_payments(tables.payments(spark, data_dir))), rules, decision)
    return write_scores(scored.select("tx_id", "risk_score", "verdict"), out_root, experiment_name, rules.rule_version)


def write_scores(scores: DataFrame, out_root: str, experiment_name: str, rule_version: str) -> dict:
    """Write a scoring run: its history copy under the next free run number, and from that the latest scores."""
    spark, out = scores.sparkSession, out_root.rstrip("/")
    experiment, version = experiment_name.replace(" ", "_"), rule_version.replace(".", "_")
    past = read_or_none(lambda: spark.read.parquet(f"{out}/history"))
    last = 0
    if past is not None:
        last = (past.filter((F.col("experiment") == experiment) & (F.col("rule_version") == version))
                .select(F.max("run_number")).first()[0]) or 0
    run = f"{out}/history/experiment={experiment}/rule_version={version}/run_number={last + 1}"
    scores.write.mode("overwrite").parquet(run)
    spark.read.schema(scores.schema).parquet(run).write.mode("overwrite").parquet(f"{out}/latest")
    return {"experiment": experiment, "rule_version": version, "run_number": last + 1}


def tuned_scoring_job(spark: SparkSession, data_dir: str, out_root: str, config_root: str, run_id: int) -> DataFrame:
    """Tune the thresholds on a logged run, write them to the decision config, and score all payments as it says.

    A run that gives no pair leaves the config alone; the strict preset then
    applies, unless the config holds a pair already. Returns the latest
    scores with the pair used.
    """
    threshold_tune_job(spark, data_dir, out_root, config_root, run_id)
    scoring_job(spark, data_dir, out_root, "Tuned Thresholds", decision=STRICT_DECISION, config_root=config_root)
    config = read_decision_config(spark, config_root)
    row = config.first() if config is not None else None
    high, medium = (row["high_risk_threshold"], row["medium_risk_threshold"]) if row else (
        STRICT_DECISION.high_risk_threshold, STRICT_DECISION.medium_risk_threshold)
    return spark.read.parquet(f"{out_root.rstrip('/')}/latest").withColumns({
        "high_risk_threshold": F.lit(int(high)), "medium_risk_threshold": F.lit(int(medium))})


# ------------------------------------------------------------------ reports

def write_enriched(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    E.enrich(E.history_of_payments(tables.payments(spark, data_dir))).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def evaluation_report(spark: SparkSession, data_dir: str, out_root: str, run_id: int, threshold: int = 60) -> DataFrame:
    """Append the run's metrics record, stamped with the evaluation time."""
    pairs = V.eval_pairs(tables.decision_log(spark, data_dir), tables.payments(spark, data_dir), run_id)
    report = V.evaluate_run(pairs, tables.scoring_runs(spark, data_dir), run_id, threshold) \
        .withColumn("evaluated_at", F.lit(_now()))
    report = materialize(report, "report")
    report.coalesce(1).write.mode("append").json(f"{out_root.rstrip('/')}/metrics")
    return report


def threshold_tune_job(spark: SparkSession, data_dir: str, out_root: str, config_root: str,
                       run_id: int = 2002) -> DataFrame | None:
    """Write the 13-row sweep report and merge the best threshold pair into the decision config."""
    pairs = materialize(V.eval_pairs(tables.decision_log(spark, data_dir), tables.payments(spark, data_dir), run_id))
    sweep = materialize(V.sweep(pairs, SWEEP_THRESHOLDS))
    stamp = _now().strftime("%Y%m%dT%H%M%S%f")
    sweep.coalesce(1).write.mode("overwrite").json(f"{out_root.rstrip('/')}/threshold_sweep/at={stamp}")
    best = V.best_threshold(sweep).first()
    if best is None:
        return None
    high = int(best["threshold"])
    medium = int(high * 0.7)
    merge_decision_config(spark, config_root, DecisionConfig(high, medium))
    return spark.createDataFrame([(high, medium, float(best["total_cost_usd"]))],
                                 "high_risk_threshold int, medium_risk_threshold int, total_cost_usd double")


def merge_decision_config(spark: SparkSession, config_root: str, decision: DecisionConfig) -> None:
    """Write the pair as a new version of the decision config; every other key is kept."""
    cfg = read_decision_config(spark, config_root)
    if cfg is None:
        base, version = spark.createDataFrame([(0,)], "_placeholder int"), 1
    else:
        base, version = cfg, int(cfg.select(F.max("version")).first()[0]) + 1
    merged = (base.withColumns({"high_risk_threshold": F.lit(decision.high_risk_threshold),
                                "medium_risk_threshold": F.lit(decision.medium_risk_threshold)})
              .drop("_placeholder", "version"))
    merged.coalesce(1).write.mode("overwrite").json(f"{config_root.rstrip('/')}/version={version}")


def read_decision_config(spark: SparkSession, config_root: str) -> DataFrame | None:
    """The latest decision config version (all keys), or None."""
    cfg = read_or_none(lambda: spark.read.json(config_root))
    if cfg is None:
        return None
    last = cfg.select(F.max("version")).first()[0]
    return cfg.filter(F.col("version") == last)


def rule_tuning_job(spark: SparkSession, data_dir: str, rules_path: str) -> DataFrame:
    """Search limits and weights on the labelled history and write the cheapest rule set as a rule config."""
    enriched = E.enrich(E.history_of_payments(tables.payments(spark, data_dir)))
    tuned = materialize(rule_search.tune_rules(enriched), "report")
    write_rule_config(spark, rules_path, "Tuned Rules", rule_search.cheapest_rules(tuned, f"tuned-{_now():%Y%m%d}"))
    return tuned


def write_rule_config(spark: SparkSession, path: str, experiment_name: str, rules: RuleSet) -> None:
    """Write a rule set in the layout of the rule files, as JSON on any file system that Spark reaches."""
    row = spark.range(1).select(
        F.lit(experiment_name).alias("experiment_name"), F.lit(rules.rule_version).alias("rule_version"),
        F.struct(F.lit(rules.geo_speed_limit).alias("geo_speed_limit"), F.lit(rules.amount_ratio_limit).alias("amount_ratio_limit")).alias("thresholds"),
        F.struct(F.lit(rules.w_impossible_travel).alias("impossible_travel"), F.lit(rules.w_new_device).alias("new_device"),
                 F.lit(rules.w_high_risk_merchant).alias("high_risk_merchant")).alias("weights"))
    row.coalesce(1).write.mode("overwrite").json(path)


def read_rule_config(spark: SparkSession, path: str) -> tuple[str, RuleSet]:
    """(experiment_name, rules) of a config that ``write_rule_config`` wrote, as ``scoring_job`` takes them."""
    return rules_from_mapping(spark.read.json(path).first().asDict(recursive=True))


def rule_comparison_job(spark: SparkSession, data_dir: str, out_root: str, threshold: int = 60) -> DataFrame:
    """Store the comparison of all rule versions as a run table tagged with limits and weights."""
    rule_sets = R.load_rule_sets(tables.rule_sets(spark, data_dir))
    enriched = E.enrich(E.history_of_payments(tables.payments(spark, data_dir)))
    table = materialize(R.rule_version_compare(enriched, rule_sets, threshold).withColumn("compared_at", F.lit(_now())), "report")
    table.coalesce(1).write.mode("append").parquet(f"{out_root.rstrip('/')}/rule_comparison")
    return table


def rule_baseline_job(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    scored = E.score(E.enrich(E.history_of_payments(tables.payments(spark, data_dir))))
    report = materialize(V.rule_baseline(scored, BASELINE_RULES.rule_version).withColumn("evaluated_at", F.lit(_now())), "report")
    report.coalesce(1).write.mode("append").json(f"{out_root.rstrip('/')}/rule_baseline")
    return report


def validation_job(spark: SparkSession, data_dir: str, out_root: str, table: str = "payments",
                   contract_name: str = "raw") -> DataFrame:
    report = C.validation_report(tables.read_table(spark, data_dir, table),
                                 tables.column_contract(spark, data_dir), contract_name, table)
    report.coalesce(1).write.mode("overwrite").json(f"{out_root.rstrip('/')}/validation/{table}")
    return report


def parse_job(spark: SparkSession, data_dir: str, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Decode the stream-message table in batch: typed transactions and the quarantine table."""
    decoded = materialize(M.decode_messages(tables.tx_stream(spark, data_dir)), "decoded")
    root = out_root.rstrip("/")
    M.parsed_transactions(decoded).write.mode("overwrite").parquet(f"{root}/transactions")
    M.quarantined(decoded).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/transactions"), spark.read.parquet(f"{root}/quarantine")
