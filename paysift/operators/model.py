"""A fraud classifier on the enriched features, and a rule/model blended score.

Logistic regression from Spark ML, trained distributed on a deterministic
hash-chosen share of the transactions and applied to all of them; the rest
is a held-out test set. Labels are the latest stored (corrected) labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.config import DecisionConfig, LIVE_DECISION
from paysift.functions import scoring
from paysift.session import materialize, scratch_dir

MODEL_INPUTS = {
    "log_amount": lambda: F.log1p(F.greatest(F.col("amount_usd"), F.lit(0.0))),
    "log_amount_ratio": lambda: F.log1p(F.greatest(F.col("amount_ratio"), F.lit(0.0))),
    "log_geo_speed": lambda: F.log1p(F.greatest(F.col("geo_speed"), F.lit(0.0))),
    "log_geo_distance": lambda: F.log1p(F.greatest(F.col("geo_distance"), F.lit(0.0))),
    "impossible_travel": lambda: F.col("impossible_travel").cast("double"),
    "is_new_device": lambda: F.col("is_new_device").cast("double"),
    "is_new_ip": lambda: F.col("is_new_ip").cast("double"),
    "log_device_switches": lambda: F.log1p(F.col("device_switch_count").cast("double")),
    "log_ip_switches": lambda: F.log1p(F.col("ip_switch_count").cast("double")),
    "country_change": lambda: F.col("country_change").cast("double"),
    "log_country_ratio": lambda: F.log1p(F.greatest(F.col("user_country_ratio"), F.lit(0.0))),
}

TRAIN_BUCKETS = 8      # of 10 hash buckets of tx_id


def model_frame(enriched: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Model inputs (NaN and null as 0), label, and the train/test split."""
    if labels is not None:
        enriched = enriched.drop("is_fraud").join(labels.select("tx_id", "is_fraud"), "tx_id", "left")
    cols = {k: F.coalesce(f(), F.lit(0.0)) for k, f in MODEL_INPUTS.items()}
    cols = {k: F.when(F.isnan(c), F.lit(0.0)).otherwise(c) for k, c in cols.items()}
    split = F.when(F.pmod(F.xxhash64("tx_id"), F.lit(10)) < F.lit(TRAIN_BUCKETS), F.lit("train")).otherwise(F.lit("test"))
    return enriched.withColumns(cols).withColumns({
        "label": F.when(F.col("is_fraud") == 1, F.lit(1.0)).otherwise(F.lit(0.0)),
        "split": split,
    })


def _classifier() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           probabilityCol="probability"),
    ])


def _trained(rows: DataFrame) -> PipelineModel:
    """The classifier fitted on these rows, as stored.

    A model fresh from fitting also holds its training summary and with it the
    session, which can't be sent to tasks once the session has observed metrics.
    """
    path = scratch_dir(rows.sparkSession, "models")
    _classifier().fit(rows).save(path)
    return PipelineModel.load(path)


def train_and_score(enriched: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """tx_id, is_fraud, fraud_probability and the split each row belonged to."""
    data = model_frame(enriched, labels)
    scored = _trained(data.filter(F.col("split") == "train")).transform(data)
    return scored.select("tx_id", "is_fraud", vector_to_array("probability")[1].alias("fraud_probability"), "split")


def cross_fitted_scores(enriched: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """tx_id and fraud_probability, each from a model that never saw the transaction's label.

    A hash of tx_id halves the transactions; either half is scored by the
    model fitted on the other.
    """
    data = materialize(model_frame(enriched, labels).select("tx_id", "label", *MODEL_INPUTS), "model-frame")
    even = F.pmod(F.xxhash64("tx_id"), F.lit(2)) == 0
    halves = [data.filter(even), data.filter(~even)]
    scored = [_trained(other).transform(half).select("tx_id", vector_to_array("probability")[1].alias("fraud_probability"))
              for half, other in (halves, halves[::-1])]
    return scored[0].union(scored[1])


def hybrid_score(scored_rules: DataFrame, probabilities: DataFrame, rule_weight: float = 0.6,
                 decision: DecisionConfig = LIVE_DECISION) -> DataFrame:
    """Weighted blend of the rule score and 100 x model probability, with its verdict."""
    joined = scored_rules.select("tx_id", "risk_score").join(
        probabilities.select("tx_id", "fraud_probability"), "tx_id", "inner")
    blend = F.round(F.lit(rule_weight) * F.col("risk_score")
                    + F.lit(1.0 - rule_weight) * F.lit(100.0) * F.col("fraud_probability")).cast("int")
    return joined.withColumn("hybrid_score", blend).withColumn(
        "verdict", scoring.verdict(F.col("hybrid_score"), decision))


def _share(part, whole):
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def ranking_quality(scored: DataFrame, ranges: int = 1000) -> DataFrame:
    """One row with auc: the share of (positive, negative) pairs in which the positive has the higher probability, ties counting half.

    ``scored`` has a label, 1.0 or 0.0, and a probability. Negatives below
    each value are counted within ranges of probability and between them, so
    no task sorts all rows. Without pairs auc is null.
    """
    values = scored.groupBy("probability").agg(F.sum("label").alias("p"), F.sum(1 - F.col("label")).alias("n"))
    values = values.withColumn("range", F.floor(F.col("probability") * ranges))
    below = Window.partitionBy("range").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    inside = values.withColumn("below", F.coalesce(F.sum("n").over(below), F.lit(0.0)))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    won = (inside.groupBy("range").agg(F.sum(F.col("p") * (F.col("below") + F.col("n") / 2)).alias("won"), F.sum("p").alias("p"), F.sum("n").alias("n"))
           .withColumn("won", F.col("won") + F.col("p") * F.coalesce(F.sum("n").over(earlier), F.lit(0.0))))
    return won.agg(F.try_divide(F.sum("won"), F.sum("p") * F.sum("n")).alias("auc"))


def evaluate_model(enriched: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """Quality of the classifier on payments it wasn't trained on, a fifth of them by the MD5 of tx_id."""
    number = F.conv(F.substring(F.md5(F.col("tx_id").cast("binary")), 1, 8), 16, 10).cast("long")
    data = materialize(model_frame(enriched).withColumn("held_out", number % 5 == 0).select("held_out", "label", *MODEL_INPUTS), "model-frame")
    train, test = data.where("NOT held_out"), data.where("held_out")
    rows = train.count()
    if rows:
        scored = _trained(train).transform(test).select("label", vector_to_array("probability")[1].alias("probability"))
    else:
        scored = test.select("label", F.lit(0.0).alias("probability"))
    scored = materialize(scored, "model-scores")
    flagged, fraud = F.col("probability") >= cutoff, F.col("label") == 1
    cells = scored.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(fraud).alias("test_frauds"), F.count_if(fraud & flagged).alias("TP"),
        F.count_if(~fraud & flagged).alias("FP"), F.count_if(~fraud & ~flagged).alias("TN"), F.count_if(fraud & ~flagged).alias("FN"))
    return cells.select(F.lit(rows).cast("long").alias("train_rows"), "test_rows", "test_frauds", ranking_quality(scored).scalar().alias("auc"),
                        "TP", "FP", "TN", "FN", _share(F.col("TP"), F.col("TP") + F.col("FP")).alias("precision"),
                        _share(F.col("TP"), F.col("TP") + F.col("FN")).alias("recall"))
