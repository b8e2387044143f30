"""Transactions stored as JSON lines, as the live consumer appends them.

Read with a declared schema; by default a malformed line fails the job
(FAILFAST). ``timestamp`` may hold ISO-8601 text or epoch milliseconds (a
table re-written by a dataframe library keeps the latter), and becomes
``event_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_JSON_SCHEMA = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount_usd", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("fraud_type", T.StringType()),
])


def read_transactions_jsonl(spark: SparkSession, path: str, mode: str = "FAILFAST",
                            schema: T.StructType = RAW_JSON_SCHEMA) -> DataFrame:
    """Rows of the JSON-lines files at `path`, with event_time parsed (UTC when no offset)."""
    df = spark.read.schema(schema).option("mode", mode).json(path)
    ts = F.col("timestamp")
    millis = F.when(ts.rlike(r"^-?\d+$"), F.timestamp_millis(ts.cast("long")))
    with_zone = F.when(ts.rlike(r"(Z|[+-]\d{2}:\d{2})$"), ts).otherwise(F.concat(ts, F.lit("+00:00")))
    return df.withColumn("event_time", F.coalesce(millis, with_zone.try_cast("timestamp"))).drop("timestamp")
