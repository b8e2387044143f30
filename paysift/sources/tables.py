"""Stored tables of the payment engine, read as Parquet.

Every reader takes the folder holding the tables; columns are selected by
the callers so Catalyst prunes the scan to what each job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENT_COLUMNS = (
    "tx_id", "seq", "event_time", "user_id", "amount_usd", "country",
    "lat", "lon", "device_id", "ip", "is_fraud", "fraud_type",
)

PAYMENT_SCHEMA = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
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

STREAM_MESSAGE_SCHEMA = T.StructType([
    T.StructField("entry_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("data", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions, one row per arrival (copies included)."""
    return read_table(spark, data_dir, "payments").select(*PAYMENT_COLUMNS)


def tx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stream messages: entry_id, seq, received_at, data (JSON text)."""
    return read_table(spark, data_dir, "tx_stream").select("entry_id", "seq", "received_at", "data")


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "decision_log")


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_runs")


def rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_sets")


def column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_contract")
