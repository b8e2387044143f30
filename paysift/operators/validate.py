"""Column-contract checks of stored tables.

Checks compare the table's schema (metadata, no job) with the declared
contract rows; only the row count of a report scans the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMPATIBLE = {
    "object": ("string",),
    "float64": ("float", "double"),
    "int64": ("tinyint", "smallint", "int", "bigint"),
}


def table_columns(table: DataFrame) -> DataFrame:
    """column_name, actual_type of a table, from its schema."""
    rows = [(f.name, f.dataType.simpleString().lower()) for f in table.schema.fields]
    return table.sparkSession.createDataFrame(
        rows, T.StructType([T.StructField("column_name", T.StringType()),
                            T.StructField("actual_type", T.StringType())]))


def schema_missing(table: DataFrame, contract: DataFrame) -> DataFrame:
    """Declared columns the table lacks, exact (case-sensitive) names."""
    return (contract.select("contract_name", "column_name", "position").distinct()
            .join(table_columns(table), "column_name", "left_anti")
            .select("contract_name", "column_name", F.col("position").cast("int")))


def schema_types(table: DataFrame, contract: DataFrame) -> DataFrame:
    """Declared vs actual type for every declared column present in the table."""
    compat = None
    for declared, actual in _COMPATIBLE.items():
        cond = (F.col("declared_type") == F.lit(declared)) & F.col("actual_type").isin(*actual)
        compat = cond if compat is None else (compat | cond)
    return (contract.select("contract_name", "column_name", "declared_type").distinct()
            .join(table_columns(table), "column_name", "inner")
            .select("contract_name", "column_name", "declared_type", "actual_type",
                    F.coalesce(compat, F.lit(False)).alias("compatible")))


def validation_report(table: DataFrame, contract: DataFrame, contract_name: str, table_name: str) -> DataFrame:
    """One row: status, row count and the missing columns in position order."""
    declared = contract.filter(F.col("contract_name") == F.lit(contract_name))
    missing = (declared.select("column_name", "position").distinct()
               .join(table_columns(table), "column_name", "left_anti")
               .agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_m")))
    record_count = table.select(F.count(F.lit(1))).scalar()
    return missing.select(
        F.lit(table_name).alias("table_validated"),
        F.lit(contract_name).alias("contract_name"),
        (F.size("_m") == 0).alias("validation_status"),
        record_count.alias("record_count"),
        F.transform("_m", lambda s: s["column_name"]).alias("missing_columns"))


def column_report(table: DataFrame, contract: DataFrame, contract_name: str, nulls: dict[str, int], rows: int) -> DataFrame:
    """One row per declared column: present, null_count and the table's row count and status.

    ``nulls`` and ``rows`` were counted when the table was written; only its
    schema is looked at here.
    """
    declared = (contract.where(F.col("contract_name") == contract_name)
                .groupBy("column_name").agg(F.min("position").cast("int").alias("position")))
    counts = table.sparkSession.createDataFrame([(c, int(nulls.get(c, 0))) for c in table.columns], "column_name string, null_count long")
    found = declared.join(counts, "column_name", "left").withColumn("present", F.col("null_count").isNotNull())
    complete = found.select(F.coalesce(F.bool_and("present"), F.lit(True))).scalar()
    return found.select("column_name", "position", "present", "null_count", F.lit(rows).cast("long").alias("record_count"), complete.alias("validation_status"))
