"""Cleaning defaults applied before any feature is computed.

Missing amounts and coordinates become 0.0 (NaN stays NaN); a missing or
empty device or network address gets a placeholder identity, which then
counts as a device or address like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.config import UNKNOWN_DEVICE, UNKNOWN_IP


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def identity_or(c: Column, placeholder: str) -> Column:
    return F.when(c.isNull() | (c == F.lit("")), F.lit(placeholder)).otherwise(c)


def clean_transactions(df: DataFrame) -> DataFrame:
    """Apply the cleaning defaults in place of the raw columns."""
    return df.withColumns({
        "amount_usd": zero_if_null(F.col("amount_usd")),
        "lat": zero_if_null(F.col("lat")),
        "lon": zero_if_null(F.col("lon")),
        "device_id": identity_or(F.col("device_id"), UNKNOWN_DEVICE),
        "ip": identity_or(F.col("ip"), UNKNOWN_IP),
    })
