"""Decode raw stream messages into typed transactions, keeping rejects apart.

Each message carries a JSON text payload. It is parsed once into a VARIANT
(JVM-side, no Python) and read field by field against the declared payload
schema below, which records for every key how its value is accepted:

* tx_id, user_id: JSON strings (user_id must not be blank after trimming);
* timestamp: ISO-8601 text ``YYYY-MM-DDTHH:MM:SS[.ffffff][offset]`` (no
  offset means UTC) or a JSON integer of epoch milliseconds;
* amount_usd, lat, lon: a JSON number, or a string holding a plain decimal
  numeral; anything else is null;
* is_fraud: a JSON integer or an integer numeral string, else null;
* country, device_id, ip, fraud_type: strings kept exactly as given.

A message fails with the first of: not_json, missing_tx_id,
missing_user_id, bad_timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The declared payload: key -> how its value is read.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("tx_id", T.StringType(), metadata={"accept": "string"}),
    T.StructField("timestamp", T.TimestampType(), metadata={"accept": "iso_or_epoch_ms"}),
    T.StructField("user_id", T.StringType(), metadata={"accept": "string"}),
    T.StructField("amount_usd", T.DoubleType(), metadata={"accept": "number"}),
    T.StructField("country", T.StringType(), metadata={"accept": "string"}),
    T.StructField("lat", T.DoubleType(), metadata={"accept": "number"}),
    T.StructField("lon", T.DoubleType(), metadata={"accept": "number"}),
    T.StructField("device_id", T.StringType(), metadata={"accept": "string"}),
    T.StructField("ip", T.StringType(), metadata={"accept": "string"}),
    T.StructField("is_fraud", T.IntegerType(), metadata={"accept": "integer"}),
    T.StructField("fraud_type", T.StringType(), metadata={"accept": "string"}),
])

PARSED_COLUMNS = (
    "entry_id", "tx_id", "seq", "event_time", "user_id", "amount_usd", "country",
    "lat", "lon", "device_id", "ip", "is_fraud", "fraud_type",
)

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"
_DECIMAL = r"^[+-]?\d+(\.\d+)?$"
_INTEGER = r"^[+-]?\d+$"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# The payload read as an object whose values keep their JSON types.
_RAW_PAYLOAD = T.StructType([T.StructField(f.name, T.VariantType()) for f in PAYLOAD_SCHEMA.fields])


def _is_number_kind(k: Column) -> Column:
    return k.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def _string(raw: Column, kind: Column) -> Column:
    return F.when(kind == F.lit("STRING"), F.try_variant_get(raw, "$", "string"))


def _number(raw: Column, kind: Column) -> Column:
    text = F.try_variant_get(raw, "$", "string")
    return (F.when(_is_number_kind(kind), F.try_variant_get(raw, "$", "double"))
            .when((kind == F.lit("STRING")) & text.rlike(_DECIMAL), text.try_cast("double")))


def _integer(raw: Column, kind: Column) -> Column:
    text = F.try_variant_get(raw, "$", "string")
    return (F.when(kind.isin(*_INTEGER_TYPES) | kind.rlike(r"^DECIMAL\(\d+,0\)$"),
                   F.try_variant_get(raw, "$", "int"))
            .when((kind == F.lit("STRING")) & text.rlike(_INTEGER), text.try_cast("int")))


def _timestamp(raw: Column, kind: Column) -> Column:
    text = F.try_variant_get(raw, "$", "string")
    with_zone = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("+00:00")))
    iso = F.when((kind == F.lit("STRING")) & text.rlike(_ISO), with_zone.try_cast("timestamp"))
    millis = F.when(kind.isin(*_INTEGER_TYPES), F.timestamp_millis(F.try_variant_get(raw, "$", "bigint")))
    return F.coalesce(iso, millis)


_READERS = {"string": _string, "number": _number, "integer": _integer, "iso_or_epoch_ms": _timestamp}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded fields and ``reject_reason`` (null when accepted).

    The JSON text is parsed once; a non-object payload yields a null object.
    Each value's JSON type is named once, then read as the schema declares.
    The object comes out of ``explode``: a filter on decoded fields then reads
    it, where it would otherwise parse the text again for every mention of one.
    """
    # A key given twice counts by its last value.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Text after the object would become an element of its own.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("data"), F.lit(',"end"]')))
    alone = (F.try_variant_get("_framed", "$[1]", "string") == F.lit("end")) & F.try_variant_get("_framed", "$[2]", "variant").isNull()
    obj = F.when(alone, F.try_variant_get("_framed", "$[0]", _RAW_PAYLOAD.simpleString()))
    step1 = messages.withColumn("_framed", framed).select(*messages.columns, F.explode(F.array(obj)).alias("_obj"))
    step2 = step1.select("*", *[F.schema_of_variant(F.col("_obj")[f.name]).alias(f"_k_{f.name}")
                                for f in PAYLOAD_SCHEMA.fields])
    fields = []
    for f in PAYLOAD_SCHEMA.fields:
        reader = _READERS[f.metadata["accept"]]
        name = "_event_time" if f.name == "timestamp" else f"_{f.name}"
        fields.append(reader(F.col("_obj")[f.name], F.col(f"_k_{f.name}")).alias(name))
    decoded = step2.select(*messages.columns, F.col("_obj").isNotNull().alias("_is_object"), *fields)
    reason = (F.when(~F.col("_is_object"), F.lit("not_json"))
              .when(F.col("_tx_id").isNull() | (F.col("_tx_id") == F.lit("")), F.lit("missing_tx_id"))
              .when(F.col("_user_id").isNull() | ~F.col("_user_id").rlike(r"\S"), F.lit("missing_user_id"))
              .when(F.col("_event_time").isNull(), F.lit("bad_timestamp")))
    return decoded.withColumn("reject_reason", reason)


def parsed_transactions(decoded: DataFrame) -> DataFrame:
    """Accepted messages as typed transactions (repeats kept)."""
    ok = decoded.filter(F.col("reject_reason").isNull())
    return ok.select(
        "entry_id",
        F.col("_tx_id").alias("tx_id"),
        "seq",
        F.col("_event_time").alias("event_time"),
        F.col("_user_id").alias("user_id"),
        F.col("_amount_usd").alias("amount_usd"),
        F.col("_country").alias("country"),
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
        F.col("_device_id").alias("device_id"),
        F.col("_ip").alias("ip"),
        F.col("_is_fraud").alias("is_fraud"),
        F.col("_fraud_type").alias("fraud_type"),
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    """Rejected messages with the first failing reason; data copied unchanged."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "entry_id", "seq", F.col("reject_reason").alias("reason"), "data")


def tx_parse(messages: DataFrame) -> DataFrame:
    return parsed_transactions(decode_messages(messages))


def tx_quarantine(messages: DataFrame) -> DataFrame:
    return quarantined(decode_messages(messages))
