"""Decoding stream records: JSON payload to typed station fields.

The payload is parsed once into a VARIANT (``try_parse_json``); each field's
JSON type is read with ``schema_of_variant``, so a JSON integer is told apart
from a string holding digits, a number with a fraction, or null. It is all
built-in expressions and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# schema_of_variant names for the JSON value kinds we accept.
JSON_INTEGER = "BIGINT"
JSON_STRING = "STRING"
JSON_NUMBER_PREFIXES = ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL")

RECORD_KEYS = ("record_seq", "partition_key", "arrived_at")


# The station fields and the JSON kind each must have.
FIELD_KINDS = (("id", "integer"), ("name", "string"), ("address", "string"),
               ("lon", "number"), ("lat", "number"), ("elevation", "integer"))


def _typed(member: Column, kind: str) -> Column:
    shape = F.schema_of_variant(member)
    if kind == "integer":
        return F.when(shape == JSON_INTEGER, F.try_variant_get(member, "$", "int"))
    if kind == "string":
        return F.when(shape == JSON_STRING, F.try_variant_get(member, "$", "string"))
    is_number = F.lit(False)
    for prefix in JSON_NUMBER_PREFIXES:
        is_number = is_number | shape.startswith(prefix)
    return F.when(is_number, F.try_variant_get(member, "$", "double"))


def decode_records(records: DataFrame, keep: tuple[str, ...],
                   fields: tuple[tuple[str, str], ...] = FIELD_KINDS) -> DataFrame:
    """``keep`` columns, ``valid`` and the decoded ``fields``.

    The steps are separate projections: the payload is parsed once, each member
    is extracted once, then typed. The optimizer keeps them apart because
    merging them would repeat the parse for every field.

    The parser stops after the first value and ignores what follows. So the
    payload is parsed as the first element of an array whose second and last is
    the payload's length, which is only found there if nothing else came between.
    An object that repeats a key has no single value for it and is not valid.
    """
    whole = F.concat(F.lit("["), "data", F.lit(","), F.length("data").cast("string"), F.lit("]"))
    listed = records.select(*keep, F.length("data").alias("_length"),
                            F.try_parse_json(whole).alias("_listed"))
    parsed = listed.select(*keep, F.when(
        (F.try_variant_get("_listed", "$[1]", "int") == F.col("_length"))
        & F.try_variant_get("_listed", "$[2]", "variant").isNull(),
        F.try_variant_get("_listed", "$[0]", "variant")).alias("_json"))
    checked = parsed.select(
        *keep, "_json",
        F.coalesce(F.schema_of_variant("_json").startswith("OBJECT"), F.lit(False)).alias("valid"))
    members = checked.select(
        *keep, "valid",
        *[F.when(F.col("valid"), F.try_variant_get("_json", f"$.{name}", "variant"))
          .alias(f"_member_{name}") for name, _ in fields])
    return members.select(*keep, "valid",
                          *[_typed(F.col(f"_member_{name}"), kind).alias(name)
                            for name, kind in fields])


def stream_decode(records: DataFrame) -> DataFrame:
    """One row per record: its keys, ``valid`` and the decoded station fields."""
    return decode_records(records, RECORD_KEYS)


def with_elevation(records: DataFrame) -> DataFrame:
    """Records with the decoded ``elevation`` (NULL when it cannot be read)."""
    decoded = decode_records(records, tuple(records.columns), (("elevation", "integer"),))
    return decoded.drop("valid")


def failure_reason() -> Column:
    """The first reason a decoded record cannot feed the metrics, else NULL."""
    return (F.when(~F.col("valid"), "not_json")
            .when(F.col("id").isNull(), "bad_id")
            .when(F.col("elevation").isNull(), "bad_elevation"))


def stream_bad_records(records: DataFrame) -> DataFrame:
    """Records that cannot feed the metrics: ``record_seq, partition_key, reason, data``."""
    decoded = decode_records(records, ("record_seq", "partition_key", "data"))
    return (decoded.withColumn("reason", failure_reason())
            .where(F.col("reason").isNotNull())
            .select("record_seq", "partition_key", "reason", "data"))
