"""Parsing of bus-log bodies (JSON text, one message per row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.schemas import BUS_BODY_SCHEMA, CATALOG_BODY_SCHEMA


def object_keys(body: Column) -> Column:
    """Keys of a JSON object; NULL for any other text.

    Spark's JSON functions stop reading where the object ends and accept single
    quotes.  As the only element of a list and as the value of a field, an
    object with anything after it no longer parses.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    held = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "body string", strict)["body"]
    return F.when((F.size(listed) == 1) & held.isNotNull(), F.json_object_keys(body))


def parse_bus_log(log: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``msg`` (parsed fields), ``is_object`` and ``is_event``.

    ``is_object`` is true only for a body that is a JSON object; NULL, empty,
    truncated and non-object bodies are false.  ``is_event`` is true for an
    object that holds a ``source`` or ``detail-type`` key, whatever its value.
    """
    keys = object_keys(F.col(body_col))
    return log.withColumn("_keys", keys).select(
        *[c for c in log.columns],
        F.when(F.col("_keys").isNotNull(), F.from_json(F.col(body_col), BUS_BODY_SCHEMA)).alias("msg"),
        F.col("_keys").isNotNull().alias("is_object"),
        F.coalesce(
            F.array_contains("_keys", "source") | F.array_contains("_keys", "detail-type"),
            F.lit(False),
        ).alias("is_event"),
    )


def parse_catalog_log(log: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``msg`` with the fields of a catalog partition-change event.

    Bodies that are not JSON objects get a NULL ``msg``.
    """
    is_object = object_keys(F.col(body_col)).isNotNull()
    return log.select(
        *log.columns,
        F.when(is_object, F.from_json(F.col(body_col), CATALOG_BODY_SCHEMA)).alias("msg"),
    )
