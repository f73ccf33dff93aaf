"""Declared schemas of the raw and curated tables.

Every trip file is conformed to ``TRIP_SCHEMA`` before it is stored, whatever
physical layout it landed in.  Timestamps are zone-less wall-clock values and
are kept as ``timestamp_ntz`` end to end, so that an hour of day never moves
with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 declared trip columns, in table order: (name, Spark type, comment).
TRIP_COLUMNS: list[tuple[str, T.DataType, str]] = [
    ("vendorid", T.LongType(), "Provider of the trip record: 1, 2, 6 or 7"),
    ("tpep_pickup_datetime", T.TimestampNTZType(), "Wall-clock start of the trip"),
    ("tpep_dropoff_datetime", T.TimestampNTZType(), "Wall-clock end of the trip"),
    ("passenger_count", T.DoubleType(), "Number of riders; null when not reported"),
    ("trip_distance", T.DoubleType(), "Distance driven, in miles"),
    ("ratecodeid", T.DoubleType(), "Tariff code; 99 when unknown"),
    ("store_and_fwd_flag", T.StringType(), "Y if the record was held in the vehicle before it was sent"),
    ("pulocationid", T.IntegerType(), "Zone of the start, 1 to 265"),
    ("dolocationid", T.IntegerType(), "Zone of the end, 1 to 265"),
    ("payment_type", T.IntegerType(), "How it was paid, 0 to 4"),
    ("fare_amount", T.DoubleType(), "Metered fare in dollars"),
    ("extra", T.DoubleType(), "Rush-hour and night charges in dollars"),
    ("mta_tax", T.DoubleType(), "Transit tax in dollars"),
    ("tip_amount", T.DoubleType(), "Card tip in dollars; cash tips are not recorded"),
    ("tolls_amount", T.DoubleType(), "Road tolls in dollars"),
    ("improvement_surcharge", T.DoubleType(), "Flat charge per ride in dollars"),
    ("total_amount", T.DoubleType(), "All charges in dollars; negative for a refund"),
    ("congestion_surcharge", T.DoubleType(), "City-centre charge in dollars"),
    ("airport_fee", T.DoubleType(), "Charge for a start at an airport in dollars"),
]

TRIP_SCHEMA = T.StructType(
    [T.StructField(n, t, True, {"comment": c}) for n, t, c in TRIP_COLUMNS]
)
TRIP_NAMES = [n for n, _, _ in TRIP_COLUMNS]

# Columns of the raw table as users read it: the trip columns, the month and
# the landed file name.  The stored table also has ``file_id``, a digest of
# the file name used as the second partition level (see plans.lake).
RAW_COLUMNS = TRIP_NAMES + ["dtref", "src_file"]

RAW_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [T.StructField("dtref", T.IntegerType()), T.StructField("src_file", T.StringType())]
)

# The curated rides: five typed trip columns and the month.
RIDE_COLUMNS: list[tuple[str, T.DataType, str]] = [
    ("vendorid", T.LongType(), "Provider of the trip record: 1, 2, 6 or 7"),
    ("tpep_pickup_datetime", T.TimestampNTZType(), "Wall-clock start of the trip"),
    ("tpep_dropoff_datetime", T.TimestampNTZType(), "Wall-clock end of the trip"),
    ("passenger_count", T.IntegerType(), "Number of riders; null when not reported"),
    ("total_amount", T.DoubleType(), "All charges in dollars; negative for a refund"),
    ("dtref", T.IntegerType(), "Month YYYYMM of the landed file"),
]
RIDE_NAMES = [n for n, _, _ in RIDE_COLUMNS]

# Fields read from a bus-log body: an object event or a direct ingest request.
BUS_BODY_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("detail-type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField(
            "detail",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField("object", T.StructType([T.StructField("key", T.StringType())])),
                ]
            ),
        ),
        T.StructField("src_bucket", T.StringType()),
        T.StructField("src_key", T.StringType()),
        T.StructField("src_prefix", T.StringType()),
        T.StructField("src_filename", T.StringType()),
        T.StructField("dest_db", T.StringType()),
        T.StructField("dest_table", T.StringType()),
        T.StructField("partition_col", T.StringType()),
    ]
)

# Fields read from a catalog partition-change event body.
CATALOG_BODY_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("detail-type", T.StringType()),
        T.StructField(
            "detail",
            T.StructType(
                [
                    T.StructField("databaseName", T.StringType()),
                    T.StructField("tableName", T.StringType()),
                    T.StructField("typeOfChange", T.StringType()),
                    T.StructField("changedPartitions", T.ArrayType(T.StringType())),
                ]
            ),
        ),
    ]
)


def ddl_columns(columns: list[tuple[str, T.DataType, str]]) -> str:
    """Column list for CREATE TABLE, with comments."""
    parts = []
    for name, dtype, comment in columns:
        escaped = comment.replace("'", "\\'")
        parts.append(f"`{name}` {dtype.simpleString().upper()} COMMENT '{escaped}'")
    return ",\n  ".join(parts)
