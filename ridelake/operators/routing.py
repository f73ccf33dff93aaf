"""Routing of the bus log and the catalog event log.

The bus log carries object events of the landing area and direct ingest
requests; routing turns both into ingest requests.  The catalog log carries
partition-change events; routing turns the partition-created ones into the
months to curate.  Routing is a row-wise filter and projection, so it keeps
no state and works the same on a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.config import DEFAULT, LakeConfig
from ridelake.functions import blank_to_null, file_name_of, split_key_prefix
from ridelake.sources.bus_log import parse_bus_log, parse_catalog_log

REQUEST_FIELDS = ("src_bucket", "src_key", "dest_db", "dest_table", "partition_col")


def _is_matched_event(config: LakeConfig) -> Column:
    msg = F.col("msg")
    return (
        F.col("is_object")
        & (msg["source"] == F.lit(config.object_event_source))
        & (msg["detail-type"] == F.lit(config.object_created_type))
        & (msg["detail"]["bucket"]["name"] == F.lit(config.landing_bucket))
        & msg["detail"]["object"]["key"].startswith(config.watched_prefix)
    )


def match_arrival_events(log: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Object-created events for the watched prefix of the landing bucket.

    Comparisons are exact.  A duplicate delivery of one event gives two
    rows.  ``event_time`` is the event's time text as a zone-less timestamp
    (an ISO instant keeps its 'Z' wall clock), NULL when unparsable.
    """
    parsed = parse_bus_log(log)
    return parsed.where(_is_matched_event(config)).select(
        "log_id",
        "received_at",
        F.col("msg.id").alias("event_id"),
        F.col("msg.time").try_cast("timestamp_ntz").alias("event_time"),
        F.col("msg.detail.bucket.name").alias("bucket"),
        F.col("msg.detail.object.key").alias("object_key"),
    )


def route_arrivals(log: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Ingest requests from matched object events and direct requests.

    A body with a ``source`` or ``detail-type`` key is an event: matched
    events become requests for the raw table, other events are dropped.
    Every other body, including NULL, empty and broken ones, is a direct
    request.  Empty text counts as missing; ``partition_col`` defaults to
    the lake's partition column.  A request missing any of the five fields
    gets status 400 and their names in ``missing``; otherwise status 200
    with the source prefix, file name and key resolved (the request's own
    prefix and file name override the halves of its key).
    """
    parsed = parse_bus_log(log).where(_is_matched_event(config) | ~F.col("is_event"))
    msg = F.col("msg")
    event = F.col("is_event")

    def field(name: str) -> Column:
        return blank_to_null(msg[name])

    resolved = parsed.select(
        "log_id",
        F.when(event, blank_to_null(msg["detail"]["bucket"]["name"])).otherwise(field("src_bucket")).alias(
            "src_bucket"
        ),
        F.when(event, blank_to_null(msg["detail"]["object"]["key"])).otherwise(field("src_key")).alias("src_key"),
        F.when(event, F.lit(config.raw_db)).otherwise(field("dest_db")).alias("dest_db"),
        F.when(event, F.lit(config.raw_table)).otherwise(field("dest_table")).alias("dest_table"),
        F.when(event, F.lit(config.partition_col))
        .otherwise(F.coalesce(field("partition_col"), F.lit(config.partition_col)))
        .alias("partition_col"),
        F.when(~event, field("src_prefix")).alias("_own_prefix"),
        F.when(~event, field("src_filename")).alias("_own_filename"),
    )
    missing = F.concat_ws(
        ", ", *[F.when(F.col(f).isNull(), F.lit(f)) for f in REQUEST_FIELDS]
    )
    key = F.col("src_key")
    prefix = F.coalesce(F.col("_own_prefix"), split_key_prefix(key))
    filename = F.coalesce(F.col("_own_filename"), file_name_of(key))
    ok = F.col("missing").isNull()
    return (
        resolved.withColumn("missing", F.when(missing != F.lit(""), missing))
        .withColumn("src_prefix", F.when(ok, prefix))
        .withColumn("src_filename", F.when(ok, filename))
        .select(
            "log_id",
            F.when(ok, F.lit(200)).otherwise(F.lit(400)).alias("status"),
            "missing",
            "src_bucket",
            "src_key",
            "src_prefix",
            "src_filename",
            F.when(
                ok,
                F.when(F.col("src_prefix") == F.lit(""), F.col("src_filename")).otherwise(
                    F.concat(F.col("src_prefix"), F.lit("/"), F.col("src_filename"))
                ),
            ).alias("source_key"),
            *REQUEST_FIELDS[2:],
        )
    )


def requests_for_table(requests: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Accepted requests that target the lake's raw table."""
    return requests.where(
        (F.col("status") == F.lit(200))
        & (F.col("dest_db") == F.lit(config.raw_db))
        & (F.col("dest_table") == F.lit(config.raw_table))
        & (F.col("partition_col") == F.lit(config.partition_col))
    )


def partition_created_months(log: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """One row per (event row, month) of matching partition-created events.

    Every element of the changed-partition list counts; an element naming
    the same month twice in one event counts once; elements that are not
    exactly six ASCII digits are ignored.  Columns: event_id, received_at,
    dtref.
    """
    parsed = parse_catalog_log(log)
    d = F.col("msg.detail")
    matched = parsed.where(
        (F.col("msg.source") == F.lit(config.catalog_event_source))
        & (F.col("msg")["detail-type"] == F.lit(config.catalog_event_type))
        & (d["databaseName"] == F.lit(config.raw_db))
        & (d["tableName"] == F.lit(config.raw_table))
        & d["typeOfChange"].isin(*config.partition_created_changes)
    )
    months = matched.select(
        "event_id",
        "received_at",
        F.explode(F.array_distinct(d["changedPartitions"])).alias("_part"),
    )
    return months.where(F.col("_part").rlike(r"\A[0-9]{6}\z")).select(
        "event_id", "received_at", F.col("_part").cast("int").alias("dtref")
    )


def route_partition_events(log: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Raw months reported as created, with how often and when."""
    return partition_created_months(log, config).groupBy("dtref").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
