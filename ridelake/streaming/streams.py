"""Streams that keep the raw and curated tables current.

* :func:`start_ingest_stream` ingests landings as they are announced.
* :func:`start_answers_stream` also keeps the published answers current.
* :func:`start_requests_ingest_stream` routes bus-log rows and ingests the
  landings their requests name.
* :func:`start_route_stream` appends routed ingest requests to a sink.
* :func:`start_fetch_stream` lands the files that download requests name.
* :func:`start_writes_ingest_stream` ingests every write to a landing area.
* :func:`start_log_follower` follows a log of ingested files while it is compacted.
* :func:`start_curate_stream` re-curates every month a change names, from a
  stream of changes (the ingest log, or catalog partition events).

Batch ids written to the tables are derived from the checkpoint location
and the epoch, so a replayed epoch overwrites what its first attempt wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.routing import partition_created_months, route_arrivals
from ridelake.plans.answers import MonthlyAnswers
from ridelake.plans.arrivals import ingest_from_requests
from ridelake.plans.curate import curate_months
from ridelake.plans.downloads import LandingArea, ingest_writes
from ridelake.plans.ingest import ingest_landings
from ridelake.plans.lake import Lake
from ridelake.plans.status_log import FollowedRows, StatusLog

Layouts = Callable[[SparkSession], Sequence[DataFrame]]
Tables = Callable[[SparkSession], DataFrame]


def _tag(checkpoint: str) -> str:
    return hashlib.sha256(checkpoint.encode("utf-8")).hexdigest()[:12]


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str | None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ingest_stream(
    landings: DataFrame,
    lake: Lake,
    trip_layouts: Layouts,
    checkpoint: str,
    available_now: bool = False,
    name: str | None = None,
    log: StatusLog | None = None,
) -> StreamingQuery:
    """Ingest each micro-batch of announced landings as the batch ingest does.

    ``landings`` is a streaming DataFrame of deliveries rows;
    ``trip_layouts(session)`` gives the trip-row tables of each layout.  A
    file name's newest landing wins across batches, so a late-arriving older
    landing never replaces newer rows.  With ``log``, which no other stream
    may write to, status rows go there and not to the lake's ingest log.
    """
    tag = _tag(checkpoint)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        store = (lambda status: log.with_session(session).add(status, epoch_id)) if log else None
        ingest_landings(
            lake.with_session(session), batch, trip_layouts(session), batch_id=f"{tag}-{epoch_id}", store_status=store
        )

    return _start(landings, handle, checkpoint, available_now, name)


def start_answers_stream(
    landings: DataFrame,
    answers: MonthlyAnswers,
    trip_layouts: Layouts,
    checkpoint: str,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """As :func:`start_ingest_stream`, and after each micro-batch the answers fit the raw table."""
    tag = _tag(checkpoint)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        answers.with_session(session).ingest(batch, trip_layouts(session), f"{tag}-{epoch_id}")

    return _start(landings, handle, checkpoint, available_now, name)


def start_landing_stream(
    spark: SparkSession,
    landing_root: str,
    lake: Lake,
    checkpoint: str,
    available_now: bool = False,
    max_files: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Ingest files as they land under ``landing_root`` (``<bucket>/<key>``).

    The stream lists new files by metadata only; each micro-batch reads the
    new files of the watched prefix, one Parquet scan per physical layout.
    A file stream sees each path once, so a correction must land as a new
    file (any folder; the file name decides what it replaces).
    """
    from ridelake.plans.landed import LandedFileRows
    from ridelake.sources.landing import landings_from_listing, stream_landing_listing

    tag = _tag(checkpoint)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        listing = landings_from_listing(batch, landing_root).checkpoint(eager=True)
        ingest_landings(lake.with_session(session), listing, LandedFileRows(listing), batch_id=f"{tag}-{epoch_id}")

    return _start(stream_landing_listing(spark, landing_root, max_files), handle, checkpoint, available_now, name)


def start_fetch_stream(
    manifest: DataFrame,
    area: LandingArea,
    checkpoint: str,
    replies: Tables | None = None,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Land what each micro-batch of download requests asks for (see :meth:`LandingArea.fetch`).

    ``replies(session)`` gives what sources sent to requests already made.
    """
    tag = _tag(checkpoint)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        area.with_session(session).fetch(batch, f"{tag}-{epoch_id}", replies(session) if replies else None)

    return _start(manifest, handle, checkpoint, available_now, name)


def start_writes_ingest_stream(
    spark: SparkSession,
    area: LandingArea,
    lake: Lake,
    checkpoint: str,
    available_now: bool = False,
    max_batches: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Ingest every write to a landing area as its log announces it.

    Unlike :func:`start_landing_stream` this also ingests a file that was
    written again under the same key.
    """
    tag = _tag(checkpoint)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        ingest_writes(lake.with_session(batch.sparkSession), batch, batch_id=f"{tag}-{epoch_id}")

    return _start(area.announcements(spark, max_batches), handle, checkpoint, available_now, name)


def start_requests_ingest_stream(
    log: DataFrame,
    lake: Lake,
    deliveries: Tables,
    trip_layouts: Layouts,
    checkpoint: str,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Route each micro-batch of bus-log rows and ingest the landings they name.

    Routed requests of every batch are kept in the lake's requests table
    (one status row per request, one partition per batch, replaced when the
    batch is replayed).
    """
    tag = _tag(checkpoint)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        batch_lake = lake.with_session(session)
        batch_id = f"{tag}-{epoch_id}"
        routed = route_arrivals(batch, lake.config).withColumn("batch_id", F.lit(batch_id))
        batch_lake._dynamic_overwrite(routed, lake.requests_name)
        requests = batch_lake.routed_requests().where(F.col("batch_id") == F.lit(batch_id))
        ingest_from_requests(batch_lake, requests, deliveries(session), trip_layouts(session), batch_id=batch_id)

    return _start(log, handle, checkpoint, available_now, name)


def start_route_stream(
    log: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    config=None,
    name: str | None = None,
) -> StreamingQuery:
    """Append the ingest requests routed from a streaming bus log to ``sink``.

    Routing is stateless, and the Parquet file sink commits each epoch
    exactly once through its metadata log.
    """
    routed = route_arrivals(log) if config is None else route_arrivals(log, config)
    writer = (
        routed.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_log_changes(lake: Lake, spark: SparkSession) -> DataFrame:
    """Stream of months changed by ingest, read from the lake's ingest log."""
    log = lake.ingest_log()
    # A replayed ingest batch rewrites its log partition; files it replaced
    # may be gone by the time this stream reads them, and their rows are in
    # the new files anyway.
    return (
        spark.readStream.schema(log.schema)
        .option("ignoreMissingFiles", "true")
        .parquet(lake.log_location)
        .where((F.col("status") == 200) & F.col("current"))
        .select("dtref")
    )


def start_log_follower(
    log: StatusLog,
    folder: str,
    checkpoint: str,
    available_now: bool = False,
    max_parts: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Write each file that ingest accepted to ``folder`` exactly once, while ``log`` is compacted."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        FollowedRows(batch.sparkSession, folder).add(batch, epoch_id)

    accepted = log.follow(log.spark, max_parts).where(F.col("status") == 200)
    return _start(accepted, handle, checkpoint, available_now, name)


def catalog_event_changes(catalog_log: DataFrame, config=None) -> DataFrame:
    """Stream of months named by partition-created catalog events."""
    months = partition_created_months(catalog_log) if config is None else partition_created_months(catalog_log, config)
    return months.select("dtref")


def start_curate_stream(
    changes: DataFrame,
    lake: Lake,
    checkpoint: str,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Re-curate, whole, every month named in each micro-batch of ``changes``.

    ``changes`` is a streaming DataFrame with a ``dtref`` column.  All months
    of a batch are rewritten by one overwrite job; a month named many times
    is curated once.  Overwrite only, never append, so replays are harmless.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        months = [r[0] for r in batch.where(F.col("dtref").isNotNull()).select("dtref").distinct().collect()]
        if months:
            curate_months(lake.with_session(batch.sparkSession), months)

    return _start(changes, handle, checkpoint, available_now, name)
