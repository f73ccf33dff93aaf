"""Ingest: landed trip files into the month-partitioned raw table.

A landing is identified by its file name alone; the raw table holds, per
file name, the rows of its current landing (latest landed_at, then greatest
object key, then greatest delivery id).  Each ingest run handles a batch of
landings, compares them with what the table already holds (the file-state
table, read only for the batch's months), writes the winners' rows under
``dtref=<month>/file_id=<digest>``, empties files whose winning landing has
no rows, records the winners in the file-state table and appends one status
row per landing to the ingest log.  Re-running a batch leaves the same
tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.conform import conform_trips
from ridelake.operators.deliveries import LANDING_ORDER, latest_per_file, watched, with_partition
from ridelake.operators.joins import join_small
from ridelake.plans.lake import Lake
from ridelake.schemas import RAW_COLUMNS

# A batch naming at most this many landings reads trip rows through an
# explicit ``delivery_id IN (...)`` filter, which Parquet row-group
# statistics turn into skipped row groups.
ID_FILTER_MAX = 10_000


def raw_rows(
    layouts: Sequence[DataFrame],
    files: DataFrame,
    delivery_ids: Sequence[int] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Trip rows of the chosen landings, conformed, with dtref, src_file and the ``keep`` columns of ``files``.

    ``layouts`` are trip-row tables of each physical layout (keyed by
    ``delivery_id``); ``files`` has delivery_id, dtref and file_name of the
    landings to load.  Every row of those landings is kept, repeats
    included.  The landings side is broadcast when its size allows, so the
    trip rows are filtered where they are read and never shuffled.
    """
    chosen = files.select("delivery_id", "dtref", F.col("file_name").alias("src_file"), *keep)
    parts = []
    for layout in layouts:
        rows = conform_trips(layout)
        if delivery_ids is not None:
            rows = rows.where(F.col("delivery_id").isin(list(delivery_ids)))
        joined = join_small(rows, chosen, "delivery_id")
        parts.append(joined.select(*RAW_COLUMNS, *keep))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class TableRows:
    """Trip rows kept in tables keyed by ``delivery_id``, one table per layout."""

    def __init__(self, layouts: Sequence[DataFrame]) -> None:
        self.layouts = list(layouts)

    def rows(self, files: DataFrame, ids: Sequence[int] | None, n_files: int) -> DataFrame:
        return raw_rows(self.layouts, files, ids)


def ingest_landings(
    lake: Lake,
    landings: DataFrame,
    layouts,
    batch_id: str | None = None,
    watched_only: bool = True,
    landing_order: Sequence[str] = LANDING_ORDER,
    before_write: Callable[[DataFrame, DataFrame], None] | None = None,
    even_if_older: bool = False,
    store_status: Callable[[DataFrame], None] | None = None,
) -> DataFrame | None:
    """Ingest a batch of landings into ``lake``'s raw table.

    ``landings`` has the deliveries columns (delivery_id, bucket,
    object_key, landed_at).  ``layouts`` gives the landings' trip rows:
    either trip-row tables keyed by delivery_id (one per physical layout)
    or a row source such as :class:`ridelake.plans.landed.LandedFileRows`.  Landings outside the watched prefix of the
    landing bucket are ignored; those without a month in their file name
    are quarantined with status 500, and so are files that cannot be read.  For every file name, the batch's
    newest landing replaces the table's rows for that name unless the
    table already holds a newer landing of it.  Returns the status rows
    written to the ingest log for this batch.  Re-running a batch gives
    the same tables.

    ``watched_only=False`` takes the landings as already chosen (for
    instance named by routed ingest requests), whatever their bucket or
    folder.  ``landing_order`` names the columns that tell which of two
    landings of a file name is the newer one.  ``before_write`` is called with
    the landings that replace files and with their rows, while the raw table
    still holds the earlier ones.  ``even_if_older`` lets a landing replace a
    newer one that the table holds, to repair it.  ``store_status`` takes the
    status rows in place of the lake's ingest log; nothing is returned then.
    """
    spark = lake.spark
    batch_id = batch_id or uuid.uuid4().hex
    source = layouts if hasattr(layouts, "rows") else TableRows(layouts)
    candidates = watched(landings, lake.config) if watched_only else landings
    # The batch's landings, one row each; checkpointed because the winners
    # and the status rows both read them.
    seen = (
        with_partition(candidates)
        .select("delivery_id", "bucket", "object_key", "landed_at", "file_name", "dtref")
        .checkpoint(eager=True)
    )
    # A landing whose file cannot be read as trips wins nothing: what the
    # table holds for its file name stays.
    if hasattr(source, "unreadable"):
        seen = join_small(seen, source.unreadable(seen).withColumn("_broken", F.lit(True)), "delivery_id", "left")
    else:
        seen = seen.withColumn("_broken", F.lit(None).cast("boolean"))
    ok = F.col("dtref").isNotNull() & F.col("_broken").isNull()
    accepted = seen.where(ok)
    order = F.struct(*[F.col(c) for c in landing_order])

    # What the table already holds for the file names of the batch's months:
    # the file-state table, read only for those months, so a batch's cost
    # does not grow with the lake's history.
    batch_months = sorted(r[0] for r in accepted.select("dtref").distinct().collect())
    state = lake.file_state(batch_months).checkpoint(eager=True)
    held = state.select("file_name", order.alias("_held"))
    # Winners: per file name, the batch's newest landing, unless the table
    # holds a newer one.  One row per file name; checkpointed so that the
    # write, the status rows and a retry all see the same list.
    winners = (
        join_small(latest_per_file(accepted, landing_order), held, "file_name", "left")
        .where(F.lit(even_if_older) | F.col("_held").isNull() | (order >= F.col("_held")))
        .select("delivery_id", "dtref", "file_name", "object_key", "landed_at")
        .checkpoint(eager=True)
    )
    # The batch that first brought each month, so that a replay of that batch
    # reports the month as created again.
    created_by = {r[0]: r[1] for r in state.groupBy("dtref").agg(F.min("created_by")).collect()}
    months_before = [month for month, first in created_by.items() if first != batch_id]

    # One bounded collect gives both the file count and, for a batch of few
    # files, the ids to push down to the trip-row scan.
    listed = winners.select("delivery_id").limit(ID_FILTER_MAX + 1).collect()
    n_files = len(listed) if len(listed) <= ID_FILTER_MAX else winners.count()
    if n_files:
        ids = [r[0] for r in listed] if n_files <= ID_FILTER_MAX else None
        rows = source.rows(winners, ids, n_files)
        if before_write:
            before_write(winners, rows)
        lake.replace_files(rows, winners)
        # Record what the table now holds, after its rows are written: a
        # failure in between is repaired by replaying the batch.
        columns = ["file_name", "delivery_id", "object_key", "landed_at", "dtref"]
        others = join_small(state.select(*columns), winners.select("file_name"), "file_name", "left_anti")
        merged = others.unionByName(winners.select(*columns))
        first = spark.createDataFrame(
            [(month, created_by.get(month, batch_id)) for month in batch_months], "dtref int, created_by string"
        )
        merged = (
            join_small(merged, first, "dtref", small_rows=len(batch_months))
            .select(*columns[:-1], "created_by", "dtref")
            .checkpoint(eager=True)
        )
        lake._dynamic_overwrite(merged, lake.files_name)

    had_month = spark.createDataFrame([(m, True) for m in months_before], "dtref int, _had_month boolean")
    first_in_batch = accepted.groupBy("dtref").agg(F.min(order).getField("delivery_id").alias("_first_id"))
    won = winners.select("delivery_id", F.lit(True).alias("_won"))
    joined = join_small(seen, won, "delivery_id", "left", small_rows=n_files)
    joined = join_small(joined, had_month, "dtref", "left", small_rows=len(months_before))
    joined = join_small(joined, first_in_batch, "dtref", "left", small_rows=len(batch_months))
    status = joined.select(
        "delivery_id",
        "bucket",
        "object_key",
        "landed_at",
        "file_name",
        "dtref",
        F.when(ok, F.lit(200)).otherwise(F.lit(500)).alias("status"),
        F.when(ok, F.concat(F.lit("dtref="), F.col("dtref").cast("string"), F.lit("/"), F.col("file_name"))).alias(
            "destination"
        ),
        F.when(ok & F.col("_had_month").isNull() & (F.col("delivery_id") == F.col("_first_id")), F.lit("created"))
        .when(ok, F.lit("updated"))
        .alias("action"),
        F.coalesce(F.col("_won"), F.lit(False)).alias("current"),
        F.lit(batch_id).alias("batch_id"),
    )
    if store_status:
        store_status(status)
        return None
    lake._dynamic_overwrite(status, lake.log_name)
    return lake.ingest_log().where(F.col("batch_id") == F.lit(batch_id))


def ingest_raw(lake: Lake, deliveries: DataFrame, layouts: Sequence[DataFrame]) -> DataFrame:
    """Load every current landed trip file into the raw table; returns the statuses."""
    return ingest_landings(lake, deliveries, layouts)


