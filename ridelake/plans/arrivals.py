"""The event-driven flow: ingest exactly the files that routed bus-log
requests name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.config import DEFAULT, LakeConfig
from ridelake.operators.deliveries import current_deliveries, latest_per_file, with_partition
from ridelake.operators.joins import join_small
from ridelake.operators.routing import requests_for_table, route_arrivals
from ridelake.plans.ingest import ingest_landings
from ridelake.plans.lake import Lake


def named_landings(requests: DataFrame, deliveries: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Landings named by accepted requests for the lake's raw table.

    A request names every landing whose bucket and object key equal its
    source bucket and source key exactly.  A request repeated any number of
    times names its landings once (semi join).
    """
    # The distinct (bucket, key) pairs requested: small, and read twice (to
    # size the join and in the join), so checkpointed once.
    wanted = (
        requests_for_table(requests, config)
        .select(F.col("src_bucket").alias("bucket"), F.col("source_key").alias("object_key"))
        .distinct()
        .checkpoint(eager=True)
    )
    return join_small(deliveries, wanted, ["bucket", "object_key"], "left_semi")


def ingest_from_requests(
    lake: Lake,
    requests: DataFrame,
    deliveries: DataFrame,
    layouts: Sequence[DataFrame],
    batch_id: str | None = None,
) -> DataFrame:
    """Ingest the landings that ``requests`` name; returns the status rows."""
    landings = named_landings(requests, deliveries, lake.config)
    return ingest_landings(lake, landings, layouts, batch_id=batch_id, watched_only=False)


def ingest_from_arrivals(
    lake: Lake, log: DataFrame, deliveries: DataFrame, layouts: Sequence[DataFrame]
) -> DataFrame:
    """Route the bus log and ingest the files its requests name."""
    return ingest_from_requests(lake, route_arrivals(log, lake.config), deliveries, layouts)


def missed_landings(log: DataFrame, deliveries: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Current landings that the event-driven flow does not hold, to be sent again.

    The flow holds, per file name, the newest landing that a routed request
    names, from whatever bucket or folder.  One row per file name whose current
    landing is another; ``held_delivery_id`` is what the flow holds, if anything.
    """
    named = with_partition(named_landings(route_arrivals(log, config), deliveries, config))
    held = latest_per_file(named.where(F.col("dtref").isNotNull())).select(
        "file_name", F.col("delivery_id").alias("held_delivery_id")
    )
    current = current_deliveries(deliveries, config).join(held, "file_name", "left")
    return current.where(~F.col("delivery_id").eqNullSafe(F.col("held_delivery_id"))).select(
        "file_name", "dtref", "delivery_id", "object_key", "landed_at", "held_delivery_id"
    )
