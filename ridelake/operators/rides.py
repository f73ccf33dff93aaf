"""From raw trips to curated rides: project and cast, then deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import truncate_to_int
from ridelake.schemas import RIDE_NAMES


def project_rides(raw: DataFrame, *kept: str) -> DataFrame:
    """The curated columns of each raw row, then those in ``kept``; no row dropped.

    vendorid becomes bigint; passenger_count goes from double to int by
    truncation toward zero, with NaN as 0 and saturation at the int bounds.
    Negative totals, zero passengers and pickups outside the month stay:
    the lake does no cleansing.
    """
    return raw.select(
        F.col("vendorid").cast("bigint").alias("vendorid"),
        F.col("tpep_pickup_datetime"),
        F.col("tpep_dropoff_datetime"),
        truncate_to_int(F.col("passenger_count")).alias("passenger_count"),
        F.col("total_amount"),
        F.col("dtref"),
        *kept,
    )


def dedup_rides(projected: DataFrame) -> DataFrame:
    """Distinct projected rows: the curated rides.

    Whole-row distinct with NULL equal to NULL (and NaN equal to NaN).
    Because the month is a column, the same trip stored under two months
    stays twice.  The distinct aggregates map-side before its shuffle, so
    a row copied many times is collapsed before it moves.
    """
    return projected.select(*RIDE_NAMES).dropDuplicates()


def curated_rides(raw: DataFrame) -> DataFrame:
    """Raw rows to curated rides: ``dedup_rides(project_rides(raw))``."""
    return dedup_rides(project_rides(raw))


def ride_changes(rows: DataFrame) -> DataFrame:
    """Rides that only the earlier or only the later of two states of the raw table holds.

    ``rows`` are raw rows of both states with booleans ``before`` and ``after``.
    A ride is gone only when no row of its month gives it any more.
    """
    return changed_rides(project_rides(rows, "before", "after"))


def changed_rides(projected: DataFrame) -> DataFrame:
    """:func:`ride_changes` of rows that are projected already."""
    flags = [F.max(F.col(c)).alias(c) for c in ("before", "after")]
    states = projected.groupBy(*RIDE_NAMES).agg(*flags)
    change = F.when(F.col("after"), F.lit("added")).otherwise(F.lit("removed"))
    return states.where(F.col("before") != F.col("after")).select(*RIDE_NAMES, change.alias("change"))
