"""Replacing curated months while others read them.

Overwriting a month in place shows readers a month without rides, or half of it,
until the job is done.  Here the new rides go to a folder of their own first;
then the catalog's entry of each month is pointed to its new folder, which is one
step.  A run that breaks off leaves every month either old or new.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import functions as F

from ridelake.functions import parse_month
from ridelake.operators.rides import curated_rides
from ridelake.plans.lake import Lake
from ridelake.plans.storage import write_once
from ridelake.schemas import RIDE_NAMES


@dataclass(frozen=True)
class StagedMonths:
    """Curated months that are stored but that no reader sees yet."""

    months: tuple[int, ...]
    location: str


def stage_months(lake: Lake, months: Iterable[object]) -> StagedMonths:
    """Curate ``months`` from the raw table into a new folder."""
    wanted = tuple(sorted({parse_month(m) for m in months}))
    location = f"{lake.curated_versions}/{uuid.uuid4().hex}"
    rides = curated_rides(lake.raw_months_with_files(wanted)).select(*RIDE_NAMES)
    rides.hint("rebalance", "dtref").write.partitionBy("dtref").parquet(location)
    return StagedMonths(wanted, location)


def publish_months(lake: Lake, staged: StagedMonths) -> None:
    """Let readers see the staged months, each in one step.

    The new places are also written down beside the lake, so that a session
    whose catalog has never seen them finds them.
    """
    spark = lake.spark
    places = spark.createDataFrame([(m, f"{staged.location}/dtref={m}") for m in staged.months], "dtref int, location string")
    write_once(places.withColumn("published_at", F.current_timestamp()), f"{lake.published_location}/{staged.location.rpartition('/')[2]}")
    lake.point_curated({m: f"{staged.location}/dtref={m}" for m in staged.months})
