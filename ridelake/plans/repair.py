"""Repairs of a kept lake: send missed landings again, take back a bad wave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.deliveries import current_deliveries, eligible
from ridelake.operators.joins import join_small
from ridelake.plans.arrivals import missed_landings
from ridelake.plans.curate import curate_months
from ridelake.plans.ingest import ingest_landings
from ridelake.plans.lake import Lake


def _months(files: DataFrame) -> list[int]:
    return [r[0] for r in files.select("dtref").distinct().collect()]


def resend_missed(lake: Lake, log: DataFrame, deliveries: DataFrame, layouts: Sequence[DataFrame]) -> DataFrame:
    """Ingest what the event-driven flow missed and curate the months concerned; returns the landings sent again.

    Each replaces whatever the raw table holds for its file name, even a newer
    landing from another place.
    """
    missed = missed_landings(log, deliveries, lake.config).checkpoint(eager=True)
    landings = join_small(deliveries, missed.select("delivery_id"), "delivery_id", "left_semi")
    ingest_landings(lake, landings, layouts, even_if_older=True)
    curate_months(lake, _months(missed))
    return missed


def roll_back(lake: Lake, bad: DataFrame, good: DataFrame, layouts: Sequence[DataFrame]) -> list[int]:
    """Take back the ``bad`` landings, given all ``good`` ones; returns the months curated again.

    Every file name among the bad landings gets back the rows of its current
    landing among the good ones.  A name that only bad landings brought loses its
    rows and is forgotten, so that it can land again at any time.
    """
    names = eligible(bad, lake.config).select("file_name", "dtref").distinct().checkpoint(eager=True)
    earlier = join_small(current_deliveries(good, lake.config), names.select("file_name"), "file_name", "left_semi")
    earlier = earlier.select("file_name", "delivery_id").checkpoint(eager=True)
    months = _months(names)

    restored = join_small(good, earlier.select("delivery_id"), "delivery_id", "left_semi")
    ingest_landings(lake, restored, layouts, even_if_older=True)
    only_bad = names.join(earlier, "file_name", "left_anti")
    lake.replace_files(lake.raw().limit(0), only_bad)
    lake.forget_files(only_bad.select("file_name"), months)
    curate_months(lake, months)
    return months


def rows_by_month(table: DataFrame, name: str) -> DataFrame:
    """Rows of each month as column ``name``, counted now, before the table changes."""
    return table.groupBy("dtref").agg(F.count(F.lit(1)).alias(name)).checkpoint(eager=True)
