"""Input tables of the lake, read from one folder of Parquet tables.

``deliveries`` lists every landing of a file object (one row per landing),
``trip_rows`` and ``trip_rows_legacy`` hold the rows of landed trip files in
the declared and in the older physical layout, keyed by ``delivery_id``.
``arrival_log`` is the bus log of the landing area, ``catalog_events`` the
catalog's partition-change log, ``fetch_manifest`` the download requests and
``fetch_replies`` what their sources sent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "deliveries",
    "trip_rows",
    "trip_rows_legacy",
    "arrival_log",
    "catalog_events",
    "fetch_manifest",
    "fetch_replies",
)


@dataclass(frozen=True)
class LakeSources:
    """Lazy readers over a folder holding ``<name>.parquet`` tables."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    def trip_rows(self) -> DataFrame:
        return self.table("trip_rows")

    def trip_rows_legacy(self) -> DataFrame:
        return self.table("trip_rows_legacy")

    def arrival_log(self) -> DataFrame:
        return self.table("arrival_log")

    def catalog_events(self) -> DataFrame:
        return self.table("catalog_events")

    def fetch_manifest(self) -> DataFrame:
        return self.table("fetch_manifest")

    def fetch_replies(self) -> DataFrame:
        return self.table("fetch_replies")

    def trip_layouts(self) -> list[DataFrame]:
        """Trip rows of every physical layout, each still in its own layout."""
        return [self.trip_rows(), self.trip_rows_legacy()]
