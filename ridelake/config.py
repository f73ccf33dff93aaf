"""Names and defaults of the lake.

The logical names below are the ones that landing events, ingest requests
and catalog events carry.  Physical catalog databases may add a prefix
(see :class:`ridelake.plans.lake.Lake`), so that several lakes can share one
Spark catalog.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LakeConfig:
    # Bucket that the landing area watches, and the key prefix of the trip
    # workload inside it.  Prefix matching is literal and case-sensitive.
    landing_bucket: str = "trip-landing-3f9a2c"
    watched_prefix: str = "yellow_tripdata/"
    # Logical database and table names of the raw (system of record) and
    # curated (system of truth) layers.
    raw_db: str = "sor"
    raw_table: str = "tbsor_yellow_tripdata"
    curated_db: str = "sot"
    curated_table: str = "tbsot_yellow_rides"
    # Partition column of both tables: the month YYYYMM taken from the file name.
    partition_col: str = "dtref"
    # Name used for a download whose URL path has no file name.
    default_download_name: str = "download.bin"
    # Source and detail-type of object events that announce a landed file.
    object_event_source: str = "aws.s3"
    object_created_type: str = "Object Created"
    # Source, detail-type and change types of catalog partition events that
    # trigger curation.
    catalog_event_source: str = "aws.glue"
    catalog_event_type: str = "Glue Data Catalog Table State Change"
    partition_created_changes: tuple[str, ...] = ("CreatePartition", "BatchCreatePartition")


DEFAULT = LakeConfig()
