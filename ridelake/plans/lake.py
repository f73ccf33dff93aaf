"""The raw and curated tables of one lake.

Raw table ``<prefix>sor.tbsor_yellow_tripdata``: the 19 declared trip
columns and ``src_file`` (the landed file name), partitioned by ``dtref``
(month from the file name) and ``file_id`` (a digest of the file name).
The second level lets a redelivered file replace exactly its own rows
with a partition overwrite, without a transactional table format.  A file
that landed empty is marked by one row whose ``src_file`` is null;
:class:`Lake` leaves such rows out of all it returns.

Curated table ``<prefix>sot.tbsot_yellow_rides``: five typed trip columns,
partitioned by ``dtref``.

Both are external Parquet tables whose partitions the session catalog
tracks, so readers see a partition only once it is registered and
``dtref`` filters prune whole directories.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.config import DEFAULT, LakeConfig
from ridelake.functions import file_id_of, parse_month
from ridelake.plans.storage import folder_exists, make_folder, run_folder
from ridelake.schemas import RAW_COLUMNS, RAW_SCHEMA, RIDE_COLUMNS, RIDE_NAMES, TRIP_COLUMNS, TRIP_NAMES, ddl_columns

RAW_STORED = TRIP_NAMES + ["src_file", "dtref", "file_id"]


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lake:
    """Raw and curated tables under one root folder.

    ``namespace`` prefixes the catalog database names, so that several lakes
    (for instance one per test) can share a Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "",
        config: LakeConfig = DEFAULT,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.config = config
        self.raw_db = f"{namespace}{config.raw_db}"
        self.curated_db = f"{namespace}{config.curated_db}"
        self.raw_name = f"{self.raw_db}.{config.raw_table}"
        self.curated_name = f"{self.curated_db}.{config.curated_table}"
        self.log_name = f"{self.raw_db}.{config.raw_table}_ingest_log"
        self.log_location = f"{self.root}/sor/{config.raw_table}_ingest_log"
        self.files_name = f"{self.raw_db}.{config.raw_table}_files"
        self.requests_name = f"{self.raw_db}.{config.raw_table}_requests"
        # Curated months stored apart before readers see them, and where each was published.
        self.curated_versions = f"{self.root}/sot/{config.curated_table}_versions"
        self.published_location = f"{self.root}/sot/{config.curated_table}_published"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, config: LakeConfig = DEFAULT) -> "Lake":
        """A new, empty lake in its own folder under ``spark.checkpoint.dir``."""
        root, namespace = run_folder(spark, name)
        return cls(spark, root, namespace, config).create()

    def with_session(self, spark: SparkSession) -> "Lake":
        """The same lake, used from another session (e.g. a streaming batch's)."""
        return Lake(spark, self.root, self.namespace, self.config)

    # -- tables ---------------------------------------------------------------

    def create(self) -> "Lake":
        """Create both databases and tables if the catalog lacks them.

        A catalog that does not outlive its session forgets tables whose files
        are still there.  So a table that is created over an existing folder
        gets the partitions found in it.
        """
        sql = self.spark.sql
        sql(f"CREATE DATABASE IF NOT EXISTS {self.raw_db} LOCATION {_quote(self.root + '/sor')}")
        sql(f"CREATE DATABASE IF NOT EXISTS {self.curated_db} LOCATION {_quote(self.root + '/sot')}")
        self._create_table(
            self.raw_name,
            f"""CREATE TABLE IF NOT EXISTS {self.raw_name} (
  {ddl_columns(TRIP_COLUMNS)},
  `src_file` STRING COMMENT 'Name of the landed file the row came from',
  `dtref` INT COMMENT 'Month YYYYMM taken from the file name',
  `file_id` STRING COMMENT 'SHA-256 of src_file, the file partition')
USING parquet
PARTITIONED BY (dtref, file_id)
COMMENT 'Trip rows as landed, conformed to the declared schema'""",
            self.root + '/sor/' + self.config.raw_table,
        )
        new_to_catalog = not self.spark.catalog.tableExists(self.curated_name)
        self._create_table(
            self.curated_name,
            f"""CREATE TABLE IF NOT EXISTS {self.curated_name} (
  {ddl_columns(RIDE_COLUMNS)})
USING parquet
PARTITIONED BY (dtref)
COMMENT 'Typed and deduplicated rides'""",
            self.root + '/sot/' + self.config.curated_table,
        )
        if new_to_catalog and folder_exists(self.spark, self.published_location):
            published = self.spark.read.option("recursiveFileLookup", "true").parquet(self.published_location)
            latest = published.groupBy("dtref").agg(F.max_by("location", "published_at"))
            self.point_curated(dict(latest.collect()))
        self._create_table(
            self.log_name,
            f"""CREATE TABLE IF NOT EXISTS {self.log_name} (
  delivery_id BIGINT, bucket STRING, object_key STRING, landed_at TIMESTAMP_NTZ,
  file_name STRING, dtref INT, status INT, destination STRING, action STRING,
  current BOOLEAN, batch_id STRING)
USING parquet
PARTITIONED BY (batch_id)
COMMENT 'One status row per landed file handled by ingest'""",
            self.log_location,
        )
        self._create_table(
            self.files_name,
            f"""CREATE TABLE IF NOT EXISTS {self.files_name} (
  file_name STRING, delivery_id BIGINT, object_key STRING, landed_at TIMESTAMP_NTZ,
  created_by STRING, dtref INT)
USING parquet
PARTITIONED BY (dtref)
COMMENT 'The landing each file name of the raw table holds'""",
            self.root + '/sor/' + self.config.raw_table + '_files',
        )
        self._create_table(
            self.requests_name,
            f"""CREATE TABLE IF NOT EXISTS {self.requests_name} (
  log_id BIGINT, status INT, missing STRING, src_bucket STRING, src_key STRING,
  src_prefix STRING, src_filename STRING, source_key STRING, dest_db STRING,
  dest_table STRING, partition_col STRING, batch_id STRING)
USING parquet
PARTITIONED BY (batch_id)
COMMENT 'Ingest requests routed from the bus log, one row per request'""",
            self.root + '/sor/' + self.config.raw_table + '_requests',
        )
        return self

    def _create_table(self, name: str, statement: str, location: str) -> None:
        if self.spark.catalog.tableExists(name):
            return
        self.spark.sql(f"{statement}\nLOCATION {_quote(location)}")
        if folder_exists(self.spark, location):
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def table(self, name: str) -> DataFrame:
        """A table of this lake, with its file listing refreshed.

        Streams write through their own sessions; refreshing first makes a
        read see their latest partitions and files.
        """
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def raw(self) -> DataFrame:
        """The raw table as users read it: 19 trip columns, dtref, src_file."""
        return self._raw_rows().select(*RAW_COLUMNS)

    def _raw_rows(self) -> DataFrame:
        return self.table(self.raw_name).where(F.col("src_file").isNotNull())

    def scan_partition(self, dtref: int | str) -> DataFrame:
        """One raw month, pruned to its partition, without src_file."""
        month = parse_month(dtref)
        return (
            self._raw_rows()
            .where(F.col("dtref") == F.lit(month))
            .select(*TRIP_NAMES, "dtref")
        )

    def raw_months_with_files(self, months: Iterable[int] | None = None) -> DataFrame:
        """Raw rows restricted to ``months`` (all when None), as stored."""
        df = self._raw_rows()
        if months is not None:
            df = df.where(F.col("dtref").isin([int(m) for m in months]))
        return df

    def curated(self) -> DataFrame:
        return self.table(self.curated_name).select(*RIDE_NAMES)

    def ingest_log(self) -> DataFrame:
        return self.table(self.log_name)

    def routed_requests(self) -> DataFrame:
        return self.table(self.requests_name)

    def file_state(self, months: Iterable[int]) -> DataFrame:
        """The landing held for each file name of ``months`` (partition-pruned)."""
        return self.table(self.files_name).where(F.col("dtref").isin([int(m) for m in months]))

    def partition_months(self, table: str) -> list[int]:
        """Months registered in ``table``'s catalog partitions (metadata only)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        months = set()
        for row in rows:
            first = row[0].split("/")[0]
            months.add(int(first.split("=", 1)[1]))
        return sorted(months)

    def raw_partition_months(self) -> list[int]:
        return self.partition_months(self.raw_name)

    def curated_partition_months(self) -> list[int]:
        return self.partition_months(self.curated_name)

    # -- writes ---------------------------------------------------------------

    def _dynamic_overwrite(self, df: DataFrame, table: str) -> None:
        """Overwrite exactly the partitions present in ``df``.

        The session is switched to dynamic partition overwrite and left so:
        restoring the previous mode afterwards could race with another write
        in the same session and turn its partition overwrite into a
        whole-table one.  Dynamic mode never replaces more than static mode.
        """
        session = df.sparkSession
        key = "spark.sql.sources.partitionOverwriteMode"
        if (session.conf.get(key, "static") or "").lower() != "dynamic":
            session.conf.set(key, "dynamic")
        df.write.insertInto(table, overwrite=True)

    def _static_overwrite(self, df: DataFrame, table: str, spec: str, columns: list[str]) -> None:
        """Replace one partition by ``df`` (which may be empty) and register it."""
        session = df.sparkSession
        view = f"_ridelake_{uuid.uuid4().hex}"
        df.select(*columns).createOrReplaceTempView(view)
        try:
            session.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {view}")
        finally:
            session.catalog.dropTempView(view)

    def replace_files(self, rows: DataFrame, files: DataFrame) -> None:
        """Make the raw table hold ``rows`` for each file of ``files``.

        ``rows`` holds the 19 trip columns, ``dtref`` and ``src_file``;
        ``files`` (dtref, file_name) lists every file being replaced,
        including files whose new content has no rows.  Each (month, file)
        partition present in ``rows`` is overwritten.  The partition of a
        listed file without rows gets a mark in place of its earlier rows, so
        however many files landed empty, one more write clears them all.  All
        other partitions keep their rows.
        """
        def store(content: DataFrame) -> None:
            stored = content.withColumn("file_id", file_id_of(F.col("_file"))).select(*RAW_STORED)
            self._dynamic_overwrite(stored, self.raw_name)

        store(rows.withColumn("_file", F.col("src_file")))
        # Only the column that names the file is read again.
        present = rows.select(F.col("src_file").alias("file_name")).distinct()
        empty = files.join(present, "file_name", "left_anti")
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields if f.name != "dtref"]
        store(empty.select(*nothing, "dtref", F.col("file_name").alias("_file")))

    def forget_files(self, names: DataFrame, months: Iterable[int]) -> None:
        """Drop the record of which landing ``names`` (file_name) of ``months`` hold."""
        state = self.file_state(months).checkpoint(eager=True)
        left = state.join(names, "file_name", "left_anti").select(*state.columns)
        self._dynamic_overwrite(left, self.files_name)
        for month in sorted({r[0] for r in state.select("dtref").distinct().collect()} - {r[0] for r in left.select("dtref").distinct().collect()}):
            self._static_overwrite(state.limit(0), self.files_name, f"dtref={month}", state.columns[:-1])

    def write_curated(
        self, rides: DataFrame, months: Iterable[int], mode: str = "overwrite"
    ) -> list[int]:
        """Write rides of ``months`` into the curated table; returns the months.

        ``overwrite`` of one month replaces it with exactly the given rides
        (none leaves it empty).  ``overwrite`` of several months replaces
        each month that has rides; the caller empties those without (see
        :meth:`clear_curated`).  ``append``
        adds the rides to what the months hold, as an unguarded rerun does.
        Other months are never touched.
        """
        months = sorted({parse_month(m) for m in months})
        rides = rides.select(*RIDE_NAMES)
        if mode == "append":
            rides.where(F.col("dtref").isin(months)).write.insertInto(self.curated_name)
            return months
        if mode != "overwrite":
            raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
        if len(months) == 1:
            month = months[0]
            one = rides.where(F.col("dtref") == F.lit(month))
            self._static_overwrite(one, self.curated_name, f"dtref={month}", RIDE_NAMES[:-1])
            return months
        # Rebalance by month before writing: each task then writes one or
        # few months, and adaptive execution sizes the tasks, so a big
        # month is split and small months are packed instead of every task
        # writing a small file for every month.
        chosen = rides.where(F.col("dtref").isin(months))
        self._dynamic_overwrite(chosen.hint("rebalance", "dtref"), self.curated_name)
        return months

    def point_curated(self, places: dict[int, str]) -> None:
        """Let readers find each month's rides in its given folder, one month after the other."""
        for month, location in sorted(places.items()):
            make_folder(self.spark, location)  # a month without rides has none yet
            spec = f"PARTITION (dtref={parse_month(month)})"
            self.spark.sql(f"ALTER TABLE {self.curated_name} ADD IF NOT EXISTS {spec} LOCATION {_quote(location)}")
            self.spark.sql(f"ALTER TABLE {self.curated_name} {spec} SET LOCATION {_quote(location)}")

    def clear_curated(self, months: Iterable[int]) -> None:
        """Empty the listed curated months that exist."""
        existing = set(self.curated_partition_months())
        nothing = self.spark.createDataFrame([], self.curated().schema)
        for month in sorted({parse_month(m) for m in months} & existing):
            self._static_overwrite(nothing, self.curated_name, f"dtref={month}", RIDE_NAMES[:-1])
