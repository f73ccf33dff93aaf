"""A log of ingested files that is compacted while others follow it.

Every micro-batch of an ingest stream adds its status rows as one small part.
After ``every`` parts they are copied into one larger part, after ``every`` of
those into one larger still, so the log of n batches has about
``2 * every * log(n)`` parts.  Parts of each size live in a ring of ``2 * every``
places: a part is only overwritten ``every`` parts after its copy was made, which
leaves readers that long to finish, and no row is ever without a part that holds it.

A follower reads the parts as a file stream.  It meets a row again in every copy,
and may miss a part that was overwritten before it got there, whose copy is still
ahead of it; so it writes each row the first time it sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.storage import make_folder

STATUS_COLUMNS = (
    "delivery_id bigint, bucket string, object_key string, landed_at timestamp_ntz, file_name string, "
    "dtref int, status int, destination string, action string, current boolean, batch_id string"
)
STORED = f"{STATUS_COLUMNS}, batch bigint, size int, place int"
ROW = ["batch", "delivery_id"]


def _replace(rows: DataFrame, folder: str, *partitions: str) -> None:
    """Overwrite exactly the partitions that ``rows`` holds."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(folder)


class StatusLog:
    """Status rows of one ingest stream under ``folder``; ``every`` parts are merged at a time."""

    def __init__(self, spark: SparkSession, folder: str, every: int = 10) -> None:
        if every < 2:
            raise ValueError(f"every must be at least 2, not {every}")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.every = every
        make_folder(spark, self.folder)

    def with_session(self, spark: SparkSession) -> "StatusLog":
        return StatusLog(spark, self.folder, self.every)

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(self.folder)

    def read(self) -> DataFrame:
        """Every status row once, with the number of its batch."""
        return self._parts().drop("size", "place").dropDuplicates(ROW)

    def add(self, status: DataFrame, batch: int) -> None:
        """Store the status rows of a batch; the stream's batches are numbered from 0.

        Adding a batch again replaces its rows, and repeats the same copies.
        """
        size, width = 0, 1
        while batch and batch % (width * self.every) == 0:
            size, width = size + 1, width * self.every
            self._merge(size, batch // width - 1, width)
        part = status.withColumns({"batch": F.lit(batch).cast("long"), "size": F.lit(0), "place": F.lit(batch % (2 * self.every))})
        _replace(part.coalesce(1), self.folder, "size", "place")

    def _merge(self, size: int, number: int, width: int) -> None:
        """Copy the parts that make up part ``number`` of ``size``, which spans ``width`` batches."""
        spanned = F.col("batch").between(number * width, (number + 1) * width - 1)
        rows = self._parts().where((F.col("size") == size - 1) & spanned)
        merged = rows.withColumns({"size": F.lit(size), "place": F.lit(number % (2 * self.every))})
        _replace(merged.hint("rebalance"), self.folder, "size", "place")

    def follow(self, spark: SparkSession, max_parts: int | None = None) -> DataFrame:
        """The status rows as a stream, from the first one; rows may come more than once."""
        # A follower may be stopped for long: parts of any age count.
        reader = spark.readStream.schema(STORED).option("ignoreMissingFiles", "true").option("maxFileAge", "36500d")
        if max_parts:
            reader = reader.option("maxFilesPerTrigger", max_parts)
        return reader.parquet(self.folder).drop("size", "place")


class FollowedRows:
    """What a follower has written under ``folder``: each row of the log once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        make_folder(spark, self.folder)

    def read(self) -> DataFrame:
        return self._written().drop("batch", "written_in")

    def _written(self) -> DataFrame:
        return self.spark.read.schema(f"{STATUS_COLUMNS}, batch bigint, written_in bigint").parquet(self.folder)

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Write those of ``rows`` that no earlier epoch wrote; an epoch that runs again replaces its own."""
        rows = rows.dropDuplicates(ROW).checkpoint(eager=True)
        first, last = rows.agg(F.min("batch"), F.max("batch")).first()
        if first is None:
            return
        # Only the batches that came again are looked up.
        earlier = self._written().where((F.col("written_in") < epoch) & F.col("batch").between(first, last))
        new = rows.join(earlier.select(*ROW), ROW, "left_anti").select(*rows.columns)
        _replace(new.withColumn("written_in", F.lit(epoch).cast("long")).coalesce(1), self.folder, "written_in")
