"""Landed objects listed from a landing folder laid out as ``<bucket>/<key>``.

Listing reads file metadata only (path, modification time, length), never
file contents, so it is cheap however large the files are.  Files whose
name starts with '_' or '.' (downloads in progress) are not listed.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Columns of Spark's binaryFile source; only the metadata ones are selected,
# so file contents are never read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _root_path(landing_root: str) -> str:
    parsed = urlparse(landing_root)
    return (parsed.path if parsed.scheme else landing_root).rstrip("/")


def read_landing_listing(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landed file under ``landing_root`` (path, modificationTime, length)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_root)
        .select("path", "modificationTime", "length")
    )


def stream_landing_listing(spark: SparkSession, landing_root: str, max_files: int | None = None) -> DataFrame:
    """Files as they land under ``landing_root``, as a stream of metadata rows."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        # A file may carry the time of its original, however old.
        .option("maxFileAge", "36500d")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_root).select("path", "modificationTime", "length")


def landings_from_listing(listing: DataFrame, landing_root: str) -> DataFrame:
    """Listed files as landings: delivery_id, bucket, object_key, landed_at, size_bytes, path.

    The first folder under the root is the bucket and the rest of the path
    the object key.  A landing's id is a hash of its path and modification
    time, so a file rewritten in place is a new landing of the same key.
    """
    root = _root_path(landing_root) + "/"
    start = F.instr(F.col("path"), F.lit(root)) + F.lit(len(root))
    rel = F.col("path").substr(start, F.lit(1 << 30))
    return listing.select(
        F.xxhash64("path", "modificationTime").alias("delivery_id"),
        F.substring_index(rel, "/", 1).alias("bucket"),
        rel.substr(F.instr(rel, "/") + F.lit(1), F.lit(1 << 30)).alias("object_key"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("length").alias("size_bytes"),
        "path",
    )
