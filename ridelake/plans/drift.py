"""Where landed trip files depart from the declared schema.

Ingest conforms every file without a word: columns it does not know are left out
and values that do not fit become null.  This report says which files are
concerned and how many values are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.conform import convert, resolve
from ridelake.plans.landed import decoded_file_path, file_footers, same_file
from ridelake.schemas import TRIP_SCHEMA

COLUMNS = (
    "request_id bigint, found_name string, found_type string, declared_name string, declared_type string, "
    "rows bigint, filled bigint, lost bigint"
)


def _departures(rows: DataFrame) -> list[tuple]:
    """Names and types (found, then declared) of columns that differ, with conditions for filled and lost values."""
    found, known = [], set()
    for declared in TRIP_SCHEMA.fields:
        wanted = (declared.name, declared.dataType.simpleString())
        name = resolve(rows, declared.name)
        if name is None:
            found.append((None, None, *wanted, F.lit(False), F.lit(False)))
            continue
        known.add(name)
        field = rows.schema[name]
        if (name, field.dataType) != (declared.name, declared.dataType):
            filled = F.col(f"`{name}`").isNotNull()
            lost = filled & convert(rows, name, declared.dataType).isNull()
            found.append((name, field.dataType.simpleString(), *wanted, filled, lost))
    for field in rows.schema.fields:
        if field.name not in known:
            filled = F.col("`" + field.name.replace("`", "``") + "`").isNotNull()
            found.append((field.name, field.dataType.simpleString(), None, None, filled, filled))
    return found


def schema_drift(writes: DataFrame) -> DataFrame:
    """One row per landed file and column that is spelled otherwise, has another type, is undeclared or is missing.

    ``writes`` has request_id and path of landed files; those that are not whole
    Parquet are left out.  ``rows`` are the file's rows, ``filled`` the column's
    values that are not null and ``lost`` those that the raw table cannot hold.
    Files of one layout are read together, by one scan.
    """
    # A session that tells upper from lower case reads files with names that differ in nothing else.
    spark = writes.sparkSession.newSession()
    spark.conf.set("spark.sql.caseSensitive", "true")
    footers = file_footers(writes.select("path")).where("layout is not null")
    files = writes.select("request_id", "path").join(footers, "path").checkpoint(eager=True)
    report = spark.createDataFrame([], COLUMNS)
    for (layout,) in files.select("layout").distinct().collect():
        listed = [(r.request_id, r.path) for r in files.where(F.col("layout") == layout).select("request_id", "path").collect()]
        rows = spark.read.parquet(*(path for _, path in listed))
        departures = _departures(rows)
        if not departures:
            continue
        counts = [
            F.count(F.when(condition, 1)).alias(f"{name}{i}")
            for i, (*_, filled, lost) in enumerate(departures)
            for name, condition in (("filled", filled), ("lost", lost))
        ]
        per_file = rows.groupBy(same_file(decoded_file_path()).alias("path")).agg(F.count(F.lit(1)).alias("rows"), *counts)
        names = ("found_name", "found_type", "declared_name", "declared_type")
        columns = F.array(
            *[
                F.struct(
                    *(F.lit(v).cast("string").alias(k) for k, v in zip(names, described, strict=True)),
                    F.col(f"filled{i}").alias("filled"), F.col(f"lost{i}").alias("lost"),
                )
                for i, (*described, _, _) in enumerate(departures)
            ]
        )
        asked = spark.createDataFrame(listed, "request_id bigint, path string").withColumn("path", same_file(F.col("path")))
        # A file without rows is in no group but still has its columns.
        found = asked.join(per_file, "path", "left").fillna(0)
        described = found.select("request_id", "rows", F.explode(columns).alias("column")).select("request_id", "column.*", "rows")
        report = report.unionByName(described)
    return report
