"""A lake that is kept and used again, files that arrive broken, months without rides.

All landings, files and trip values are made up for the tests; broken files are
broken on purpose.
"""

import datetime as dt
import io
import os
import subprocess
import sys
import time
import uuid

import pytest
from pyarrow import fs
from ridelake.plans.ingest import ingest_landings
from ridelake.plans.lake import Lake
from ridelake.sources.bus_log import object_keys
from tests.test_lake import BUCKET, DECLARED, DELIVERY, _trip

AGAIN = """
import sys
from pyspark.sql import SparkSession
from ridelake.plans.curate import curate_months
from ridelake.plans.ingest import ingest_landings
from ridelake.plans.lake import Lake
from tests.test_lake import BUCKET, DECLARED, DELIVERY, _trip
import datetime as dt

root, work = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", work).config("spark.sql.shuffle.partitions", "2").getOrCreate())
spark.sparkContext.setCheckpointDir(work)
lake = Lake(spark, root, "kept_").create()
before = lake.raw().count(), lake.curated().count(), lake.ingest_log().count()
landing = [(2, BUCKET, "yellow_tripdata/b_2023-05.parquet", dt.datetime(2023, 8, 1), 10)]
trips = spark.createDataFrame([_trip(2, 2, 20.0)], DECLARED)
action = ingest_landings(lake, spark.createDataFrame(landing, DELIVERY), [trips]).first().action
curate_months(lake, [202305])
print("SEEN", *before, action, *sorted(r.vendorid for r in lake.curated().collect()))
"""


def _deliveries(spark, *names):
    rows = [(i, BUCKET, f"yellow_tripdata/{name}", dt.datetime(2023, 7, i), 10) for i, name in enumerate(names, 1)]
    return spark.createDataFrame(rows, DELIVERY)


def test_a_replayed_batch_reports_the_same_statuses(spark):
    lake = Lake.fresh(spark, "t_same_status")
    trips = spark.createDataFrame([_trip(1, 1, 10.0), _trip(2, 1, 10.0)], DECLARED)
    landings = _deliveries(spark, "a_2023-05.parquet", "b_2023-05.parquet", "a_2023-06.parquet")

    def statuses():
        return sorted(map(tuple, ingest_landings(lake, landings, [trips], batch_id="b1").collect()))

    first = statuses()
    assert [r[8] for r in first] == ["created", "updated", "created"]
    assert statuses() == first
    later = ingest_landings(lake, landings, [trips], batch_id="b2").collect()
    assert {r.action for r in later} == {"updated"}
    assert statuses() == first


class Reset(io.BytesIO):
    """A source whose connection is reset after its first bytes."""

    def read(self, size=-1):
        if self.tell():
            raise ConnectionResetError("connection reset")
        return super().read(3)


def test_only_a_lone_json_object_has_keys(spark):
    bodies = ['{"a":1}', ' {"a":{"b":"}"}} ', '{"a":1} tail', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}', "{'a':1}", "[1]", "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    keys = rows.select("i", object_keys(rows["body"]).alias("keys")).orderBy("i").collect()
    assert [r["keys"] for r in keys] == [["a"], ["a"]] + [None] * 9


def test_the_wave_boundary_ignores_the_session_time_zone(spark, scratch):
    from ridelake.jobs import SECOND_WAVE_FROM
    from pyspark.sql import functions as F

    zone = spark.conf.get("spark.sql.session.timeZone")
    landed = spark.createDataFrame([(dt.datetime(2024, 6, 30, 20, 30),)], "landed_at timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert landed.where(F.col("landed_at") < F.lit(SECOND_WAVE_FROM).cast("timestamp_ntz")).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
