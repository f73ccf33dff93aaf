"""From URL to raw table with real files: fetch into a landing folder, then
ingest the folder (batch and stream).  Trip values are made up for the test."""

import datetime as dt
import os
import shutil
import time
import uuid

from pyspark.sql import functions as F
from ridelake.plans.lake import Lake
from ridelake.streaming import start_landing_stream

MANIFEST = "request_id bigint, url string, workload string, bucket string, requested_at timestamp_ntz"
T0 = dt.datetime(2023, 5, 1, 8, 0)


def _declared(spark, n, vendor=1):
    rows = [(vendor, T0, T0, 1.5, 1.0, 1.0, "N", 161, 1, 1, 10.0, 0.0, 0.5, float(i), 0.0, 1.0, 10.0 + i, 2.5, 0.0)
            for i in range(n)]
    return spark.createDataFrame(
        rows,
        "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string, "
        "pulocationid int, dolocationid int, payment_type int, fare_amount double, extra double, mta_tax double, "
        "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
        "congestion_surcharge double, airport_fee double",
    )


def _legacy(spark, n):
    rows = [(2, T0, T0, 2, 1.0, 1.0, "N", 2**40 if i == 0 else 7, 1, 1, 5.0, 0.0, 0.5, 0.0, 0.0, 1.0, 5.0, 2.5, 1.25)
            for i in range(n)]
    return spark.createDataFrame(
        rows,
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count int, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
        "PULocationID bigint, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double, Airport_fee double",
    )


def _one_file(df, folder, name):
    staging = f"{folder}/_stage_{uuid.uuid4().hex}"
    df.coalesce(1).write.parquet(staging)
    part = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.move(os.path.join(staging, part), os.path.join(folder, name))
    shutil.rmtree(staging)


def _raw(lake):
    return sorted((r.src_file, r.dtref, r.vendorid, r.pulocationid is None) for r in lake.raw().collect())


def test_landing_stream_survives_restart(spark, scratch):
    landing = f"{scratch}/stream_landing_{uuid.uuid4().hex[:6]}"
    folder = f"{landing}/trip-landing-3f9a2c/yellow_tripdata"
    lake = Lake.fresh(spark, "t_folder_stream")
    checkpoint = f"{lake.root}/_checkpoints/landing"
    _one_file(_declared(spark, 2), folder, "yellow_tripdata_2023-05.parquet")
    os.makedirs(f"{landing}/trip-landing-3f9a2c/other", exist_ok=True)
    query = start_landing_stream(spark, landing, lake, checkpoint, available_now=True, max_files=1)
    query.awaitTermination()
    assert lake.raw().count() == 2

    time.sleep(1.1)
    _one_file(_legacy(spark, 3), f"{folder}/redo", "yellow_tripdata_2023-05.parquet")
    _one_file(_declared(spark, 1), folder, "yellow_tripdata_2023-07.parquet")
    query = start_landing_stream(spark, landing, lake, checkpoint, available_now=True, max_files=1)
    query.awaitTermination()
    rows = lake.raw().groupBy("dtref").agg(F.count(F.lit(1)).alias("n")).orderBy("dtref").collect()
    assert [tuple(r) for r in rows] == [(202305, 3), (202307, 1)]
