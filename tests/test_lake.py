"""Ingest, upsert and curation against a lake built from hand-made landings.

All landings, keys and trip values below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ridelake.plans.ingest import ingest_landings
from ridelake.plans.lake import Lake, parse_month
from ridelake.schemas import TRIP_NAMES, TRIP_SCHEMA

BUCKET = "trip-landing-3f9a2c"
DELIVERY = "delivery_id bigint, bucket string, object_key string, landed_at timestamp_ntz, size_bytes bigint"
DECLARED = (
    "delivery_id bigint, vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string, "
    "pulocationid int, dolocationid int, payment_type int, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, airport_fee double"
)
LEGACY = (
    "delivery_id bigint, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double"
)


def _t(day, hour=12):
    return dt.datetime(2023, 5, day, hour, 0)


def _trip(delivery, vendor, total, passengers=1.0, day=1):
    return (delivery, vendor, _t(day), _t(day, 13), passengers, 1.0, 1.0, "N", 161, 1, 1,
            total, 0.0, 0.5, 0.0, 0.0, 1.0, total, 2.5, 0.0)


def _legacy(delivery, vendor, total, passengers=1, pu=161):
    return (delivery, vendor, _t(2), _t(2, 13), passengers, 1.0, 1.0, "N", pu, 1, 1,
            total, 0.0, 0.5, 0.0, 0.0, 1.0, total, 2.5, 0.0)


@pytest.fixture
def landings(spark):
    deliveries = spark.createDataFrame(
        [
            (1, BUCKET, "yellow_tripdata/yellow_tripdata_2023-05.parquet", dt.datetime(2023, 7, 1), 10),
            (2, BUCKET, "yellow_tripdata/yellow_tripdata_2023-06.parquet", dt.datetime(2023, 8, 1), 10),
            (3, BUCKET, "yellow_tripdata/x/yellow_tripdata_2023-05.parquet", dt.datetime(2023, 9, 1), 10),
            (4, BUCKET, "yellow_tripdata/yellow_tripdata_2023-06.parquet", dt.datetime(2023, 10, 1), 10),
            (5, BUCKET, "yellow_tripdata/trips_202307.parquet", dt.datetime(2023, 10, 2), 10),
            (6, "other-bucket", "yellow_tripdata/yellow_tripdata_2023-07.parquet", dt.datetime(2023, 10, 3), 10),
            (7, BUCKET, "Yellow_Tripdata/yellow_tripdata_2023-07.parquet", dt.datetime(2023, 10, 4), 10),
            (8, BUCKET, "yellow_tripdata/yellow_tripdata_2023-05_b.parquet", dt.datetime(2023, 7, 2), 10),
        ],
        DELIVERY,
    )
    declared = spark.createDataFrame(
        [_trip(1, 1, 10.0), _trip(1, 1, 10.0), _trip(2, 2, 20.0), _trip(3, 3, 30.0), _trip(5, 5, 50.0),
         _trip(6, 6, 60.0), _trip(7, 7, 70.0), _trip(8, 8, 80.0, passengers=1.75)],
        DECLARED,
    )
    # Delivery 4 redelivers the June file empty; the legacy layout holds one
    # row with a location id outside the int range.
    legacy = spark.createDataFrame([_legacy(8, 8, 80.0, pu=2**40)], LEGACY)
    return deliveries, [declared, legacy]


def _raw_rows(lake):
    rows = [(r.src_file, r.vendorid, r.dtref, r.pulocationid) for r in lake.raw().collect()]
    return sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3] is None, r[3] or 0))


def test_ingest_keeps_current_landing_per_file_name(spark, landings):
    deliveries, layouts = landings
    lake = Lake.fresh(spark, "t_ingest")
    status = ingest_landings(lake, deliveries, layouts)
    assert _raw_rows(lake) == [
        ("yellow_tripdata_2023-05.parquet", 3, 202305, 161),
        ("yellow_tripdata_2023-05_b.parquet", 8, 202305, 161),
        ("yellow_tripdata_2023-05_b.parquet", 8, 202305, None),
    ]
    by_id = {r.delivery_id: r for r in status.collect()}
    assert set(by_id) == {1, 2, 3, 4, 5, 8}
    assert by_id[5].status == 500 and by_id[5].destination is None
    assert by_id[1].action == "created" and by_id[8].action == "updated"
    assert [by_id[i].current for i in (1, 2, 3, 4, 8)] == [False, False, True, True, True]
    # The empty June redelivery leaves its partition registered and empty.
    assert 202306 in lake.raw_partition_months()


def test_waves_replace_redelivered_files_only(spark, landings):
    deliveries, layouts = landings
    lake = Lake.fresh(spark, "t_waves")
    first = F.col("landed_at") < F.lit(dt.datetime(2023, 8, 15))
    ingest_landings(lake, deliveries.where(first), layouts)
    assert _raw_rows(lake)[0] == ("yellow_tripdata_2023-05.parquet", 1, 202305, 161)
    assert ("yellow_tripdata_2023-06.parquet", 2, 202306, 161) in _raw_rows(lake)
    ingest_landings(lake, deliveries.where(~first), layouts)
    once = _raw_rows(lake)
    # A late, older landing of a file name never replaces newer rows.
    ingest_landings(lake, deliveries.where(F.col("delivery_id") == 1), layouts)
    assert _raw_rows(lake) == once
    all_at_once = Lake.fresh(spark, "t_waves_ref")
    ingest_landings(all_at_once, deliveries, layouts)
    assert once == _raw_rows(all_at_once)


def test_replaying_a_batch_gives_the_same_table(spark, landings):
    deliveries, layouts = landings
    lake = Lake.fresh(spark, "t_replay")
    ingest_landings(lake, deliveries, layouts, batch_id="b1")
    before = _raw_rows(lake)
    ingest_landings(lake, deliveries, layouts, batch_id="b1")
    assert _raw_rows(lake) == before
    assert lake.ingest_log().where(F.col("batch_id") == "b1").count() == 6


def test_scan_partition_is_pruned(spark, landings):
    deliveries, layouts = landings
    lake = Lake.fresh(spark, "t_scan")
    ingest_landings(lake, deliveries, layouts)
    scan = lake.scan_partition("202305")
    assert scan.columns == TRIP_NAMES + ["dtref"]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dtref" in plan and "(dtref" in plan and "= 202305)" in plan
    assert scan.count() == 3


@pytest.mark.parametrize("bad", [None, "", "2023-05", "abc", 2023.5, True, "２０２３０５"])
def test_partition_value_must_be_an_integer(bad):
    with pytest.raises(ValueError):
        parse_month(bad)


def test_any_number_of_emptied_files_takes_the_same_number_of_jobs(spark):
    def jobs_to_empty(n: int) -> int:
        lake = Lake.fresh(spark, "t_empty")
        trips = spark.range(n).selectExpr("id AS total_amount", "concat('f', id, '_2023-05.parquet') AS src_file")
        rows = trips.select(
            *[F.col("total_amount").cast("double").alias(c) if c == "total_amount" else F.lit(None).cast(t).alias(c)
              for c, t in ((f.name, f.dataType) for f in TRIP_SCHEMA.fields)],
            F.lit(202305).alias("dtref"), "src_file",
        )
        files = rows.select("dtref", F.col("src_file").alias("file_name"))
        lake.replace_files(rows, files)
        assert lake.raw().count() == n
        group = f"empty-{n}"
        spark.sparkContext.setJobGroup(group, "empty files")
        lake.replace_files(rows.limit(0), files)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert lake.raw().count() == lake.scan_partition(202305).count() == 0
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_to_empty(60) == jobs_to_empty(2)
