"""Routing of bus-log and catalog-log bodies.  All bodies are made up for the tests."""

import datetime as dt
import json

from ridelake.operators.routing import match_arrival_events, route_arrivals, route_partition_events

LOG = "log_id bigint, received_at timestamp_ntz, body string"
T = dt.datetime(2024, 1, 1)


def _event(key, bucket="trip-landing-3f9a2c", source="aws.s3", kind="Object Created", time="2024-01-01T10:20:30Z"):
    return json.dumps(
        {"id": "e1", "time": time, "source": source, "detail-type": kind,
         "detail": {"bucket": {"name": bucket}, "object": {"key": key}}}
    )


def test_match_and_route_events(spark):
    rows = [
        (1, T, _event("yellow_tripdata/2023/yellow_tripdata_2023-05.parquet")),
        (2, T, _event("yellow_tripdata/yellow_tripdata_2023-05.parquet")),  # same event again
        (3, T, _event("Yellow_Tripdata/yellow_tripdata_2023-05.parquet")),
        (4, T, _event("yellow_tripdata_backup/yellow_tripdata_2023-05.parquet")),
        (5, T, _event("yellow_tripdata/a.parquet", bucket="trip-archive")),
        (6, T, _event("yellow_tripdata/a.parquet", kind="Object Deleted")),
        (7, T, _event("yellow_tripdata/a.parquet", kind="object created")),
        (8, T, _event("yellow_tripdata/a.parquet", time="not a time")),
        (9, T, json.dumps({"source": "aws.s3"})),  # an event without detail: dropped
    ]
    log = spark.createDataFrame(rows, LOG)
    matched = {r.log_id: r for r in match_arrival_events(log).collect()}
    assert sorted(matched) == [1, 2, 8]
    assert matched[1].event_time == dt.datetime(2024, 1, 1, 10, 20, 30)
    assert matched[8].event_time is None
    routed = {r.log_id: r for r in route_arrivals(log).collect()}
    assert sorted(routed) == [1, 2, 8]
    r = routed[1]
    assert (r.status, r.src_prefix, r.src_filename, r.source_key) == (
        200, "yellow_tripdata/2023", "yellow_tripdata_2023-05.parquet",
        "yellow_tripdata/2023/yellow_tripdata_2023-05.parquet")
    assert (r.dest_db, r.dest_table, r.partition_col) == ("sor", "tbsor_yellow_tripdata", "dtref")


def test_route_direct_requests(spark):
    full = {"src_bucket": "b", "src_key": "a/b/f.parquet", "dest_db": "sor", "dest_table": "t"}
    rows = [
        (1, T, json.dumps(full)),
        (2, T, json.dumps({**full, "src_filename": "g.parquet"})),
        (3, T, json.dumps({**full, "src_key": "f.parquet"})),
        (4, T, json.dumps({**full, "src_key": "", "dest_table": None, "src_prefix": "p", "src_filename": "f"})),
        (5, T, json.dumps({**full, "partition_col": ""})),
        (6, T, None),
        (7, T, ""),
        (8, T, '{"src_bucket": "b", "src_key": '),
        (9, T, "[1, 2]"),
    ]
    log = spark.createDataFrame(rows, LOG)
    got = {r.log_id: r for r in route_arrivals(log).collect()}
    assert got[1].source_key == "a/b/f.parquet" and got[1].partition_col == "dtref"
    assert (got[2].src_prefix, got[2].source_key) == ("a/b", "a/b/g.parquet")
    assert (got[3].src_prefix, got[3].source_key) == ("", "f.parquet")
    assert (got[4].status, got[4].missing, got[4].source_key) == (400, "src_key, dest_table", None)
    assert got[5].partition_col == "dtref" and got[5].status == 200
    everything = "src_bucket, src_key, dest_db, dest_table, partition_col".replace(", partition_col", "")
    for i in (6, 7, 8, 9):
        assert (got[i].status, got[i].missing) == (400, everything)


def test_route_partition_events(spark):
    def body(db="sor", table="tbsor_yellow_tripdata", change="CreatePartition", parts=("202301",)):
        return json.dumps({"source": "aws.glue", "detail-type": "Glue Data Catalog Table State Change",
                           "detail": {"databaseName": db, "tableName": table, "typeOfChange": change,
                                      "changedPartitions": list(parts)}})

    rows = [
        (1, dt.datetime(2024, 1, 1), body()),
        (2, dt.datetime(2024, 1, 2), body()),  # repeated event counts again
        (3, dt.datetime(2024, 1, 3), body(change="BatchCreatePartition", parts=("202302", "202302", "2023-03", "", "2023041"))),
        (4, T, body(db="sandbox")),
        (5, T, body(table="TBSOR_YELLOW_TRIPDATA")),
        (6, T, body(change="UpdatePartition", parts=("202305",))),
        (7, T, None),
        (8, T, "{broken"),
    ]
    catalog = spark.createDataFrame(rows, "event_id bigint, received_at timestamp_ntz, body string")
    got = sorted(tuple(r) for r in route_partition_events(catalog).collect())
    assert got == [
        (202301, 2, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),
        (202302, 1, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3)),
    ]
