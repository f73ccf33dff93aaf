"""Departures of landed files from the declared schema.  The files are made up for the test."""

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from ridelake.plans.drift import schema_drift
from ridelake.schemas import TRIP_SCHEMA

ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}


def declared(n=2):
    """A trip file in the declared layout, every value null."""
    return {f.name: pa.nulls(n, ARROW[f.dataType.simpleString()]) for f in TRIP_SCHEMA.fields}


def test_every_departure_is_reported_with_its_values(spark, scratch):
    folder = f"{scratch}/drift_{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    other = {k: v for k, v in declared().items() if k != "extra"}
    other["pulocationid"] = pa.array([7, 1 << 40])
    other["VendorID"] = pa.array([1, None])  # the exact spelling is there too
    other["fare_amount"] = pa.array(["12.5", "free"])
    other["tpep_pickup_datetime"] = pa.array([True, None])
    other["a `b`, c"] = pa.array([dt.date(2024, 1, 1), None])
    renamed = {("Airport_fee" if k == "airport_fee" else k): v for k, v in declared(0).items()}
    files = {1: declared(), 2: other, 3: renamed}
    for i, columns in files.items():
        pq.write_table(pa.table(columns), f"{folder}/{i}")
    with open(f"{folder}/4", "wb") as file:
        file.write(b"<html>")
    writes = spark.createDataFrame([(i, f"{folder}/{i}") for i in (1, 2, 3, 4)], "request_id long, path string")
    found = {(r.request_id, r.found_name, r.declared_name): tuple(r)[2:3] + tuple(r)[4:] for r in schema_drift(writes).collect()}
    assert found.pop((2, "tpep_pickup_datetime", "tpep_pickup_datetime"))[:4] == ("boolean", "timestamp_ntz", 2, 1)
    assert found == {
        (2, None, "extra"): (None, "double", 2, 0, 0),
        (2, "pulocationid", "pulocationid"): ("bigint", "int", 2, 2, 1),
        (2, "VendorID", None): ("bigint", None, 2, 1, 1),
        (2, "fare_amount", "fare_amount"): ("string", "double", 2, 2, 1),
        (2, "a `b`, c", None): ("date", None, 2, 1, 1),
        (3, "Airport_fee", "airport_fee"): ("double", "double", 0, 0, 0),
    }
