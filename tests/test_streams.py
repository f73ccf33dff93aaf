"""Streams replay a failed micro-batch to the same tables.  Landings and trip
rows are made up for the test."""

import datetime as dt
import uuid

import pytest
from pyspark.errors import StreamingQueryException

import ridelake.streaming.streams as streams
from ridelake.plans.ingest import ingest_landings
from ridelake.plans.lake import Lake
from ridelake.streaming import start_ingest_stream
from tests.test_lake import DECLARED, DELIVERY, _trip

BUCKET = "trip-landing-3f9a2c"


def _inputs(spark, scratch):
    folder = f"{scratch}/stream_in_{uuid.uuid4().hex[:8]}"
    deliveries = spark.createDataFrame(
        [
            (1, BUCKET, "yellow_tripdata/yellow_tripdata_2023-05.parquet", dt.datetime(2023, 7, 1), 10),
            (2, BUCKET, "yellow_tripdata/yellow_tripdata_2023-06.parquet", dt.datetime(2023, 8, 1), 10),
            (3, BUCKET, "yellow_tripdata/fix/yellow_tripdata_2023-05.parquet", dt.datetime(2023, 9, 1), 10),
        ],
        DELIVERY,
    )
    trips = spark.createDataFrame([_trip(1, 1, 10.0), _trip(2, 2, 20.0), _trip(3, 3, 30.0), _trip(3, 3, 31.0)], DECLARED)
    deliveries.repartition(1).write.parquet(f"{folder}/landings")
    return folder, deliveries, trips


def test_crashed_batch_is_replayed_to_the_same_table(spark, scratch, monkeypatch):
    folder, deliveries, trips = _inputs(spark, scratch)
    lake = Lake.fresh(spark, "t_crash")
    checkpoint = f"{lake.root}/_checkpoints/ingest"
    real = streams.ingest_landings
    calls = []

    def crash_after_writing(*args, **kwargs):
        calls.append(1)
        result = real(*args, **kwargs)
        if len(calls) == 1:
            raise RuntimeError("simulated loss after the tables were written")
        return result

    monkeypatch.setattr(streams, "ingest_landings", crash_after_writing)
    stream = spark.readStream.schema(deliveries.schema).parquet(f"{folder}/landings")
    query = start_ingest_stream(stream, lake, lambda s: [trips], checkpoint, available_now=True)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()

    query = start_ingest_stream(stream, lake, lambda s: [trips], checkpoint, available_now=True)
    query.awaitTermination()
    assert len(calls) == 2

    expected = Lake.fresh(spark, "t_crash_expected")
    ingest_landings(expected, deliveries, [trips])
    got = sorted((r.src_file, r.total_amount) for r in lake.raw().collect())
    assert got == sorted((r.src_file, r.total_amount) for r in expected.raw().collect())
    assert got == [("yellow_tripdata_2023-05.parquet", 30.0), ("yellow_tripdata_2023-05.parquet", 31.0),
                   ("yellow_tripdata_2023-06.parquet", 20.0)]
