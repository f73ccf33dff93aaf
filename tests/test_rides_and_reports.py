"""Projection, deduplication and the questions, on hand-made rides."""

import datetime as dt
from ridelake.operators.rides import dedup_rides, project_rides

RAW = (
    "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, tip_amount double, total_amount double, dtref int"
)
T0 = dt.datetime(2023, 5, 3, 23, 30)
T1 = dt.datetime(2023, 5, 3, 23, 45)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_dedup_collapses_only_whole_row_copies(spark):
    rows = [
        (1, T0, T1, None, 1.0, 10.0, 202305),  # two equal rows with NULLs
        (1, T0, T1, None, 1.0, 10.0, 202305),
        (2, T0, T1, 1.0, 1.0, 12.0, 202305),  # differ in tip only
        (2, T0, T1, 1.75, 2.0, 12.0, 202305),  # and passengers truncate alike
        (2, T0, T1, 1.0, 1.0, 12.0, 202306),  # same trip in another month's file
        (3, None, None, 2.0, 0.0, -5.0, 202305),  # refund without pickup stays
    ]
    rides = dedup_rides(project_rides(_raw(spark, rows)))
    got = sorted(rides.collect(), key=lambda r: (r.vendorid, r.dtref))
    assert [(r.vendorid, r.passenger_count, r.dtref) for r in got] == [
        (1, None, 202305),
        (2, 1, 202305),
        (2, 1, 202306),
        (3, 2, 202305),
    ]


def test_project_keeps_every_row_and_column_order(spark):
    rows = [(1, T0, T1, 1.9, 0.0, 1.0, 202305), (1, T0, T1, 1.9, 0.0, 1.0, 202305)]
    projected = project_rides(_raw(spark, rows))
    assert projected.columns == [
        "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "total_amount", "dtref"
    ]
    assert projected.count() == 2
