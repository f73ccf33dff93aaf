"""Expected totals: held-out error, and rows with odd values."""

import math

from pyspark.sql import functions as F

from ridelake import jobs
from ridelake.operators.expected import expected_totals
from ridelake.sources import LakeSources
from tests.conftest import data_root
from tests.test_lake import DECLARED, _trip


def test_estimates_are_far_better_than_the_overall_median(spark):
    folder = f"{data_root()}/sf0.01"
    raw = jobs.ingest_raw(spark, folder)
    rows = jobs.expected_totals(spark, folder)
    assert rows.count() == raw.where("dtref >= 202407").count()
    assert rows.where("expected_total is null or isnan(expected_total)").count() == 0
    sound = F.col("total_amount").between(0.001, 1e300)
    median = raw.where("dtref < 202407").where(sound).agg(F.percentile("total_amount", 0.5)).first()[0]
    error, plain = rows.where(sound).agg(
        F.percentile(F.abs(F.col("total_amount") - F.col("expected_total")), 0.5),
        F.percentile(F.abs(F.col("total_amount") - median), 0.5),
    ).first()
    assert error < 0.4 * plain, (error, plain)


def test_odd_trips_get_an_estimate_that_charges_do_not_change(spark):
    # Trips made up for the test.
    columns = LakeSources(spark, f"{data_root()}/sf0.001").trip_rows().columns
    earlier = spark.createDataFrame([_trip(1, 1, t) for t in (9.0, 10.0, 11.0, -5.0, math.nan, math.inf, None)], DECLARED)
    blank = (2, *[None] * (len(columns) - 1))
    far = list(_trip(2, 1, 500.0))
    far[columns.index("trip_distance")] = math.inf
    later = spark.createDataFrame([blank, tuple(far), _trip(2, 1, 1.0), _trip(2, 1, 999.0)], DECLARED)
    assert [r.expected_total for r in expected_totals(earlier, later).collect()] == [10.0] * 4
    assert {r.expected_total for r in expected_totals(earlier.limit(0), later).collect()} == {None}
