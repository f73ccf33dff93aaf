"""Answers kept current by differences equal answers computed from the whole raw table."""

import pytest
from pyspark.sql import functions as F

from ridelake.operators.rides import curated_rides
from ridelake.plans import answers as answers_plan
from ridelake.plans.answers import MonthlyAnswers
from ridelake.plans.lake import Lake
from ridelake.sources import LakeSources
from tests.compare import assert_same_rows
from tests.conftest import data_root


def recomputed(lake):
    rides = curated_rides(lake.raw())
    months = rides.groupBy("dtref").agg(F.round(F.avg("total_amount"), 2).alias("media_total_mes"))
    hours = rides.groupBy("dtref", F.hour("tpep_pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("rides"), F.round(F.avg("passenger_count"), 2).alias("avg_passengers")
    )
    return hours.join(months, "dtref").collect()


@pytest.mark.parametrize("sent_rides", [answers_plan.BROADCAST_MAX_ROWS, 0])
def test_answers_fit_the_raw_table_after_every_batch(spark, monkeypatch, sent_rides):
    monkeypatch.setattr(answers_plan, "BROADCAST_MAX_ROWS", sent_rides)
    src = LakeSources(spark, f"{data_root()}/sf0.001")
    deliveries = src.deliveries().checkpoint()
    answers = MonthlyAnswers(Lake.fresh(spark, "t_answers"))
    assert answers.read().count() == 0
    cuts = [F.lit(t).cast("timestamp_ntz") for t in ("2000-01-01", "2023-10-01", "2024-06-01", "2100-01-01")]
    whole_write = Lake.replace_files
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        batch = deliveries.where((F.col("landed_at") >= start) & (F.col("landed_at") < end))
        if i == 1:

            def break_off(self, rows, files):
                whole_write(self, rows, files)
                raise RuntimeError("simulated loss after the rows were written")

            monkeypatch.setattr(Lake, "replace_files", break_off)
            with pytest.raises(RuntimeError):
                answers.ingest(batch, src.trip_layouts(), f"b{i}")
            monkeypatch.setattr(Lake, "replace_files", whole_write)
        answers.ingest(batch, src.trip_layouts(), f"b{i}")
        assert_same_rows(answers.read().collect(), recomputed(answers.lake), money_tol=0.01)


def test_rows_of_a_large_batch_are_compared_in_one_pass(spark, monkeypatch, scratch):
    monkeypatch.setattr(answers_plan, "BROADCAST_MAX_ROWS", 0, raising=False)
    trips = LakeSources(spark, f"{data_root()}/sf0.001").trip_rows().drop("delivery_id").limit(50)
    trips = trips.withColumns({"dtref": F.lit(202301), "src_file": F.lit("a_2023-01.parquet")}).checkpoint()
    files = spark.createDataFrame([(202301, "a_2023-01.parquet")], "dtref int, file_name string")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    answers = MonthlyAnswers(Lake.fresh(spark, "t_passes"))
    answers._note(files, trips.mapInArrow(count, trips.schema), f"{scratch}/passes")
    # Once to count them, once to compare them.
    assert read.value == 2 * trips.count()
