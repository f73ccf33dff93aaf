"""Physical plans keep the properties the lake relies on at scale."""

from ridelake import jobs
from ridelake.plans.ingest import ingest_raw, raw_rows
from ridelake.sources import LakeSources
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return f"{data_root()}/sf0.001"


def test_questions_read_only_needed_columns_and_never_shuffle_trip_rows(spark):
    plan = _plan(jobs.avg_total_by_month(spark, _folder()))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    trip_scans = [line for line in plan.splitlines() if "trip_rows.parquet" in line]
    assert trip_scans
    for line in trip_scans:
        schema = line[line.index("ReadSchema: ") :]
        assert "tip_amount" not in schema and "fare_amount" not in schema


def test_dedup_aggregates_before_its_shuffle(spark):
    plan = _plan(jobs.dedup_rides(spark, _folder()))
    exchange = plan.index("Exchange hashpartitioning")
    # A partial HashAggregate sits below (after, in the printed tree) the exchange.
    assert "HashAggregate" in plan[exchange:]
    assert "HashAggregate" in plan[:exchange]


def test_landing_picks_are_aggregates_not_windows(spark):
    for job in (jobs.current_deliveries, jobs.ingest_status, jobs.landing_lag):
        plan = _plan(job(spark, _folder()))
        assert "Window" not in plan


def test_questions_about_a_month_skip_other_months_rows(spark):
    for job in (jobs.avg_passengers_by_hour, jobs.preview_partition):
        scans = [line for line in _plan(job(spark, _folder())).splitlines() if "trip_rows" in line and "PushedFilters" in line]
        assert scans and all("In(delivery_id" in s or "EqualTo(delivery_id" in s for s in scans)


def test_long_file_names_are_joined_by_shuffle(spark):
    # 60 names of two million characters each are few rows, but too much to broadcast.
    files = spark.range(60).selectExpr("id AS delivery_id", "202305 AS dtref", "concat(id, repeat('x', 2000000)) AS file_name")
    layout = LakeSources(spark, _folder()).trip_rows()
    assert "BroadcastHashJoin" not in _plan(raw_rows([layout], files))
