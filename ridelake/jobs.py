"""Runnable jobs of the lake, one per question or load step.

Every job takes a Spark session and the folder holding the input tables
(``deliveries``, ``trip_rows``, ``trip_rows_legacy``, ``arrival_log``,
``catalog_events``, ``fetch_manifest``, ``fetch_replies`` as
``<name>.parquet``) and returns a DataFrame.  Jobs that load tables build a fresh lake under
``spark.checkpoint.dir`` and return what they read back from it; questions
about rides are answered straight from the inputs in one Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import deliveries as landing
from ridelake.operators import reports
from ridelake.operators.conform import conform_trips
from ridelake.operators.expected import expected_totals as _expected_totals
from ridelake.operators.fleet import peak_rides_by_day as _peak_rides
from ridelake.operators.history import monthly_totals_history as _totals_history
from ridelake.operators.landing_keys import plan_landing_keys as _plan_landing_keys
from ridelake.operators.rides import curated_rides, dedup_rides as _dedup, project_rides as _project
from ridelake.operators.rides import ride_changes as _ride_changes
from ridelake.operators.routing import match_arrival_events as _match
from ridelake.operators.routing import route_arrivals as _route
from ridelake.operators.routing import route_partition_events as _route_partitions
from ridelake.plans import curate
from ridelake.plans.arrivals import ingest_from_arrivals as _ingest_from_arrivals, missed_landings as _missed
from ridelake.plans.downloads import LandingArea, ingest_writes
from ridelake.plans.drift import schema_drift
from ridelake.plans.fetch import fetch_to_landing as _fetch
from ridelake.plans.ingest import ID_FILTER_MAX, ingest_landings, ingest_raw as _ingest_raw, raw_rows
from ridelake.plans.lake import Lake
from ridelake.plans.publish import publish_months, stage_months
from ridelake.plans.repair import resend_missed, roll_back, rows_by_month
from ridelake.plans.storage import run_folder
from ridelake.sources import LakeSources

# Month asked about by the month-level questions and load checks.
REPORT_MONTH = 202305
# Landings before this instant form the first wave of an upsert.
SECOND_WAVE_FROM = "2024-07-01 00:00:00"
# Trips from this month on are judged by those of the months before.
JUDGED_FROM = 202407
# Month curated again after the second wave of a kept lake.
RECURATED_MONTH = 202403


def _raw_inputs(spark: SparkSession, data_dir: str, month: int | None = None) -> DataFrame:
    """What the raw table holds, of one month or all, computed from the inputs without writing.

    The landings of one month are few: their ids go to the trip-row scan, which
    then skips the row groups of all other months.
    """
    src = LakeSources(spark, data_dir)
    current = landing.current_deliveries(src.deliveries())
    if month is None:
        return raw_rows(src.trip_layouts(), current)
    current = current.where(F.col("dtref") == month)
    ids = [r[0] for r in current.select("delivery_id").limit(ID_FILTER_MAX + 1).collect()]
    return raw_rows(src.trip_layouts(), current, ids if len(ids) <= ID_FILTER_MAX else None)


def _rides(spark: SparkSession, data_dir: str, month: int | None = None) -> DataFrame:
    return curated_rides(_raw_inputs(spark, data_dir, month))


def _loaded_lake(spark: SparkSession, data_dir: str, name: str) -> Lake:
    src = LakeSources(spark, data_dir)
    lake = Lake.fresh(spark, name)
    _ingest_raw(lake, src.deliveries(), src.trip_layouts())
    return lake


# -- landed files ---------------------------------------------------------------


def assign_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month partition of every landed file, NULL when its name has none."""
    return landing.assign_partition(LakeSources(spark, data_dir).deliveries())


def current_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file name of the watched prefix, the landing the raw table holds."""
    return landing.current_deliveries(LakeSources(spark, data_dir).deliveries())


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of ingesting every landing of the watched prefix."""
    return landing.ingest_status(LakeSources(spark, data_dir).deliveries())


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows of the older layout conformed to the declared schema."""
    return conform_trips(LakeSources(spark, data_dir).trip_rows_legacy())


# -- raw table -------------------------------------------------------------------


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every current landed file into a new raw table and read it back."""
    return _loaded_lake(spark, data_dir, "ingest_raw").raw()


def scan_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """One month of the raw table, read through partition pruning."""
    return _loaded_lake(spark, data_dir, "scan_partition").scan_partition(REPORT_MONTH)


def raw_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (month, file) of the raw table, to validate a load."""
    lake = _loaded_lake(spark, data_dir, "raw_inventory")
    return reports.raw_partition_inventory(lake.raw())


def upsert_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a first wave of landings, merge the second, report touched months."""
    src = LakeSources(spark, data_dir)
    deliveries = src.deliveries()
    lake = Lake.fresh(spark, "upsert")
    first = F.col("landed_at") < F.lit(SECOND_WAVE_FROM).cast("timestamp_ntz")
    ingest_landings(lake, deliveries.where(first), src.trip_layouts())
    second = ingest_landings(lake, deliveries.where(~first), src.trip_layouts())
    touched = (
        second.where(F.col("status") == 200)
        .groupBy("dtref")
        .agg(F.max(F.col("action") == F.lit("created")).alias("_created"))
    )
    after = lake.raw().groupBy("dtref").agg(
        F.countDistinct("src_file").alias("files"), F.count(F.lit(1)).alias("rows")
    )
    return touched.join(after, "dtref", "left").select(
        "dtref",
        F.when(F.col("_created"), F.lit("created")).otherwise(F.lit("updated")).alias("action"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def recurate_kept_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and curate a first wave; reopen the stored lake, merge the second wave, curate one month again."""
    root, namespace = run_folder(spark, "kept_lake")
    first = F.col("landed_at") < F.lit(SECOND_WAVE_FROM).cast("timestamp_ntz")
    src = LakeSources(spark, data_dir)
    lake = Lake(spark, root, namespace).create()
    ingest_landings(lake, src.deliveries().where(first), src.trip_layouts())
    curate.curate_all_months(lake)
    # Another namespace: nothing the first lake left in the catalog is known to the second.
    again = Lake(spark, root, f"{namespace}again_").create()
    ingest_landings(again, src.deliveries().where(~first), src.trip_layouts())
    curate.curate_partition(again, RECURATED_MONTH)
    return Lake(spark, root, f"{namespace}read_").create().curated()


def publish_recurated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers of the curated table find before, during and after months are curated again."""
    src = LakeSources(spark, data_dir)
    deliveries = src.deliveries()
    lake = Lake.fresh(spark, "publish")
    first = F.col("landed_at") < F.lit(SECOND_WAVE_FROM).cast("timestamp_ntz")
    ingest_landings(lake, deliveries.where(first), src.trip_layouts())
    curate.curate_all_months(lake)
    ingest_landings(lake, deliveries.where(~first), src.trip_layouts())

    def as_read(moment: str) -> DataFrame:
        return reports.rides_by_month(lake.curated()).select(F.lit(moment).alias("moment"), "*").checkpoint(eager=True)

    found = as_read("before")
    months = landing.eligible(deliveries.where(~first)).select("dtref").distinct().collect()
    staged = stage_months(lake, [r[0] for r in months])
    found = found.unionByName(as_read("written"))
    publish_months(lake, staged)
    return found.unionByName(as_read("after"))


def roll_back_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two waves, take the second back, and compare the months concerned before and after."""
    src = LakeSources(spark, data_dir)
    first = F.col("landed_at") < F.lit(SECOND_WAVE_FROM).cast("timestamp_ntz")
    good, bad = src.deliveries().where(first), src.deliveries().where(~first)
    lake = _loaded_lake(spark, data_dir, "roll_back")
    curate.curate_all_months(lake)
    counts = [rows_by_month(lake.raw(), "raw_rows_before"), rows_by_month(lake.curated(), "rides_before")]
    roll_back(lake, bad, good, src.trip_layouts())
    counts += [rows_by_month(lake.raw(), "raw_rows_after"), rows_by_month(lake.curated(), "rides_after")]
    found = landing.eligible(bad).select("dtref").distinct()
    for count in counts:
        found = found.join(count, "dtref", "left")
    return found.fillna(0).select("dtref", "raw_rows_before", "raw_rows_after", "rides_before", "rides_after")


# -- rides ----------------------------------------------------------------------


def project_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows projected and cast to the curated columns, repeats kept."""
    return _project(_raw_inputs(spark, data_dir))


def dedup_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated rides: distinct projected raw rows."""
    return _dedup(_project(_raw_inputs(spark, data_dir)))


def curate_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate one month into the curated table and read that month back."""
    lake = _loaded_lake(spark, data_dir, "curate_partition")
    curate.curate_partition(lake, REPORT_MONTH)
    return lake.curated().where(F.col("dtref") == REPORT_MONTH)


def curate_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the curated table from every raw month and read it back."""
    lake = _loaded_lake(spark, data_dir, "curate_all")
    curate.curate_all_months(lake)
    return lake.curated()


def write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then overwrite one month again: nothing doubles or goes missing."""
    lake = _loaded_lake(spark, data_dir, "write_curated")
    curate.curate_all_months(lake)
    curate.curate_partition(lake, REPORT_MONTH, mode="overwrite")
    return lake.curated()


def write_curated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then append one month again, doubling it as an unguarded rerun does."""
    lake = _loaded_lake(spark, data_dir, "write_append")
    curate.curate_all_months(lake)
    curate.curate_partition(lake, REPORT_MONTH, mode="append")
    return lake.curated()


# -- questions ----------------------------------------------------------------


def avg_total_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total amount per ride for each month."""
    return reports.avg_total_by_month(_rides(spark, data_dir))


def monthly_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean total of the month right after each landed file."""
    src = LakeSources(spark, data_dir)
    return _totals_history(src.deliveries(), src.trip_layouts())


def avg_passengers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers per ride by pickup hour, for the report month."""
    return reports.avg_passengers_by_hour(_rides(spark, data_dir, REPORT_MONTH), REPORT_MONTH)


def avg_passengers_by_month_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passengers per ride by pickup hour, for every month at once."""
    return reports.avg_passengers_by_month_hour(_rides(spark, data_dir))


def preview_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten curated rides of the report month, as a load check."""
    return reports.preview_partition(_rides(spark, data_dir, REPORT_MONTH), REPORT_MONTH, 10)


def curated_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per month after a backfill, beside the raw files and rows they came from."""
    lake = _loaded_lake(spark, data_dir, "curated_inventory")
    curate.curate_all_months(lake)
    return reports.curated_partition_inventory(lake.raw(), lake.curated())


def ride_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that the second wave of landings added or removed."""
    src = LakeSources(spark, data_dir)
    deliveries = src.deliveries()
    first = deliveries.where(F.col("landed_at") < F.lit(SECOND_WAVE_FROM).cast("timestamp_ntz"))
    before = landing.current_deliveries(first).withColumn("before", F.lit(True))
    after = landing.current_deliveries(deliveries).withColumn("after", F.lit(True))
    files = before.join(after.select("delivery_id", "after"), "delivery_id", "full").select(
        "delivery_id", F.coalesce("before", F.lit(False)).alias("before"), F.coalesce("after", F.lit(False)).alias("after")
    )
    chosen = landing.with_partition(deliveries).join(files, "delivery_id")
    return _ride_changes(raw_rows(src.trip_layouts(), chosen, keep=("before", "after")))


def reconcile_raw_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows against curated rides per month."""
    return reports.reconcile_raw_curated(_project(_raw_inputs(spark, data_dir)))


def curated_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rides without passengers, with zero passengers, refunds, odd durations."""
    return reports.curated_month_profile(_rides(spark, data_dir))


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file name: days from the end of its month to its first and current landing."""
    return landing.landing_lag(LakeSources(spark, data_dir).deliveries())


def peak_rides_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most rides under way at once on each day, to see how large a fleet the city needs."""
    return _peak_rides(_rides(spark, data_dir))


def expected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each later trip should have cost, learned from earlier months, to find mistaken charges."""
    raw = _raw_inputs(spark, data_dir)
    month = F.col("dtref")
    return _expected_totals(raw.where(month < JUDGED_FROM), raw.where(month >= JUDGED_FROM)).select(
        "dtref", "src_file", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount", "expected_total"
    )


def out_of_month_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per month whose pickup is missing or in another month."""
    return reports.out_of_month_rides(_rides(spark, data_dir))


# -- bus log, catalog log, downloads ----------------------------------------------


def match_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-created events of the watched prefix in the bus log."""
    return _match(LakeSources(spark, data_dir).arrival_log())


def route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests from the bus log, incomplete ones rejected by name."""
    return _route(LakeSources(spark, data_dir).arrival_log())


def missed_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that the event-driven flow never ingested, or holds another landing of."""
    src = LakeSources(spark, data_dir)
    return _missed(src.arrival_log(), src.deliveries())


def repair_missed_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send again what the event-driven flow missed; rides and mean total of its months before and after."""
    src = LakeSources(spark, data_dir)
    lake = Lake.fresh(spark, "repair")
    _ingest_from_arrivals(lake, src.arrival_log(), src.deliveries(), src.trip_layouts())
    curate.curate_all_months(lake)

    def as_read(moment: str) -> DataFrame:
        months = reports.rides_by_month(lake.curated())
        return months.select("dtref", F.col("rides").alias(f"rides_{moment}"), F.col("media_total_mes").alias(f"media_{moment}")).checkpoint()

    before = as_read("before")
    missed = resend_missed(lake, src.arrival_log(), src.deliveries(), src.trip_layouts())
    resent = missed.groupBy("dtref").agg(F.count(F.lit(1)).alias("resent"))
    found = resent.join(before, "dtref", "left").join(as_read("after"), "dtref", "left")
    return found.fillna(0, ["rides_before", "rides_after"]).select(
        "dtref", "resent", "rides_before", "rides_after", "media_before", "media_after"
    )


def ingest_from_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the files routed bus-log requests name; read the raw table back."""
    src = LakeSources(spark, data_dir)
    lake = Lake.fresh(spark, "from_arrivals")
    _ingest_from_arrivals(lake, src.arrival_log(), src.deliveries(), src.trip_layouts())
    return lake.raw()


def monthly_totals_from_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-driven flow end to end: route, ingest, curate, then average per month."""
    src = LakeSources(spark, data_dir)
    lake = Lake.fresh(spark, "arrival_totals")
    _ingest_from_arrivals(lake, src.arrival_log(), src.deliveries(), src.trip_layouts())
    curate.curate_all_months(lake)
    return reports.avg_total_by_month(lake.curated())


def route_partition_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw months the catalog reports as created."""
    return _route_partitions(LakeSources(spark, data_dir).catalog_events())


def curate_from_catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate exactly the months named by partition-created events."""
    src = LakeSources(spark, data_dir)
    lake = _loaded_lake(spark, data_dir, "catalog_curate")
    months = [r["dtref"] for r in _route_partitions(src.catalog_events()).select("dtref").collect()]
    curate.curate_months(lake, months)
    return lake.curated()


def plan_landing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing bucket and key of every download request."""
    plan = _plan_landing_keys(LakeSources(spark, data_dir).fetch_manifest())
    return plan.select("request_id", "status", "bucket", "landing_key")


def fetch_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every manifest URL into a fresh landing folder; one status row per request."""
    lake = Lake.fresh(spark, "fetch")
    return _fetch(LakeSources(spark, data_dir).fetch_manifest(), f"{lake.root}/landing")


def monthly_totals_from_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download flow end to end: fetch, land, ingest, curate, then load figures and average per month."""
    src = LakeSources(spark, data_dir)
    lake = Lake.fresh(spark, "download_totals")
    area = LandingArea(spark, f"{lake.root}/landing")
    area.fetch(src.fetch_manifest(), "all", src.fetch_replies())
    ingest_writes(lake, area.requests())
    curate.curate_all_months(lake)
    return reports.monthly_load(lake.raw(), lake.curated())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where downloaded trip files depart from the declared schema, and the values lost by it."""
    src = LakeSources(spark, data_dir)
    area = LandingArea(spark, f"{run_folder(spark, 'drift')[0]}")
    area.fetch(src.fetch_manifest(), "all", src.fetch_replies())
    return schema_drift(area.requests().where("status = 200"))
