"""Published answers that follow every landing without recomputing whole months.

When files are replaced, only rides of their old or new rows can enter or leave
a month.  They are compared with the rides of the month's other files; what is
left are the rides that come or go, and each adds to or takes from the sums of
its month and pickup hour.

Differences are stored before the raw table changes.  So a batch that broke off
and runs again finds them, however far it came.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import round_half_up
from ridelake.functions.totals import mean_total, total_sums
from ridelake.operators.joins import BROADCAST_MAX_ROWS, join_small
from ridelake.operators.rides import changed_rides, project_rides
from ridelake.plans.ingest import ingest_landings
from ridelake.plans.lake import Lake
from ridelake.plans.storage import folder_exists, write_once
from ridelake.schemas import RIDE_NAMES

GROUP = ("dtref", "pickup_hour")
COLUMNS = "pickup_hour int, rides bigint, avg_passengers double, media_total_mes double, dtref int"


def _ride_hash():
    """Equal for equal rides: adding zero makes minus zero plain zero."""
    return F.xxhash64(*[F.col(c) + 0.0 if c == "total_amount" else F.col(c) for c in RIDE_NAMES])


class MonthlyAnswers:
    """Mean total per month and mean passengers per pickup hour, kept beside a lake."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.changes_location = f"{lake.root}/sot/monthly_answer_changes"
        self.location = f"{lake.root}/sot/monthly_answers"

    def with_session(self, spark) -> MonthlyAnswers:
        return MonthlyAnswers(self.lake.with_session(spark))

    def read(self) -> DataFrame:
        """One row per month and pickup hour with rides; the month's mean total is on each of its rows."""
        spark = self.lake.spark
        if not folder_exists(spark, self.location):
            return spark.createDataFrame([], COLUMNS).select(*GROUP, "rides", "avg_passengers", "media_total_mes")
        stored = spark.read.schema(COLUMNS).parquet(self.location)
        return stored.where("rides > 0").select(*GROUP, "rides", "avg_passengers", "media_total_mes")

    def ingest(self, landings: DataFrame, layouts: Sequence[DataFrame], batch_id: str) -> None:
        """Ingest a batch of landings and bring the answers up to date."""
        changes = f"{self.changes_location}/batch={batch_id}"
        ingest_landings(self.lake, landings, layouts, batch_id, before_write=lambda files, rows: self._note(files, rows, changes))
        if folder_exists(self.lake.spark, changes):
            self._update([r[0] for r in self.lake.spark.read.parquet(changes).select("dtref").distinct().collect()])

    def _note(self, files: DataFrame, rows: DataFrame, location: str) -> None:
        """Store what replacing ``files`` by ``rows`` changes, unless an earlier attempt did."""
        if folder_exists(self.lake.spark, f"{location}/_SUCCESS"):
            return
        months = [r[0] for r in files.select("dtref").distinct().collect()]
        replaced = files.select(F.col("file_name").alias("src_file"), F.lit(True).alias("replaced"))
        held = join_small(self.lake.raw_months_with_files(months), replaced, "src_file", "left")
        held = held.withColumns({"before": F.lit(True), "after": F.col("replaced").isNull()})
        old = project_rides(held, "before", "after")
        new = project_rides(rows.withColumns({"before": F.lit(False), "after": F.lit(True)}), "before", "after")
        touched = rows.count()
        if touched <= BROADCAST_MAX_ROWS:
            touched += held.where("replaced").count()
        if touched <= BROADCAST_MAX_ROWS:
            # So few rides go to where the months are read.  More would be shuffled together with
            # the months to find them there, which comparing both at once does as well.
            hashes = old.where(~F.col("after")).unionByName(new).select(_ride_hash().alias("ride")).distinct()
            old = join_small(old.withColumn("ride", _ride_hash()), hashes, "ride", "left_semi", small_rows=touched).drop("ride")
        changed = changed_rides(old.unionByName(new)).withColumn("n", F.when(F.col("change") == "added", 1).otherwise(-1))
        n, passengers = F.col("n"), F.col("passenger_count").cast("long")
        sums = {
            "rides": n,
            "counted": F.when(passengers.isNotNull(), n),
            "passengers": n * passengers,
            **total_sums(n, F.col("total_amount")),
        }
        hour = F.hour("tpep_pickup_datetime").alias("pickup_hour")
        differences = changed.groupBy("dtref", hour).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(k) for k, c in sums.items()))
        write_once(differences, location)

    def _update(self, months: list[int]) -> None:
        """Add up all differences of the ``months`` and store their answers anew."""
        spark = self.lake.spark
        changes = spark.read.parquet(self.changes_location).where(F.col("dtref").isin(months))
        total_names = ["priced", "total", "upward", "downward", "unknown"]
        sums = changes.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in ("rides", "counted", "passengers", *total_names)))
        month = Window.partitionBy("dtref")
        answers = sums.withColumns({c: F.sum(c).over(month) for c in total_names}).select(
            "pickup_hour", "rides",
            F.when(F.col("counted") > 0, round_half_up(F.col("passengers") / F.col("counted"), 2)).alias("avg_passengers"),
            mean_total().alias("media_total_mes"), "dtref",
        )
        writer = answers.coalesce(1).write.partitionBy("dtref").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.location)
