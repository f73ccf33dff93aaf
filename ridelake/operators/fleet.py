"""How many rides are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.joins import join_small
from ridelake.schemas import RIDE_NAMES


def peak_rides_by_day(rides: DataFrame) -> DataFrame:
    """Each day's busiest moment: rides begun that day, the most under way at once, and when first.

    A ride is under way from its pickup up to, but not at, its dropoff.  Rides
    without both times, or with a dropoff not after the pickup, are left out; a
    ride stored under two months counts once.

    The number under way is a running sum over pickups and dropoffs.  It is taken
    over days, over the minutes of each day and over the moments of each minute,
    so that no task has to pass over more than one of these at a time.
    """
    timed = rides.select(*[c for c in RIDE_NAMES if c != "dtref"]).where("tpep_dropoff_datetime > tpep_pickup_datetime").distinct()
    events = timed.select(
        F.explode(
            F.array(
                F.struct(F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("n"), F.lit(1).alias("begun")),
                F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.lit(-1).alias("n"), F.lit(0).alias("begun")),
                # Rides of earlier days count from midnight on.
                F.struct(F.to_date("tpep_pickup_datetime").cast("timestamp_ntz").alias("at"), F.lit(0).alias("n"), F.lit(0).alias("begun")),
            )
        ).alias("event")
    ).select("event.*")
    moments = (
        events.groupBy("at")
        .agg(F.sum("n").alias("n"), F.sum("begun").alias("begun"))
        .select(F.to_date("at").alias("day"), (F.hour("at") * 60 + F.minute("at")).alias("minute"), "at", "n", "begun")
        .checkpoint(eager=True)
    )
    minutes = moments.groupBy("day", "minute").agg(F.sum("n").alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    # One row per day.
    days = minutes.groupBy("day").agg(F.sum("n").alias("n")).select(
        "day", F.coalesce(F.sum("n").over(Window.orderBy("day").rowsBetween(*earlier)), F.lit(0)).alias("before_day")
    )
    in_day = F.coalesce(F.sum("n").over(Window.partitionBy("day").orderBy("minute").rowsBetween(*earlier)), F.lit(0))
    before = minutes.withColumn("in_day", in_day).join(days, "day").select("day", "minute", (F.col("before_day") + F.col("in_day")).alias("before"))
    so_far = Window.partitionBy("day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = join_small(moments, before, ["day", "minute"]).withColumn("under_way", F.col("before") + F.sum("n").over(so_far))
    busiest = F.min(F.struct((-F.col("under_way")).alias("less"), "at")).alias("busiest")
    return (
        under_way.groupBy("day")
        .agg(F.sum("begun").alias("rides"), busiest)
        .where("rides > 0")
        .select("day", "rides", (-F.col("busiest.less")).alias("peak"), F.col("busiest.at").alias("peak_at"))
    )
