"""How the monthly answers changed as files landed.

A landed file holds a month's rows from its landing until the next landing of
the same file name.  Counting landings within a month gives each ride the steps
from which and up to which some file holds it.  A ride then changes the month's
totals only where it appears or vanishes, so all states of a month follow from
one pass over its rows, however many landings there were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.totals import mean_total, total_sums
from ridelake.operators.conform import conform_trips
from ridelake.operators.deliveries import LANDING_ORDER, eligible
from ridelake.operators.joins import join_small
from ridelake.operators.rides import project_rides
from ridelake.schemas import RIDE_NAMES

STILL_HELD = 2**31 - 1  # step at which a current landing ends


def landing_steps(deliveries: DataFrame) -> DataFrame:
    """Eligible landings with the steps of their month at which they begin and cease to be current."""
    order = [F.col(c) for c in LANDING_ORDER]
    step = F.row_number().over(Window.partitionBy("dtref").orderBy(*order))
    until = F.lead("step").over(Window.partitionBy("file_name").orderBy(*order))
    return eligible(deliveries).withColumn("step", step).withColumn("until", F.coalesce(until, F.lit(STILL_HELD)))


def join_spans(spans: Column) -> Column:
    """Ascending (step, until) structs with those joined that meet or overlap."""

    def add(joined: Column, span: Column) -> Column:
        last = F.element_at(joined, -1)
        longer = F.struct(last["step"].alias("step"), F.greatest(last["until"], span["until"]).alias("until"))
        meets = (F.size(joined) > 0) & (F.try_element_at(joined, F.lit(-1))["until"] >= span["step"])
        return F.when(meets, F.concat(F.slice(joined, 1, F.size(joined) - 1), F.array(longer))).otherwise(
            F.concat(joined, F.array(span))
        )

    return F.aggregate(spans, F.filter(spans, lambda _: F.lit(False)), add)


def monthly_totals_history(deliveries: DataFrame, layouts: Sequence[DataFrame]) -> DataFrame:
    """Rides and mean total of a landing's month right after each landing.

    One row per landing that the raw table takes in: delivery_id, landed_at,
    dtref, rides and media_total_mes (null without totals).  A landing without
    rows can lower the number of rides, even to 0.
    """
    landings = landing_steps(deliveries).select("delivery_id", "landed_at", "dtref", "step", "until").checkpoint(eager=True)
    spans = landings.select("delivery_id", "dtref", "step", "until")
    parts = [
        project_rides(join_small(conform_trips(layout), spans, "delivery_id"), "step", "until") for layout in layouts
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    held = rows.groupBy(*RIDE_NAMES).agg(F.sort_array(F.collect_set(F.struct("step", "until"))).alias("spans"))
    rides = held.select("dtref", "total_amount", F.explode(join_spans(F.col("spans"))).alias("span"))
    change = F.explode(
        F.array(
            F.struct(F.col("span.step").alias("step"), F.lit(1).alias("n")),
            F.struct(F.col("span.until").alias("step"), F.lit(-1).alias("n")),
        )
    )
    changes = rides.select("dtref", "total_amount", change.alias("change")).select("dtref", "total_amount", "change.*")
    sums = {"rides": F.col("n"), **total_sums(F.col("n"), F.col("total_amount"))}
    by_step = changes.groupBy("dtref", "step").agg(*(F.sum(c).alias(name) for name, c in sums.items()))
    # From here on there is one row per landing.
    so_far = Window.partitionBy("dtref").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = landings.join(by_step, ["dtref", "step"], "left").select(
        "delivery_id", "landed_at", "dtref", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in sums)
    )
    return states.select("delivery_id", "landed_at", "dtref", F.col("rides").cast("long").alias("rides"), mean_total().alias("media_total_mes"))
