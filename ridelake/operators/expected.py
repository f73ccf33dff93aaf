"""What a trip should cost, judged by earlier trips like it.

Trips are sorted into classes by distance, way of payment (only card tips are
recorded), duration and tariff, from coarse to fine, and each class expects the median total of its earlier trips.  A trip gets
the estimate of its finest class that has enough of them.  All classes come from
one aggregation; there are so few that every task can hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import join_small

CLASSES = ("distance_class", "payment_class", "duration_class", "tariff_class")
LEAST_TRIPS = 5  # of a class that gives an estimate


def _step(value: Column, width: float, steps: int) -> Column:
    """Which of ``steps`` steps a value falls in; the last one is open; -1 for a null, NaN or negative one."""
    sound = (value >= 0) & ~F.isnan(value)
    return F.coalesce(F.when(sound, F.least(F.floor(value / width), F.lit(steps - 1))), F.lit(-1)).cast("int")


def with_classes(trips: DataFrame) -> DataFrame:
    """``trips`` with the number of their class at each level; no amount of money decides it."""
    # Whole seconds of zone-less times: the difference of both days and of both times of day.
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    seconds = sum(
        (unit(dropoff) - unit(pickup)) * size for unit, size in ((F.hour, 3600), (F.minute, 60), (F.second, 1))
    ) + F.datediff(F.to_date(dropoff), F.to_date(pickup)).cast("long") * 86_400
    return trips.withColumns(
        {
            "distance_class": _step(F.col("trip_distance"), 0.5, 120),
            "payment_class": _step(F.col("payment_type").cast("double"), 1, 10),
            "tariff_class": _step(F.col("ratecodeid"), 1, 100),
            "duration_class": _step(seconds.cast("double"), 300, 36),
        }
    )


def expected_totals(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``later`` raw rows, repeats kept, with expected_total learned from the ``earlier`` ones.

    Only earlier totals that are finite and above 0 count; without any the
    estimate is null.  Every later row gets one, however odd its values.
    """
    total = F.col("total_amount")
    sound = earlier.where((total > 0) & (total < float("inf")))
    medians = (
        with_classes(sound)
        .rollup(*CLASSES)
        .agg(F.percentile_approx("total_amount", 0.5).alias("median"), F.count(F.lit(1)).alias("trips"), F.grouping_id().alias("left_out"))
        .checkpoint(eager=True)
    )
    overall = medians.where(F.col("left_out") == 2 ** len(CLASSES) - 1).select("median").first()
    found = with_classes(later)
    for level in range(1, len(CLASSES) + 1):
        left_out = 2 ** (len(CLASSES) - level) - 1
        enough = medians.where((F.col("left_out") == left_out) & (F.col("trips") >= LEAST_TRIPS))
        found = join_small(found, enough.select(*CLASSES[:level], F.col("median").alias(f"median_{level}")), list(CLASSES[:level]), "left")
    finest_first = [F.col(f"median_{level}") for level in range(len(CLASSES), 0, -1)]
    estimate = F.coalesce(*finest_first, F.lit(overall[0] if overall else None).cast("double"))
    return found.select(*later.columns, estimate.alias("expected_total"))
