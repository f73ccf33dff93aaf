"""Landed files: month assignment, eligibility, current landing per file name
and the ingest outcome of every landing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.config import DEFAULT, LakeConfig
from ridelake.functions import file_name_of, month_of_file_name
from ridelake.operators.joins import join_small

# Order of landings: latest landed_at wins, then the greatest object key (in
# code-point order, which is Spark's binary string order), then the greatest
# delivery id.
LANDING_ORDER = ("landed_at", "object_key", "delivery_id")


def with_partition(deliveries: DataFrame) -> DataFrame:
    """Add ``file_name`` (key after its last '/') and its month ``dtref``.

    Only the file name counts: folders never give a month.  ``dtref`` is
    NULL for a name without a ``YYYY-MM``; ingest rejects such files.
    """
    name = file_name_of(F.col("object_key"))
    return deliveries.withColumn("file_name", name).withColumn(
        "dtref", month_of_file_name(F.col("file_name"))
    )


def assign_partition(deliveries: DataFrame) -> DataFrame:
    """One row per landing: ``delivery_id, file_name, dtref``."""
    return with_partition(deliveries).select("delivery_id", "file_name", "dtref")


def watched(deliveries: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Landings in the landing bucket under the watched prefix (exact text)."""
    return deliveries.where(
        (F.col("bucket") == F.lit(config.landing_bucket))
        & F.col("object_key").startswith(config.watched_prefix)
    )


def eligible(deliveries: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Watched landings whose file name carries a month, with file_name and dtref."""
    return with_partition(watched(deliveries, config)).where(F.col("dtref").isNotNull())


def latest_per_file(landings: DataFrame, order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """The current landing of each file name among ``landings``: the last one by ``order``.

    ``landings`` needs file_name, dtref and the landing-order columns.  The
    pick is a max over a struct, so it aggregates map-side and a file name
    landed many times never gathers its landings into one task.  Columns:
    file_name, dtref, delivery_id, object_key, landed_at, deliveries.
    """
    columns = dict.fromkeys([*order, *LANDING_ORDER])
    best = F.max(F.struct(*[F.col(c) for c in columns])).alias("_best")
    return (
        landings.groupBy("file_name")
        .agg(best, F.count(F.lit(1)).alias("deliveries"))
        .select(
            "file_name",
            month_of_file_name(F.col("file_name")).alias("dtref"),
            F.col("_best.delivery_id").alias("delivery_id"),
            F.col("_best.object_key").alias("object_key"),
            F.col("_best.landed_at").alias("landed_at"),
            "deliveries",
        )
    )


def current_deliveries(deliveries: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """For each eligible file name, the landing the raw table must hold."""
    return latest_per_file(eligible(deliveries, config))


def ingest_status(deliveries: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """Outcome of ingesting every watched landing, in landing order.

    status 500 quarantines a file without a month in its name; otherwise
    200 with destination ``dtref=<month>/<file name>``.  action is
    'created' for the first accepted landing of a month (landed_at, then
    object_key, then delivery_id) and 'updated' for later ones.  current
    tells whether the landing is its file name's current one.
    """
    seen = with_partition(watched(deliveries, config))
    accepted = seen.where(F.col("dtref").isNotNull())
    first_of_month = accepted.groupBy("dtref").agg(
        F.min(F.struct(*[F.col(c) for c in LANDING_ORDER])).getField("delivery_id").alias("_first_id")
    )
    current = latest_per_file(accepted).select(
        F.col("delivery_id"), F.lit(True).alias("_current")
    )
    ok = F.col("dtref").isNotNull()
    out = join_small(seen, first_of_month, "dtref", "left")
    out = join_small(out, current, "delivery_id", "left")
    return out.select(
        "delivery_id",
        "file_name",
        "dtref",
        F.when(ok, F.lit(200)).otherwise(F.lit(500)).alias("status"),
        F.when(ok, F.concat(F.lit("dtref="), F.col("dtref").cast("string"), F.lit("/"), F.col("file_name"))).alias(
            "destination"
        ),
        F.when(ok & (F.col("delivery_id") == F.col("_first_id")), F.lit("created"))
        .when(ok, F.lit("updated"))
        .alias("action"),
        F.coalesce(F.col("_current"), F.lit(False)).alias("current"),
    )


def landing_lag(deliveries: DataFrame, config: LakeConfig = DEFAULT) -> DataFrame:
    """How late each file name of the watched prefix landed, and was last corrected.

    One row per eligible file name: its month, first and current landing
    times, the number of landings, and the whole days from the end of the
    month to the first and to the current landing.  A month that is not a
    calendar month (such as 202313) has NULL lags.
    """
    accepted = eligible(deliveries, config)
    per_file = accepted.groupBy("file_name").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max(F.struct(*[F.col(c) for c in LANDING_ORDER])).getField("landed_at").alias("current_landed_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    dtref = month_of_file_name(F.col("file_name"))
    month = dtref % 100
    month_end = F.when(
        (month >= 1) & (month <= 12),
        F.add_months(F.make_date((dtref / 100).cast("int"), month, F.lit(1)), 1),
    )
    return per_file.select(
        "file_name",
        dtref.alias("dtref"),
        "first_landed_at",
        "current_landed_at",
        "deliveries",
        F.datediff(F.to_date("first_landed_at"), month_end).alias("days_to_first"),
        F.datediff(F.to_date("current_landed_at"), month_end).alias("days_to_current"),
    )
