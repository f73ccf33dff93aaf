"""Mix documents to target shares of several groupings at once.

Iterative proportional fitting (raking) scales the tokens of each combination
of source, language and topic until their sums match a target for every source,
every language and every topic.  Documents are then sampled at rates in
proportion to their combination's scale, so that the sample has the wanted size
and the wanted shares.  A rate above 1 means that the sample holds a document
several times; a sample without repeats meets the targets only as far as no rate
must exceed 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import documents, keep
from ridelake.operators.joins import join_small

NO_VALUE = "(none)"  # stands for a missing source, language or topic
EVENNESS = 0.7  # target shares are current shares to this power: below 1, small groups gain
KEEP_SHARE = 0.8  # tokens of the sample, as a share of all
ROUNDS = 30
CLOSE_ENOUGH = 1e-3  # largest relative distance from a target at which raking stops


def topic(text: Column) -> Column:
    """What a text mostly is: a table, contact data, a text with a licence notice, or prose."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.contains("@"), "contact")
        .when(text.rlike("(?i)licen[sc]e"), "licensed")
        .otherwise("prose")
    )


def even_targets(cells: DataFrame, column: str, power: float = EVENNESS) -> DataFrame:
    """Target share of each value of ``column``: its share of the tokens to a power (columns column, target)."""
    sums = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    total = sums.agg(F.sum("size").alias("all"))
    return sums.join(F.broadcast(total)).select(column, (F.col("size") / F.col("all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with weight: shares of the whole that meet the targets of every column.

    ``cells`` has tokens for each combination of the columns in ``targets``;
    each target table has a column's values and their target shares.  Values
    without a target get weight 0.  Where no weights can meet all targets, the
    last column's are met and the others come close.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column, target in targets.items():
        fitted = fitted.join(target.withColumnRenamed("target", f"target_{column}"), column, "left").fillna(0.0, f"target_{column}")
    fitted = keep(fitted, "cells")
    for _ in range(ROUNDS):
        off = []
        for column in targets:
            sums = fitted.groupBy(column).agg(F.sum("weight").alias("sum"))
            goal = F.col(f"target_{column}")
            fitted = fitted.join(sums, column).withColumn(f"off_{column}", F.abs(F.col("sum") - goal) / F.greatest(goal, F.lit(1e-12)))
            fitted = fitted.withColumn("weight", F.when(F.col("sum") > 0, F.col("weight") * goal / F.col("sum")).otherwise(0.0)).drop("sum")
            off.append(F.when(goal > 0, F.col(f"off_{column}")))
        fitted = keep(fitted.withColumn("off", F.coalesce(F.array_max(F.array(*off)), F.lit(0.0))).drop(*(f"off_{c}" for c in targets)), "cells")
        if (fitted.agg(F.max("off")).first()[0] or 0.0) <= CLOSE_ENOUGH:
            break
        fitted = fitted.drop("off")
    return fitted.select(*cells.columns, "weight")


def probabilities(cells: DataFrame, keep_share: float = KEEP_SHARE) -> DataFrame:
    """``cells`` with the probability of each of its documents, for a sample of ``keep_share`` of the tokens.

    Probabilities follow weight over tokens.  What combinations at probability
    1 cannot give is shared among the others until none exceeds 1.
    """
    wanted = keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    rate, full = F.col("weight") / F.col("tokens"), None
    scale = 0.0
    while True:
        capped = rate * scale >= 1
        sums = cells.where("tokens > 0").agg(
            F.coalesce(F.sum(F.when(capped, F.col("tokens"))), F.lit(0)), F.sum(F.when(~capped, F.col("weight"))), F.count(F.when(capped, 1))
        ).first()
        if sums[2] == full or not sums[1]:
            break
        full, scale = sums[2], max(scale, (wanted - sums[0]) / sums[1])
    chance = F.when(F.col("tokens") > 0, F.least(F.lit(1.0), rate * scale)).otherwise(keep_share)
    return cells.withColumn("probability", chance)


def rates(cells: DataFrame, keep_share: float = KEEP_SHARE) -> DataFrame:
    """``cells`` with rate: how often, on average, a sample of ``keep_share`` of the tokens holds each document."""
    sums = cells.where("tokens > 0").agg(F.sum("tokens"), F.sum("weight")).first()
    scale = keep_share * (sums[0] or 0) / (sums[1] or 1.0)
    return cells.withColumn("rate", F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens") * scale).otherwise(keep_share))


def mix(
    docs: DataFrame,
    groupings: dict[str, Column],
    targets: dict[str, DataFrame] | None = None,
    text_col: str = "text",
    keep_share: float = KEEP_SHARE,
    repeat: bool = False,
) -> DataFrame:
    """A sample of ``docs`` whose tokens meet target shares, with tokens, probability and copies.

    Each row of the sample counts ``copies`` times.  With ``repeat`` documents of
    groups that are too small for their target count more than once, and all
    targets are met; without it copies is 1 and such groups stay below theirs.
    ``write_out`` turns copies into rows.

    ``groupings`` names the groupings and gives each one's value per document;
    a missing value is a group of its own.  Without ``targets`` the current
    shares are made more even.  A token is a run of characters other than white
    space; documents without one are kept with probability ``keep_share``.  The
    choice depends on a document's content alone, so repeated rows stay or go
    together and a second run picks the same documents.  Columns of ``docs``
    named tokens, probability or copies are replaced.
    """
    kept = [c for c in docs.columns if c not in ("tokens", "probability", "copies")]
    values = {name: F.coalesce(value.cast("string"), F.lit(NO_VALUE)) for name, value in groupings.items()}
    tokens = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), tokens.alias("tokens"), *(v.alias(n) for n, v in values.items())
    )
    names = list(groupings)
    cells = keep(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "cells")
    targets = targets or {name: even_targets(cells, name) for name in names}
    raked = rake(cells, targets)
    chances = rates(raked, keep_share) if repeat else probabilities(raked, keep_share).withColumnRenamed("probability", "rate")
    drawn = F.pmod(F.xxhash64("row"), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor("rate") + (drawn < F.col("rate") - F.floor("rate")).cast("long")
    sample = join_small(rows, chances.select(*names, "rate"), names).withColumn("copies", copies).where("copies > 0")
    return sample.select("row.*", "tokens", F.least(F.lit(1.0), "rate").alias("probability"), "copies")


def write_out(sample: DataFrame) -> DataFrame:
    """``sample`` with each row as often as its copies say, without that column."""
    return sample.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copy", "copies")


def document_groupings() -> dict[str, Column]:
    return {"by_source": F.col("source"), "by_lang": F.col("lang"), "by_topic": topic(F.coalesce("text", F.lit("")))}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled to more even shares of source, language and topic; those of small groups repeat."""
    sample = mix(documents(spark, folder), document_groupings(), repeat=True)
    return write_out(sample.select("doc_id", "source", "lang", "tokens", "probability", "copies"))
