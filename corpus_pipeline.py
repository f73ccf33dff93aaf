"""From raw documents to a training corpus, one stage at a time.

Every stage takes the documents that the one before it kept.  ``run`` writes
each stage's result to the cluster's shared folder and hands the stored rows to
the next, so a stage that fails or loses executors repeats only its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import benchmark_leaks, mixing, near_duplicates, personal_data, toxicity
from ridelake.llm.texts import documents, keep
from ridelake.operators.joins import join_small


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold; those without text stay."""
    model = toxicity.fit(toxicity.labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = toxicity.score_toxicity(docs, model)
    return scored.where(F.col("toxicity") < toxicity.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Documents are told apart by id and text, so a missing or repeated id does no
    harm; of rows that repeat both, one stays.
    """
    marks = {"text_hash": F.xxhash64("text"), "row_hash": F.hash("doc_id", "text")}
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), *(v.alias(k) for k, v in marks.items()))
    groups = near_duplicates.near_duplicates(docs.select("text", key.alias("row_key")), id_col="row_key")
    rows = groups.groupBy("row_key").agg(F.first("component_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    leaving = rows.where("row_key <> first or copies > 1").select(
        *(f"row_key.{k}" for k in marks), (F.col("row_key") == F.col("first")).alias("repeated")
    )
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *(v.alias(k) for k, v in marks.items()))
    marked = join_small(packed, keep(leaving, "leaving"), list(marks), "left")
    one_each = marked.where("repeated").dropDuplicates(list(marks))
    return marked.where("repeated is null").unionByName(one_each).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    tagger = personal_data.train(personal_data.labelled_windows(docs))
    redacted = personal_data.redact(docs, tagger)
    return redacted.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with more even shares of source, language and topic, where each document counts ``copies`` times."""
    return mixing.mix(docs, mixing.document_groupings(), repeat=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus made from the documents table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
