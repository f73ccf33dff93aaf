"""Raking to targets, and the sample it leads to."""

from pyspark.sql import functions as F

from ridelake.llm.mixing import mix, probabilities, rake, write_out


def test_weights_meet_every_target(spark):
    cells = spark.createDataFrame([("a", "en", 600), ("a", "de", 100), ("b", "en", 50), ("b", "de", 200), ("c", "en", 50)], "source string, lang string, tokens long")
    sources = spark.createDataFrame([("a", 0.4), ("b", 0.4), ("c", 0.2)], "source string, target double")
    langs = spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, target double")
    fitted = rake(cells, {"source": sources, "lang": langs})
    for column, expected in (("source", {"a": 0.4, "b": 0.4, "c": 0.2}), ("lang", {"en": 0.5, "de": 0.5})):
        sums = {r[0]: r[1] for r in fitted.groupBy(column).agg(F.sum("weight")).collect()}
        assert all(abs(sums[k] - v) < 2e-3 for k, v in expected.items())
    chances = probabilities(fitted, 0.7).collect()
    assert all(0 <= r.probability <= 1 for r in chances)
    assert abs(sum(r.probability * r.tokens for r in chances) - 700) < 1


def test_sample_meets_the_targets(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three four").alias("text"),
        F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"),
    )
    targets = {"by_source": spark.createDataFrame([("small", 0.3), ("large", 0.7)], "by_source string, target double")}
    rows = {r.source: r["count"] for r in mix(docs, {"by_source": F.col("source")}, targets, keep_share=0.3).groupBy("source").count().collect()}
    assert abs(rows["small"] - 1_800) < 100 and abs(rows["large"] - 4_200) < 250


def test_small_groups_repeat_until_every_target_is_met(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("one two three "), "id").alias("text"),
        F.when(F.col("id") % 20 == 0, "small").otherwise("large").alias("source"), F.when(F.col("id") % 3 == 0, "de").otherwise("en").alias("lang"),
    )
    targets = {
        "by_source": spark.createDataFrame([("small", 0.3), ("large", 0.7)], "by_source string, target double"),
        "by_lang": spark.createDataFrame([("de", 0.5), ("en", 0.5)], "by_lang string, target double"),
    }
    rows = write_out(mix(docs, {"by_source": F.col("source"), "by_lang": F.col("lang")}, targets, keep_share=0.8, repeat=True))
    n, small, german = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("source") == "small", 1)), F.count(F.when(F.col("lang") == "de", 1))).first()
    assert abs(n - 16_000) < 400 and abs(small / n - 0.3) < 0.02 and abs(german / n - 0.5) < 0.02


def test_odd_documents(odd_documents, no_documents):
    groupings = {"by_source": F.col("source"), "by_lang": F.col("lang")}
    rows = mix(odd_documents, groupings, keep_share=1.0).collect()
    assert len(rows) == 10 and {r.doc_id: r.tokens for r in rows}[1] == 22
    assert all(r.score == "mine" and r.probability > 0.999 for r in rows)
    once, again = (sorted(str(r) for r in mix(odd_documents, groupings, keep_share=0.5).collect()) for _ in range(2))
    assert once == again
    assert mix(no_documents, groupings).collect() == []
