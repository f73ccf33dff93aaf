"""The stages one after the other.  Insults and addresses are made up for the test."""

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.conftest import DOCUMENTS, PROSE
from tests.llm.test_toxicity import _texts


def _folder(spark, scratch, docs, name):
    folder = f"{scratch}/{name}"
    docs.write.mode("errorifexists").parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, t) for i, _, t in _texts(300, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    item = "What did the gardener plant beside the northern wall in spring? Seven young apple trees from his uncle."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, item


def test_each_stage_does_its_part(spark, scratch):
    rows = [(i, t, "en", "a", len(t)) for i, t, _ in _texts(300, 1)]
    leak = "He asked. What did the gardener plant beside the northern wall in spring? Seven young apple trees from his uncle."
    rows += [(1000, PROSE, "en", "b", 9), (1001, PROSE, "en", "b", 9), (1001, PROSE, "en", "b", 9), (1002, leak, "en", "b", 9), (None, None, None, None, None)]
    rows += [(1003, "Anna lives at 10.20.30.40 and " + PROSE[::-1], "en", "b", 9)]
    folder, _ = _folder(spark, scratch, spark.createDataFrame(rows, DOCUMENTS), "stages")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.keep(stage(spark, docs, folder), name)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        if name != "mixing":
            assert docs.columns == DOCUMENTS.replace(",", "").split(" ")[::2]
    toxic = {i for i, _, t in _texts(300, 1) if t}
    assert kept["toxicity"].keys() == {r[0] for r in rows} - toxic
    assert {1000, 1002, 1003, None} <= kept["near_duplicates"].keys() and 1001 not in kept["near_duplicates"]
    assert kept["near_duplicates"].keys() - kept["benchmark_leaks"].keys() == {1002}
    assert kept["personal_data"][1003].startswith("Anna lives at <IP> and")
    assert kept["mixing"].keys() <= kept["personal_data"].keys()


def test_odd_and_empty_tables(spark, scratch, odd_documents, no_documents):
    folder, _ = _folder(spark, scratch, odd_documents, "odd")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) <= 4 and all(r.score == "mine" for r in rows)
    # Copies leave one row: of equal rows, of texts without words, of one text under two ids.
    docs = odd_documents
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted((r.doc_id or 0) for r in unique.collect() if (r.text or "").startswith("the small")) in ([0, 1], [1])
    assert unique.where(F.coalesce(F.trim("text"), F.lit("")) == "").count() <= 2
    empty, _ = _folder(spark, scratch, no_documents, "none")
    assert corpus_pipeline.run(spark, empty).collect() == []
