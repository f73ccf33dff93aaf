"""The context tree against its definition, and scores against word counts."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import language_model as lm


def _estimate(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)


def _weighted(data, context, node):
    """Log-probability of all decisions at ``node`` after ``context``, straight from the recursive definition."""
    counts = [0, 0]
    for before, byte, times in data:
        if before.endswith(context):
            for j in range(8):
                if 1 << j | byte >> (8 - j) == node:
                    counts[byte >> (7 - j) & 1] += times
    own = _estimate(*counts)
    if len(context) == lm.DEPTH:
        return own
    longer = {before[-len(context) - 1 :] for before, _, _ in data if before.endswith(context)}
    return np.logaddexp(own, sum(_weighted(data, c, node) for c in longer)) - math.log(2)


def _coded(text):
    coded = b" " * lm.DEPTH + b" ".join([*text.lower().encode().split(), lm.END])
    return [(coded[i - lm.DEPTH : i], coded[i]) for i in range(lm.DEPTH, len(coded))]


def test_scores_match_the_definition(spark):
    texts = ["the ant and then", "an Ant", "then the end", "", "zz the é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(*gram, 1) for text in texts[:3] for gram in _coded(text)]
    expected = {}
    for i, text in enumerate(texts):
        total = 0.0
        for context, byte in _coded(text):
            more = [*data, (context, byte, 1)]
            nodes = [1 << j | byte >> (8 - j) for j in range(8)]
            total += sum(_weighted(more, b"", n) - _weighted(data, b"", n) for n in nodes) / math.log(10)
        expected[i] = total
    # With few costs sent to the tasks, the others are joined.
    for sent in (lm.SENT_GRAMS, 5):
        scores = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") < 3, sent_grams=sent).collect()}
        assert scores.keys() == expected.keys()
        assert all(math.isclose(scores[i], expected[i], rel_tol=1e-6) for i in expected)


def test_costs_are_found_by_hashing():
    numbers = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 5_000))
    table = lm.GramCosts(numbers[::2], -np.arange(len(numbers))[::2].astype(float))
    costs, unknown = table.find(numbers)
    assert unknown.tolist() == list(range(1, len(numbers), 2))
    assert (costs == np.where(np.arange(len(numbers)) % 2, 0, -np.arange(len(numbers)))).all()
    assert lm.GramCosts(numbers[:0], np.zeros(0)).find(numbers[:3])[1].tolist() == [0, 1, 2]


def test_scores_of_odd_documents(odd_documents, no_documents):
    training = F.coalesce(F.col("doc_id") != 7, F.lit(True))
    rows = lm.score_texts(odd_documents, training).collect()
    texts = odd_documents.select("doc_id", "text").collect()
    tokens = [(r.doc_id, [w.encode() for w in (r.text or "").split(" ") if w.strip()] + [lm.END]) for r in texts if r.doc_id in (1, 2, 3, 7)]
    assert len(rows) == len(texts)
    train = Counter(w.lower() for r in texts if r.doc_id != 7 for w in [*(r.text or "").encode().split(), lm.END])
    total, distinct = sum(train.values()), len(train)
    by_id = {r.doc_id: r for r in rows}
    for doc_id, words in tokens:
        row = by_id[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), len(words), total)
        base = sum(math.log10((train[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    assert all(math.isfinite(r.score) and r.score < 0 and r.bits_per_byte > 0 for r in rows)
    assert lm.score_texts(no_documents, training).collect() == []


def test_prose_costs_less_than_noise(spark):
    prose = [(i, "the river and the house by the river " * 3) for i in range(20)]
    docs = spark.createDataFrame([*prose, (100, "the house and the river"), (101, "xqz jjkw vvp qqx wwz")], "doc_id long, text string")
    scores = {r.doc_id: r.bits_per_byte for r in lm.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert scores[100] < 1.5 < 4 < scores[101]


def test_word_order_matters(spark):
    line = "the quiet man sold a small house by the river"
    docs = [*((i, line) for i in range(20)), (100, line), (101, " ".join(sorted(line.split())))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in lm.score_texts(frame, F.col("doc_id") < 100).collect()}
    assert scores[100] > scores[101] + 5


def test_as_many_words_are_sent_as_fit(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 8)
    # One word makes up nearly all of the text; the four others are sent all the same, so no word is left to be joined.
    docs = spark.createDataFrame([(i, "the " * 500 + "ant bee cat dog") for i in range(2)], "doc_id long, text string")
    sent = []
    found = lm.sent_from

    def watched(counted, most):
        sent.append(counted.where(F.col("total") >= found(counted, most)).count())
        return found(counted, most)

    monkeypatch.setattr(lm, "sent_from", watched)
    rows = lm.score_texts(docs, F.lit(True)).collect()
    assert sent[0] == 6  # with the end mark
    assert [(r.n_tokens, r.n_known) for r in rows] == [(505, 505)] * 2
