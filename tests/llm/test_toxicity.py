"""Segments against brute force, and held-out toxicity.  Insults and texts are made up for the test."""

import random

from ridelake.llm import toxicity as tox

CALM = "they walked along the river and talked about the old house near the bridge until it was dark".split()


def test_segments_are_maximal():
    draw = random.Random(5)
    for _ in range(200):
        scores = [draw.choice([-1.0, -1.0, 0.5, 1.5, 3.0]) for _ in range(draw.randint(0, 14))]
        found = tox.segments([(i, s) for i, s in enumerate(scores) if s > 0], 1.0)

        def split(first, last, scores=scores):
            """The definition: the best segment, then the same to its left and right; the shorter of equals."""
            options = [(sum(scores[i : j + 1]), i - j, i, j) for i in range(first, last + 1) for j in range(i, last + 1)]
            if not options or max(options)[0] <= 0:
                return []
            best, _, i, j = max(options)
            return [*split(first, i - 1), (i, j, best), *split(j + 1, last)]

        assert sorted(s for *_, s in found) == sorted(s for *_, s in split(0, len(scores) - 1))


def test_many_segments_take_linear_time():
    assert len(tox.segments([(i * 10, 1.0) for i in range(300_000)], 1.0)) == 300_000


def _texts(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = draw.choices(CALM, k=draw.randint(20, 80))
        toxic = int(i % 4 == 0)
        if toxic:
            at = draw.randrange(len(words))
            words[at:at] = draw.choices(["blockhead", "nitwit", "dunce"], k=3)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_documents(spark):
    model = tox.fit(spark.createDataFrame(_texts(400, 1), "doc_id long, text string, toxic int"))
    rows = tox.score_toxicity(spark.createDataFrame(_texts(200, 2), "doc_id long, text string, toxic int"), model).collect()
    assert all((r.toxicity >= tox.TOXIC_FROM) == bool(r.toxic) for r in rows)
    for row in rows[:20]:
        words = row.text.split()
        for first, last in row.toxic_passages:
            assert {words[first], words[last]} <= {"blockhead", "nitwit", "dunce"}


def test_odd_documents(spark, odd_documents, no_documents):
    model = tox.fit(spark.createDataFrame(_texts(400, 1), "doc_id long, text string, toxic int"))
    for learned in (model, tox.ToxicityModel(), tox.fit(spark.createDataFrame([], "doc_id long, text string, toxic int"))):
        rows = tox.score_toxicity(odd_documents, learned).collect()
        assert len(rows) == 10 and all(0 <= r.toxicity < tox.TOXIC_FROM and r.score == "mine" for r in rows)
    assert tox.score_toxicity(no_documents, model).collect() == []
