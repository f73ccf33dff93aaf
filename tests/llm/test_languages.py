"""Languages by compression, on made-up sentences."""

import random

from ridelake.llm.languages import identify, sample_texts

WORDS = {
    "en": "the of and to in that was with for which from have this there would their".split(),
    "de": "der die und den von das mit sich nicht eine auch auf für werden wurde".split(),
    "es": "que los del las por con una para como más pero sus sobre cuando también".split(),
}


def _texts(n, seed):
    draw = random.Random(seed)
    langs = sorted(WORDS)
    return [(i, " ".join(draw.choices(WORDS[langs[i % 3]], k=40)), langs[i % 3]) for i in range(n)]


def test_held_out_texts(spark):
    samples = sample_texts(spark.createDataFrame(_texts(90, 1), "doc_id long, text string, lang string"), "text", "lang")
    rows = identify(spark.createDataFrame(_texts(60, 2), "doc_id long, text string, lang string"), samples).collect()
    assert all(r.lang_pred == r.lang and r.accepted and r.score > 0.9 for r in rows)


def test_odd_documents(spark, odd_documents, no_documents):
    samples = sample_texts(odd_documents, "text", "lang")
    assert set(samples) == {"en", "de"}
    rows = identify(odd_documents, samples).collect()
    assert len(rows) == 10
    assert all((r.lang_pred == "und") == (r.doc_id in (2, 3, 4) or r.text is None) for r in rows)
    assert {r.lang_pred for r in identify(odd_documents, sample_texts(no_documents, "text", "lang")).collect()} == {"und"}
    assert identify(no_documents, samples).collect() == []


def test_number_signs_are_no_letters(spark):
    samples = {lang: " ".join(words).encode() for lang, words in WORDS.items()}
    texts = ["½ ² ① 12", "Ⅷ _ 7", "ª", "½ a"]
    rows = identify(spark.createDataFrame([(t,) for t in texts], "text string"), samples).collect()
    assert [r.lang_pred == "und" for r in rows] == [True, True, False, False]


def test_a_notice_that_all_texts_open_with_does_no_harm(spark):
    notice = "this notice has to stand in front of all texts, whatever their language may be. " * 20
    texts = [(i, notice + " ".join([text] * 30), lang) for i, text, lang in _texts(90, 1)]
    samples = sample_texts(spark.createDataFrame(texts, "doc_id long, text string, lang string"), "text", "lang")
    rows = identify(spark.createDataFrame(_texts(60, 2), "doc_id long, text string, lang string"), samples).collect()
    assert all(r.lang_pred == r.lang for r in rows)
