"""Personal data against plain patterns.  All addresses and numbers are made up for the test."""

import random
import re
import time

import numpy as np

from ridelake.llm import personal_data as pd_
from ridelake.llm.char_tagger import CharTagger

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
PATTERNS = {
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    found = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    for kind, pattern in PATTERNS.items():
        found += [(kind, *m.span()) for m in re.finditer(pattern, text) if pd_.right_numbers(kind, m[0])]
    return found


def test_values_match_the_patterns():
    draw = random.Random(4)
    parts = ["a@b.co", "x.y@", "@z.w", "@@", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010-9999",
             "+49", "0000000000000", ".", "-", " ", "+", "7", "é", "a"]
    for _ in range(3_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 9)))
        assert pd_.well_formed(text) == _plain(text), text


def test_number_checks():
    assert pd_.luhn("4111111111111111") and not pd_.luhn("4111111111111112")
    assert pd_.right_numbers("ip", "000255.1.1.1") and not pd_.right_numbers("ip", "1.1.1.256")


def test_long_words_take_linear_time():
    start = time.monotonic()
    for text in ("a" * 500_000, "a" * 500_000 + "@", "1" * 500_000, "1." * 250_000, "@" * 300_000, "+1" + " " * 400_000):
        pd_.well_formed(text)
    assert time.monotonic() - start < 20


def test_gradient_of_the_tagger():
    draw = np.random.default_rng(1)
    tagger = CharTagger.new(3, hidden=4)
    tagger.weights = {k: v.astype(np.float64) * 3 for k, v in tagger.weights.items()}
    chars, tags = draw.integers(0, 99, (2, 7)), draw.integers(0, 3, (2, 7))

    def loss():
        scores, step = tagger.scores(chars), tagger.weights["step"]
        total = 0.0
        for row, path in zip(scores, tags, strict=True):
            ahead = row[0]
            for t in range(1, len(row)):
                ahead = np.log(np.exp(ahead[:, None] + step).sum(axis=0)) + row[t]
            own = row[np.arange(len(row)), path].sum() + step[path[:-1], path[1:]].sum()
            total += np.log(np.exp(ahead).sum()) - own
        return total / len(scores)

    gradient = tagger._gradient(chars, tags)
    for name, place in (("out", (1, 2)), ("hf", (2, 9)), ("hb", (0, 14)), ("xf", (chars[0, 3], 6)), ("xb", (chars[1, 2], 1)), ("step", (0, 1)), ("bias", (1,))):
        weight = tagger.weights[name]
        kept = weight[place]
        weight[place] = kept + 1e-3
        high = loss()
        weight[place] = kept - 1e-3
        slope = (high - loss()) / 2e-3
        weight[place] = kept
        assert abs(slope - gradient[name][place]) < 2e-3, name


def _texts(n):
    draw = random.Random(8)
    rows = []
    for i in range(n):
        number = "".join(draw.choices("0123456789", k=7))
        value = [f"+1 (555) {number[:3]}-{number[3:]}", f"ann.{number[:2]}@mail.example.com", f"10.{number[:2]}.7.{number[2]}", f"version {number[:2]}"][i % 4]
        rows.append((i, f"please write to {value} before noon, said the man"))
    return rows


def test_tagger_finds_loose_spellings(spark):
    docs = spark.createDataFrame(_texts(240), "doc_id long, text string")
    tagger = pd_.train(pd_.labelled_windows(docs))
    text = "please write to (555) 010-4477 before noon, said the man"
    found = pd_.find_spans([text, "chapter 12 of 2024, said the man", ""], tagger)
    assert [(k, text[a:b], ok) for k, a, b, ok in found[0]] == [("phone", "(555) 010-4477", False)]
    assert found[1:] == [[], []]
    clean = pd_.redact(docs, tagger).where("doc_id % 4 = 1").first().text
    assert clean == "please write to <EMAIL> before noon, said the man"


def test_odd_documents(odd_documents, no_documents):
    assert pd_.train(pd_.labelled_windows(no_documents)) is None
    tagger = CharTagger.new(5)
    for model in (None, tagger):
        rows = pd_.find_personal_data(odd_documents, model).collect()
        assert len(rows) == 10 and all(r.personal_data is not None for r in rows)
        assert pd_.find_personal_data(no_documents, model).collect() == []
    texts = {r.doc_id: r.text for r in pd_.redact(odd_documents, None).collect()}
    assert texts[2] is None and texts[3] == ""
