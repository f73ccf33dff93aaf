import random
import re
from collections import Counter

import pytest

from ridelake.llm.spelling import LETTERS, spelling_variants


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force(texts):
    counts = Counter()
    for text in texts:
        counts.update(w for w in re.findall(f"{LETTERS}+", (text or "").encode().lower().decode()) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, n, len(near[word]), form, counts.get(form), root))
    return rows


def made_up_texts():
    """Made-up words with few letters, so that many are near each other, at very different frequencies."""
    pick = random.Random(3)
    stems = ["".join(pick.choices("abé", k=pick.randint(7, 9))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa"]
    texts = [" ".join(pick.choices(stems, k=40)) for _ in range(30)]
    texts += ["Variants " * 3000, "variantz " * 250, "varianty-variantz " * 20, "variaty; " * 2, "once-only", "ÉÉÉÉÉÉÉ éééÉééé ÷÷÷÷÷÷÷ ÷÷÷÷÷÷÷"]
    return [*texts, None, "", texts[0], "tooshort".upper() * 2000 + " " + "tooshort" * 2000]


@pytest.mark.parametrize("filter_bytes", [32 << 20, 64])
def test_variants_equal_comparing_all_words(spark, filter_bytes):
    texts = made_up_texts()
    found = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), filter_bytes=filter_bytes)
    rows = found.select("word", "n", "n_near", "form", "form_n", "root").collect()
    expected = brute_force(texts)
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    roots = {r.word: r.root for r in rows}
    assert roots["varianty"] == roots["variantz"] == "variants"


def test_odd_and_empty_tables(odd_documents, no_documents):
    assert {r.word for r in spelling_variants(odd_documents).collect()} == {"nightthe"}
    assert spelling_variants(no_documents).count() == 0
