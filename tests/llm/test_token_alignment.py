import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm.token_alignment import ByteTokenizer, PieceTokenizer, align, align_tokens, gallop, weigh_links


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return (
        ByteTokenizer.read(os.path.join(folder, "byte_bpe_50k.json")),
        PieceTokenizer.read(os.path.join(folder, "piece_bpe_32k.model")),
    )


def brute_force(a, b):
    """Linked places, and groups as lists of ids, by comparing every two tokens' byte ranges."""

    def ranges(tokens):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        return list(zip([0, *ends], ends))

    spans_a, spans_b = ranges(a), ranges(b)
    links = [(i, j) for i, (s, e) in enumerate(spans_a) for j, (t, f) in enumerate(spans_b) if max(s, t) < min(e, f)]
    cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
    groups, start = [], 0
    for cut in cuts:
        inside = [[i for (i, _), (s, _e) in zip(tokens, spans) if start <= s < cut] for tokens, spans in ((a, spans_a), (b, spans_b))]
        groups.append("|".join(",".join(map(str, side)) for side in inside))
        start = cut
    return links, ";".join(groups), len(cuts)


def test_gallop_finds_the_rank_of_every_entry():
    random = np.random.default_rng(5)
    for n, m in ((1, 1), (3, 40), (50, 60), (200, 5000)):
        shorter, longer = (np.sort(random.choice(10_000, k, replace=False)) for k in (n, m))
        assert gallop(shorter, longer).tolist() == np.searchsorted(longer, shorter).tolist()


def test_alignment_equals_comparing_all_ranges():
    random = np.random.default_rng(6)
    for _ in range(100):
        size = int(random.integers(1, 60))
        ends = [np.append(np.sort(random.choice(size, int(random.integers(0, size)), replace=False)) + 1, size + 1) for _ in "ab"]
        tokens = [[(i, b"x" * n) for i, n in enumerate(np.diff([0, *e]))] for e in ends]
        links, _, n_groups = brute_force(*tokens)
        left, right, last_a, last_b = align(*ends)
        assert sorted(zip(left.tolist(), right.tolist())) == links
        assert len(last_a) == len(last_b) == n_groups
        assert (ends[0][last_a] == ends[1][last_b]).all()


TEXTS = ["the quick brown fox", "the quick fox, the fox!", "Übermäßig naïve 東京 😀\n\n  two  spaces", "<|endoftext|> <0x41> x", None, "", " ", "▁", "a" * 50_000]


@pytest.mark.parametrize("frequent_pairs", [1 << 20, 20])
def test_documents_equal_brute_force(spark, tokenizers, frequent_pairs):
    first, second = tokenizers
    spelled = first.spelled(), second.spelled()
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(1, TEXTS[1]), (None, TEXTS[0])]
    aligned = align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), first, second)
    stored = aligned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = weigh_links(stored, len(spelled[1]), frequent_pairs).collect()

    expected, counts = [], Counter()
    for i, text in rows:
        ids = [encode(text) if text else [] for encode in (first.encoder(), second.encoder())]
        tokens = [[(k, table[k]) for k in side] for side, table in zip(ids, spelled)]
        if text and len(text) < 1000 and all(b"".join(t for _, t in side) == b" " + text.encode() for side in tokens):
            links, groups, n_groups = brute_force(*tokens)
            pairs = [(ids[0][x], ids[1][y]) for x, y in links]
        elif text and len(text) >= 1000:
            continue
        else:
            ids, groups, n_groups, pairs = [[], []], "", 0, []
        counts.update(pairs)
        expected.append((i, len(ids[0]), len(ids[1]), groups, n_groups, pairs))
    long = [r for r in found if r.n_a > 1000]
    assert len(long) == 1 and long[0].n_links >= max(long[0].n_a, long[0].n_b)
    assert all(r.n_a == 0 and r.groups == "" and r.count_sum == 0 for r in found if r.doc_id in (4, 5, 7))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    # The long text links only tokens of repeated letters, which no other text holds.
    wanted = [
        (i, a, b, groups, n, len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs))
        for i, a, b, groups, n, pairs in expected
    ]
    got = [(r.doc_id, r.n_a, r.n_b, r.groups, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in found if r.n_a <= 1000]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_odd_and_empty_tables(odd_documents, no_documents, tokenizers):
    assert align_tokens(odd_documents, *tokenizers).count() == odd_documents.count()
    assert align_tokens(no_documents, *tokenizers).count() == 0
