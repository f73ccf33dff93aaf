"""Fingerprints, Golay keys and groups against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridelake.llm.components import components
from ridelake.llm.golay import codeword_keys, error_patterns, syndrome_tables
from ridelake.llm.near_duplicates import fingerprint, fuzzy_keys, links, near_duplicates


def _plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "a b c", "a b c d", "a b c d a b c d a b c d", "É é x y z\x0bw V U", "  a  b\n\nc d e "])
def test_fingerprint(text):
    assert fingerprint(text) % (1 << 64) == _plain_fingerprint(text)


def test_spark_hashes_shingles_alike(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("a b c d")).alias("h")).first()
    assert row.h % (1 << 64) == xxhash.xxh64_intdigest(b"a b c d", 42)


def test_words_within_two_bits_share_a_key():
    random_words = np.random.default_rng(1).integers(0, 1 << 23, 5_000)
    patterns, tables = error_patterns(), syndrome_tables()
    assert {int((row >= 0).sum()) for row in patterns} == {1, 6}
    for errors in (0, 1, 1 << 22, 3, 1 << 22 | 1, 1 << 11 | 1 << 5):
        a, b = (codeword_keys(w, patterns, tables) for w in (random_words, random_words ^ errors))
        assert ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] >= 0)).any(axis=(1, 2)).all()


def _groups(prints, bits):
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in prints:
        for b in prints:
            if bin((a ^ b) % (1 << 64)).count("1") <= bits:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {p: root(p) for p in prints}


def test_every_link_is_found(spark):
    draw = random.Random(3)
    prints = []
    for _ in range(40):  # chains of fingerprints, each up to five bits from the last
        word = draw.getrandbits(64)
        for _ in range(8):
            word ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5)))
            prints.append(word - (1 << 64) if word >> 63 else word)
    frame = spark.createDataFrame([(p,) for p in set(prints)], "print long")
    for bits in (4, 5, 0):
        found = {r.node: r.component for r in components(links(fuzzy_keys(frame), bits)).collect()}
        expected = _groups(sorted(set(prints)), bits)
        assert {p: found.get(p, p) for p in expected} == expected


def test_long_chains_and_stars_are_joined(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in (5, *range(200, 260))}


def test_odd_documents(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    groups = sorted((r.doc_id or 0, r.fingerprint == "0" * 16, r.component_id) for r in rows)
    assert len(rows) == 10
    # Texts without words share fingerprint zero, and the row without an id joins them.
    assert [g for g in groups if g[1]] == [(0, True, 2), (2, True, 2), (3, True, 2), (4, True, 2)]
    assert [g[2] for g in groups if g[0] in (1, 7)] == [1, 1, 1]
    assert near_duplicates(no_documents).collect() == []
    with pytest.raises(ValueError):
        near_duplicates(no_documents, max_bits=6)
