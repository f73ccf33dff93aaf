import random
from collections import defaultdict

import numpy as np
import pytest

from ridelake.llm.cuckoo import CuckooFilter
from ridelake.llm.line_dedup import FILTER_BYTES, LineIndex


def random_keys(n, seed=1):
    return np.random.default_rng(seed).integers(0, 1 << 64, (n, 2), dtype=np.uint64)


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    keys = random_keys(30_000)
    # Keys that share print and buckets are told apart by number.
    keys[1:5, 1] = keys[0, 1]
    keys[1:5, 0] = keys[0, 0] ^ (np.arange(1, 5, dtype=np.uint64) << np.uint64(50))
    made = CuckooFilter.of(keys[:10_000])
    assert made.add(keys[10_000:12_000])
    assert made.holds(keys[:12_000]).all()
    assert made.holds(keys[12_000:]).mean() < 0.001
    made.remove(keys[1:9_000])
    again = CuckooFilter.load(made.dump())
    assert again.holds(keys[:1]).all() and again.holds(keys[9_000:12_000]).all()
    assert again.holds(keys[5:9_000]).mean() < 0.001
    again.remove(np.concatenate([keys[:1], keys[9_000:12_000]]))
    assert not again.slots.any()


def test_full_filter_refuses_and_stays_as_it_was():
    keys = random_keys(5_000)
    made = CuckooFilter.of(keys[:100])
    before = made.dump()
    assert not made.add(keys[100:])
    assert made.dump() == before


def brute_force(rows):
    """Kept text, lines and dropped lines of each row, by comparing all lines."""

    def key(line):
        bare = "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
        return bare if len(bare) >= 20 else None

    holders, last = defaultdict(int), {}
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")} - {None}:
            holders[k] += 1
            last[k] = max(last.get(k, -1), -1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if holders.get(key(x), 0) < 3 or last[key(x)] == (-1 if i is None else i)]
        out.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=str)


def made_up_rows():
    pick = random.Random(4)
    notices = [f"Notice {i}: all rights reserved ÄÖÜ" for i in range(40)] + ["short line", "", "  ", "x" * 30_000]
    styles = [str.upper, lambda x: f"  {x}\t\r", str, str]
    rows = [(i, "\n".join(pick.choice(styles)(x) for x in pick.choices(notices, k=pick.randint(1, 9)))) for i in range(150)]
    rows = [(i, t.replace("äöü", "ÄÖÜ")) for i, t in rows]
    return rows + [(200, None), (201, ""), (None, notices[0]), (None, notices[1] + "\n" + notices[1]), rows[7], (202, "\n" * 5)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("filter_bytes", [FILTER_BYTES, 0])
def test_texts_equal_comparing_all_lines(spark, filter_bytes):
    rows = made_up_rows()
    docs = frame(spark, rows)
    found = LineIndex.empty(spark).add(docs).drop_repeated(docs, filter_bytes=filter_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows)


def test_removed_documents_leave_no_trace(spark):
    rows = made_up_rows()
    first, second, third = rows[:60], rows[60:100], rows[100:]
    index = LineIndex.empty(spark).add(frame(spark, first)).add(frame(spark, second))
    index = index.add(frame(spark, third)).remove(frame(spark, second))
    staying = first + third
    found = index.drop_repeated(frame(spark, staying))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(staying)
    emptied = index.remove(frame(spark, staying))
    assert emptied.counts.count() == 0
    assert not any(any(r.slots) for r in emptied.filters.collect())


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    index = LineIndex.empty(spark).add(odd_documents)
    assert index.drop_repeated(odd_documents).count() == odd_documents.count()
    assert index.drop_repeated(no_documents).count() == 0
    assert LineIndex.empty(spark).add(no_documents).drop_repeated(odd_documents).where("n_dropped > 0").count() == 0
