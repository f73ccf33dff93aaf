"""Benchmark items that leaked into training documents.

The items form a small inverted index with BM25 impacts, scaled so that an item
queried with its own text scores 1.  Every passage of every document is a query,
and every item that scores at least ``LEAST_SCORE`` is retrieved by block-max
WAND: the best impacts of whole blocks of items rule out most of them before
any is scored.  Retrieved items are then verified: their question and their
answer must both stand in the document, nearly word for word.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import documents, keep

LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.8  # share of the five-word runs of question and of answer found in the document
RUN_WORDS = 5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
SHARD_CHARS = 20_000_000  # text of benchmark items indexed and sent to the tasks at a time
COMMON_SHARE = 0.4  # of an item's score that its most common words may carry without being looked up first

TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def leak_words(text: str | None) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(TO_WORDS).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of an item up to its last sentence, and of that sentence; one sentence is all question."""
    sentences = [w for part in text.replace("\n", ". ").replace("? ", ". ").split(". ") if (w := leak_words(part))]
    if len(sentences) < 2:
        return sum(sentences, []), []
    return sum(sentences[:-1], []), sentences[-1]


def runs(words: list[bytes]) -> list[bytes]:
    """Runs of ``RUN_WORDS`` words, or the whole where it is shorter."""
    return [b" ".join(words[i : i + RUN_WORDS]) for i in range(max(1, len(words) - RUN_WORDS + 1))] if words else []


@dataclass
class Postings:
    items: list[int]  # ascending
    impacts: list[float]
    blocks: list[tuple[int, float]]  # last item and best impact of each block
    best: float


@dataclass
class Statistics:
    """What the scores of a benchmark's items depend on besides their own words."""

    items: int  # that hold a word
    words: int
    longest: int  # words of the longest item
    found_in: Counter[bytes]  # items that hold a word

    @staticmethod
    def of(items: list[list[bytes]]) -> Statistics:
        sizes = [len(words) for words in items]
        return Statistics(len(items), sum(sizes), max(sizes, default=0), Counter(w for words in items for w in set(words)))


class ItemIndex:
    """Inverted index of benchmark items: (item id, text) pairs, all of them or those of one shard.

    ``statistics`` are those of the whole benchmark, by default of these items.
    """

    def __init__(self, items: list[tuple[int, str]], statistics: Statistics | None = None):
        held = [(item, text, leak_words(text)) for item, text in items]
        held = [x for x in held if x[2]]
        self.ids = [x[0] for x in held]
        self.parts = [question_and_answer(x[1]) for x in held]
        counts = [Counter(x[2]) for x in held]
        known = statistics or Statistics.of([x[2] for x in held])
        self.stride = max(64, known.longest)
        found_in, mean = known.found_in, known.words / max(1, known.items)
        lists: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        self.rare: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        self.common: list[float] = []
        for i, count in enumerate(counts):
            length = K1 * (1 - B + B * sum(count.values()) / mean)
            impact = {
                w: math.log(1 + (known.items - found_in[w] + 0.5) / (found_in[w] + 0.5)) * n * (K1 + 1) / (n + length)
                for w, n in count.items()
            }
            total, common = sum(impact.values()), 0.0
            for word in sorted(impact, key=lambda w: (impact[w], w)):
                share = impact[word] / total
                lists[word].append((i, share))
                if common + share <= COMMON_SHARE:
                    common += share
                else:
                    self.rare[word].append((i, share))
            self.common.append(common)
        self.rare_words = set(self.rare)
        self.lists = {}
        for word, found in lists.items():
            cut = [found[k : k + BLOCK_ITEMS] for k in range(0, len(found), BLOCK_ITEMS)]
            blocks = [(part[-1][0], max(s for _, s in part)) for part in cut]
            self.lists[word] = Postings([i for i, _ in found], [s for _, s in found], blocks, max(s for _, s in found))

    def search(self, words: set[bytes], least: float) -> list[tuple[int, float]]:
        """All items that score at least ``least`` for a passage's words, by block-max WAND."""
        cursors = [[p.items[0], 0, p] for w in words if (p := self.lists.get(w))]
        hits = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for k, (_, _, p) in enumerate(cursors):
                bound += p.best
                if bound >= least - 1e-9:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            bound, block_end = 0.0, cursors[pivot + 1][0] - 1 if pivot + 1 < len(cursors) else len(self.ids)
            for _, _, p in cursors[: pivot + 1]:
                block = bisect_left(p.blocks, (item, -1.0))
                if block < len(p.blocks):
                    bound += p.blocks[block][1]
                    block_end = min(block_end, p.blocks[block][0])
            if bound < least - 1e-9:
                ahead = max(item, block_end) + 1
            else:
                ahead = item + 1
                score = 0.0
                for _, _, p in cursors[: pivot + 1]:
                    k = bisect_left(p.items, item)
                    if k < len(p.items) and p.items[k] == item:
                        score += p.impacts[k]
                if score >= least - 1e-9:
                    hits.append((item, score))
            for c in cursors[: pivot + 1]:
                c[1] = bisect_left(c[2].items, ahead, c[1])
                c[0] = c[2].items[c[1]] if c[1] < len(c[2].items) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return hits

    def leaks(self, text: str | None) -> list[dict]:
        """Items whose question and answer stand in the text, each with its best passage score."""
        words = leak_words(text)
        # A passage, two strides long, can only reach the least score for an item with enough of the item's rarer words.
        worth, before = [], {}
        for start in range(0, len(words), self.stride):
            sums: dict[int, float] = {}
            for word in self.rare_words.intersection(words[start : start + self.stride]):
                for item, share in self.rare[word]:
                    sums[item] = sums.get(item, self.common[item]) + share
            if any(total + before.get(item, 0.0) >= LEAST_SCORE - 1e-9 for item, total in sums.items()):
                worth += [start - self.stride, start]
            before = {item: total - self.common[item] for item, total in sums.items()}
        best: dict[int, float] = {}
        for start in set(worth):
            for item, score in self.search(set(words[max(0, start) : start + 2 * self.stride]), LEAST_SCORE):
                best[item] = max(score, best.get(item, 0.0))
        if not best:
            return []
        held = {size: {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)} for size in range(1, RUN_WORDS + 1)}
        found = []
        for item, score in sorted(best.items()):
            shares = []
            for part in self.parts[item]:
                wanted = runs(part)
                size = min(RUN_WORDS, len(part))
                shares.append(sum(run in held[size] for run in wanted) / len(wanted) if wanted else 1.0)
            if min(shares) >= LEAST_OVERLAP:
                found.append({"item_id": self.ids[item], "score": score, "question_overlap": shares[0], "answer_overlap": shares[1]})
        return found


def _search(index: ItemIndex):
    @F.pandas_udf("array<struct<item_id long, score double, question_overlap double, answer_overlap double>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([index.leaks(text) for text in texts], dtype=object)

    return search


def shard_statistics(items: DataFrame, shards: int) -> Iterator[tuple[DataFrame, Statistics]]:
    """The items of each shard, with statistics of all items on the shard's words."""

    @F.pandas_udf("size long, words array<binary>")
    def split(texts: pd.Series) -> pd.DataFrame:
        found = [leak_words(text) for text in texts]
        return pd.DataFrame({"size": [len(words) for words in found], "words": [list(set(words)) for words in found]})

    sharded = items.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)))
    held = keep(sharded.withColumn("split", split("text")).select("shard", "split.*").where("size > 0"), "items")
    n, words, longest = held.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    each = held.select("shard", F.explode("words").alias("word")).groupBy("shard", "word").count()
    found_in = each.groupBy("word").agg(F.sum("count").alias("items"), F.collect_list("shard").alias("shards"))
    found_in = keep(found_in, "words")
    for shard in range(shards):
        here = found_in.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("word", "items").toArrow()
        counts = Counter(dict(zip(here["word"].to_pylist(), here["items"].to_pylist(), strict=True)))
        yield sharded.where(F.col("shard") == shard), Statistics(n, words, longest, counts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", shard_chars: int = SHARD_CHARS) -> DataFrame:
    """``docs`` with leaks: item_id, score, question_overlap and answer_overlap of each benchmark item found.

    ``benchmark`` has columns item_id and text; items without a word are never
    found, and repeated items are found once for each distinct text.  A null or
    empty document has no leaks; repeated documents each keep their row, and a
    column named leaks is replaced.  A benchmark of any size is indexed in
    shards of about ``shard_chars`` characters, so what a task holds is bounded;
    scores rest on the statistics of all items, whatever the number of shards.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + size // shard_chars
    parts = shard_statistics(items, shards) if shards > 1 else [(items, None)]
    found = []
    for part, statistics in parts:
        rows = part.orderBy("item_id", "text").select("item_id", "text").collect()
        found.append(_search(ItemIndex([tuple(r) for r in rows], statistics))(F.col(text_col)))
    return docs.withColumn("leaks", found[0] if shards == 1 else F.array_sort(F.concat(*found)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document: one row per document and item."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") > 0).select("doc_id", F.inline("leaks"))
