"""Language-model scores by context-tree weighting.

A text is coded as its lower-case words, each closed by a space, and an end
mark.  Every byte is coded as eight binary decisions, and every decision is
predicted from the bytes before it, those of earlier words included.  For each
context of 0 to ``DEPTH`` bytes the Krichevsky-Trofimov estimate
(ones + 1/2) / (all + 1) is kept.  Context-tree weighting mixes them: a
context's weight is how well its own estimate explains the training text against
that of all longer contexts together, so frequent contexts are trusted and rare
ones fall back on shorter.

A gram is a byte with the ``DEPTH`` bytes before it.  Each distinct gram's cost
is worked out once, and a text's score is the sum over its grams.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import documents, groups_of, in_fold, keep, slices, words

DEPTH = 5  # bytes of the longest context
MIDDLE, TOP = 4, 2  # bytes of the contexts that split the tree: no task holds more than what lies between two of them
SPACE, END = b" ", b"\n"  # neither is part of a word
FREQUENT_WORDS = 1 << 17  # most words that are looked up in each task, the most frequent first; others are joined
SENT_GRAMS = 4_000_000  # most grams whose costs are sent to the tasks (16 bytes each), the most frequent first; others are joined
WORDS_AT_ONCE = 300_000
GRAMS_AT_ONCE = 2_000_000
TEXT_BYTES_AT_ONCE = 1 << 20  # of the texts that a task codes together
FOLDS, HELD_OUT_FOLD = 5, 1


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 7."""
    shift = np.ones_like(x)
    for i in range(7):
        shift = shift * (x + i)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1)


def grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The grams of some texts (lists of words) as numbers, in order, and how many each text has."""
    coded = [SPACE.join([*text, END]) for text in texts]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    before = SPACE * DEPTH
    data = before + before.join(coded)
    # The eight bytes from each place on, read as one number; a gram is the first of them.
    numbers = np.ndarray(len(data) - DEPTH, ">i8", data + bytes(8), strides=(1,)).astype(np.int64)
    numbers >>= 8 * (7 - DEPTH)
    numbers &= (1 << 8 * (DEPTH + 1)) - 1
    coding = np.ones(len(numbers), bool)
    ends = np.cumsum(lengths + DEPTH)[:-1] - DEPTH
    coding[(ends[:, None] + np.arange(DEPTH)).ravel()] = False
    return numbers[coding], lengths


class ContextTree:
    """Contexts of ``depth`` bytes, each with its decisions, and all shorter ones down to ``first`` bytes.

    An id is a context's bytes and, in the last byte, the decisions made so far
    within the coded byte.  Each level holds ids, zeros, ones, log-weights and
    the place of every id's parent in the next level.
    """

    def __init__(self, ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray, depth: int, first: int):
        self.levels = [(ids, zeros, ones, weighted, None)]
        for length in range(depth - 1, first - 1, -1):
            shorter, parent = np.unique((ids >> 8 & (1 << 8 * length) - 1) << 8 | ids & 255, return_inverse=True)
            zeros, ones, below = (np.bincount(parent, x, len(shorter)) for x in (zeros, ones, weighted))
            ids, weighted = shorter, np.logaddexp(log_estimate(zeros, ones), below) - math.log(2)
            self.levels[-1] = (*self.levels[-1][:4], parent)
            self.levels.append((ids, zeros, ones, weighted, None))

    def shares(self, one: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What all shorter contexts give to a one at each of the longest, and the weight that they leave.

        ``one`` and ``rest`` are the same at the shortest contexts.
        """
        for k in range(len(self.levels) - 1, 0, -1):
            _, zeros, ones, weighted, _ = self.levels[k]
            own = np.exp(log_estimate(zeros, ones) - math.log(2) - weighted)
            parent = self.levels[k - 1][4]
            one, rest = (one + rest * own * (ones + 0.5) / (zeros + ones + 1))[parent], (rest * (1 - own))[parent]
        return one, rest


class Leaves:
    """The decisions in which numbered grams, seen so many times, code their last byte after the longest contexts."""

    def __init__(self, numbers: np.ndarray, counts: np.ndarray):
        byte, context = numbers & 255, numbers >> 8
        bits = np.arange(8)
        self.bit = (byte[:, None] >> (7 - bits)) & 1
        node = (1 << bits) | (byte[:, None] >> (8 - bits))
        self.ids, place = np.unique((context[:, None] << 8 | node).ravel(), return_inverse=True)
        self.place = place.reshape(-1, 8)
        times = np.repeat(counts.astype(float), 8)
        self.ones = np.bincount(place.ravel(), times * self.bit.ravel(), len(self.ids))
        self.zeros = np.bincount(place.ravel(), times, len(self.ids)) - self.ones

    def tree(self) -> ContextTree:
        return ContextTree(self.ids, self.zeros, self.ones, log_estimate(self.zeros, self.ones), DEPTH, MIDDLE)

    def costs(self, one: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte, given the shares of shorter contexts."""
        chance = (one + rest * (self.ones + 0.5) / (self.zeros + self.ones + 1))[self.place]
        return np.log10(np.where(self.bit == 1, chance, 1 - chance)).sum(axis=1)


class GramCosts:
    """Costs of grams by number, found by hashing."""

    def __init__(self, numbers: np.ndarray, costs: np.ndarray):
        self.shift = np.uint64(64 - max(1, len(numbers)).bit_length())
        slots = self.slots(numbers)
        order = np.argsort(slots, kind="stable")
        self.numbers, self.costs = np.append(numbers[order], -1), np.append(costs[order], 0.0).astype(np.float32)
        size = 1 << 64 - int(self.shift)
        self.starts = np.searchsorted(slots[order], np.arange(size)).astype(np.int32)
        self.longest = int(np.bincount(slots).max()) if len(slots) else 0

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost of each number, 0 where it is unknown, and the places of the unknown."""
        at = self.starts[self.slots(numbers)]
        costs = self.costs[at].astype(float)
        left = np.flatnonzero(self.numbers[at] != numbers)
        costs[left] = 0.0
        for step in range(1, self.longest):
            if not len(left):
                break
            place = np.minimum(at[left] + step, len(self.numbers) - 1)
            found = self.numbers[place] == numbers[left]
            costs[left[found]] = self.costs[place[found]]
            left = left[~found]
        return costs, left


def count_words(docs: DataFrame, training: Column, text_col: str) -> DataFrame:
    """Per word, and for the end mark: its tokens in the training texts and in all (columns token, train, total)."""
    counted = pa.schema([("token", pa.binary()), ("train", pa.int64()), ("total", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[bytes], Counter[bytes]] = (Counter(), Counter())

        def out() -> pa.RecordBatch:
            other, train = seen
            tokens = list(other.keys() | train.keys())
            learned = [train[t] for t in tokens]
            found = {"token": tokens, "train": learned, "total": [n + other[t] for n, t in zip(learned, tokens, strict=True)]}
            return pa.RecordBatch.from_pydict(found, counted)

        for batch in batches:
            for text, train in zip(batch["text"].to_pylist(), batch["training"].to_pylist(), strict=True):
                seen[bool(train)].update(words(text))
                seen[bool(train)][END] += 1
                if len(seen[0]) + len(seen[1]) > WORDS_AT_ONCE:
                    yield out()
                    seen[0].clear()
                    seen[1].clear()
        yield out()

    slim = docs.select(F.col(text_col).alias("text"), training.alias("training"))
    counts = slim.mapInArrow(count, "token binary, train long, total long")
    return counts.groupBy("token").agg(F.sum("train").alias("train"), F.sum("total").alias("total"))


def count_grams(docs: DataFrame, training: Column, text_col: str) -> DataFrame:
    """Per gram: how often it occurs in the training texts and in all (columns gram, train, total)."""
    counted = pa.schema([("gram", pa.int64()), ("train", pa.int64()), ("total", pa.int64())])

    def merge(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        marked = np.concatenate([m for m, _ in held])
        order = np.argsort(marked)
        marked = marked[order]
        starts = np.flatnonzero(np.append(True, marked[1:] != marked[:-1]))
        return marked[starts], np.add.reduceat(np.concatenate([n for _, n in held])[order], starts)

    def out(marked: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(marked >> 1), pa.array(times * (marked & 1)), pa.array(times)], schema=counted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in slices(batches, "text", TEXT_BYTES_AT_ONCE):
            marked, lengths = grams([words(text) for text in batch["text"].to_pylist()])
            learned = np.array([bool(x) for x in batch["training"].to_pylist()])
            # In place: these are eight bytes for each byte of text.
            marked <<= 1
            marked |= np.repeat(learned, lengths)
            marked.sort()
            starts = np.flatnonzero(np.append(True, marked[1:] != marked[:-1]))
            held.append((marked[starts], np.diff(starts, append=len(marked))))
            if sum(len(m) for m, _ in held) > GRAMS_AT_ONCE:
                held = [merge(held)]
                if len(held[0][0]) > GRAMS_AT_ONCE // 2:
                    yield out(*held.pop())
        if held:
            yield out(*merge(held))

    slim = docs.select(F.col(text_col).alias("text"), training.alias("training"))
    counts = slim.mapInArrow(count, "gram long, train long, total long")
    return counts.groupBy("gram").agg(F.sum("train").alias("train"), F.sum("total").alias("total"))


def context_tree(counted: DataFrame) -> DataFrame:
    """log10 probability of every counted gram (columns gram, cost).

    Grams found outside the training texts only count zero, which leaves all
    estimates as they are.  The tree is worked out in three layers, each spread
    over tasks by the context that its parts have in common; only contexts of
    ``TOP`` bytes, at most 65,536, pass through the driver.
    """

    def last(column: str, length: int) -> Column:
        return F.shiftright(column, 8).bitwiseAND((1 << 8 * length) - 1).alias("context")

    def spread(rows: DataFrame) -> DataFrame:
        return rows.repartition("context").sortWithinPartitions("context")

    def nodes(tree: ContextTree) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("id", "zeros", "ones", "weighted"), tree.levels[-1], strict=False)))

    def inner(rows: pd.DataFrame, depth: int, first: int) -> ContextTree:
        return ContextTree(*(rows[c].to_numpy() for c in ("id", "zeros", "ones", "weighted")), depth, first)

    def lower(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups_of(batches, "context"):
            yield nodes(Leaves(rows["gram"].to_numpy(), rows["train"].to_numpy()).tree())

    def upper(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups_of(batches, "context"):
            yield nodes(inner(rows, MIDDLE, TOP))

    node = "id long, zeros double, ones double, weighted double"
    leaves = counted.select(last("gram", MIDDLE), "gram", "train")
    middle = keep(spread(leaves).mapInPandas(lower, node), "contexts")
    parts = spread(middle.select(last("id", TOP), "*"))
    top = parts.mapInPandas(upper, node).toArrow().to_pandas().sort_values("id")
    ids, root = top["id"].to_numpy(), inner(top, TOP, 0)
    one, rest = root.shares(np.zeros(len(root.levels[-1][0])), np.ones(len(root.levels[-1][0])))

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups_of(batches, "context"):
            tree = inner(rows, MIDDLE, TOP)
            at = np.searchsorted(ids, tree.levels[-1][0])
            given, left = tree.shares(one[at], rest[at])
            yield pd.DataFrame({"id": rows["id"], "one": given, "rest": left})

    def price(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups_of(batches, "context"):
            found, shared = rows[rows["one"].isna()], rows[rows["one"].notna()].sort_values("gram")
            leaf = Leaves(found["gram"].to_numpy(), found["train"].to_numpy())
            tree = leaf.tree()
            at = np.searchsorted(shared["gram"].to_numpy(), tree.levels[-1][0])
            costs = leaf.costs(*tree.shares(shared["one"].to_numpy()[at], shared["rest"].to_numpy()[at]))
            yield pd.DataFrame({"gram": found["gram"], "cost": costs})

    shares = parts.mapInPandas(share, "id long, one double, rest double").select(
        last("id", MIDDLE), F.col("id").alias("gram"), F.lit(0).cast("long").alias("train"), "one", "rest"
    )
    return spread(leaves.unionByName(shares, allowMissingColumns=True)).mapInPandas(price, "gram long, cost double")


def sent_from(counted: DataFrame, most: int) -> int:
    """The least total, a power of two, from which on there are at most ``most`` rows."""
    power = F.length(F.bin("total")) - 1
    sizes = dict(counted.groupBy(power.alias("power")).count().collect())
    least, held = 1 + max(sizes, default=0), 0
    while least and held + sizes.get(least - 1, 0) <= most:
        least -= 1
        held += sizes.get(least, 0)
    return 1 << least


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", sent_grams: int = SENT_GRAMS) -> DataFrame:
    """Log10 probabilities of every row's whole text, learned from the rows where ``training`` is true.

    Columns: the id; n_tokens, words and one end mark; n_known, those tokens
    that occur in training; train_tokens; base_score by word frequencies alone;
    score by the context tree; and bits_per_byte, its code length.  Null and
    empty texts are a lone end mark; repeated rows each give a row; with no
    training row every estimate is 1/2.  Other columns are ignored.  Costs of
    the ``sent_grams`` most frequent grams are looked up in each task.
    """
    vocabulary = keep(count_words(docs, training, text_col), "words")
    n_train, n_distinct = vocabulary.agg(F.coalesce(F.sum("train"), F.lit(0)), F.count(F.when(F.col("train") > 0, 1))).first()
    base = F.log10((F.col("train") + 0.5) / (n_train + 0.5 * (n_distinct + 1)))
    priced = vocabulary.select("token", "total", (F.col("train") > 0).cast("long").alias("seen"), base.alias("base"))
    frequent = F.col("total") >= sent_from(vocabulary, FREQUENT_WORDS)
    known = priced.where(frequent).toArrow().to_pandas()
    places = {bytes(t): i for i, t in enumerate(known["token"])}
    # The last entry stands for words that are not sent.
    seen, bases = np.append(known["seen"].to_numpy(np.int64), 0), np.append(known["base"].to_numpy(float), 0.0)

    counted = keep(count_grams(docs, training, text_col), "grams")
    costs = keep(context_tree(counted), "costs")
    least = sent_from(counted, sent_grams)
    if least > 1:
        costs = keep(costs.join(counted.select("gram", "total"), "gram"), "costs")
    sent = (costs.where(F.col("total") >= least) if least > 1 else costs).select("gram", "cost").toArrow()
    table = GramCosts(sent["gram"].to_numpy(), sent["cost"].to_numpy())

    names = ["row", "id", "token", "gram", "times", "n_tokens", "n_bytes", "n_known", "base_score", "score"]
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )

    def left(row: np.ndarray, whole: list[np.ndarray], id_type: pa.DataType, token: pa.Array, gram: pa.Array, times: pa.Array) -> pa.RecordBatch:
        nothing = [pa.nulls(len(row), pa.array(column).type) for column in whole]
        return pa.RecordBatch.from_arrays([pa.array(row), pa.nulls(len(row), id_type), token, gram, times, *nothing], names)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES_AT_ONCE):
            rows, id_type = batch["row"].to_numpy(), batch["id"].type
            texts = [words(text) for text in batch["text"].to_pylist()]
            tokens = [token for text in texts for token in (*text, END)]
            n = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
            at = np.fromiter(map(places.get, tokens, repeat(-1)), np.int64, len(tokens))
            numbers, lengths = grams(texts)
            cost, unknown = table.find(numbers)
            starts = np.cumsum(n) - n
            whole = [n, lengths, np.add.reduceat(seen[at], starts), np.add.reduceat(bases[at], starts)]
            whole.append(np.add.reduceat(cost, np.cumsum(lengths) - lengths))

            nothing = [pa.nulls(len(rows), kind) for kind in (pa.binary(), pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], *nothing, *map(pa.array, whole)], names)
            rare = np.flatnonzero(at < 0)
            word = pa.array([tokens[i] for i in rare], pa.binary())
            yield left(np.repeat(rows, n)[rare], whole, id_type, word, pa.nulls(len(rare), pa.int64()), pa.nulls(len(rare), pa.int64()))
            if len(unknown):
                found = np.stack([np.repeat(np.arange(len(rows)), lengths)[unknown], numbers[unknown]])
                (row, gram), times = np.unique(found, axis=1, return_counts=True)
                yield left(rows[row], whole, id_type, pa.nulls(len(row), pa.binary()), pa.array(gram), pa.array(times))

    id_type = numbered.schema["id"].dataType.simpleString()
    parts = numbered.mapInArrow(
        look_up,
        f"row long, id {id_type}, token binary, gram long, times long, n_tokens long, n_bytes long, n_known long, "
        "base_score double, score double",
    )
    parts = parts.join(priced.where(~frequent).select("token", "seen", "base"), "token", "left")
    if least > 1:
        parts = parts.join(costs.where(F.col("total") < least).select("gram", "cost"), "gram", "left")
    else:
        parts = parts.withColumn("cost", F.lit(0.0))
    sums = parts.groupBy("row").agg(
        F.max("id").alias(id_col),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", "seen")).alias("n_known"),
        F.sum(F.coalesce("base_score", "base")).alias("base_score"),
        F.sum(F.coalesce("score", F.col("cost") * F.col("times"))).alias("score"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    return sums.select(
        id_col, "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score",
        (F.col("score") * -math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from four fifths of them."""
    held_out = in_fold("doc_id", FOLDS, HELD_OUT_FOLD)
    scores = score_texts(documents(spark, folder), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
