"""Spelling variants: words one letter apart, grouped under the commonest of them.

Every word of the vocabulary is edited in all ways that delete or replace one
letter, and each edit is looked up in Bloom filters of the vocabulary, one for
each word length, that every task holds.  Only edits found there leave the task;
a join with the vocabulary itself then removes the false ones.  Insertions need
no edits of their own: they are the deletions of the longer word.

A word's code is a sum over its letters, so the code of an edited word follows
from the sums before and after the edit, without spelling the word out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.texts import keep

SHORTEST = 7  # letters
LEAST_COUNT = 2
TIMES_COMMONER = 10  # how many times more frequent a word's form must be
LETTERS = "[a-zÀ-ÿ]"  # of words in lower case
WORDS_AT_ONCE = 300_000
CELLS_AT_ONCE = 1 << 20  # letters of words that are edited together

# A filter consists of 64-bit blocks, and each word sets up to BITS_SET bits of one block.
BITS_SET = 4
BITS_PER_WORD = 16
FILTER_BYTES = 32 << 20  # of all filters together; a larger vocabulary is looked up part by part

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base`` to the power of 0 to n - 1, modulo 2**64."""
    return np.multiply.accumulate(np.array([1] + [base] * (n - 1), dtype=np.uint64))


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the words of each length, as many at a time as ``CELLS_AT_ONCE`` allows."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(1, CELLS_AT_ONCE // length)
        for start in range(0, len(places), step):
            yield length, places[start : start + step]


def codes(letters: np.ndarray) -> np.ndarray:
    """Code of each word: the sum of its letters' values times powers of ``BASE``."""
    return (mix(letters.astype(np.uint64)) * powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


class Filters:
    """Where the words of each length have their blocks, and which part of the vocabulary they hold."""

    def __init__(self, sizes: dict[int, int], part: int, parts: int):
        self.part, self.parts = np.uint64(part), np.uint64(parts)
        self.blocks = {length: n * BITS_PER_WORD // (64 * parts) + 1 for length, n in sizes.items()}
        ends = np.cumsum(list(self.blocks.values())).tolist()
        self.starts = dict(zip(self.blocks, [0, *ends], strict=False))
        self.bits = np.zeros(ends[-1] if ends else 0, np.uint64)

    def locate(self, code: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word belongs to this part, its block, and the bits that it sets there."""
        code = mix(code)
        bits = np.zeros_like(code)
        for i in range(BITS_SET):
            bits |= np.uint64(1) << ((code >> np.uint64(6 * i)) & np.uint64(63))
        high = code >> np.uint64(24)
        block = self.starts[length] + (high // self.parts % np.uint64(self.blocks[length])).astype(np.int64)
        return high % self.parts == self.part, block, bits

    def hold(self, code: np.ndarray, length: int) -> np.ndarray:
        here, block, bits = self.locate(code, length)
        return here & (self.bits[block] & bits == bits)


def edits(letters: np.ndarray, alphabet: str, filters: Filters) -> Iterator[tuple[int, str]]:
    """Words that the filters seem to hold, one deletion or replacement away, with the place of their origin.

    Of two words with one letter replaced, the one with the smaller letter finds the other.
    """
    length = letters.shape[1]
    power = powers(length)
    terms = mix(letters.astype(np.uint64)) * power
    whole = terms.sum(axis=1, dtype=np.uint64)[:, None]

    def word(row: int) -> str:
        return letters[row].tobytes().decode("utf-32-le")

    if length - 1 in filters.blocks:
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        after = (whole - before - terms) * np.uint64(pow(BASE, -1, 1 << 64))
        found = filters.hold(before + after, length - 1)
        # Of equal letters in a row, deleting any gives the same word.
        found[:, 1:] &= letters[:, 1:] != letters[:, :-1]
        for row, i in np.argwhere(found).tolist():
            yield row, (w := word(row))[:i] + w[i + 1 :]
    for letter in alphabet:
        smaller = np.nonzero(letters < ord(letter))
        value = mix(np.array([ord(letter)], dtype=np.uint64))
        code = whole[smaller[0], 0] - terms[smaller] + value * power[smaller[1]]
        found = filters.hold(code, length)
        for row, i in zip(smaller[0][found].tolist(), smaller[1][found].tolist(), strict=True):
            yield row, (w := word(row))[:i] + letter + w[i + 1 :]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Columns word, n: runs of at least ``SHORTEST`` letters in all texts, with A-Z in lower case."""
    pattern = re.compile(f"{LETTERS}{{{SHORTEST},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def fill(vocabulary: DataFrame, filters: Filters) -> None:
    """Set the bits of every word of the filters' part; blocks are put together by Spark."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            for length, places in by_length(words):
                here, block, bits = filters.locate(codes(letters_of([words[i] for i in places])), length)
                yield pa.RecordBatch.from_arrays([pa.array(block[here]), pa.array(bits[here].view(np.int64))], ["block", "bits"])

    blocks = vocabulary.select("word").mapInArrow(locate, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    table = blocks.toArrow()
    filters.bits[table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Columns word, n, near, near_n: pairs of words one deleted, inserted or replaced letter apart, both ways.

    ``vocabulary`` has distinct words with their counts n and must give the same rows whenever it is read.
    """
    sizes = dict(vocabulary.groupBy(F.length("word")).count().collect())
    alphabet = "".join(sorted(r[0] for r in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect()))
    parts = sum(sizes.values()) * BITS_PER_WORD // 8 // filter_bytes + 1

    def candidates(filters: Filters) -> DataFrame:
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = batch["word"].to_pylist()
                for _, places in by_length(words):
                    found = list(edits(letters_of([words[i] for i in places]), alphabet, filters))
                    origin = batch.take(pa.array(places[[row for row, _ in found]] if found else [], pa.int64()))
                    yield pa.RecordBatch.from_arrays([*origin.columns, pa.array([w for _, w in found], pa.string())], ["word", "n", "near"])

        return vocabulary.select("word", "n").mapInArrow(look_up, "word string, n long, near string")

    found = None
    for part in range(parts):
        filters = Filters(sizes, part, parts)
        fill(vocabulary, filters)
        found = candidates(filters) if found is None else found.unionByName(candidates(filters))
    pairs = keep(found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near_words")
    swapped = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(*swapped.columns).unionByName(swapped)


def follow(forms: DataFrame) -> DataFrame:
    """Columns word, root: where the forms (word, form) of each word end.

    Each round doubles the steps taken.  A form is so many times commoner than
    its word that a handful of rounds is always enough.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = keep(roots.join(further, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Words of all texts, each with the commoner spelling that it is probably a variant of.

    One row for each run of at least ``SHORTEST`` letters, A-Z in lower case,
    that occurs ``LEAST_COUNT`` times or more: word, n (occurrences), n_near (words
    one letter apart), form, form_n and root.  The form is the most frequent near
    word (of equals the first in code-point order) if it is ``TIMES_COMMONER``
    times as frequent, else null; the root is where forms of forms end, or the
    word itself.  Null and empty texts have no words; repeated rows count each
    time; other columns are ignored; without words the result is empty.
    """
    vocabulary = keep(count_words(docs, text_col).where(F.col("n") >= LEAST_COUNT), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary, filter_bytes).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= TIMES_COMMONER * F.col("n")
    variants = keep(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n"),
        ),
        "variants",
    )
    roots = follow(variants.where("form is not null"))
    return variants.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
