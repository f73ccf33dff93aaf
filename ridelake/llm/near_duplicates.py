"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: bit i is set when it is set in over half of the
64-bit hashes of the document's word shingles.  Documents are linked when
their fingerprints differ in few bits, and grouped by following links.

Candidate pairs come from fuzzy hashing with the Golay code.  The fingerprint
is cut into three segments of 22, 21 and 21 bits.  If two fingerprints differ
in at most 5 bits, at most one segment can differ in 3 or more, so two segments
differ in at most 2 bits each, and for both the fingerprints share a codeword
key (see ``golay``).  Joining on pairs of segment keys therefore finds every
link; the bit distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import components, spanning_links
from ridelake.llm.golay import codeword_keys, error_patterns, syndrome_tables
from ridelake.llm.texts import documents, keep, words

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and bits of each segment
ROWS_AT_ONCE = 200_000  # key rows that a task compares at a time


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's shingles as a signed 64-bit number; 0 without words."""
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    hashes = b"".join(
        xxhash.xxh64_digest(joined[start:end], HASH_SEED) for start, end in zip(starts, ends, strict=False)
    )
    votes = np.zeros(64, dtype=np.int64)
    rows = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    for start in range(0, len(rows), 65_536):
        votes += np.unpackbits(rows[start : start + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(rows)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Columns id, print: one row per row of ``docs``."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of_text(F.col(text_col)).alias("print"))


def fuzzy_keys(prints: DataFrame) -> DataFrame:
    """Columns key, print: a row for each pair of segment keys of a fingerprint."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns, tables = error_patterns(), syndrome_tables()
        for batch in batches:
            prints = batch["print"].to_numpy(dtype=np.int64)
            keys = [
                codeword_keys(prints >> first & (1 << bits) - 1, patterns, tables) for first, bits in SEGMENTS
            ]
            for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
                left, right = keys[i][:, :, None], keys[j][:, None, :]
                row, x, y = np.nonzero((left >= 0) & (right >= 0))
                yield pd.DataFrame(
                    {"key": (pair << 24 | keys[i][row, x] << 12 | keys[j][row, y]).astype(np.int32), "print": prints[row]}
                )

    return prints.mapInPandas(expand, "key int, print long")


def close_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints with equal keys that differ in at most ``max_bits`` bits; ``keys`` is sorted."""
    a, b = [prints[:0]], [prints[:0]]
    left, step = np.arange(len(keys)), 0
    while len(left):
        step += 1
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        differing = (prints[left] ^ prints[left + step]).view(np.uint64)
        near = left[np.bitwise_count(differing) <= max_bits]
        a.append(prints[near])
        b.append(prints[near + step])
    return np.concatenate(a), np.concatenate(b)


def links(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Columns a, b: links that join every set of fingerprints connected within a key.

    Rows of a key are compared in a stream of sorted rows.  Only links to the
    smallest fingerprint of a connected set are passed on, so a key that very
    many near copies share gives as many links as copies, not as pairs.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints = np.zeros(0, np.int32), np.zeros(0, np.int64)
        held: list[pd.DataFrame] = []
        size = 0

        def join(complete: bool) -> pd.DataFrame:
            nonlocal keys, prints, held, size
            keys = np.concatenate([keys, *(h["key"].to_numpy() for h in held)])
            prints = np.concatenate([prints, *(h["print"].to_numpy() for h in held)])
            held, size = [], 0
            end = len(keys) if complete else int(np.searchsorted(keys, keys[-1]))
            a, b = spanning_links(*close_pairs(keys[:end], prints[:end], max_bits))
            keys, prints = keys[end:], prints[end:]
            return pd.DataFrame({"a": a, "b": b})

        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch)
                if size >= ROWS_AT_ONCE:
                    yield join(False)
        if held or len(keys):
            yield join(True)

    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of the group, which is the
    document's own id when nothing is near it.  Texts that are null or hold no
    word have fingerprint zero and are linked like any other; repeated rows
    each give a row; a null id is never a smallest id unless its whole group
    has none.  Other columns are ignored.  ``max_bits`` may be 0 to 5.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be between 0 and 5")
    marked = keep(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = marked.groupBy("print").agg(F.min("id").alias("first_id"))
    grouped = components(links(fuzzy_keys(distinct.select("print")), max_bits))
    joined = distinct.join(grouped, distinct["print"] == grouped["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    joined = keep(joined, "groups")
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = joined.select("print", "component").join(firsts, "component").select("print", "component_id")
    return marked.join(by_print, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(documents(spark, folder))
