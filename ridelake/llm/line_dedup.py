"""Repeated lines, dropped from all documents but one, with an index that can forget documents.

``LineIndex`` counts, for every line of some length, the documents that hold it.
Lines held by enough documents are also in a cuckoo filter, in shards by the
first byte of the line's digest.  Tasks look lines up in the filter, so only
repeated lines are ever moved and joined with the exact counts.

Adding documents raises counts and removing them lowers them again; the filter
takes in the lines that cross the threshold and forgets those that fall back
below it.  An index from which documents were removed gives the same results as
one that never saw them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.cuckoo import CuckooFilter
from ridelake.llm.texts import documents, keep
from ridelake.operators.joins import join_small

SHORTEST_LINE = 20  # characters, without white space at both ends
LEAST_DOCUMENTS = 3
FILTER_BYTES = 64 << 20  # largest filter sent to every task; beyond it all lines are joined with the counts
NO_ID = -(1 << 63)

LINES_AT_ONCE = 100_000


def line_key(line: bytes, shortest: int) -> bytes | None:
    """16-byte digest of a line without its case (A-Z) and outer white space; None for a short line."""
    bare = line.strip().lower()
    if len(bare) < shortest or len(bare) < 4 * shortest and len(bare.decode()) < shortest:
        return None
    return blake2b(bare, digest_size=16).digest()


def line_keys(text: str | None, shortest: int) -> set[bytes]:
    """Digests of a text's distinct lines, without short ones."""
    return {line_key(line, shortest) for line in (text or "").encode().split(b"\n")} - {None}


def shard_of(key: Column) -> Column:
    return F.conv(F.hex(F.substring(key, 1, 1)), 16, 10).cast("int")


def as_numbers(keys: Iterable[bytes]) -> np.ndarray:
    """Digests as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(map(bytes, keys)), np.uint64).reshape(-1, 2)


def change_shard(crossing: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """One shard's filter after some lines crossed the threshold; null when it is full."""
    shard = (crossing if len(crossing) else held)["shard"].iloc[0]
    repeated = crossing["repeated"].to_numpy(dtype=bool)
    keys = as_numbers(crossing["key"])
    if len(held):
        shard_filter = CuckooFilter.load(held["slots"].iloc[0])
        shard_filter.remove(keys[~repeated])
        fits = shard_filter.add(keys[repeated])
    else:
        shard_filter, fits = CuckooFilter.of(keys[repeated]), True
    return pd.DataFrame({"shard": [shard], "slots": [shard_filter.dump() if fits else None]})


@dataclass(frozen=True)
class LineIndex:
    """Lines of the documents added so far: exact counts (key, n) and filters (shard, slots).

    Every row added is a document, whether or not its id repeats.  Both tables
    are stored in the cluster's shared folder; a changed index has new ones, and
    the old index stays valid.
    """

    counts: DataFrame
    filters: DataFrame
    least_documents: int = LEAST_DOCUMENTS
    shortest_line: int = SHORTEST_LINE

    @classmethod
    def empty(cls, spark: SparkSession, **limits: int) -> LineIndex:
        return cls(spark.createDataFrame([], "key binary, n long"), spark.createDataFrame([], "shard int, slots binary"), **limits)

    def add(self, docs: DataFrame, text_col: str = "text") -> LineIndex:
        """The index with ``docs`` added."""
        return self._changed(docs, text_col, 1)

    def remove(self, docs: DataFrame, text_col: str = "text") -> LineIndex:
        """The index without ``docs``, which must have been added with the same texts."""
        return self._changed(docs, text_col, -1)

    def _count(self, texts: DataFrame) -> DataFrame:
        """How many rows hold each line (key, n), already added up within tasks."""
        shortest = self.shortest_line

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: Counter[bytes] = Counter()
            for batch in batches:
                for text in batch["text"]:
                    seen.update(line_keys(text.as_py(), shortest))
                    if len(seen) > LINES_AT_ONCE:
                        yield pa.RecordBatch.from_pydict({"key": list(seen), "n": list(seen.values())})
                        seen.clear()
            if seen:
                yield pa.RecordBatch.from_pydict({"key": list(seen), "n": list(seen.values())})

        return texts.mapInArrow(count, "key binary, n long")

    def _changed(self, docs: DataFrame, text_col: str, sign: int) -> LineIndex:
        new = self._count(docs.select(F.col(text_col).alias("text"))).select("key", F.lit(0).alias("before"), (F.col("n") * sign).alias("n"))
        old = self.counts.select("key", F.col("n").alias("before"), "n")
        counts = keep(old.unionByName(new).groupBy("key").agg(F.sum("before").alias("before"), F.sum("n").alias("n")), "line_counts")
        repeated, was_repeated = (F.col(c) >= self.least_documents for c in ("n", "before"))
        marked = counts.select(shard_of(F.col("key")).alias("shard"), "key", repeated.alias("repeated"), was_repeated.alias("was"))
        filters = keep(self._filters(marked.where("repeated <> was"), self.filters), "line_filters")
        full = [r[0] for r in filters.where("slots is null").select("shard").collect()]
        if full:
            # Shards without room are made anew, twice as large, from the counts.
            anew = self._filters(marked.where("repeated").where(F.col("shard").isin(full)), self.filters.limit(0))
            filters = keep(filters.where("slots is not null").unionByName(anew), "line_filters")
        return replace(self, counts=counts.where("n > 0").select("key", "n"), filters=filters)

    @staticmethod
    def _filters(crossing: DataFrame, held: DataFrame) -> DataFrame:
        slim = crossing.select("shard", "key", "repeated")
        return slim.groupBy("shard").cogroup(held.groupBy("shard")).applyInPandas(change_shard, "shard int, slots binary")

    def _perhaps_repeated(self, docs: DataFrame, filter_bytes: int) -> DataFrame:
        """Rows (id, key) for the lines of ``docs`` (id, text) that the filters seem to hold."""
        size = self.filters.agg(F.coalesce(F.sum(F.octet_length("slots")), F.lit(0))).first()[0]
        shards = {r.shard: r.slots for r in self.filters.collect()} if size <= filter_bytes else None
        shortest = self.shortest_line

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {i: CuckooFilter.load(slots) for i, slots in (shards or {}).items()}

            def held(ids: list[int], keys: list[bytes]) -> pa.RecordBatch:
                found = pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary())})
                if shards is None:
                    return found
                numbers = as_numbers(keys)
                shard = (numbers[:, 0] & np.uint64(255)).astype(np.int64)
                mask = np.zeros(len(keys), bool)
                for i in np.unique(shard).tolist():
                    if i in filters:
                        mask[shard == i] = filters[i].holds(numbers[shard == i])
                return found.filter(pa.array(mask))

            ids: list[int] = []
            keys: list[bytes] = []
            for batch in batches:
                for i, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                    new = line_keys(text.as_py(), shortest)
                    keys += new
                    ids += [i] * len(new)
                    if len(keys) > LINES_AT_ONCE:
                        yield held(ids, keys)
                        ids, keys = [], []
            yield held(ids, keys)

        return docs.mapInArrow(look_up, "id long, key binary")

    def _without(self, docs: DataFrame, id_col: str) -> DataFrame:
        """``docs`` (the id, text, leaving) without the lines whose digests are in leaving."""
        shortest = self.shortest_line
        names = [id_col, "text", "n_lines", "n_dropped"]

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, sizes, dropped = [], [], []
                for text, leaving in zip(batch["text"], batch["leaving"].to_pylist(), strict=True):
                    lines = (text.as_py() or "").encode().split(b"\n")
                    sizes.append(len(lines))
                    if leaving:
                        gone = set(leaving)
                        lines = [line for line in lines if line_key(line, shortest) not in gone]
                    dropped.append(sizes[-1] - len(lines))
                    texts.append(b"\n".join(lines))
                made = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], names)

        numbers = [T.StructField(n, T.LongType()) for n in names[2:]]
        return docs.mapInArrow(cut, T.StructType([docs.schema[0], T.StructField("text", T.StringType()), *numbers]))

    def drop_repeated(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bytes: int = FILTER_BYTES
    ) -> DataFrame:
        """Texts without the lines that the index counts in ``least_documents`` documents or more.

        Of ``docs``, the document with the largest id keeps such lines, however
        often it holds them.  Short lines always stay.  One row per row of
        ``docs``: the id, the text, n_lines (before) and n_dropped.  A null text
        is one empty line; a null id counts as the smallest; rows that repeat an
        id lose the same lines.  Other columns are ignored.
        """
        number = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
        texts = docs.select(number.alias("id"), F.col(text_col).alias("text"))
        found = keep(self._perhaps_repeated(texts, filter_bytes), "repeated_lines")
        repeated = self.counts.where(F.col("n") >= self.least_documents).select("key")
        keepers = keep(found.groupBy("key").agg(F.max("id").alias("keeper")).join(repeated, "key"), "line_keepers")
        leaving = join_small(found, keepers, "key").where("id < keeper").groupBy("id").agg(F.collect_set("key").alias("leaving"))
        slim = docs.select(F.col(id_col).alias("given"), F.col(text_col).alias("text"), number.alias("id"))
        joined = join_small(slim, keep(leaving, "leaving_lines"), "id", "left")
        return self._without(joined.select(F.col("given").alias(id_col), "text", "leaving"), id_col)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines repeated in others, their texts as a digest."""
    docs = documents(spark, folder)
    kept = LineIndex.empty(spark).add(docs).drop_repeated(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
