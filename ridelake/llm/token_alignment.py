"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes into tokens.  Where a token of one and a
token of the other end at the same byte, the text falls into groups of tokens
that cover the same bytes; tokens that share a byte are linked.  The links tell
which token of one vocabulary stands for which of the other, as needed to carry
logits or embeddings from a model to one with another vocabulary.

Ends are matched by galloping: each end in the shorter list is looked for in the
longer one, from where it should be, in steps that double until they pass it, and
then by halves.  An end's rank in the other list gives the range of tokens that
overlap its token.  Links are then counted over the whole corpus with Spark.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.texts import documents, keep

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINKS_AT_ONCE = 1_000_000  # links that a task holds before it passes them on
# Pairs that hold at least one in so many links are sent to every task; there can be no more than this.
FREQUENT_PAIRS = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class ByteTokenizer:
    """A byte-level BPE vocabulary, from the JSON file of a tokenizer."""

    tokens: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> ByteTokenizer:
        """Raises ValueError unless ids follow the order of merges, which encoding relies on."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"] for token in model["added_tokens"]}
        letters = byte_letters()
        vocabulary = {t: i for t, i in model["model"]["vocab"].items() if t not in special}
        made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
        if made != sorted(made) or len(made) + 256 != len(vocabulary):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        return cls({bytes(letters[c] for c in t): i for t, i in vocabulary.items()})

    def encoder(self):
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.tokens, special_tokens={})
        return lambda text: encoding.encode_ordinary(" " + text)

    def spelled(self) -> list[bytes]:
        """The bytes of each token id."""
        table = [b""] * (max(self.tokens.values()) + 1)
        for token, i in self.tokens.items():
            table[i] = token
        return table


@dataclass(frozen=True)
class PieceTokenizer:
    """A sentencepiece model, which puts a space before each text by itself."""

    model: bytes

    @classmethod
    def read(cls, path: str) -> PieceTokenizer:
        with open(path, "rb") as file:
            return cls(file.read())

    def encoder(self):
        return sentencepiece.SentencePieceProcessor(model_proto=self.model).encode

    def spelled(self) -> list[bytes]:
        """The bytes of each token id; a byte that has no piece of its own is written <0xHH>."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


def gallop(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """How many entries of ``longer`` are below each of ``shorter``; both ascend.

    All searches advance together.  Each starts at the place that its rank in
    ``shorter`` suggests and doubles its step, down or up, until it has passed
    the entry; halving then narrows what lies between.
    """
    n = len(longer)
    low = np.arange(len(shorter)) * n // max(len(shorter), 1)
    high, step = low.copy(), 1
    down, up = np.flatnonzero(low), np.arange(len(low))
    while len(down) or len(up):
        down = down[longer[low[down] - 1] >= shorter[down]]
        low[down] = np.maximum(low[down] - step, 0)
        down = down[low[down] > 0]
        up = up[longer[high[up]] < shorter[up]]
        high[up] = np.minimum(high[up] + step, n)
        up = up[high[up] < n]
        step *= 2
    while len(between := np.flatnonzero(low < high)):
        middle = (low[between] + high[between]) // 2
        below = longer[middle] < shorter[between]
        low[between[below]] = middle[below] + 1
        high[between[~below]] = middle[~below]
    return low


def align(ends: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens of two lists of token ends over the same bytes, and the last tokens of each group.

    Returns places in the first list and in the second: of linked tokens, then of groups' last tokens.
    """
    if len(ends) > len(others):
        right, left, last_right, last_left = align(others, ends)
        return left, right, last_left, last_right
    rank = gallop(ends, others)
    common = others[rank] == ends
    first = np.concatenate([[0], (rank + common)[:-1]])
    n = rank - first + 1
    left = np.repeat(np.arange(len(ends)), n)
    right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n - first, n)
    return left, right, np.flatnonzero(common), rank[common]


def write_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, written: list[str]) -> str:
    """Groups as text: ids of the first tokenizer, '|', ids of the second, ';' between groups.

    ``written`` holds every id followed by ',', by '|' and by ';'.
    """
    group_a = np.searchsorted(last_a, np.arange(len(a)))
    group_b = np.searchsorted(last_b, np.arange(len(b)))
    order = np.empty(len(a) + len(b), np.int64)
    after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    after_a[last_a], after_b[last_b] = 1, 2
    order[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = 3 * a + after_a
    order[np.arange(len(b)) + (last_a + 1)[group_b]] = 3 * b + after_b
    return "".join([written[i] for i in order.tolist()])[:-1]


def align_tokens(
    docs: DataFrame, first: ByteTokenizer, second: PieceTokenizer, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of each row's whole text by both tokenizers, in groups that cover the same bytes.

    One row per row of ``docs``: the id, n_a and n_b (tokens), n_groups, groups
    (as text: ``a1,a2|b1;a3|b2,b3``) and links, an array with one number for each
    two tokens that share a byte: id of the first times the size of the second
    vocabulary, plus id of the second.  A text that is null or empty, or that a
    tokenizer does not give back byte for byte, has no tokens.  Repeated rows
    each give a row; other columns are ignored.
    """
    bytes_a, bytes_b = first.spelled(), second.spelled()
    small = len(bytes_a) * len(bytes_b) <= 1 << 31
    number = T.IntegerType() if small else T.LongType()
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField("id", id_type)]
        + [T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups")]
        + [T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(number))]
    )
    arrow_links = pa.list_(pa.int32() if small else pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b = first.encoder(), second.encoder()
        sizes_a, sizes_b = (np.array([len(t) for t in table]) for table in (bytes_a, bytes_b))
        written = [f"{i}{mark}" for i in range(max(len(bytes_a), len(bytes_b))) for mark in ",|;"]

        def aligned(text: str | None) -> tuple[int, int, int, str, np.ndarray]:
            if text:
                a, b = encode_a(text), encode_b(text)
                whole = b" " + text.encode()
                if b"".join([bytes_a[i] for i in a]) == whole == b"".join([bytes_b[i] for i in b]):
                    ids_a, ids_b = np.array(a), np.array(b)
                    left, right, last_a, last_b = align(np.cumsum(sizes_a[ids_a]), np.cumsum(sizes_b[ids_b]))
                    links = ids_a[left] * len(bytes_b) + ids_b[right]
                    return len(a), len(b), len(last_a), write_groups(ids_a, ids_b, last_a, last_b, written), links
            return 0, 0, 0, "", np.zeros(0, np.int64)

        for batch in batches:
            rows, start, size = [], 0, 0
            for i in range(batch.num_rows):
                rows.append(aligned(batch["text"][i].as_py()))
                size += len(rows[-1][-1])
                if size >= LINKS_AT_ONCE or i == batch.num_rows - 1:
                    *numbers, groups, links = zip(*rows, strict=True)
                    offsets = np.cumsum([0, *map(len, links)])
                    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(links), arrow_links.value_type))
                    columns = [batch["id"].slice(start, len(rows)), *(pa.array(n, pa.int64()) for n in numbers), pa.array(groups), lists]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)
                    rows, start, size = [], i + 1, 0

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def count_pairs(links: DataFrame, size_b: int) -> DataFrame:
    """How many links hold each pair of ids (n), and whether no pair with the same second id has more (best)."""
    counts = keep(links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pairs")
    second = F.pmod("pair", F.lit(size_b))
    # One row for each id of the second vocabulary at most.
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    joined = counts.withColumn("second", second).join(F.broadcast(most), "second")
    return joined.select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def weigh_links(aligned: DataFrame, size_b: int, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of links.

    A link's count is how often its pair of ids is linked in all of ``aligned``;
    n_best counts links whose pair is the most frequent of its second id (ties
    included) and count_sum adds up the counts.  ``aligned`` must give the same
    rows whenever it is read, and have a column ``row`` that numbers them.
    Frequent pairs are sent to the tasks; links of others are joined by shuffle.
    """
    links = aligned.select("row", F.explode("links").alias("pair"))
    pairs = keep(count_pairs(links, size_b), "pair_counts")
    n_pairs, n_links = pairs.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = F.lit(True) if n_pairs <= frequent_pairs else F.col("n") * frequent_pairs >= n_links
    found = links.join(F.broadcast(pairs.where(frequent)), "pair", "left" if n_pairs > frequent_pairs else "inner")
    sums = [F.count("n").alias("n_links"), F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")]
    parts = found.groupBy("row").agg(*sums)
    if n_pairs > frequent_pairs:
        rare = found.where("n is null").groupBy("row", "pair").agg(F.count(F.lit(1)).alias("times"))
        rare = rare.join(pairs.where(~frequent).hint("merge"), "pair").groupBy("row").agg(
            F.sum("times").alias("n_links"), F.sum(F.col("best") * F.col("times")).alias("n_best"),
            F.sum(F.col("n") * F.col("times")).alias("count_sum"),
        )
        names = ("n_links", "n_best", "count_sum")
        parts = parts.unionByName(rare).groupBy("row").agg(*(F.sum(c).alias(c) for c in names))
    kept = [c for c in aligned.columns if c != "links"]
    return aligned.select(*kept).join(parts, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every document's byte-level and sentencepiece tokens, with groups as a digest.

    ``tokenizers`` is the folder of both vocabularies, by default what TOKENIZER_DIR names.
    """
    place = tokenizers or os.environ["TOKENIZER_DIR"]
    first = ByteTokenizer.read(os.path.join(place, "byte_bpe_50k.json"))
    second = PieceTokenizer.read(os.path.join(place, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(documents(spark, folder), first, second).withColumn("groups_sha256", digest).drop("groups")
    stored = keep(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    return weigh_links(stored, len(second.spelled())).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
