"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a raw-content zstandard dictionary of sample texts; a document is cut into
blocks, every block is compressed with every dictionary, and the language with
the smallest total wins.  A narrow margin marks the answer as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.llm.texts import documents, in_fold

UNDETERMINED = "und"
# Texts sampled for each language, and characters taken from each.
SAMPLE_TEXTS = 64
SAMPLE_CHARS = 1_000
BLOCK_BYTES = 16_384
LEVEL = 6
# Bytes by which the runner-up must be larger, as a share of its size, for an accepted answer.
LEAST_MARGIN = 0.01
HALVING_BYTES = 3  # a language this much larger counts as half as likely
FOLDS, HELD_OUT_FOLD = 5, 0


def sample_texts(docs: DataFrame, text_col: str, lang_col: str) -> dict[str, bytes]:
    """A dictionary's content for each language: ``SAMPLE_TEXTS`` different texts, picked by hash.

    The language with the most documents comes first.  Longer texts give
    ``SAMPLE_CHARS`` characters from a place that the hash decides, so that what
    many texts begin with does not stand for the language.
    Only hashes are ranked; the texts of the few chosen hashes are fetched after.
    """
    known = docs.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")
    ).where("lang is not null and text is not null and length(text) > 0")
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = (
        known.select("lang", "hash").distinct().withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_TEXTS).drop("place")
    )
    start = 1 + F.pmod("hash", F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1)))
    rows = (
        known.join(F.broadcast(chosen), ["lang", "hash"])
        .groupBy("lang", "hash").agg(F.first(F.substr("text", start.cast("int"), F.lit(SAMPLE_CHARS))).alias("text"))
        .orderBy("lang", "hash").collect()
    )
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    samples: dict[str, list[str]] = {row["lang"]: [] for row in sizes}
    for row in rows:
        samples[row["lang"]].append(row["text"])
    return {lang: "\n".join(texts).lower().encode("utf-8", "replace") for lang, texts in samples.items()}


def compressed_sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    """Total compressed bytes of the text's blocks with each compressor."""
    data = text.lower().encode("utf-8", "replace")
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    return [sum(len(c.compress(block)) for block in blocks) for c in compressors]


def identify(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and accepted for each row's whole text.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text when no language was learned.  Equal sizes go to the language
    that comes first in ``samples``, which maps languages to sample text.
    """
    langs = list(samples)
    answer = "lang_pred string, score double, accepted boolean"

    @F.pandas_udf(answer)
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = []
        for lang in langs:
            content = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False))
        for batch in batches:
            found = []
            for text in batch:
                if not langs or text is None or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0, False))
                    continue
                sizes = compressed_sizes(text, compressors)
                least, *others = sorted(sizes)
                share = 1 / sum(2.0 ** (max(least - size, -3000) / HALVING_BYTES) for size in sizes)
                narrow = bool(others) and others[0] - least < LEAST_MARGIN * others[0]
                found.append((langs[sizes.index(least)], share, not narrow))
            yield pd.DataFrame(found, columns=["lang_pred", "score", "accepted"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    return docs.withColumn("answer", best(F.col(text_col))).select(*kept, "answer.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = documents(spark, folder)
    held_out = in_fold("doc_id", FOLDS, HELD_OUT_FOLD)
    samples = sample_texts(docs.where(~held_out), "text", "lang")
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), samples).drop("text")
