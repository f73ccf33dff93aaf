"""Toxic passages by maximum-scoring segments.

Each word carries its log-odds of standing in a toxic document.  Odds are
smoothed by Dirichlet priors in two steps: a word leans on all words with its
first letters, and those on the overall rate.  Words without evidence cost a
little, so a passage scores high only where toxic words stand close together.
A linear scan finds every segment whose score no neighbouring words can raise.

Long documents reach high scores by chance.  The best chance score of n words
follows an extreme-value law, P(best < x) = exp(-K n exp(-rate x)), fitted to
documents labelled clean.  The evidence of all significant segments is added up
and mapped to a probability by a logistic curve fitted on labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import documents, in_fold
from ridelake.operators.joins import join_small

WORD = re.compile(r"[^\W_]+")
STEM_CHARS = 4
PRIOR_DOCS = 10.0  # documents that a prior counts as
WORD_COST = 1.0  # taken from every word's log-odds
TRAINING_DOCS = 100_000  # labelled documents learned from; more are sampled by hash of the id
MODEL_WORDS = 200_000  # words and stems the model holds, those with most evidence first
CALIBRATION_DOCS = 20_000  # labelled documents that the score curve is fitted on
WORDS_AT_ONCE = 200_000  # distinct words that a task counts before passing them on
TOXIC_FROM = 0.7
FOLDS, HELD_OUT_FOLD = 3, 1


@dataclass
class ToxicityModel:
    words: dict[str, float] = field(default_factory=dict)  # score of each word with evidence
    stems: dict[str, float] = field(default_factory=dict)  # for words never seen in training
    log_k: float = 0.0
    rate: float = 1.0
    slope: float = 0.0
    offset: float = -math.inf


def segments(found: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), in linear time.

    ``found`` lists position and score of the words with a score above zero;
    every other word scores -``cost``.
    """
    # first word, last word, total before and after the segment, place of the nearest earlier one with a lower start
    done: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for position, score in found:
        total -= cost * (position - before - 1)
        first, low, before = position, total, position
        total += score
        while True:
            at = len(done) - 1
            while at >= 0 and done[at][2] >= low:
                at = done[at][4]
            if at < 0 or done[at][3] >= total:
                break
            first, low = done[at][0], done[at][2]
            del done[at:]
        done.append((first, position, low, total, at))
    return [(first, last, high - low) for first, last, low, high, _ in done]


def toxic_segments(text: str | None, model: ToxicityModel) -> tuple[list[tuple[int, int, float]], int]:
    """Maximal segments of a text, and its number of words.

    Repeats are weaker evidence: the k-th time that a word stands in the text it scores a k-th.
    """
    words = WORD.findall((text or "").lower())
    found = []
    times: Counter[str] = Counter()
    for position, word in enumerate(words):
        score = model.words.get(word)
        if score is None:
            score = model.stems.get(word[:STEM_CHARS], 0.0)
        if score > 0:
            times[word] += 1
            found.append((position, score / times[word]))
    return segments(found, WORD_COST), len(words)


def evidence(scores: list[float], n_words: int, log_k: float, rate: float) -> float:
    """Sum over segments of how far each lies beyond the best score expected by chance."""
    beyond = log_k + math.log(n_words) if n_words else 0.0
    return sum(max(0.0, rate * score - beyond) for score in scores)


def count_words(labelled: DataFrame) -> DataFrame:
    """Per word: number of toxic and of all documents (columns toxic, text) that hold it."""

    counted = pa.schema([("word", pa.string()), ("toxic", pa.int64()), ("docs", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        toxic: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"word": list(total), "toxic": [toxic[w] for w in total], "docs": list(total.values())}, counted
            )

        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                held = set(WORD.findall((text or "").lower()))
                total.update(held)
                if label:
                    toxic.update(held)
            if len(total) > WORDS_AT_ONCE:
                yield out()
                total.clear()
                toxic.clear()
        yield out()

    counts = labelled.select("text", "toxic").mapInArrow(count, "word string, toxic long, docs long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))


def _scores(counts: DataFrame, prior, base: float) -> DataFrame:
    share = (F.col("toxic") + PRIOR_DOCS * prior) / (F.col("docs") + PRIOR_DOCS)
    return counts.withColumn("share", share).withColumn(
        "score", F.log(F.col("share") / (1 - F.col("share"))) - math.log(base / (1 - base)) - WORD_COST
    )


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from documents with columns text and toxic (0 or 1).

    Copies of a text count once, so a much-copied document does not lend its
    whole vocabulary weight.  Word counts cover all labelled rows; the model
    keeps at most ``MODEL_WORDS`` words, and the score curve is fitted on at
    most ``CALIBRATION_DOCS`` rows picked by hash.  Without rows of both
    labels the model finds nothing toxic.
    """
    labelled = labelled.where("toxic is not null").withColumn("hash", F.xxhash64("text"))
    totals = labelled.groupBy("hash").agg(F.max("toxic").alias("toxic")).agg(F.count("toxic"), F.sum("toxic")).first()
    n_docs, n_toxic = totals[0], totals[1] or 0
    if not 0 < n_toxic < n_docs:
        return ToxicityModel()
    base = n_toxic / n_docs
    copies = labelled.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    single = join_small(labelled.drop("toxic"), copies, ["hash", "doc_id"]).select("text", "toxic", "hash")
    counts = count_words(single)
    stem = F.substring("word", 1, STEM_CHARS)
    stems = counts.groupBy(stem.alias("stem")).agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
    stems = _scores(stems, F.lit(base), base)
    held = counts.withColumn("stem", stem).join(stems.select("stem", F.col("share").alias("prior")), "stem")
    scored = _scores(held, F.col("prior"), base)
    # A word that its stem overrates must be known too, with a score of zero or less.
    telling = scored.where((F.col("score") > 0) | (F.log(F.col("prior") / (1 - F.col("prior"))) > math.log(base / (1 - base)) + WORD_COST))
    model = ToxicityModel(
        words={r[0]: r[1] for r in telling.orderBy(F.desc("docs"), "word").limit(MODEL_WORDS).select("word", "score").collect()},
        stems={r[0]: r[1] for r in stems.where("score > 0").orderBy(F.desc("docs"), "stem").limit(MODEL_WORDS).select("stem", "score").collect()},
    )
    share = min(1.0, CALIBRATION_DOCS / n_docs)
    sample = single.where(F.abs(F.col("hash") % 1_000_003) < share * 1_000_003)
    rows = find_segments(sample, model).select("toxic", "n_words", "segment_scores").limit(2 * CALIBRATION_DOCS).collect()
    return calibrate(model, [(r[0], r[1], r[2]) for r in rows])


def calibrate(model: ToxicityModel, rows: list[tuple[int, int, list[float]]]) -> ToxicityModel:
    """Fit the extreme-value law on clean rows and the score curve on all (label, words, segment scores)."""
    best = np.array([max(scores, default=0.0) for toxic, n, scores in rows if n and not toxic])
    words = np.array([n for toxic, n, scores in rows if n and not toxic], dtype=float)
    if len(best):
        # Chance scores fall off at the rate of their mean excess; K is then its likeliest value.
        if best.max() > 0:
            model.rate = min(1.0, 1 / best[best > 0].mean())
        model.log_k = math.log(len(best) / np.sum(words * np.exp(-model.rate * best)))
    x = np.array([math.log1p(evidence(scores, n, model.log_k, model.rate)) for _, n, scores in rows])
    y = np.array([toxic for toxic, _, _ in rows], dtype=float)
    slope, offset = 1.0, -1.0
    for _ in range(50):  # Newton steps of a logistic fit with a weak prior on both parameters
        p = 1 / (1 + np.exp(-(slope * x + offset)))
        w = p * (1 - p)
        gradient = np.array([np.sum((y - p) * x) - 0.01 * slope, np.sum(y - p) - 0.01 * offset])
        hessian = np.array([[np.sum(w * x * x) + 0.01, np.sum(w * x)], [np.sum(w * x), np.sum(w) + 0.01]])
        step = np.linalg.solve(hessian, gradient)
        slope, offset = slope + float(np.clip(step[0], -2, 2)), offset + float(np.clip(step[1], -2, 2))
    model.slope, model.offset = max(slope, 0.0), offset
    return model


def find_segments(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, segment_scores, and segments (first and last word of each toxic passage)."""

    @F.pandas_udf("n_words long, segment_scores array<double>, segments array<array<long>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, n = toxic_segments(text, model)
            rows.append((n, [s for _, _, s in found], [[a, b] for a, b, _ in found]))
        return pd.DataFrame(rows, columns=["n_words", "segment_scores", "segments"])

    return docs.withColumn("found", scan(F.col(text_col))).select(*docs.columns, "found.*")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with toxicity (0 to 1) and toxic_passages for each row's whole text.

    toxic_passages lists first word, last word of each segment beyond chance.
    Null and empty texts hold no evidence and get the lowest score.
    """

    @F.pandas_udf("toxicity double, toxic_passages array<array<long>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, n = toxic_segments(text, model)
            x = math.log1p(evidence([s for _, _, s in found], n, model.log_k, model.rate))
            logit = max(min(model.slope * x + model.offset, 700.0), -700.0)
            passages = [[a, b] for a, b, s in found if evidence([s], n, model.log_k, model.rate) > 0]
            rows.append((1 / (1 + math.exp(-logit)), passages))
        return pd.DataFrame(rows, columns=["toxicity", "toxic_passages"])

    kept = [c for c in docs.columns if c not in ("toxicity", "toxic_passages")]
    return docs.withColumn("scored", score(F.col(text_col))).select(*kept, "scored.*")


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> DataFrame:
    """Training rows (doc_id, text, toxic): labelled documents outside the held-out fold.

    At most ``most`` documents, picked by hash of their id, so that their
    labels can be sent to the texts and no text is moved.
    """
    marks = (
        labels.where("doc_id is not null and toxic is not null")
        .where(~in_fold("doc_id", FOLDS, HELD_OUT_FOLD))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = documents(spark, folder)
    model = fit(labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        in_fold("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxic_passages",
    )
