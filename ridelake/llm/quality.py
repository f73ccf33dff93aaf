"""Document quality by co-training.

Two classifiers see different sides of a document: one its text, the other its
metadata (source, language, length).  Starting from few labelled documents, each
round lets either one label the unlabelled documents it is surest of, as training
rows for the other.  At the end each view is calibrated on labelled documents
that neither was trained on, and the two are added up with the weight each
earned there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import documents

LABELLED_DOCS = 10_000  # labelled documents learned from; more are sampled by hash
POOL_DOCS = 10_000  # unlabelled documents that the classifiers label for each other
ROUNDS = 5
SHARE_LABELLED = 0.05  # of the pool, labelled by each view in a round
KEEP_FROM = 0.5
SOURCE_GROUPS, LANG_GROUPS = 32, 8

SIGNS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))


def text_features(text: str | None) -> list[float]:
    """Shares that tell prose from tables, shouting, repetition and noise; all zero without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * 10
    data = text.encode("utf-8", "replace")
    size, count = len(text), len(words)
    signs = len(data) - len(data.translate(None, SIGNS))
    digits = len(data) - len(data.translate(None, b"0123456789"))
    capitals = sum(word.isupper() and len(word) > 1 for word in words)
    lines = text.splitlines()
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        1.0, np.log1p(count) / 10, size / count / 10, signs / size, digits / size, capitals / count,
        len(set(words)) / count, repeats / count, len(set(lines)) / max(1, len(lines)), (text.count("|") + text.count("{")) / count,
    ]


def metadata_features(source: str | None, lang: str | None, length: float | None) -> list[float]:
    """Groups of source and language, and length."""
    row = [0.0] * (SOURCE_GROUPS + LANG_GROUPS)
    row[zlib.crc32(str(source).encode()) % SOURCE_GROUPS] = 1.0
    row[SOURCE_GROUPS + zlib.crc32(str(lang).encode()) % LANG_GROUPS] = 1.0
    size = np.log1p(max(length or 0.0, 0.0)) / 10
    return [*row, size, size * size]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 0.1) -> np.ndarray:
    """Coefficients (the last is the constant) of a ridge logistic regression, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.ones(len(x)) if weight is None else weight
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - ridge * w
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w = w + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return w


@dataclass
class QualityModel:
    """Scales and coefficients of both views, and of their sum."""

    scales: list[tuple[np.ndarray, np.ndarray]]
    views: list[np.ndarray]
    combined: np.ndarray

    def logits(self, view: int, x: np.ndarray) -> np.ndarray:
        mean, spread = self.scales[view]
        return np.clip((x - mean) / spread @ self.views[view][:-1] + self.views[view][-1], -30, 30)

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        both = np.stack([self.logits(0, text), self.logits(1, metadata)], axis=1)
        return 1 / (1 + np.exp(-(both @ self.combined[:-1] + self.combined[-1])))


def co_train(labelled: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray]) -> QualityModel | None:
    """Co-train on (text, metadata) features; None unless both labels occur.

    Every fourth labelled row is set aside to calibrate and weigh the views.
    """
    aside = np.arange(len(y)) % 4 == 3
    if len(y) < 8 or min(y[aside].std(), y[~aside].std()) == 0:
        return None
    every = [np.vstack(v) for v in zip(labelled, pool, strict=True)]
    scales = [(v.mean(axis=0), v.std(axis=0) + 1e-6) for v in every]
    model = QualityModel(scales, [], np.array([1.0, 1.0, 0.0]))
    given: list[dict[int, float]] = [{}, {}]  # pool rows that the other view labelled

    def learn(view: int) -> np.ndarray:
        mean, spread = scales[view]
        rows = list(given[view])
        x = np.vstack([labelled[view][~aside], pool[view][rows]])
        weight = np.r_[np.ones((~aside).sum()), np.full(len(rows), 0.5)]
        return fit_logistic((x - mean) / spread, np.r_[y[~aside], [given[view][r] for r in rows]], weight, ridge=1.0)

    model.views = [learn(0), learn(1)]
    rate = y[~aside].mean()
    for _ in range(ROUNDS if len(pool[0]) else 0):
        for view in (0, 1):
            logit = model.logits(view, pool[view])
            order = np.argsort(logit, kind="stable")
            low = int(len(order) * SHARE_LABELLED * (1 - rate))
            high = int(len(order) * SHARE_LABELLED * rate)
            sure = [(r, 0.0) for r in order[:low] if logit[r] < -1] + [(r, 1.0) for r in order[len(order) - high :] if logit[r] > 1]
            for r, label in sure:
                given[1 - view].setdefault(int(r), label)
        model.views = [learn(0), learn(1)]
    both = np.stack([model.logits(v, labelled[v][aside]) for v in (0, 1)], axis=1)
    model.combined = fit_logistic(both, y[aside])
    return model


def _features(batch: pd.DataFrame) -> list[np.ndarray]:
    text = np.array([text_features(t) for t in batch["text"]], dtype=float).reshape(len(batch), -1)
    length = batch["text"].map(lambda t: len(t) if t else 0)
    rows = zip(batch["source"], batch["lang"], length, strict=True)
    return [text, np.array([metadata_features(*r) for r in rows], dtype=float).reshape(len(batch), -1)]


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on documents (doc_id, text, source, lang) and labels (doc_id, quality 0 or 1).

    At most ``LABELLED_DOCS`` labelled and about ``POOL_DOCS`` other documents are used.
    """
    marks = (
        labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCS)
    )
    share = min(1.0, (LABELLED_DOCS + POOL_DOCS) / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("pool")), F.lit(1 << 30)) < share * (1 << 30)
    slim = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(marks), "doc_id", "left").where(F.col("quality").isNotNull() | drawn)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, metadata = _features(batch)
            yield pd.DataFrame({"id": batch["doc_id"], "quality": batch["quality"], "text": list(text), "metadata": list(metadata)})

    rows = slim.mapInPandas(measure, "id long, quality int, text array<double>, metadata array<double>").toArrow().to_pandas()
    rows = rows.assign(order=pd.util.hash_array(rows["id"].fillna(-1).to_numpy(dtype=np.int64))).sort_values("order", kind="stable")
    known = rows["quality"].notna().to_numpy()
    if not known.any():
        return None
    sides = [np.stack(rows[c].to_numpy()) for c in ("text", "metadata")]
    return co_train([s[known] for s in sides], rows["quality"].to_numpy(dtype=float)[known], [s[~known] for s in sides])


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with quality, 0 to 1, for each row's whole text and metadata.

    Missing values of source or language are a group of their own; null and
    empty texts are scored by their metadata and length.  Without a model every
    document scores 1, so that nothing is dropped unlearned.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        if model is None or not len(text):
            return pd.Series(np.ones(len(text)))
        return pd.Series(model.scores(*_features(pd.DataFrame({"text": text, "source": source, "lang": lang}))))

    return docs.withColumn("quality", score("text", "source", "lang"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether it is worth keeping."""
    docs = documents(spark, folder)
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_quality(docs.select("doc_id", "text", "source", "lang"), model)
    return scored.select("doc_id", "quality", (F.col("quality") >= KEEP_FROM).alias("keep"))
