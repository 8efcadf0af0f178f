"""A text-quality classifier learned from positive and unlabelled documents.

Trusted good documents and unlabelled web text give an unbiased estimate of
the classification risk once the share of good documents (the class prior) is
known; the part of it that stands for bad documents is kept from turning
negative. The prior is estimated from the same two samples, so documents known
to be bad are never needed. The features are relative frequencies of hashed
characters and pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm.text_features import hash_share, id_remainder, ngram_counts, text_bytes

#: Documents to fit on, about: trusted positives and unlabelled ones.
POSITIVES, UNLABELLED = 4000, 8000
#: Documents whose id has this remainder (of FOLDS) are never learned from.
FOLDS, HELD_OUT = 3, 1
#: Features: 2**BITS hashed n-grams of these orders.
BITS, ORDERS = 10, (1, 2)
#: Average text that is mixed into each text, in n-grams, so that short texts are judged mildly.
SMOOTHING = 60.0
STEPS, RATE, RIDGE = 250, 0.02, 1e-2
#: The prior is estimated this often, each time with the ranking that the last estimate gave. A prior above the true
#: one spoils the ranking while one below it hardly matters, so a little less than the estimate is used.
FIRST_PRIOR, PRIOR_ROUNDS, CAUTION = 0.5, 3, 0.95


@dataclass(frozen=True)
class QualityModel:
    """Weights of a logistic model over standardised features."""

    background: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The chance that each text (a row of n-gram counts) is good; 0 for an empty one."""
        margin = ((_frequencies(counts, self.background) - self.mean) / self.spread) @ self.weights
        return np.where(counts.sum(axis=1) > 0, _sigmoid(margin.astype(np.float64)), 0.0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _frequencies(counts: np.ndarray, background: np.ndarray) -> np.ndarray:
    counts = counts + SMOOTHING * background
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _counted(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([ngram_counts(data, ORDERS, BITS, lower_case=False) for data in text_bytes(batch.column("text"))])


def non_negative_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk of the logistic loss (Adam; the last feature is constant)."""
    weights = np.zeros(positive.shape[1], dtype=np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p, u = positive @ weights, unlabelled @ weights
        as_negative = prior * _sigmoid(p) / len(p), _sigmoid(u) / len(u)
        negative_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        if negative_risk >= 0:
            on_positive, on_unlabelled = -prior * _sigmoid(-p) / len(p) - as_negative[0], as_negative[1]
        else:  # overfitted: climb back until the estimate is a risk again
            on_positive, on_unlabelled = as_negative[0], -as_negative[1]
        slope = on_positive.astype(np.float32) @ positive + on_unlabelled.astype(np.float32) @ unlabelled + RIDGE * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - (RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights


def good_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones, from the margins of texts that the model was not fitted on.

    Above any margin lie at least as many unlabelled texts as the good ones
    among them. So the ratio of both samples' shares above a margin bounds the
    prior, most tightly where bad texts no longer reach. The margin is chosen
    with an allowance for the chance error of both shares.
    """
    margins = np.sort(positive)
    above_positive = 1 - np.searchsorted(margins, margins) / len(margins)
    above_unlabelled = 1 - np.searchsorted(np.sort(unlabelled), margins) / len(unlabelled)
    allowance = np.sqrt(np.log(40) / 2) * (len(unlabelled) ** -0.5 + len(positive) ** -0.5)
    best = np.argmin((above_unlabelled + allowance) / above_positive)
    return float(np.clip(above_unlabelled[best] / above_positive[best], 0.01, 0.99))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fits on a bounded sample of training documents; None if no training document is labelled good.

    ``labels`` has doc_id and quality (1 good). Other labels, and those of
    held-out documents, are not used; a document that is also labelled bad is not trusted.
    """
    trusted = labels.where("quality in (0, 1)").where(id_remainder(FOLDS) != HELD_OUT).groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    good, n_docs = trusted.count(), docs.count()
    if not good or not n_docs:
        return None
    chosen = trusted.where(hash_share("doc_id", 1) < POSITIVES / good).select("doc_id")
    web = docs.select("doc_id", "text").where(id_remainder(FOLDS) != HELD_OUT).where(hash_share("doc_id", 3) < UNLABELLED / n_docs)
    sample = web.select("text", F.lit(False).alias("positive")).unionByName(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.lit(True).alias("positive")))  # a bounded sample

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                counts = [row.astype(np.float32).tobytes() for row in _counted(batch)]
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column("positive")], ["counts", "positive"])

    rows = sample.mapInArrow(features, "counts binary, positive boolean").toPandas()
    positive = rows["positive"].to_numpy(dtype=bool)
    counts = np.frombuffer(b"".join(rows.pop("counts")), dtype=np.float32).reshape(-1, 1 << BITS)
    return _fit(counts[positive], counts[~positive])


def _fit(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel | None:
    if not len(positive) or not len(unlabelled):
        return None
    background = (unlabelled / np.maximum(unlabelled.sum(axis=1, keepdims=True), 1)).mean(axis=0)
    positive, unlabelled = _frequencies(positive, background), _frequencies(unlabelled, background)
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + np.float32(1e-3)
    positive, unlabelled = (positive - mean) / spread, (unlabelled - mean) / spread
    prior = FIRST_PRIOR
    if min(len(positive), len(unlabelled)) > 1:
        for _ in range(PRIOR_ROUNDS):  # one half of the samples is fitted, the other tells the prior
            weights = non_negative_fit(positive[::2], unlabelled[::2], prior)
            prior = CAUTION * good_share(positive[1::2] @ weights, unlabelled[1::2] @ weights)
    return QualityModel(background, mean, spread, non_negative_fit(positive, unlabelled, prior))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` as a struct column ``row``, with its ``quality_score``.

    A null text counts as empty; empty texts score 0. Without a model every other text scores 0.5.
    """
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for at in range(0, len(texts), 256):
                batch = pa.RecordBatch.from_arrays([pa.array(texts[at : at + 256], pa.string(), from_pandas=True)], ["text"])
                counts = _counted(batch)
                found.append(model.score(counts) if model else np.where(counts.sum(axis=1) > 0, 0.5, 0.0))
            yield pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.select(F.struct("*").alias("row"), F.pandas_udf(scored, "double")("text").alias("quality_score"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier doesn't reject (score at least 0.5), with all their columns."""
    return score_quality(docs, fit_quality(docs, labels)).where("quality_score >= 0.5").select("row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and predicted class of every row of the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "row.doc_id", (F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT).alias("held_out"),
        F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
