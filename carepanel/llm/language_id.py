"""Language identification by nearest centroid.

Each language is learned as several centroids of normalised TF-IDF vectors of
hashed byte n-grams. A text takes the language of the nearest centroid by
cosine; texts farther from it than its own documents are marked as rejected.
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

#: Documents to learn each language from, about.
DOCUMENTS_PER_LANGUAGE = 800
#: Documents whose id has this remainder (of FOLDS) are never learned from.
FOLDS, HELD_OUT = 4, 2
BITS, ORDERS = 12, (1, 2, 3)
CENTROIDS, ROUNDS = 4, 12
#: Share of a centroid's own documents that lie beyond its distance limit.
REJECTED_SHARE = 0.005
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    limits: np.ndarray  # least cosine of each centroid
    idf: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row of n-gram counts, and its cosine."""
        cosines = _normalised(counts, self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, cosines[np.arange(len(best)), best]


def _normalised(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _counted(texts: pa.Array) -> np.ndarray:
    return np.stack([ngram_counts(data, ORDERS, BITS) for data in text_bytes(texts)])


def _clustered(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means, started from documents far from each other; centroids and each row's cluster."""
    chosen = [int((x @ x.mean(axis=0)).argmax())]
    while len(chosen) < min(k, len(x)):
        chosen.append(int((x @ x[chosen].T).max(axis=1).argmin()))
    centroids = x[chosen]
    for _ in range(ROUNDS):
        own = (x @ centroids.T).argmax(axis=1)
        sums = np.stack([x[own == c].sum(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids, (x @ centroids.T).argmax(axis=1)


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Learns from a bounded sample of the training documents of each language; None if no document has one."""
    known = docs.where("lang is not null and text is not null").where(id_remainder(FOLDS) != HELD_OUT).select("doc_id", "text", "lang")
    shares = known.groupBy("lang").count().select("lang", (DOCUMENTS_PER_LANGUAGE / F.col("count")).alias("share"))
    # Chosen by id alone, so that only the bounded sample of ids meets the texts.
    chosen = known.select("doc_id", "lang").join(shares, "lang").where(hash_share("doc_id", 4) < F.col("share")).select("doc_id", "lang")
    sample = known.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("text", "lang")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                counts = [row.astype(np.float32).tobytes() for row in _counted(batch.column("text"))]
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column("lang")], ["counts", "lang"])

    rows = sample.mapInArrow(features, "counts binary, lang string").toPandas()
    if not len(rows):
        return None
    counts = np.frombuffer(b"".join(rows["counts"]), dtype=np.float32).reshape(-1, 1 << BITS)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    x = _normalised(counts, idf)
    languages, centroids, limits = [], [], []
    for language in sorted(rows["lang"].unique()):
        own = x[(rows["lang"] == language).to_numpy()]
        found, cluster = _clustered(own, CENTROIDS)
        for c, centroid in enumerate(found):
            members = own[cluster == c] @ centroid
            languages.append(language)
            centroids.append(centroid)
            limits.append(np.quantile(members, REJECTED_SHARE) if len(members) else 1.0)
    return LanguageModel(languages, np.stack(centroids), np.array(limits), idf)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score (cosine of the nearest centroid) and rejected, for every row.

    A null text, one without letters, and any text where no model could be
    learned is ``und`` with score 0 and rejected. Columns other than doc_id and
    text are not read.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                lettered = np.array([any(map(str.isalpha, text or "")) for text in batch.column("text").to_pylist()])
                languages, score, rejected = np.full(len(lettered), UNKNOWN, dtype=object), np.zeros(len(lettered)), np.ones(len(lettered), dtype=bool)
                if model:
                    best, cosine = model.nearest(_counted(batch.column("text")))
                    languages[lettered] = np.array(model.languages, dtype=object)[best[lettered]]
                    score[lettered] = np.clip(cosine[lettered], 0, 1)
                    rejected[lettered] = (cosine < model.limits[best])[lettered]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(languages, pa.string()), pa.array(score), pa.array(rejected)],
                                                 ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every row of the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return identify(docs, fit_languages(docs)).select("doc_id", (id_remainder(FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score", "rejected")
