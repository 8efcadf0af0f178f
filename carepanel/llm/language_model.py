"""Scoring texts with an interpolated n-gram language model.

The model mixes maximum-likelihood estimates from word pairs and single words
with a uniform share. The mixture depends on how often the context was seen;
its weights are learned by expectation-maximisation on counts from which each
training token is held out in turn.

Texts are read once into packs of about a million tokens. A pack asks for the
counts of its distinct words and pairs, not of each occurrence, so what is
shuffled stays near the size of the compressed text and a frequent word is one
entry of a pack, not a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm.groups import runs
from carepanel.llm.scratch import Scratch
from carepanel.llm.text_features import id_remainder
from carepanel.llm.words import WordHasher, mixed

#: Documents whose id has this remainder (of FOLDS) are scored but not learned from.
FOLDS, HELD_OUT = 5, 1
PACK_TOKENS = 1 << 20
#: Counts that one task adds up, about.
SHARD_KEYS = 1 << 21
#: Contexts are grouped by the power of two of their frequency.
BUCKETS = 24
#: Steps per factor of two in which probabilities are tallied for learning the weights.
TALLY_STEPS = 8
EM_ROUNDS = 200

_END, _START = np.uint64(0x51ED270B0A1F39C1), np.uint64(0x2545F4914F6CDD1D)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_TALLY_LOW = -64 * TALLY_STEPS


def _squeeze(values: np.ndarray) -> bytes:
    """Compresses an array by planes of equal bytes."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def _expand(data: bytes, dtype: type) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=count * width, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(dtype).ravel()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collects documents into packs: their ids, folds, token counts, distinct words and the tokens as places among them."""
    hasher, made = WordHasher(lower_case=True), 0
    ids: list[int | None] = []
    held: list[bool] = []
    sizes: list[np.ndarray] = []
    tokens: list[np.ndarray] = []

    def pack() -> pa.RecordBatch:
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        row = {"pack": [TaskContext.get().partitionId() * (1 << 32) + made], "ids": [ids], "held_out": [held], "sizes": [np.concatenate(sizes)],
               "words": [_squeeze(np.diff(words, prepend=np.uint64(0)))], "tokens": [_squeeze(places.astype(np.uint32))]}
        return pa.RecordBatch.from_pydict(row, pa.schema([("pack", pa.int64()), ("ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                                                          ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary())]))

    for batch in batches:
        batch_ids, batch_held = batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist()
        for at, words, starts, *_ in hasher.slices(batch.column("text")):
            count = len(starts) - 1
            tokens.append(np.insert(words, starts[1:], _END))
            sizes.append(np.diff(starts) + 1)
            ids += batch_ids[at : at + count]
            held += batch_held[at : at + count]
            if sum(map(len, tokens)) >= PACK_TOKENS:
                yield pack()
                made += 1
                ids, held, sizes, tokens = [], [], [], []
    if tokens:
        yield pack()


class _Pack:
    """A pack's tokens as n-grams: places of words and pairs in the pack's sorted list of distinct keys."""

    def __init__(self, row: dict) -> None:
        self.ids, self.held_out, self.sizes = row["ids"], np.array(row["held_out"]), np.array(row["sizes"])
        words = np.append(np.cumsum(_expand(row["words"], np.uint64), dtype=np.uint64), _START)
        self.word = _expand(row["tokens"], np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.context = np.empty_like(self.word)
        self.context[1:] = self.word[:-1]
        self.context[self.starts] = len(words) - 1
        pairs, self.pair = np.unique(self.context * len(words) + self.word, return_inverse=True)
        # The lowest bit tells pairs from single words.
        one, two = np.uint64(1), mixed(words[pairs // len(words)] * _PAIR + words[pairs % len(words)])
        keys = np.concatenate([mixed(words) & ~one, two | one])
        self._order = np.argsort(keys)
        self.keys, self._n_words = keys[self._order], len(words)
        self.training = np.repeat(~self.held_out, self.sizes)

    def counts(self) -> np.ndarray:
        """Occurrences of each key in the pack's training documents."""
        words = np.bincount(self.word[self.training], minlength=self._n_words)
        words[-1] = (~self.held_out).sum()
        pairs = np.bincount(self.pair[self.training], minlength=len(self.keys) - self._n_words)
        return np.concatenate([words, pairs])[self._order]

    def look_up(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token the training counts of its pair, its context and its word."""
        by_key = np.empty(len(totals), dtype=np.int64)
        by_key[self._order] = totals
        return by_key[self._n_words :][self.pair], by_key[self.context], by_key[self.word]


def _asked(shard_bits: int):
    """A pack's distinct keys with their counts, one row for each shard (leading bits of the key)."""
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = _Pack(row)
                counts = pack.counts().astype(np.uint32)
                shard = (pack.keys >> np.uint64(64 - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(pack.keys), np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
                rows = [(int(shard[a]), row["pack"], _squeeze(np.diff(pack.keys[a:b], prepend=np.uint64(0))), _squeeze(counts[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                                 ["shard", "pack", "keys", "counts"])
    return asked


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up a shard's counts over all packs and gives each pack the totals of its keys, in their order."""
    for run in runs(batches, "shard"):
        asked = [np.cumsum(_expand(k, np.uint64), dtype=np.uint64) for k in run.column("keys").to_pylist()]
        counts = np.concatenate([_expand(c, np.uint32) for c in run.column("counts").to_pylist()])
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(place, weights=counts).astype(np.uint64)
        known_words = int(((keys & np.uint64(1) == 0) & (totals > 0)).sum())
        answers = np.split(totals[place], np.cumsum([len(a) for a in asked])[:-1])
        yield pa.RecordBatch.from_arrays([run.column("shard").combine_chunks(), run.column("pack").combine_chunks(), pa.array([_squeeze(a) for a in answers], pa.binary()),
                                          pa.array([known_words] + [0] * (len(answers) - 1), pa.int64())], ["shard", "pack", "totals", "known_words"])


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for contexts never seen, then by the power of two of their count."""
    return np.where(context > 0, np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64) + 1, BUCKETS - 1), 0)


def _answers(row: dict) -> np.ndarray:
    return np.concatenate([_expand(a["totals"], np.uint64) for a in sorted(row["answers"], key=lambda a: a["shard"])]).astype(np.int64)


def _tallied(n_tokens: int):
    """How often each combination of context bucket, pair estimate and word estimate occurs, each training token left out of its own counts."""
    def tally(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.round(np.log2(np.maximum(p, 2.0**-64)) * TALLY_STEPS), _TALLY_LOW - 1).astype(np.int64)

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = _Pack(row)
                pair, context, word = (counts[pack.training] - 1 for counts in pack.look_up(_answers(row)))
                steps = 1 - _TALLY_LOW + 1  # a tally lies between _TALLY_LOW - 1 and 0
                cells = (_bucket(context) * steps + tally(pair / np.maximum(context, 1))) * steps + tally(word / max(n_tokens - 1, 1)) - (_TALLY_LOW - 1) * (steps + 1)
                cells, times = np.unique(cells, return_counts=True)
                cells = np.stack([cells // steps**2, cells // steps % steps + _TALLY_LOW - 1, cells % steps + _TALLY_LOW - 1], axis=1)
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in cells.T), pa.array(times, pa.int64())], ["bucket", "pair", "word", "times"])
    return tallied


def learn_weights(bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, times: np.ndarray, uniform: float) -> np.ndarray:
    """Shares of the pair, word and uniform estimates for each bucket, by expectation-maximisation.

    A bucket without any data takes the shares of the one below; no word or uniform share is quite zero."""
    weights = np.tile([0.0, 0.9, 0.1], (BUCKETS, 1))
    for b in range(BUCKETS):
        own = bucket == b
        if b:
            weights[b] = weights[b - 1]
        if times[own].sum() == 0:
            continue
        estimates = np.stack([pair[own], word[own], np.full(own.sum(), uniform)], axis=1)
        share = np.array([0.4, 0.4, 0.2]) if b else np.array([0.0, 0.7, 0.3])
        for _ in range(EM_ROUNDS):
            part = estimates * share
            part /= part.sum(axis=1, keepdims=True)
            share = (part * times[own][:, None]).sum(axis=0) / times[own].sum()
        share = np.maximum(share, [0, 1e-6, 1e-6])
        weights[b] = share / share.sum()
    return weights


@dataclass(frozen=True)
class Mixture:
    weights: np.ndarray
    n_tokens: int
    n_words: int

    def probability(self, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Of each token, from the training counts of its pair, its context and its word."""
        share = self.weights[_bucket(context)]
        return share[:, 0] * pair / np.maximum(context, 1) + share[:, 1] * word / max(self.n_tokens, 1) + share[:, 2] / (self.n_words + 1)


def _scored(mixture: Mixture):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = _Pack(row)
                pair, context, word = pack.look_up(_answers(row))
                base = np.log10((word + 0.5) / (mixture.n_tokens + 0.5 * (mixture.n_words + 1)))
                score = np.log10(mixture.probability(pair, context, word))
                sums = [np.add.reduceat(x, pack.starts) for x in ((word > 0).astype(np.int64), base, score)]
                yield pa.RecordBatch.from_arrays([pa.array(pack.ids, pa.int64()), pa.array(pack.held_out), pa.array(pack.sizes), pa.array(sums[0]),
                                                  pa.array(np.full(len(pack.sizes), mixture.n_tokens)), pa.array(sums[1]), pa.array(sums[2])],
                                                 ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return scored


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Learns from the training documents of ``docs`` and scores every row.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (a smoothed unigram model's log10
    probability) and score (the interpolated model's). A null text counts as
    empty. Repeated rows are learned from and scored each time. Where no
    document is left to learn from, every token has the uniform probability.
    Columns other than doc_id and text are not read.
    """
    scratch = Scratch(spark)
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (id_remainder(FOLDS) == HELD_OUT).alias("held_out"), "text")
    packs = scratch.table(read.mapInArrow(_packed, "pack long, ids array<long>, held_out array<boolean>, sizes array<long>, words binary, tokens binary"), "packs")
    per_document = packs.select(F.explode(F.arrays_zip("held_out", "sizes")).alias("d"))
    all_tokens, n_tokens = per_document.agg(F.coalesce(F.sum("d.sizes"), F.lit(0)), F.coalesce(F.sum(F.when(~F.col("d.held_out"), F.col("d.sizes"))), F.lit(0))).first()
    shard_bits = max(0, int(np.ceil(np.log2(max(all_tokens, 1) / SHARD_KEYS))) if all_tokens else 0)
    asked = packs.mapInArrow(_asked(shard_bits), "shard long, pack long, keys binary, counts binary")
    answers = scratch.table(asked.repartition("shard").sortWithinPartitions("shard")
                            .mapInArrow(_answered, "shard long, pack long, totals binary, known_words long"), "answers")
    n_words = answers.agg(F.coalesce(F.sum("known_words"), F.lit(0))).first()[0] - (n_tokens > 0)  # the start of a text is a context, not a word
    answered = packs.join(answers.groupBy("pack").agg(F.collect_list(F.struct("shard", "totals")).alias("answers")), "pack")
    tally = (answered.mapInArrow(_tallied(n_tokens), "bucket long, pair long, word long, times long")
             .groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times")).toPandas())  # as many rows as there are cells
    estimates = [np.where(tally[c] < _TALLY_LOW, 0.0, 2.0 ** (tally[c] / TALLY_STEPS)) for c in ("pair", "word")]
    weights = learn_weights(tally["bucket"].to_numpy(), *estimates, tally["times"].to_numpy(), 1 / (n_words + 1))
    return answered.mapInArrow(_scored(Mixture(weights, n_tokens, n_words)), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every row of the documents table."""
    return score_texts(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
