"""A quality classifier on subword embeddings.

A text is the average of learned vectors of its words, word pairs and the 3- and 4-byte grams inside words, all hashed into one
table; a softmax over two classes follows. Numpy learns it by stochastic gradient descent from at most ``TRAIN_ROWS``
labelled documents. As the output is linear in the average, each table entry is reduced to one number before the
corpus is scored.

Defined cases: null, empty and word-less texts get the score of the learned bias; without labels every score is 0.5;
labels that disagree on a document are all used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldpay.llm import words

BUCKET_BITS = 18
DIMENSIONS = 8
GRAMS = (3, 4)
TRAIN_ROWS = 4000
EPOCHS = 8
RATE = 2.0
GOOD = 0.3

_VALUES = words.byte_values(lower=False)
_SPACE = _VALUES == 0
_GRAM_VALUES = np.where(_SPACE, np.uint64(0xA5A5A5A5A5A5A5A5), _VALUES)
_PLACES = words.mix(np.arange(501, 505, dtype=np.uint64)) | np.uint64(1)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table entries of all features of some texts, with the bounds of each text among them; one pair for each kind."""
    shift = np.uint64(64 - BUCKET_BITS)
    hashes, bounds = words.word_hashes(data, offsets, _VALUES)
    yield (hashes >> shift).astype(np.int32), bounds
    if len(hashes) > 1:  # pairs by their difference: a word that follows itself gives the same entry for every word
        inside = np.ones(len(hashes) - 1, bool)
        edges = bounds[1:-1] - 1
        inside[edges[(edges >= 0) & (edges < len(inside))]] = False
        at = np.flatnonzero(inside)
        yield ((words.mix(hashes[1:] - hashes[:-1]) >> shift)[at]).astype(np.int32), np.searchsorted(at, bounds)
    space, values = _SPACE[data], _GRAM_VALUES[data]
    for n in GRAMS:
        if len(data) < n:
            continue
        size = len(data) - n + 1
        gram, keep = np.zeros(size, np.uint64), np.ones(size, bool)
        for k in range(n):
            gram += values[k:k + size] * _PLACES[k]
            if 0 < k < n - 1:
                keep &= ~space[k:k + size]
        for k in range(1, n):  # grams that reach into the next text
            crossing = offsets[1:-1] - k
            keep[crossing[(crossing >= 0) & (crossing < size)]] = False
        at = np.flatnonzero(keep)
        yield ((gram[at] * _PLACES[0]) >> shift).astype(np.int32), np.searchsorted(at, offsets)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(quality, text) to (quality, distinct table entries, their shares of the text's features)."""
    for batch in batches:
        ids, shares = [], []
        for _, data, offsets in words.texts_in_chunks(batch.column(1)):
            kinds = list(_features(data, offsets))
            for i in range(len(offsets) - 1):
                found, n = np.unique(np.concatenate([f[b[i]:b[i + 1]] for f, b in kinds]), return_counts=True)
                ids.append(found)
                shares.append((n / max(1, n.sum())).astype(np.float32))
        yield pa.record_batch([batch.column(0).cast(pa.int32()), pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                              ["quality", "ids", "shares"])


@dataclass
class Model:
    """One number for each table entry, and the bias, of the difference between the two outputs."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of good quality of each text."""
        total, count = np.zeros(len(column)), np.zeros(len(column))
        for row, data, offsets in words.texts_in_chunks(column):
            rows = slice(row, row + len(offsets) - 1)
            for found, bounds in _features(data, offsets):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[found], dtype=np.float64)])[bounds]
                total[rows] += np.diff(sums)
                count[rows] += np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -500, 500)))


def train(bags: list[tuple[int, np.ndarray, np.ndarray]]) -> Model:
    """Learn vectors and softmax by stochastic gradient descent; equal bags give equal models."""
    r = np.random.default_rng(11)
    vectors = r.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in r.permutation(len(bags)):
            label, ids, shares = bags[i]
            rate = RATE * (1 - step / steps)
            step += 1
            mean = shares @ vectors[ids]
            logits = mean @ out + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = out @ error
            out -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            # Each entry moves with the root of its share: rare marks of a text would hardly move with the share itself.
            vectors[ids] -= rate * np.sqrt(shares)[:, None] * back
    return Model((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All bags to one row with the model."""
    bags = [(q, i.values.to_numpy(), s.values.to_numpy()) for b in batches
            for q, i, s in zip(b.column(0).to_pylist(), b.column(1), b.column(2), strict=True) if len(i)]
    model = train(sorted(bags, key=lambda b: (b[0], len(b[1]), b[1].tobytes(), b[2].tobytes())))
    yield pa.record_batch([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias], pa.float64())], ["weights", "bias"])


def fit(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Model:
    """Learn from at most ``train_rows`` labelled documents outside the held-out fifth, chosen by a hash of their ids."""
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
              .distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(train_rows))
    bags = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(
        _bags, "quality int, ids array<int>, shares array<float>")
    # One task learns from the bounded sample, which spares the driver's memory.
    learned = bags.repartition(1).mapInArrow(_learned, "weights binary, bias double").first()
    return Model(np.frombuffer(learned["weights"], np.float32), learned["bias"])


def with_scores(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with the score of each text in a new last column."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([*b.columns, pa.array(shared.value.scores(b.column(at)), pa.float64())], [*b.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that the model takes for good."""
    return with_scores(docs, model, "_quality_score").filter(F.col("_quality_score") >= GOOD).drop("_quality_score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every row of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_scores(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
