"""Draws documents that resemble a target text collection, by importance weights over hashed word n-grams.

A batch's texts are joined with a separator that no word holds, and one pass of a regular expression finds all words.
A binary search in the documents' offsets tells which document each belongs to and masks n-grams that reach into the
next one. Each n-gram falls into one of a fixed number of buckets; a bucket's gain is the logarithm of how much more
frequent it is in the target. A document's weight is the sum of its gains; Gumbel noise fixed by its id turns the highest
scores into a random draw by weight.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. Defined cases: null and empty texts have
no n-grams and weight 0, and are never drawn while ``min_words`` is above 0; a null ``doc_id`` draws like an empty one;
repeated rows may be drawn repeatedly; an empty target gives each bucket a gain from the smoothing alone.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.llm.ordering import numbered
from fieldpay.session import cut_lineage

BUCKETS = 10_000
MAX_WORDS = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = b"\n"
# Bytes of text joined at once; a longer text is taken alone.
CHUNK_BYTES = 2 << 20
# Words whose checksum a worker keeps; beyond that it starts anew, which changes no result.
MAX_KEPT = 400_000


class Checksums(dict):
    """CRC-32 of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KEPT:
            self.clear()
        value = self[word] = zlib.crc32(word)
        return value


def _joined(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of texts of about ``CHUNK_BYTES``."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def ngram_buckets(texts: list[bytes], checksums: Checksums, buckets: int, max_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a run of texts: words in each, n-grams in each, and the buckets of all n-grams, text by text."""
    data = SEPARATOR.join(texts).lower()
    offsets = np.cumsum([0] + [len(t) + len(SEPARATOR) for t in texts])
    found = [(m.start(), m[0]) for m in WORD.finditer(data)]
    words = [w for _, w in found]
    owner = np.searchsorted(offsets, np.fromiter((s for s, _ in found), np.int64, len(found)), "right") - 1
    sums = list(map(checksums.__getitem__, words))
    parts, owners = [np.array(sums, np.int64) % buckets], [owner]
    for n in range(2, max_words + 1):
        sums = [zlib.crc32(b" " + w, c) for c, w in zip(sums, words[n - 1:])]
        inside = owner[:len(sums)] == owner[n - 1:]
        parts.append((np.array(sums, np.int64) % buckets)[inside])
        owners.append(owner[:len(sums)][inside])
    owners, values = np.concatenate(owners), np.concatenate(parts)
    if max_words > 1:
        values = values[np.argsort(owners, kind="stable")]
    return np.bincount(owner, minlength=len(texts)), np.bincount(owners, minlength=len(texts)), values


def features(docs: DataFrame, buckets: int = BUCKETS, max_words: int = MAX_WORDS) -> DataFrame:
    """(doc_id, n_words, n_features, features) of each document; ``features`` holds a 16-bit bucket for each n-gram."""
    if not 1 <= buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65536")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums = Checksums()
        for batch in batches:
            row, texts = 0, [t or b"" for t in batch.column(1).to_pylist()]
            for run in _joined(texts):
                n_words, n_features, values = ngram_buckets(run, checksums, buckets, max_words)
                ends = np.concatenate([[0], np.cumsum(n_features)]) * 2
                held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(run), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(values.astype("<u2"))])
                yield pa.record_batch([batch.column(0)[row:row + len(run)], pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), held.cast(pa.binary())],
                                      ["doc_id", "n_words", "n_features", "features"])
                row += len(run)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(found, "doc_id long, n_words long, n_features long, features binary")


def bucket_counts(rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of a feature table fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u2"), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    sums = rows.filter("n_features > 0").select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for r in sums.collect():  # one row for each bucket
        total[r["bucket"]] = r["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, with one count added to each."""
    n, whole, wanted = len(corpus), int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((int(target[i]) + 1) * whole / ((int(corpus[i]) + 1) * wanted))) for i in range(n)], np.int64)


def importance(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, max_words: int = MAX_WORDS, seed: int = SEED) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight, score) for each document, stored."""
    rows = cut_lineage(features(docs, buckets, max_words))
    wanted = features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), buckets, max_words)
    gain = gains(bucket_counts(rows, buckets), bucket_counts(wanted, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(gain[np.frombuffer(v.as_buffer(), "<u2")].sum()) for v in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return cut_lineage(rows.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")
                       .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))


def drawn(scores: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Scored documents with their rank in the draw, from 1; null for those not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, the highest scores first.
    """
    fit = F.col("n_words") >= min_words
    wanted = scores.filter(fit).count() * percent // 100
    ordered = numbered(scores, [(~fit).asc(), F.col("score").desc(), F.col("doc_id").asc()], "rank")
    return ordered.withColumn("rank", F.when(F.col("rank") < wanted, F.col("rank") + 1))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents drawn for a target; rows that share a drawn ``doc_id`` come together."""
    chosen = drawn(importance(docs, target), percent, min_words).filter("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(chosen, docs["doc_id"].eqNullSafe(F.col("_drawn")), "left_semi")


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` weighed and ranked by its likeness to ``benchmark``."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return drawn(importance(docs, target)).select("doc_id", "n_features", "weight", "score", "rank")
