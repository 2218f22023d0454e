"""Packs tokenized documents into training sequences by minimum bin slack.

Documents are cut at multiples of the window, so only their last pieces are shorter. How many such pieces there are of
each length fits in one small table, whatever the corpus. For it, repeatedly: take the longest piece left, find with a
bitset which sums the other lengths can reach, fill the window as closely as possible, trace back how many pieces of
each length that takes, and repeat that filling as often as the counts allow. The pieces then take their places by
their rank among the pieces of their length.

Defined cases: null and empty texts are one piece that holds the end id only; an empty table gives an empty result;
repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldpay.llm.tokens import tokenizer_path, word_ids
from fieldpay.session import cut_lineage

WINDOW_TOKENS = 4096
END_ID = 2
# Parts in which the pieces of one length are ranked, so that a common length isn't ranked by one task.
RANK_PARTS = 64
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pieces(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW_TOKENS) -> DataFrame:
    """Pieces of each document: full windows, then the rest with the end id."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer_path(tokenizer, "word_bpe_49k.json"))
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                data = ids.of(text.as_py() or b"") + end
                out += [(doc_id, a // 4, min(len(data) - a, 4 * window) // 4, zlib.crc32(data[a:a + 4 * window]), len(data) // 4)
                        for a in range(0, len(data), 4 * window)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else [[]] * 5)],
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fill(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many pieces of each length fill ``space`` most closely."""
    reach, steps = 1, []
    mask = (1 << (space + 1)) - 1
    for length in sorted(counts, reverse=True):
        most, times = min(counts[length], space // length), 1
        while most > 0 and not reach >> space & 1:
            times = min(times, most)
            steps.append((reach, length, times))
            reach |= (reach << (length * times)) & mask
            most, times = most - times, times * 2
    total, chosen = reach.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen


def plan(counts: dict[int, int], window: int = WINDOW_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, pieces, pieces in each sequence, first sequence, first offset)."""
    left, ranks, sequence, places = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items() if n > (k == longest)}
        chosen = fill(rest, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            places.append((length, ranks[length], n * times, n, sequence, offset))
            ranks[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW_TOKENS) -> DataFrame:
    """One row for each piece, with its sequence and its offset there."""
    spark = docs.sparkSession
    cut = cut_lineage(pieces(docs, tokenizer, window))
    short = cut.filter(F.col("length") < window).withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS)).cast("int"))
    parts = short.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = parts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row a length
    places = plan(counts, window)
    placed = spark.createDataFrame(places, "length long, first long, n long, each long, sequence long, at long")
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    # Both tables have a few rows for each possible length, so they are small for any corpus.
    ranked = short.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(before), ["length", "part"]).withColumn("rank", F.col("place") + F.col("before"))
    step = F.col("rank") - F.col("first")
    packed = (ranked.join(F.broadcast(placed), "length").filter((step >= 0) & (step < F.col("n")))
              .select(*cut.columns, (F.col("sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
                      (F.col("at") + step % F.col("each") * F.col("length")).alias("offset")))
    n_short = max((s + n // e for _, _, n, e, s, _ in places), default=0)
    full = cut.filter(F.col("length") == window).select("*", (F.monotonically_increasing_id() + n_short).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents``, packed."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
