"""Deals documents to shards so that bytes, tokens and rows are balanced together, by vector bin packing.

1. Documents with equal texts form a group and stay together; a group larger than a quarter of a shard is cut into pieces.
2. Groups are bundled by size class and hash. Bundles come in several sizes, so that late small ones can even out what
   the large ones left. Their number has a fixed bound, whatever the size of the corpus.
3. Bundles are placed, largest first, in the shard where the dot product of their bytes, tokens and rows with the shard's
   residual capacity is highest.

Defined cases: a null text counts as an empty one; a document's size is its bytes and one more, so that empty ones count
too; repeated rows are documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.llm.ordering import numbered
from fieldpay.session import cut_lineage

SHARDS = 16
# Bundles of one size class: LEVELS sizes, each half of the one before, with BUNDLES of each.
LEVELS, BUNDLES = 7, 128
# Share of a shard up to which a group of equal texts stays whole, and size of the pieces of larger ones.
WHOLE, PIECE = 1 / 4, 1 / 64
DIMENSIONS = ["bytes", "tokens", "rows"]


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; items are rows of sizes, one column for each dimension."""
    capacity = np.maximum(items.sum(axis=0) / shards, 1)
    shares, residual = items / capacity, np.ones((shards, items.shape[1]))
    chosen = np.empty(len(items), np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        chosen[i] = np.argmax(residual @ shares[i])
        residual[chosen[i]] -= shares[i]
    return chosen


def _bundle(group: Column, size: Column) -> Column:
    draw = F.pmod(F.xxhash64(group, F.lit(1)), F.lit(1 << (LEVELS - 1))) + 1
    level = F.floor(LEVELS - 1 - F.log2(draw))
    return (F.floor(F.log2(size)) * LEVELS + level) * BUNDLES + F.pmod(F.xxhash64(group, F.lit(2)), F.lit(BUNDLES))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Rows (doc_id, size, text_crc32, shard, slot) for each document; slots count from 0 in each shard."""
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
        F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")).cast("long").alias("tokens")).withColumn("bundle", _bundle(F.col("group"), F.col("size"))))
    limit = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    hot = (rows.groupBy("group").agg(F.sum("size").alias("_bytes")).filter(F.col("_bytes") > limit * WHOLE)
           .select("group", F.ceil(F.col("_bytes") / (limit * PIECE)).alias("_pieces")))
    # Fewer than shards / WHOLE groups can be that large.
    piece = F.pmod(F.xxhash64("doc_id"), F.col("_pieces"))
    bundled = rows.join(F.broadcast(hot), "group", "left").withColumn(
        "bundle", F.when(F.col("_pieces").isNull(), F.col("bundle")).otherwise(-1 - F.abs(F.xxhash64("group", piece) % (1 << 62)))).drop("_pieces")
    sums = bundled.groupBy("bundle").agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    found = sums.orderBy("bundle").toPandas()  # bounded by the number of bundles
    sizes = found[DIMENSIONS].to_numpy(np.float64)
    chosen = place(sizes, shards)
    held = np.bincount(chosen, found["rows"].to_numpy(np.float64), shards).astype(np.int64)
    first = np.cumsum(held) - held
    places = spark.createDataFrame([(int(b), int(s), int(first[s])) for b, s in zip(found["bundle"], chosen, strict=True)],
                                   "bundle long, shard int, first long")
    dealt = cut_lineage(bundled.join(F.broadcast(places), "bundle").select("doc_id", "size", "text_crc32", "group", "shard", "first"))
    ordered = numbered(dealt, [F.col(c) for c in ("shard", "doc_id", "group")], "slot")
    return ordered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Store the documents in one folder for each shard, ``<path>/shard=<n>``."""
    places = shard(docs, shards).select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("text_crc32").alias("_crc"), "shard").distinct()
    text = F.coalesce(F.col("d.text"), F.lit(""))
    joined = docs.alias("d").join(places, F.col("d.doc_id").eqNullSafe(F.col("_id")) & (F.octet_length(text) + 1 == F.col("_size"))
                                  & (F.crc32(text) == F.col("_crc")))
    joined.select("d.*", "shard").write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of every row of ``documents``, with nearly equal bytes."""
    return shard(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
