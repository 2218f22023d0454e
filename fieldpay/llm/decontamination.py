"""Finds benchmark text in documents and removes it.

The word windows of all benchmark items form a hash set, which is broadcast after a check of its size. Every window of
every document is looked up there, and a hit counts only if the words themselves are equal. Everything is a DataFrame
expression.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. An item of fewer than ten words is
one window. Defined cases: null or empty texts have no words and no windows; rows that repeat an id with another text
are judged by their own text; an empty benchmark leaves all documents clean.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.session import cut_lineage

NGRAM_WORDS = 10
# Windows up to which the benchmark is broadcast (about 100 bytes each). A larger one is joined by a shuffle of hashes alone.
MAX_BROADCAST_WINDOWS = 1_000_000
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_AND_REST = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+" + _BETWEEN.replace("]+", "]*")


def normal_words(text: Column) -> Column:
    """The normalised words of a text."""
    bare = F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), _BETWEEN, " "))
    lower = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(lower, " "))


def _window_hash(words: Column, at: Column, size: int) -> Column:
    """Hash of the ``size`` words from place ``at`` on (of fewer at the end of the text)."""
    return F.xxhash64(*(F.get(words, at + k) for k in range(size)))


def _second_hash(words: Column, at: Column, size: int) -> Column:
    """Another hash of the same words; both together tell windows apart without their words."""
    return F.xxhash64(F.lit(size), *(F.get(words, at + k) for k in reversed(range(size))))


def _by_size(words: Column, hashed) -> Column:
    """The hash of whole windows, whose sizes differ from row to row."""
    return F.coalesce(*(F.when(F.col("size") == n, hashed(words, F.lit(0), n)) for n in range(1, NGRAM_WORDS + 1)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of all items (hash, size, words, items), stored."""
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(NGRAM_WORDS))
    places = F.explode(F.sequence(F.lit(1), F.size("w") - size + 1)).alias("at")
    cut = items.select("item_id", size.alias("size"), "w", places).select("item_id", "size", F.slice("w", F.col("at"), F.col("size")).alias("w"))
    return cut_lineage(cut.select("item_id", "size", _by_size(F.col("w"), _window_hash).alias("hash"), F.array_join("w", " ").alias("words"))
                       .groupBy("hash", "size", "words").agg(F.collect_set("item_id").alias("items")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per contaminated document: doc_id, a hash of its text, the hit spans (first word, end) in order, and the item ids."""
    windows = benchmark_windows(benchmark)
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # ten values at most
    small = windows.count() <= MAX_BROADCAST_WINDOWS
    rows = docs.select("doc_id", F.xxhash64("text").alias("_text"), normal_words(F.col("text")).alias("_words"))
    if not sizes:
        return rows.filter("false").select("doc_id", "_text", F.array().cast("array<struct<a:int,b:int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    # Places become rows before windows are hashed, so that the hashes are computed in generated code.
    places = rows.filter(F.size("_words") >= min(sizes)).select("*", F.explode(F.sequence(F.lit(0), F.size("_words") - min(sizes))).alias("at"))

    def hashes(n: int) -> list[Column]:
        both = [_window_hash(F.col("_words"), F.col("at"), n).alias("hash")]
        return [F.lit(n).alias("size"), *both] if small else [F.lit(n).alias("size"), *both, _second_hash(F.col("_words"), F.col("at"), n).alias("check")]

    found = places.select("*", *([F.inline(F.array(*(F.struct(*hashes(n)) for n in sizes)))] if len(sizes) > 1 else hashes(sizes[0])))
    same = (F.col("d.hash") == F.col("b.hash")) & (F.col("d.size") == F.col("b.size"))
    if small:
        same, windows = same & (F.array_join(F.slice("_words", F.col("at") + 1, F.col("d.size")), " ") == F.col("b.words")), F.broadcast(windows)
    else:
        same, windows = same & (F.col("d.check") == F.col("b.check")), windows.withColumn("check", _by_size(F.split("words", " "), _second_hash)).drop("words")
        found = found.drop("_words")
    hits = found.alias("d").join(windows.alias("b"), same)
    return hits.groupBy("doc_id", "_text").agg(
        F.array_sort(F.collect_set(F.struct(F.col("at").alias("a"), (F.col("at") + F.col("d.size")).alias("b")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def _covered(spans: Column) -> Column:
    """Words inside at least one span."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], a["end"]))).alias("n"), F.greatest(s["b"], a["end"]).alias("end")))["n"]


def _with_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (alias d) with the spans and items of the contaminated ones (alias h)."""
    hits = contamination(docs, benchmark).alias("h")
    return docs.alias("d").join(hits, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64("d.text") == F.col("h._text")), "left")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any window of the benchmark."""
    return _with_hits(docs, benchmark).filter("h._text is null").select("d.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, each without its hit words and what follows them up to the next word."""
    text = F.col("d.text")
    left = F.filter(F.regexp_extract_all(text, F.lit(_WORD_AND_REST), F.lit(0)),
                    lambda w, i: ~F.exists("h.spans", lambda s: (i >= s["a"]) & (i < s["b"])))
    clean = F.concat(F.regexp_extract(text, "^" + _BETWEEN.replace("]+", "]*"), 0), F.array_join(left, ""))
    return _with_hits(docs, benchmark).select(*(F.when(F.col("h._text").isNull(), text).otherwise(clean).alias(c) if c == "text"
                                                else F.col(f"d.`{c}`") for c in docs.columns))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every row of ``documents`` is text of ``benchmark``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    hits = contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select(
        F.col("doc_id").alias("_id"), "_text", _covered(F.col("spans")).alias("n_hit"), F.transform("items", lambda i: i.cast("string")).alias("items"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("_t"), F.size(normal_words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("long")
    return rows.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_t") == F.col("_text")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join(F.array_sort("items"), ","), F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
