"""Quality rules with thresholds learned from the corpus itself.

Every document is measured; the measures of each (language, source) go into quantile sketches, which merge into
sketches of the language and of the corpus. A document is kept if it passes fixed base rules and none of its measures
lies far outside the middle half of its group. Groups with few documents use the thresholds of their language, and
those of small languages the thresholds of the corpus. Everything is a DataFrame expression.

Defined cases: a null text has no words, fails the base rules and gives 0 for every measure; null languages and
sources form groups of their own; an empty table gives an empty result; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.session import cut_lineage

# ASCII white space, as a regular expression's class and as plain characters.
SPACE, SPACES = r"[ \t\n\x0B\f\r]+", " \t\n\x0b\f\r"
# Measure: smallest spread between the quartiles that counts, so that a measure that hardly varies rejects nothing near it.
MEASURES = {"symbol_share": 0.02, "capital_share": 0.03, "repeat_share": 0.1, "dup_line_share": 0.1, "mean_word_chars": 1.0}
# How many spreads beyond the quartiles a value may lie.
REACH = 4.0
# Documents that a group needs for thresholds of its own.
MIN_GROUP = 200
MIN_WORDS = 50
# Rows of the threshold table up to which it is broadcast; a larger one is joined by a shuffle.
MAX_BROADCAST_GROUPS = 100_000
_PREFIX = "_quality_"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for the row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; none for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice, the first occurrence included."""
    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(s: Column) -> Column:
            last = F.size(s) - 1
            repeated = F.filter(s, lambda x, j: ((j > 0) & (F.get(s, j - 1)["h"] == x["h"]))
                                | ((j < last) & (F.get(s, j + 1)["h"] == x["h"])))
            places = F.array_sort(F.transform(repeated, lambda x: x["i"]))
            start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
            return F.aggregate(places, start, lambda a, p: F.struct(
                (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")))["n"]

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, count))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(let(windows, covered))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column ``_quality_m``: word counts, base verdict and the shares that thresholds are set on."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def counts(words: Column) -> Column:
        def rest(bare: Column) -> Column:
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(bare).cast("long").alias("word_chars"),
                (F.char_length(bare) - F.char_length(F.translate(bare, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                F.char_length(F.regexp_replace(bare, r"\P{Lu}+", "")).alias("n_capitals"),
                _repeated_words(words).cast("long").alias("n_repeat_words"))
        return let(F.array_join(words, ""), rest)

    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))

    def verdict(a: Column) -> Column:
        return let(line_counts, lambda b: F.struct(
            a["n_words"].alias("n_words"), a["word_chars"].alias("word_chars"), a["n_symbols"].alias("n_symbols"),
            b["dup"].alias("n_dup_lines"), a["n_repeat_words"].alias("n_repeat_words"),
            ((a["n_words"] < MIN_WORDS) | (100 * a["n_repeat_words"] > 50 * a["n_words"])).alias("base_failed"),
            _share(a["n_symbols"], a["word_chars"]).alias("symbol_share"),
            _share(a["n_capitals"], a["word_chars"]).alias("capital_share"),
            _share(a["n_repeat_words"], a["n_words"]).alias("repeat_share"),
            _share(b["dup"], b["n"]).alias("dup_line_share"),
            _share(a["word_chars"], a["n_words"]).alias("mean_word_chars")))

    return docs.withColumn(_PREFIX + "m", let(words_of(F.col("text")), lambda w: let(counts(w), verdict)))


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def fit_thresholds(measures: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure for every (language, source) of a measured table.

    The result is small and stored: one row for each group.
    """
    m = measures.select(F.coalesce("lang", F.lit("")).alias("_lang"), F.coalesce("source", F.lit("")).alias("_source"), F.col(_PREFIX + "m").alias("m"))
    groups = cut_lineage(m.groupBy("_lang", "_source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(F.col("m")[c]).alias(c) for c in MEASURES)))

    def merged(keys: list[str], suffix: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n" + suffix), *(F.kll_merge_agg_double(c).alias(c + suffix) for c in MEASURES))

    wide = groups.join(merged(["_lang"], "_l"), "_lang").crossJoin(F.broadcast(merged([], "_all")))  # one row for the corpus

    def bounds(c: str) -> list[Column]:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(c)).when(F.col("n_l") >= MIN_GROUP, F.col(c + "_l")).otherwise(F.col(c + "_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(MEASURES[c]))
        return [(low - REACH * spread).alias(c + "_min"), (high + REACH * spread).alias(c + "_max")]

    return cut_lineage(wide.select("_lang", "_source", *(b for c in MEASURES for b in bounds(c))))


def judged(measures: DataFrame, thresholds: DataFrame) -> DataFrame:
    """A measured table with the boolean column ``_quality_kept``."""
    if thresholds.count() <= MAX_BROADCAST_GROUPS:
        thresholds = F.broadcast(thresholds)
    m, ok = F.col(_PREFIX + "m"), ~F.col(_PREFIX + "m")["base_failed"]
    for c in MEASURES:
        ok = ok & m[c].between(F.col("_t." + c + "_min"), F.col("_t." + c + "_max"))
    joined = measures.alias("_d").join(thresholds.alias("_t"), (F.coalesce(F.col("_d.lang"), F.lit("")) == F.col("_t._lang"))
                                       & (F.coalesce(F.col("_d.source"), F.lit("")) == F.col("_t._source")), "left")
    return joined.select("_d.*", F.coalesce(ok, F.lit(False)).alias(_PREFIX + "kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the base rules and the learned thresholds, with their own columns only."""
    rows = cut_lineage(measured(docs))  # each text is measured once
    return judged(rows, fit_thresholds(rows)).filter(_PREFIX + "kept").select(*(F.col(f"`{c}`") for c in docs.columns))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = cut_lineage(measured(docs).select("doc_id", "lang", "source", _PREFIX + "m"))
    m = _PREFIX + "m."
    return judged(rows, fit_thresholds(rows)).select(
        "doc_id", m + "n_words", m + "word_chars", m + "n_symbols", m + "n_dup_lines", m + "n_repeat_words", m + "base_failed",
        F.col(_PREFIX + "kept").alias("kept"))
