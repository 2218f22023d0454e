"""Near-duplicate documents: an exact Jaccard join on word shingles with signature trees.

1. A document's set is its distinct 5-word shingles, as 64-bit hashes. Documents with equal sets count once.
2. Sets that may be similar are brought together: 40 keys of 4 minimum hashes each; two sets at the threshold share
   no key with a probability below 1e-9. Sets connected by shared keys form a family.
3. In a family, a signature tree finds the links. A node holds the OR of its sets' token bitmaps, their size range and
   the most tokens that a bitmap hides; two nodes are compared further only if their largest possible overlap could
   reach the threshold. What remains is compared exactly. Sets already connected aren't compared again.
4. A family larger than one block is dealt over many tasks, each with the family's first set. Only sets that aren't
   connected with that one then meet the other blocks, so a huge group of near copies costs linear work.

Defined cases: null texts and texts without words have no set and are linked with nothing; a text of 1 to 4 words has
one shingle, the whole sequence; repeated rows are copies; rows without ``doc_id`` keep a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.llm import words
from fieldpay.llm.components import ONE_TASK_ROWS, components, with_group_values
from fieldpay.session import cut_lineage

SHINGLE_WORDS = 5
# Two sets are linked when 100 * overlap >= SIMILAR * union.
SIMILAR = 80
BANDS, ROWS = 40, 4
# Sets of a family that one task compares with each other.
BLOCK = 1024
BITS = 4096
FAN_OUT = 8

_LOWER = words.byte_values(lower=True)
_PLACES = words.mix(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_MINIMA = words.mix(np.arange(1001, 1001 + BANDS * ROWS, dtype=np.uint64)) | np.uint64(1)


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, data, offsets in words.texts_in_chunks(column):
        hashes, bounds = words.word_hashes(data, offsets, _LOWER)
        joined = np.zeros(len(hashes), np.uint64)
        for k, place in enumerate(_PLACES[:len(hashes)]):
            joined[:len(hashes) - k] += hashes[k:] * place
        joined = words.mix(joined)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(joined[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield words.mix((hashes[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield joined[:0]


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit identity of a set."""
    return int(words.mix(shingles ^ np.uint64(77)).sum(dtype=np.uint64).astype(np.int64))


def _bands(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(len(_MINIMA), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 2048):
        np.minimum(lowest, (shingles[i:i + 2048, None] * _MINIMA).min(axis=0), out=lowest)
    keys = lowest.reshape(BANDS, ROWS) * _MINIMA[:ROWS]
    return words.mix(keys.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, bands = [], [], []
        for s in _shingle_sets(batch.column(1)):
            sizes.append(len(s))
            ids.append(_set_id(s) if len(s) else None)
            bands.append(_bands(s) if len(s) else np.zeros(0, np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                               pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(bands or [np.zeros(0, np.int64)])))],
                              ["doc_id", "text_hash", "n_shingles", "set_id", "bands"])


def _stored_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set_id, family, n_blocks, text) to the same with shingles for the text; texts of another set under the same document id are left out."""
    for batch in batches:
        wanted = batch.column(0).to_pylist()
        found = [s.tobytes() if len(s) and _set_id(s) == w else None for s, w in zip(_shingle_sets(batch.column(3)), wanted, strict=True)]
        yield pa.record_batch([*batch.columns[:3], pa.array(found, pa.binary())], ["set_id", "family", "n_blocks", "shingles"])


def _popcount(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x).sum(axis=-1, dtype=np.int64)


class SignatureTree:
    """A static tree over sets: level 0 holds the sets, each node above covers ``FAN_OUT`` nodes below."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort(([s[0] for s in sets], np.floor(np.log(sizes) / np.log(100 / SIMILAR))))
        self.sets, sizes = [sets[i] for i in self.order], sizes[self.order]
        marks = np.zeros((len(sets), BITS), bool)
        for row, s in zip(marks, self.sets, strict=True):
            row[(s % np.uint64(BITS)).astype(np.int64)] = True
        bits = np.packbits(marks, axis=1).view(np.uint64)
        self.levels = [(bits, sizes, sizes, sizes - _popcount(bits))]
        while len(self.levels[-1][1]) > FAN_OUT:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def possible(self, level: int, left: slice, right: slice) -> np.ndarray:
        """Which pairs of nodes could hold linked sets, by the largest possible overlap."""
        bits, low, high, hidden = self.levels[level]
        overlap = _popcount(bits[left, None] & bits[None, right]) + np.minimum(hidden[left, None], hidden[None, right])
        overlap = np.minimum(overlap, np.minimum(high[left, None], high[None, right]))
        least = np.maximum(low[left, None], low[None, right])
        return ((100 + SIMILAR) * overlap >= SIMILAR * (low[left, None] + low[None, right])) & (100 * overlap >= SIMILAR * least)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets of distinct hashes reach the threshold."""
    overlap = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * overlap >= SIMILAR * (len(a) + len(b) - overlap)


def connected(sets: list[np.ndarray], probe: np.ndarray | None = None) -> np.ndarray:
    """For each set, a label that it shares with the sets it is connected with.

    With ``probe``, only pairs of one marked and one unmarked set are compared.
    """
    tree = SignatureTree(sets)
    probe = None if probe is None else probe[tree.order]
    label = np.arange(len(sets))
    top = len(tree.levels) - 1
    todo = [(top, slice(0, len(tree.levels[top][1])), slice(0, len(tree.levels[top][1])))]
    while todo:
        level, left, right = todo.pop()
        width = FAN_OUT ** level
        seen = label[left.start * width:left.stop * width], label[right.start * width:right.stop * width]
        if min(seen[0].min(), seen[1].min()) == max(seen[0].max(), seen[1].max()):
            continue
        for i, j in np.argwhere(tree.possible(level, left, right)):
            i, j = i + left.start, j + right.start
            if i > j:
                continue
            if level:
                below = len(tree.levels[level - 1][1])
                todo.append((level - 1, *(slice(k * FAN_OUT, min(below, (k + 1) * FAN_OUT)) for k in (i, j))))
            elif label[i] != label[j] and (probe is None or probe[i] != probe[j]) and similar(tree.sets[i], tree.sets[j]):
                label[label == label[j]] = label[i]
    back = np.empty(len(sets), np.int64)
    back[tree.order] = tree.order[label]
    return back


def _block_links(table: pa.Table) -> pa.Table:
    """Links inside one block: each set with the first of those it is connected with, and whether the family's first set is among them."""
    ids = table["set_id"].to_numpy()
    sets = [np.frombuffer(b.as_buffer(), np.uint64) for b in table["shingles"]]
    probe = table["probe"].to_numpy() if "probe" in table.column_names else None
    label = connected(sets, probe)
    first = table["family"].to_numpy() == ids
    return pa.table({"a": ids, "b": ids[label], "settled": np.isin(label, label[first])})


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_id, bands) of each document, stored."""
    return cut_lineage(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _signatures, "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>"))


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between different sets; together they connect just what all links connect."""
    keys = sets.select("set_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).filter("low < high").select("band", "low")
    if sets.count() * BANDS > ONE_TASK_ROWS:
        shared = cut_lineage(shared)  # adaptive execution can then split a very common key
    families = components(keys.join(shared, "band").select(F.col("set_id").alias("a"), F.col("low").alias("b")))
    sized = with_group_values(families, sets.count(), "root", F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
    wanted = sets.join(sized, F.col("set_id") == F.col("node")).select("set_id", F.col("root").alias("family"), "n_blocks", F.col("first_doc").alias("doc_id"))
    found = cut_lineage(docs.select("doc_id", "text").join(wanted, "doc_id").select("set_id", "family", "n_blocks", "text")
                        .mapInArrow(_stored_sets, "set_id long, family long, n_blocks int, shingles binary")
                        .filter("shingles is not null").dropDuplicates(["set_id"]))
    dealt = found.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int"))
    every = F.explode(F.when(F.col("set_id") == F.col("family"), F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(F.array("block")))
    inside = cut_lineage(dealt.select("set_id", "family", "shingles", every.alias("block"))
                         .groupBy("family", "block").applyInArrow(_block_links, "a long, b long, settled boolean"))
    large = cut_lineage(dealt.filter("n_blocks > 1").select("set_id", "family", "block", "n_blocks"))
    if large.isEmpty():
        return inside.select("a", "b")
    # Sets of large families that aren't connected with the first set meet every block of their family.
    rest = large.join(inside.filter("not settled"), F.col("set_id") == F.col("a"), "left_semi").withColumn("part", F.xxhash64("set_id", F.lit(1)))
    parts = rest.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_parts"))
    probes = rest.join(parts, "family").select("set_id", "family", F.pmod("part", "n_parts").cast("int").alias("part"),
                                               F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"), F.lit(True).alias("probe"))
    others = large.join(parts, "family").select("set_id", "family", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"),
                                                "block", F.lit(False).alias("probe"))
    across = (probes.unionByName(others).join(found.select("set_id", "shingles"), "set_id")
              .groupBy("family", "part", "block").applyInArrow(_block_links, "a long, b long, settled boolean"))
    return inside.select("a", "b").unionByName(across.select("a", "b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, n_shingles and component_id, the smallest doc_id that its links reach, and a hash of its text."""
    rows = signatures(docs)
    sets = cut_lineage(rows.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands")))
    roots = components(_links(docs, sets))
    linked = sets.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "first_doc", F.coalesce("root", "set_id").alias("root"))
    named = with_group_values(linked, sets.count(), "root", F.min("first_doc").alias("component_id")).select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays; repeated rows stay once.

    Of rows that share an id but not their text, each is judged by its own text.
    """
    def matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return rows.join(keys, rows["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(rows["text"]) == keys["_hash"]), how)

    firsts = cut_lineage(near_duplicate_groups(docs).filter("component_id is null or doc_id = component_id")
                         .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.count(F.lit(1)).alias("_n")))
    kept, repeated = matching(docs, firsts, "left_semi"), firsts.filter("_n > 1")
    if repeated.isEmpty():
        return kept  # no text is compared or shuffled again
    return matching(kept, repeated, "left_anti").unionByName(matching(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of every row of ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
