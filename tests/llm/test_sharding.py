"""Shards: every row once, gapless slots, balance in all dimensions, equal texts together."""

import zlib
from collections import defaultdict

import numpy as np

from fieldpay.llm import sharding
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, prose


def test_shards_hold_every_row_and_are_balanced(spark):
    hot = prose(1, 200)
    texts = ODD_TEXTS + [prose(i, 5 + i * i % 300) for i in range(1500)] + [hot] * 700 + [prose(3, 20)] * 30 + [prose(2, 8000)]
    rows = sharding.shard(documents(spark, texts).repartition(7), shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, len(texts) + 1))
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in rows:
        text = (texts[r.doc_id - 1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        by_shard[r.shard].append(r)
        by_text[text].add(r.shard)
    assert sorted(by_shard) == [0, 1, 2, 3]
    assert {t for t, s in by_text.items() if len(s) > 1} == {hot.encode()}
    for held in by_shard.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
    for size in (lambda r: r.size, lambda r: len((texts[r.doc_id - 1] or "").split()), lambda r: 1):
        sums = [sum(map(size, held)) for held in by_shard.values()]
        assert max(sums) - min(sums) < 0.02 * sum(sums) / 4


def test_an_item_goes_where_the_dot_product_with_the_residual_is_highest():
    items = np.array([[8.0, 1.0], [1.0, 8.0], [4.0, 1.0], [1.0, 4.0], [2.0, 2.0]])
    chosen = sharding.place(items, 2)
    assert chosen[0] != chosen[1] or chosen[2] != chosen[3]
    load = np.array([items[chosen == s].sum(axis=0) for s in (0, 1)])
    assert np.abs(load[0] - load[1]).max() <= 8
    assert len(sharding.place(items[:0], 2)) == 0


def test_odd_tables(spark, tmp_path):
    assert sharding.shard(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = spark.createDataFrame([(1, "a", 5), (1, "a", 6), (1, "b", 7), (None, None, 8)], "doc_id long, text string, shard_size int")
    assert sharding.shard(rows).count() == 4
    sharding.write_shards(rows, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.shard_size for r in back.collect()) == [5, 6, 7, 8] and "shard" in back.columns
