"""Importance weights and draws against a plain Python version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from fieldpay.llm import importance_resampling as resampling
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = ODD_TEXTS + ["don't STOP e-mail ÀB", "x\ny", "日本 語"] + [prose(i % 90, 1 + i % 60) for i in range(300)] + [prose(5, 300_000)]
TARGET = [prose(3, 50), prose(4, 30), None]


def buckets(text, max_words, n):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(g.encode()) % n for g in grams]


def brute_force(texts, target, max_words, n):
    found = {i: buckets(t, max_words, n) for i, t in enumerate(texts, 1)}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in buckets(x, max_words, n)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + n) / ((s[b] + 1) * (t.total() + n)))) for b in range(n)]
    rows = {}
    for i, (words, f) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows[i] = [words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i, r in rows.items() if r[0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(fit[:len(fit) * 10 // 100], 1):
        rows[i][4] = rank
    return rows


@pytest.mark.parametrize(("max_words", "n"), [(1, 10_000), (3, 500)])
def test_draw_equals_a_plain_version(spark, max_words, n):
    target = spark.createDataFrame([(i, t) for i, t in enumerate(TARGET)], "item_id long, text string")
    scores = resampling.importance(documents(spark, TEXTS).repartition(5), target, n, max_words)
    got = {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in resampling.drawn(scores).collect()}
    assert got == brute_force(TEXTS, TARGET, max_words, n)


def test_drawn_documents_and_odd_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    docs = documents(spark, TEXTS)
    want = {i for i, r in brute_force(TEXTS, [], 1, 10_000).items() if r[4]}
    assert {r.doc_id for r in resampling.resample(docs, empty).collect()} == want
    assert resampling.resample(empty, docs).count() == 0
    rows = spark.createDataFrame([(None, "a " * 30), (7, "a " * 30), (7, "a " * 30)], "doc_id long, text string")
    assert sorted(r["rank"] for r in resampling.drawn(resampling.importance(rows, docs), percent=100).collect()) == [1, 2, 3]
    with pytest.raises(ValueError):
        resampling.features(docs, buckets=0)
