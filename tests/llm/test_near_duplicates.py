"""Near duplicates: the signature-tree join against a brute-force comparison of all pairs."""

import random

import numpy as np

from fieldpay.llm import components as linked
from fieldpay.llm import near_duplicates
from fieldpay.llm.components import components
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, prose


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def brute_force(texts):
    """1-based smallest index that each text reaches."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) + 1 for i in range(len(texts))]


def edited(text, seed, edits):
    words, r = text.split(), random.Random(seed)
    for _ in range(edits):
        words[r.randrange(len(words))] = prose(r.random(), 1)
    return " ".join(words)


def corpus():
    texts = list(ODD_TEXTS) + ["One Two  three\nfour", "one"]
    for i in range(12):
        base = prose(i, 60 + 20 * i)
        texts += [base, base.upper()] + [edited(base, 100 * i + k, 1 + k // 2) for k in range(9)]
    shared = prose(999, 60)
    return texts + [shared + " " + prose(2000 + i, 40 + i) for i in range(40)]


def test_groups_equal_a_brute_force_join(spark, monkeypatch):
    texts = corpus()
    want = brute_force(texts)
    assert len(set(want)) < len(texts) - 40
    got = near_duplicates.near_duplicate_groups(documents(spark, texts).repartition(5)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want, 1))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t)) for i, t in enumerate(texts, 1)}
    left = near_duplicates.drop_near_duplicates(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in left) == sorted(set(want))


def test_a_family_over_many_blocks_gives_the_same_groups():
    r = np.random.default_rng(5)
    base = np.unique(r.integers(0, 2**63, 400, np.uint64))
    sets = [np.unique(np.concatenate([base[r.random(len(base)) < keep], r.integers(0, 2**63, 15, np.uint64)])) for keep in r.uniform(0.75, 1, 150)]
    want = np.arange(len(sets))
    for i in range(len(sets)):
        for j in range(i):
            if near_duplicates.similar(sets[i], sets[j]):
                want[want == want[i]] = want[j]
    got = near_duplicates.connected(sets)
    pairs = set(zip(want.tolist(), got.tolist(), strict=True))
    assert 1 < len(set(want.tolist())) == len(pairs) == len(set(got.tolist()))


def test_large_families_are_dealt_over_blocks(spark, monkeypatch):
    base = prose(7, 150)
    texts = [edited(base, i, 1 + i % 9) for i in range(60)]
    want = brute_force(texts)
    docs = documents(spark, texts)
    rows = near_duplicates.signatures(docs)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert rows.count() == 60 and {r.doc_id: r.component_id for r in got} == dict(enumerate(want, 1))


def test_components_of_chains_and_empty_tables(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (50, 51), (7, 7), (None, 3)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (51, 50)}
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_tables_beyond_one_task_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(linked, "ONE_TASK_ROWS", 0)
    monkeypatch.setattr(near_duplicates, "ONE_TASK_ROWS", 0)
    star = spark.createDataFrame([(9, i) for i in range(1, 9)] + [(9, i) for i in range(10, 30)] + [(40, 41)], "a long, b long")
    assert {(r.node, r.root) for r in components(star).collect()} == {(i, 1) for i in range(1, 30)} | {(40, 40), (41, 40)}
    base = prose(11, 80)
    texts = [base, base.upper(), edited(base, 1, 1), prose(12, 80), None, "", edited(base, 2, 2)]
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(brute_force(texts), 1))


def test_batches_of_a_few_words(spark):
    for n in range(6):
        docs = documents(spark, [prose(3, n), ""]).coalesce(1)
        assert [r.n_shingles for r in near_duplicates.near_duplicate_groups(docs).orderBy("doc_id").collect()] == [min(n, 1), 0]
    texts = [prose(1, 500_000), "one two three", "one two three"]
    got = near_duplicates.near_duplicate_groups(documents(spark, texts).coalesce(1)).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 2}


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    a, b = prose(1, 80), prose(2, 80)
    rows = [(1, a), (5, b), (5, a + " x"), (7, b), (7, prose(3, 80)), (9, prose(4, 80)), (9, prose(4, 80)), (None, None)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == sorted([(0, ""), (1, a), (5, b), (7, prose(3, 80)), (9, prose(4, 80))])
