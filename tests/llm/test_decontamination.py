"""Benchmark decontamination against a brute-force search."""

import hashlib
import re

import pytest

from fieldpay.llm import decontamination
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, prose, write_tables

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, prose(1, 40)), (2, prose(2, 10)), (3, "Three short words"), (4, None), (5, "..."), (12, prose(1, 40)), (None, None), (6, "Éa ß"), (7, prose(3, 11))]
TEXTS = ODD_TEXTS + [prose(9, 50) + " " + prose(1, 40).upper().replace(" ", ", ") + " " + prose(8, 20), prose(2, 9), prose(2, 10), "x " + prose(3, 11) + "y",
                     "(three)  SHORT\nwords! three short words", "éa ß", "Éa-ß.", " ".join(prose(1, 40).split()[5:16]) + "\n\n", prose(4, 3000) + " three short words", prose(5, 200)]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    w, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        p = words(passage)
        n = min(10, len(p))
        for window in {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if p else ():
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) == window:
                    hit |= set(range(i, i + n))
                    items.add(str(item))
    return len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("broadcast", [decontamination.MAX_BROADCAST_WINDOWS, 0])
def test_overlap_equals_a_brute_force_search(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, TEXTS)
    folder = write_tables(spark, str(tmp_path), documents=docs.unionAll(docs.limit(3)), benchmark=benchmark)
    rows = decontamination.benchmark_overlap(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 3
    for r in rows:
        assert tuple(r)[1:] == expected(TEXTS[r.doc_id - 1]), TEXTS[r.doc_id - 1]
    clean = {i for i, t in enumerate(TEXTS, 1) if not expected(t)[-1]}
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == clean
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(docs, benchmark).collect()}
    assert len(cut) == len(TEXTS) and all(cut[i] == TEXTS[i - 1] for i in clean)
    at = next(i for i, t in enumerate(TEXTS, 1) if t and t.startswith(prose(9, 50)))
    assert words(cut[at]) == words(prose(9, 50) + " " + prose(8, 20))


def test_empty_tables(spark):
    docs, none = documents(spark, ["a b c"]), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, none).count() == 1
    assert decontamination.drop_contaminated(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame(ITEMS, "item_id long, text string")).count() == 0
