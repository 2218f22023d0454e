"""Quality rules: measures against a brute-force count, learned thresholds, odd rows."""

import re
from collections import Counter

from fieldpay.llm import quality_rules
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, prose, write_tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures_equal_a_brute_force_count(spark, tmp_path):
    texts = ODD_TEXTS + [prose(1, 300), prose(2, 40) + " " + prose(2, 40), "a b " * 4000, prose(3, 60, "\n")]
    folder = write_tables(spark, str(tmp_path), documents=documents(spark, texts).unionAll(documents(spark, texts[:3], None, None)))
    rows = quality_rules.quality_verdicts(spark, folder).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        assert tuple(r)[1:7] == expected(texts[r.doc_id - 1]), texts[r.doc_id - 1]
        assert not (r.base_failed and r.kept)


def test_thresholds_follow_each_group(spark):
    clean = [prose(i, 120) for i in range(300)]
    marked = [" ".join(w + "&&" for w in t.split()) for t in clean]
    docs = (documents(spark, clean + marked[:20]).unionAll(documents(spark, marked, "xx", "b", 1000))
            .unionAll(documents(spark, [clean[0], marked[0]], "en", "rare", 5000)))
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert {i for i in range(1, 301)} <= kept            # clean documents stay
    assert not kept & set(range(301, 321))               # symbols are unusual in this group
    assert {i for i in range(1000, 1300)} <= kept        # and usual in that one
    assert 5000 in kept and 5001 not in kept             # a small group uses the thresholds of its language


def test_kept_rows_have_the_input_columns_and_empty_tables_work(spark):
    docs = documents(spark, [prose(1, 100)]).withColumnRenamed("extra", "_t")
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(spark.createDataFrame([], DOCUMENTS)).count() == 0
