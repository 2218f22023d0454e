"""Fill-in-the-middle rewriting against a plain Python version, odd texts included."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldpay.llm import fill_in_middle as fim
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, prose

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ODD_TEXTS + ["a <P> b c", "x <S", "<M>", "<", "< P> <<S <", "日本語 の テキスト 。", "é" * 50, " lead", "trail \n", "\U0001F600" * 7 + " a é ü \n "] + \
    [prose(i, 3 + i % 40, " é " if i % 3 else " ") for i in range(150)] + [prose(5, 400_000, " ü ")]


def expected(doc_id, text, unit):
    text = text or ""
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    units = TOKEN.findall(text) if unit == "token" else list(text)
    assert "".join(units) == text
    n = len(units)
    if not text or any(m in text for m in fim.MARKERS) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["token", "character"])
def test_outputs_equal_a_plain_version_and_turn_back(spark, unit):
    rows = fim.fill_in_middle(documents(spark, TEXTS), unit).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id - 1]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text, unit), (text or "")[:50]
        assert r.back == (text or "")


def test_positions_convert_both_ways():
    text = "aé日\U0001F600b" * 3 + "plain"
    index = fim.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    ends = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.characters(ends).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == ends.tolist()


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c d", "x"), (3, "a b c", "x"), (3, "a b c", "y")], "doc_id long, text string, output string")
    got = fim.fill_in_middle(rows, rewritten=100).collect()
    assert len(got) == 3 and len({r for r in got if r.doc_id == 3}) == 1 and all(r.form != "plain" for r in got)
    assert fim.fill_in_middle(spark.createDataFrame([], DOCUMENTS)).count() == 0
    with pytest.raises(ValueError):
        fim.fill_in_middle(rows, "byte")
