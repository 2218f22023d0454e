"""Token counts and packed sequences against the tokenizer library, odd texts included."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldpay.llm import packing, token_counts
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, prose

TEXTS = ODD_TEXTS + ["It's we'll THEY'RE, x.", "İstanbul ΣΑΣ ς é  nbsp em \x1c!\x1c!", "a<|endoftext|>b <|startoftext|>", "  two  spaces \n\n end  ",
                     "１２３ ½ 42,000.5 €5", prose(1, 9000), "x" * 5000, "日本語のテキスト。中文", "don’t “quote” — dash…", "Straße. naïve, über"] + [prose(i, 30 + i) for i in range(60)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_counts_equal_the_library(spark, folder):
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = token_counts.with_token_counts(documents(spark, TEXTS)).collect()
    for r in rows:
        text = TEXTS[r.doc_id - 1] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512), text[:50]
    assert len(rows) == len(TEXTS)
    assert token_counts.with_token_counts(spark.createDataFrame([], DOCUMENTS)).count() == 0


@pytest.mark.parametrize("window", [4096, 64])
def test_sequences_hold_every_id_once(spark, folder, window):
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    rows = packing.pack(documents(spark, TEXTS), window=window).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS, 1):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)), text
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes()), text
            at += r.length
        assert at == len(ids)
    for group in by_sequence.values():
        at = 0
        for r in sorted(group, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= window
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= -(-total // window) * 1.05 + 1


def test_fillings_leave_the_least_slack():
    for counts, space in (({7: 3, 5: 2}, 20), ({4: 9}, 10), ({9: 1, 6: 1, 5: 1}, 14), ({3: 1}, 2)):
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fill(counts, space)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= space)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], DOCUMENTS)).count() == 0
