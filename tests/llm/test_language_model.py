"""Language model: exact counts and base scores, probabilities that sum to one, better scores than word frequencies."""

import math
import zlib
from collections import Counter

import pytest

from fieldpay.llm import language_model
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, prose, write_tables


def test_base_scores_equal_a_plain_count(spark, tmp_path):
    texts = ODD_TEXTS + [prose(i % 7, 30 + i) for i in range(30)]
    folder = write_tables(spark, str(tmp_path), documents=documents(spark, texts))
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(1, len(texts) + 1)]
    counts = Counter(w for t, h in zip(tokens, held, strict=True) if not h for w in t)
    total = sum(counts.values())
    rows = language_model.text_scores(spark, folder).collect()
    assert len(rows) == len(texts) and any(held)
    for r in rows:
        t = tokens[r.doc_id - 1]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id - 1], len(t), sum(counts[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))


def test_scores_equal_a_plain_model_whose_probabilities_sum_to_one(spark):
    texts = ["a b c a b d", "a b c", "b c a b c a", "d a b", None] * 3 + ["a b c d " * 60_000, "d c new b a", "c"]
    tokens = [[*(t or "").split(), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(1, len(texts) + 1)]
    grams = Counter(tuple(t[i:i + n]) for t, h in zip(tokens, held, strict=True) if not h for n in (1, 2, 3) for i in range(len(t) - n + 1))
    vocabulary = [g[0] for g in grams if len(g) == 1]
    total = sum(grams[w,] for w in vocabulary)

    def p(history, word):
        if not history:
            return (grams[word,] + 1) / (total + len(vocabulary) + 1)
        prior = language_model.PRIOR[len(history) - 1]
        return (grams[*history, word] + prior * p(history[1:], word)) / (grams[history] + prior)

    states = [(), *(g for g in grams if len(g) < 3 and None not in g)]
    assert len(vocabulary) >= 5 and len(states) > 6
    for state in states:
        assert sum(p(state, w) for w in [*vocabulary, "unseen"]) == pytest.approx(1, abs=1e-6)
    for r in language_model.score(documents(spark, texts)).collect():
        t = tokens[r.doc_id - 1]
        assert r.score == pytest.approx(sum(math.log10(p(tuple(t[max(0, i - 2):i]), w)) for i, w in enumerate(t)))


def test_a_rare_phrase_is_known_in_a_large_corpus(spark):
    texts = ["the red fox sleeps"] * 4 + ["fox the sleeps red"] + [" ".join(f"w{i * j % 997}" for j in range(1, 400)) for i in range(1, 300)]
    rows = language_model.score(documents(spark, texts)).filter("doc_id <= 5").collect()
    known, other = (next(r for r in rows if r.doc_id == i) for i in (1, 5))
    assert known.base_score == pytest.approx(other.base_score) and known.score > known.base_score + 1


def test_held_out_texts_with_known_phrases_score_higher(spark):
    phrases = [prose(i, 6) for i in range(8)]
    texts = [" ".join(phrases[(i * k) % 8] for k in range(1, 12)) for i in range(60)]
    docs = documents(spark, texts)
    rows = [r for r in language_model.score(docs).collect() if r.held_out]
    assert rows and all(r.score > r.base_score + 5 for r in rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert language_model.score(empty).count() == 0
    row = language_model.score(documents(spark, ["a b"]), empty).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
