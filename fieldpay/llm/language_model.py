"""Scores texts with an n-gram language model in the form of a weighted backoff automaton.

Every run of up to three words of the training texts is in the model, however rare, so the model grows with the corpus.
The states are the histories of one and two words, and the start, which knows none. An arc leads from a state over each
word seen after it to the longest history that ends there. A failure arc leads to the history without its first word; it
is taken when the next word has no arc, and a history seen n times gives it ``PRIOR / (n + PRIOR)`` of its probability. All
weights follow from counts, and the arcs of the start hold add-one word frequencies. A text is scored in one traversal from
left to right, which carries the state and adds up the weights of the arcs it takes.

No worker holds the model. Texts are worked on in chunks. A chunk sends its distinct n-grams, with their training counts, to
the parts that the n-grams' hashes are dealt to; each part adds up the counts of all chunks and answers each chunk with
the totals of what it sent. With them the chunk has the part of the automaton that its texts can reach, and traverses it. The work grows in line with the number of tokens, and an
n-gram that is very common arrives once from each chunk.

Tokens are words (runs without ASCII white space, A-Z in lower case) and one end for each text. Defined cases: null and
empty texts consist of the end; unseen words have a count of 0; without training texts all words are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.llm import words

# Weight of the shorter history, in tokens, after one word and after two.
PRIOR = 10000.0, 3.0
# Tokens of a chunk (a longer text is a chunk by itself), and bytes of text for each part that n-grams are dealt to.
CHUNK_TOKENS, PART_BYTES = 3_000_000, 8_000_000
# Tokens whose arcs are laid out at once when texts are scored.
BLOCK_TOKENS = 200_000
_LOWER = words.byte_values(lower=True)
END = np.uint64(0x656E64)
# Bits of an n-gram's key: ten billion n-grams share a key with another one in fewer than one case in a million. The last two
# bits say whether it is a single word, and whether an occurrence is in a training text.
KEY_BITS = 56
WORD, LEARNED = np.uint64(2), np.uint64(1)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, hashes of the tokens and where each text begins, for some texts at a time."""
    for first, data, offsets in words.texts_in_chunks(column):
        hashes, bounds = words.word_hashes(data, offsets, _LOWER)
        yield first, np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def _packed(values: np.ndarray) -> list[bytes]:
    """Compressed numbers: bytes of the same weight stand together, as the higher ones are mostly alike."""
    return [len(values).to_bytes(8, "little"), *(pa.compress(x.tobytes(), "zstd", asbytes=True) for x in values.view(np.uint8).reshape(-1, values.itemsize).T if len(x))]


def _unpacked(data: list[bytes], kind: type) -> np.ndarray:
    n = int.from_bytes(data[0], "little")
    values = np.empty((n, np.dtype(kind).itemsize), np.uint8)
    for place, plane in enumerate(data[1:]):
        values[:, place] = np.frombuffer(pa.decompress(plane, n, "zstd"), np.uint8)
    return values.view(kind).ravel()


def _differences(values: np.ndarray) -> np.ndarray:
    """Sorted numbers as steps, which take fewer bytes; ``np.cumsum`` restores them."""
    return np.diff(values, prepend=np.uint64(0))


def _grams(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words, then pairs, then triples of some texts, and the places of the last words of pairs and of triples."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    two, three = np.flatnonzero(place > 0), np.flatnonzero(place > 1)
    pairs = words.mix(tokens[:-1] * np.uint64(3) + words.mix(tokens[1:]))
    triples = words.mix(pairs[three - 2] * np.uint64(5) + words.mix(tokens[three]))
    keys = np.concatenate([words.mix(tokens), pairs[two - 1], triples]) >> np.uint64(64 - KEY_BITS) & ~(WORD | LEARNED)
    keys[:len(tokens)] |= WORD
    return keys, two, three


SENT = "part long, chunk long, data array<binary>, times array<binary>, doc_id array<long>, held_out array<boolean>, asked array<boolean>, sizes array<long>, tokens long, distinct long"
_SENT = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("data", pa.list_(pa.binary())), ("times", pa.list_(pa.binary())), ("doc_id", pa.list_(pa.int64())),
                   ("held_out", pa.list_(pa.bool_())), ("asked", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("tokens", pa.int64()), ("distinct", pa.int64())])
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])


def _questions(bits: int, chunk: int, texts: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The texts of a chunk as one row, and a row with the chunk's n-grams for each of the 2 ** ``bits`` parts."""
    tokens, sizes = np.concatenate([t[0] for t in texts]), np.concatenate([t[1] for t in texts])
    rows = pa.concat_tables([pa.Table.from_batches([t[2]]) for t in texts])
    known, number = np.unique(tokens, return_inverse=True)
    yield pa.RecordBatch.from_pylist([{
        "part": -1 - chunk, "chunk": chunk, "data": _packed(_differences(known)), "times": _packed(number.astype(np.uint32)), "sizes": sizes,
        **{c: rows[c].to_pylist() for c in ("doc_id", "held_out", "asked")}}], _SENT)
    learned = np.repeat(rows["learned"].to_numpy(), sizes)
    keys, two, three = _grams(tokens, sizes)
    keys |= np.concatenate([learned, learned[two], learned[three]]).astype(np.uint64)
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] | LEARNED != keys[:-1] | LEARNED]))
    times = np.add.reduceat(keys & LEARNED, first).astype(np.uint32)
    keys = keys[first] & ~LEARNED
    edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(KEY_BITS - bits)).tolist() + [len(keys)]
    for part, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        yield pa.RecordBatch.from_pylist([{"part": part, "chunk": chunk, "data": _packed(_differences(keys[i:j])), "times": _packed(times[i:j])}], _SENT)


def _answers(sent: pa.Table) -> pa.Table:
    """For each chunk the training counts of the n-grams it sent to this part; a chunk's texts pass unchanged."""
    if sent["part"][0].as_py() < 0:
        return sent
    keys = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in sent["data"]]
    found, number = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(number, np.concatenate([_unpacked(x.as_py(), np.uint32) for x in sent["times"]]), len(found)).astype(np.uint64)
    of_words = total[found & WORD != 0]
    answers = np.split(total[number], np.cumsum([len(k) for k in keys])[:-1])
    return pa.Table.from_pylist([{"part": part.as_py(), "chunk": chunk.as_py(), "times": _packed(a), "tokens": int(of_words.sum()), "distinct": int((of_words > 0).sum())}
                                 for part, chunk, a in zip(sent["part"], sent["chunk"], answers, strict=True)], _SENT)


def _reachable(n: np.ndarray, pairs: np.ndarray, triples: np.ndarray, begins: np.ndarray, base: np.ndarray) -> list[np.ndarray]:
    """The arcs that each token of some texts can take, from the training counts of the word, pair and triple that end there.

    For each token: the log10 weights of its arcs from the start, from a history of one word and from one of two (NaN where
    there is none), the weights of the failure arcs of the two histories, and how many words the state after it knows.
    """
    word, pair = np.roll(n, 1).astype(np.float64), np.roll(pairs, 1).astype(np.float64)
    word[begins] = pair[begins] = 0
    one = (pairs + PRIOR[0] * base) / (word + PRIOR[0])
    two = (triples + PRIOR[1] * one) / (pair + PRIOR[1])
    return [np.log10(base), np.where(pairs > 0, np.log10(one), np.nan), np.where(triples > 0, np.log10(two), np.nan),
            np.log10(PRIOR[0] / (word + PRIOR[0])), np.log10(PRIOR[1] / (pair + PRIOR[1])), np.where(pairs > 0, 2, np.minimum(n, 1))]


def traverse(start: list[float], one: list[float], two: list[float], fail_one: list[float], fail_two: list[float], known: list[int]) -> float:
    """Log10 probability of a text: follow the arcs of its tokens from left to right, and failure arcs where there is none."""
    total, state = 0.0, 0
    for from_start, from_one, from_two, drop_one, drop_two, longest in zip(start, one, two, fail_one, fail_two, known):
        if state == 2:
            if from_two == from_two:  # not NaN
                total += from_two
                state = longest
                continue
            total += drop_two
            state = 1
        if state == 1:
            if from_one == from_one:
                total += from_one
                state = longest
                continue
            total += drop_one
        total += from_start
        state = longest
    return total


def _scored(chunk: pa.Table) -> pa.Table:
    """Scores of the texts of a chunk, from its texts and the answers of all parts."""
    texts, *answers = chunk.sort_by("part").select(["data", "times", "doc_id", "held_out", "asked", "sizes"]).to_pylist()
    if not any(texts["asked"]):
        return _SCORES.empty_table()
    n_train, distinct = (sum(x or 0 for x in chunk[c].to_pylist()) for c in ("tokens", "distinct"))
    tokens, sizes = np.cumsum(_unpacked(texts["data"], np.uint64), dtype=np.uint64)[_unpacked(texts["times"], np.uint32)], np.array(texts["sizes"])
    keys, two, three = _grams(tokens, sizes)
    number = np.unique(keys, return_inverse=True)[1]
    del keys, tokens
    times = np.concatenate([_unpacked(a["times"], np.uint64).astype(np.uint32) for a in answers])[number]
    del number
    # Counts of the word, of the pair and of the triple that end with each token.
    n, pairs, triples = times[:len(times) - len(two) - len(three)], *(np.zeros(sizes.sum(), np.uint32) for _ in range(2))
    pairs[two], triples[three] = times[len(n):len(n) + len(two)], times[len(n) + len(two):]
    begins, known, base_score, score = np.cumsum(sizes) - sizes, [], [], []
    for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(begins // BLOCK_TOKENS)) + 1):  # some texts at a time
        first, end = begins[rows[0]], begins[rows[-1]] + sizes[rows[-1]]
        at, seen = begins[rows] - first, n[first:end]
        base = (seen + 1.0) / (n_train + distinct + 1)
        arcs = _reachable(seen, pairs[first:end], triples[first:end], at, base)
        known.append(np.add.reduceat(seen > 0, at, dtype=np.int64))
        base_score.append(np.add.reduceat(arcs[0], at))
        score += [traverse(*(x[i:i + size].tolist() for x in arcs)) for i, size in zip(at.tolist(), sizes[rows].tolist(), strict=True)]
    known, base_score = np.concatenate(known), np.concatenate(base_score)
    columns = [texts["doc_id"], texts["held_out"], sizes, known, np.full(len(sizes), n_train), base_score, score]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _SCORES, strict=True)], _SCORES).filter(pa.array(texts["asked"]))


def score(docs: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """One row for each document, with the log10 probabilities of the word frequencies and of the automaton.

    The model learns from all documents of ``training``, or else of ``docs``, outside the held-out part.
    """
    def marked(table: DataFrame, learned: Column, asked: bool) -> DataFrame:
        return table.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), learned.alias("learned"), F.lit(asked).alias("asked"), "text")

    learned = ~held_out(F.col("doc_id"))
    texts = marked(docs, learned, True) if training is None else marked(docs, F.lit(False), True).unionByName(marked(training, learned, False))
    bits = max(1, ((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES).bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for first, tokens, bounds in _tokens(batch.column(4)):
                if waiting and size + len(tokens) > CHUNK_TOKENS:
                    yield from _questions(bits, chunk, waiting)
                    chunk, waiting, size = chunk + 1, [], 0
                waiting.append((tokens, np.diff(bounds), batch.select([0, 1, 2, 3]).slice(first, len(bounds) - 1)))
                size += len(tokens)
        if waiting:
            yield from _questions(bits, chunk, waiting)

    answers = texts.mapInArrow(ask, SENT).groupBy("part").applyInArrow(_answers, SENT)
    return answers.groupBy("chunk").applyInArrow(_scored, SCORES)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every row of ``documents``, learned from its training part."""
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
