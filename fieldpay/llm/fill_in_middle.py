"""Rewrites documents for fill-in-the-middle training: prefix, suffix and middle change places, marked by sentinels.

Texts are handled as UTF-8 bytes, a chunk of many texts at a time. A sparse index holds only the multibyte characters:
where each begins and how many bytes all so far had beyond one. A binary search there converts byte positions and
code-point positions into each other; between those characters the two differ by a constant.

Defined cases: null and empty texts stay plain and have no tokens; texts that hold a sentinel's string stay plain, so that
every output can be turned back; a null ``doc_id`` draws like an empty one; repeated rows are cut alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.llm.words import WHITE_SPACE, texts_in_chunks

# Sentinels before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
# Percentage of texts that are rewritten, and of those the percentage that begins with the suffix.
REWRITTEN, SUFFIX_FIRST = 50, 80
SEED = 42

_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
# Bytes that a character has beyond one, by its first byte.
_EXCESS = np.repeat(np.array([0, 1, 2, 3], np.int64), [0xC0, 0x20, 0x10, 0x10])


class CharacterIndex:
    """Converts positions in UTF-8 bytes and in code points into each other."""

    def __init__(self, data: np.ndarray) -> None:
        self.at = np.flatnonzero(data >= 0xC0)
        self.excess = np.concatenate([[0], np.cumsum(_EXCESS[data[self.at]])])

    def characters(self, byte_positions: np.ndarray) -> np.ndarray:
        """Code points before each byte position; the positions lie between characters."""
        return byte_positions - self.excess[np.searchsorted(self.at, byte_positions)]

    def bytes(self, positions: np.ndarray) -> np.ndarray:
        """Bytes before each code-point position."""
        return positions + self.excess[np.searchsorted(self.at - self.excess[:-1], positions)]


class TokenCuts:
    """Places between tokens: a word with the white space before it, or the white space that ends a text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.offsets, space = offsets, _SPACE[data]
        last = np.ones(len(data), bool)
        last[:-1] = space[1:]
        filled = offsets[1:] > offsets[:-1]
        last[offsets[1:][filled] - 1] = True
        self.ends = np.flatnonzero(last & ~space) + 1
        bounds = np.searchsorted(self.ends, offsets, "right")
        self.first, self.words = bounds[:-1], np.diff(bounds)
        self.n = self.words.copy()
        self.n[filled] += space[offsets[1:][filled] - 1]

    def after(self, units: np.ndarray) -> np.ndarray:
        """Byte position after that many tokens of each text."""
        ends = np.append(self.ends, 0)[np.minimum(self.first + units - 1, len(self.ends))]
        return np.where(units == 0, self.offsets[:-1], np.where(units <= self.words, ends, self.offsets[1:]))


class CharacterCuts:
    """Places between code points."""

    def __init__(self, offsets: np.ndarray, index: CharacterIndex) -> None:
        self.index, self.starts = index, index.characters(offsets)
        self.n = np.diff(self.starts)

    def after(self, units: np.ndarray) -> np.ndarray:
        """Byte position after that many code points of each text."""
        return self.index.bytes(self.starts[:-1] + units)


def draws(doc_id: Column, seed: int = SEED) -> list[Column]:
    """Four numbers of 32 bits for each document, fixed by its id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, unit: str = "token", rewritten: int = REWRITTEN, suffix_first: int = SUFFIX_FIRST, seed: int = SEED,
                   markers: Sequence[str] = MARKERS) -> DataFrame:
    """Rows (doc_id, n, form, prefix_chars, middle_chars, output) for each document.

    The cuts lie between tokens or, with ``unit="character"``, anywhere. ``form`` is plain (``output`` is the text), psm
    (prefix, suffix, middle) or spm (suffix, prefix, middle); ``n`` is the text's number of units.
    """
    if unit not in ("token", "character"):
        raise ValueError(f"unit must be token or character, not {unit!r}")
    p, s, m = (x.encode() for x in markers)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h1, h2, h3, h4 = (batch.column(i).to_numpy() for i in range(2, 6))
            for row, data, offsets in texts_in_chunks(batch.column(1)):
                rows = slice(row, row + len(offsets) - 1)
                index = CharacterIndex(data)
                places = TokenCuts(data, offsets) if unit == "token" else CharacterCuts(offsets, index)
                a, b = h1[rows] % (places.n + 1), h2[rows] % (places.n + 1)
                cuts = np.stack([offsets[:-1], places.after(np.minimum(a, b)), places.after(np.maximum(a, b)), offsets[1:]])
                lengths = np.diff(index.characters(cuts), axis=0)
                whole, forms, outputs = data.tobytes(), [], []
                for (start, x, y, end), chosen, order in zip(cuts.T.tolist(), h3[rows] % 100 < rewritten, h4[rows] % 100 < suffix_first, strict=True):
                    text = whole[start:end]
                    if not text or not chosen or p in text or s in text or m in text:
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, middle, suffix = whole[start:x], whole[x:y], whole[y:end]
                    forms.append("spm" if order else "psm")
                    outputs.append(b"".join((s, suffix, p, prefix, m, middle) if order else (p, prefix, s, suffix, m, middle)))
                plain = np.array([f == "plain" for f in forms])
                yield pa.record_batch([batch.column(0)[rows], pa.array(places.n, pa.int64()), pa.array(forms), pa.array(lengths[0], pa.int64(), mask=plain),
                                       pa.array(lengths[1], pa.int64(), mask=plain), pa.array(outputs, pa.binary())],
                                      ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    drawn = docs.select("doc_id", "text", *(h.alias(f"h{i}") for i, h in enumerate(draws(F.col("doc_id"), seed), 1)))
    return (drawn.mapInArrow(rewrite, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
            .withColumn("output", F.col("output").cast("string")))


def restored(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The original text of an output."""
    parts = F.split(output, "|".join(re.escape(x) for x in markers))
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))).otherwise(output))


def rewritten_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms, cuts and checksums of every row of ``documents`` rewritten, with the checksum of the text turned back."""
    rows = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
