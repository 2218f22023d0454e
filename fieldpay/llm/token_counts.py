"""Token counts without token ids.

A document becomes the frequencies of its pre-tokens; those are joined to the number of pieces of each distinct
pre-token, which is counted once and kept, and summed. Texts that hold a special token's string are counted by the
tokenizer itself.

Defined cases: null and empty texts have no bytes and no tokens; rows and ids may repeat.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.llm.tokens import PieceCounts, piece_counts, tokenizer_path

MAX_TOKENS = 512


def count_tokens(pieces: PieceCounts, text: str) -> int:
    """Tokens of one text."""
    if any(s in text for s in pieces.special):
        return len(pieces.tokenizer.encode(text, add_special_tokens=False).ids)
    return sum(n * pieces[p] for p, n in Counter(pieces.find(text)).items())


def with_token_counts(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens, over_limit) for each document; ``tokenizer`` is a byte-level BPE file that all machines hold."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_counts(tokenizer_path(tokenizer, "byte_bpe_50k.json"))
        for b in batches:
            yield pa.record_batch([b.column(0), b.column(1), pa.array([count_tokens(pieces, t.as_py() or "") for t in b.column(2)], pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > max_tokens)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every row of ``documents``."""
    return with_token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
