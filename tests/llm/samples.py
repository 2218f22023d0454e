"""Small tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def prose(seed: int, n: int, sep: str = " ") -> str:
    """Invented words; equal seeds give equal texts."""
    r = random.Random(seed)
    return sep.join("".join(r.choice("aeioubcdfglmnprst") for _ in range(r.randint(1, 7))) for _ in range(n))


def documents(spark: SparkSession, texts: list, lang: str | None = "en", source: str | None = "a", first_id: int = 1) -> DataFrame:
    """A table with the columns of ``documents`` and one more, one row for each text."""
    rows = [(first_id + i, t, lang, source, len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD_TEXTS = [None, "", " \n\t ", "one", "one two three four", "ÀÉ ßtraße x \x85 \x1f y", "a b c a b c a b c", "line one here\nline one here\n\nx\n",
             "TAB\tand\x0bVT\x0cFF\rCR", "# $ % & | < > *", "same same same same same", "\U0001F600 emoji \U0001F600 emoji \U0001F600 emoji"]


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    """Store each table as ``<folder>/<name>.parquet``; returns the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
