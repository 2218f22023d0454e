"""Table sinks: whole and per-partition replacement, read-back by date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldpay.session import remove_at_end, write_stage


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the whole table at ``path``; a rerun on the same input leaves the same table.

    With ``partition_by`` the rows are rebalanced on that column first, so each
    partition folder gets a few well-sized files instead of one per task.
    """
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str, sort_within: str | None = None) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay as they are.

    Spark stages the new files and swaps each partition folder in when the job
    commits, so repeating or resuming the write leaves the same table.  The
    rebalance hint lets adaptive execution size the write tasks per partition
    value: small dates share a file, a large one is split across tasks.
    ``sort_within`` orders rows inside each file so readers filtering on that
    column skip row groups.
    """
    df = df.hint("rebalance", partition_by)
    if sort_within:
        df = df.sortWithinPartitions(partition_by, sort_within)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def _note_swap(spark: SparkSession, target: str, stage: str | None) -> None:
    """Note the folder whose rows are replacing partitions of the table; None when that is done."""
    spark.range(1).select(F.lit(stage).cast("string").alias("stage")).write.mode("overwrite").parquet(target.rstrip("/") + "_swap")


def finish_swap(spark: SparkSession, target: str, partition_by: str, sort_within: str | None = None) -> None:
    """Complete the replacement of partitions at which an earlier run stopped, if there is one."""
    note = target.rstrip("/") + "_swap"
    row = spark.read.schema("stage string").parquet(note).first() if table_exists(spark, note) else None
    if row and row["stage"]:
        replace_partitions(read_table(spark, row["stage"]), target, partition_by, sort_within=sort_within)
        _note_swap(spark, target, None)


def swap_partitions(df: DataFrame, target: str, partition_by: str, sort_within: str | None = None) -> DataFrame:
    """Replace partitions by rows that were computed from the same table; returns the rows as stored.

    The rows are stored first and noted beside the table, so that :func:`finish_swap`
    can complete a replacement that stopped halfway.
    """
    spark, stage = df.sparkSession, write_stage(df)
    stored = spark.read.schema(df.schema).parquet(stage)
    _note_swap(spark, target, stage)
    replace_partitions(stored, target, partition_by, sort_within=sort_within)
    _note_swap(spark, target, None)
    remove_at_end(stage)
    return stored


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Scan a Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_date_range(spark: SparkSession, path: str, column: str, start: dt.date | None = None,
                    end: dt.date | None = None, schema: StructType | None = None) -> DataFrame:
    """Read a date-partitioned table; the date filter prunes partition folders."""
    df = read_table(spark, path, schema)
    if start is not None:
        df = df.filter(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(column) <= F.lit(end))
    return df


def replace_given_partitions(df: DataFrame, path: str, partition_by: str, values, sort_within: str | None = None) -> None:
    """Replace the partitions of ``values``, including those without rows in ``df``.

    ``df`` is read twice, so it should be a stored table.  The values are the
    dates or periods of one run, few enough for the driver.
    """
    replace_partitions(df, path, partition_by, sort_within)
    kept = {r[0] for r in df.select(partition_by).distinct().collect()}
    empty_partitions(df.sparkSession, path, partition_by, [v for v in values if v not in kept], df.drop(partition_by).schema)


def empty_partitions(spark: SparkSession, path: str, column: str, values, schema: StructType) -> None:
    """Replace the stored partitions ``column=value`` that exist under ``path`` with empty ones.

    Used when a recomputed range no longer has rows for some values: a dynamic
    overwrite only replaces partitions it writes rows to.  Partitions that do
    not exist are left alone, so nothing new appears.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    empty = spark.createDataFrame([], schema)
    for value in values:
        folder = f"{path.rstrip('/')}/{column}={value}"
        hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
        if hadoop_path.getFileSystem(conf).exists(hadoop_path):
            empty.write.mode("overwrite").parquet(folder)
