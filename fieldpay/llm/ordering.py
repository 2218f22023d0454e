"""Numbers the rows of a table in a given order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.session import cut_lineage


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with the column ``name``: 0, 1, 2, ... in ``order``.

    Rows are dealt by ranges of the order and numbered in each range; one count for each range gives the rest. The rows
    should come from a stored table, for Spark reads them once more to find the ranges. Equal rows get numbers in any order.
    """
    at, part = F.col(name), F.shiftright(name, 33)
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = cut_lineage(sorted_rows.withColumn(name, F.monotonically_increasing_id()))  # number of the partition, place in it
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (stored.join(F.broadcast(before), part == F.col("_part"))  # one row for each partition
            .withColumn(name, F.col("_before") + at.bitwiseAND(F.lit((1 << 33) - 1))).drop("_part", "_before", "_n"))
