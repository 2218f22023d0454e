"""Connected components of links held in a table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpay.session import cut_lineage


# Rows (of a few numbers each) that one task can join even if they all have the same key.
ONE_TASK_ROWS = 1_000_000


def with_group_values(rows: DataFrame, n_rows: int, key: str, *values: Column) -> DataFrame:
    """``rows``, at most ``n_rows``, with aggregates of the group that ``key`` names; rows without a key are left out.

    A key may hold much of the table. Beyond what one task can join, both sides are stored before the join, so that
    adaptive execution can split such a key over several tasks.
    """
    if n_rows <= ONE_TASK_ROWS:
        return rows.join(rows.groupBy(key).agg(*values), key)
    rows = cut_lineage(rows)
    return rows.join(cut_lineage(rows.groupBy(key).agg(*values)), key)


def _state(edges: DataFrame) -> tuple:
    """Number of links and a sum over them that changes with any link."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), rows (node, root): the smallest node that each linked node reaches.

    Each step writes its links to the shared folder. Steps grow with the logarithm of the longest chain.
    Null ends and links of a node with itself are ignored; repeated links count once.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a is not null and b is not null and a <> b").distinct())
    before = None
    while (now := _state(edges)) != before:
        before, n_ends = now, 2 * now[0]
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the smallest node around.
        near = with_group_values(both, n_ends, "a", F.min("b").alias("m")).filter("b > a")
        wide = near.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        # Smaller neighbours, and the node itself, move to the smallest of them.
        edges = cut_lineage(with_group_values(wide, n_ends, "a", F.min("b").alias("m")).select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").filter("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
