"""Connected components of a link table by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow.session import cut_lineage


def merged(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Sort-merge join. These jobs make dozens of joins; were their small sides broadcast, all tables would pile up in the driver."""
    return left.join(right.hint("merge"), on, how)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with directly or through others.

    ``links`` has columns ``a`` and ``b``. Each round every node joins the neighbour that is
    first in a new random order, and links between joined nodes fall away. A constant share
    of the nodes goes each round, so long chains take few rounds too. Nodes with very many
    links are reduced before they are shuffled. Nothing is collected.
    """
    # Each node carries its place in the order, hashed anew each round: the same plan then serves all rounds.
    place = lambda node: F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("id"))
    links = cut_lineage(links.select("a", "b").where("a <> b").distinct().select(place("a").alias("a"), place("b").alias("b")))
    roots = links.select(F.explode(F.array("a.id", "b.id")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = cut_lineage(both.groupBy(F.col("a.id").alias("old")).agg(F.least(F.min("b"), F.min("a")).alias("new")))
        roots = cut_lineage(merged(roots, joined, roots["root"] == joined["old"], "left").select("node", F.coalesce("new.id", "root").alias("root")))
        first, second = joined.toDF("a_id", "x"), joined.toDF("b_id", "y")
        moved = merged(merged(links, first, F.col("a.id") == F.col("a_id")), second, F.col("b.id") == F.col("b_id")).where("x.id <> y.id").select("x", "y").distinct()
        again = lambda node: F.struct(F.xxhash64(f"{node}.h", f"{node}.id").alias("h"), F.col(f"{node}.id").alias("id"))
        links = cut_lineage(moved.select(again("x").alias("a"), again("y").alias("b")))
    lowest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return merged(roots, lowest, "root").select("node", "component")
