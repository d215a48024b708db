"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.staging import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """(node, component) for every node of `edges` (columns a, b); component is its smallest node.

    Each round points every node at its smallest neighbour, follows the
    pointers to their ends and replaces each edge by the edge between the ends.
    Edges within one end vanish, so few rounds are needed. The minimum per
    node is combined before the shuffle, so a node with very many edges does
    not land whole in one task. Edges with a null end and loops are ignored;
    without edges the result is empty.
    """
    pairs = stage.keep(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a <> b")
        .distinct()
    )
    labels = None
    while not pairs.isEmpty():
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("end"))
        ends = _follow(stage.keep(ends.select("node", F.least("node", "end").alias("end"))), stage)
        labels = ends if labels is None else _move(labels, "end", ends)
        labels = stage.keep(labels)
        moved = _move(_move(pairs, "a", ends), "b", ends).where("a <> b")
        pairs = stage.keep(moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    if labels is None:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.select("node", F.col("end").alias("component"))


def _move(rows: DataFrame, column: str, ends: DataFrame) -> DataFrame:
    """`rows` with the node in `column` replaced by its end, if it has one."""
    to = ends.select(F.col("node").alias("_from"), F.col("end").alias("_to")).where("_from <> _to")
    joined = rows.join(to, rows[column] == to["_from"], "left")
    return joined.withColumn(column, F.coalesce("_to", column)).select(*rows.columns)


def _follow(ends: DataFrame, stage: Stage) -> DataFrame:
    """Pointers that lead straight to where chains of `ends` stop."""
    while True:
        inner = ends.where("node <> end")
        further = inner.select(F.col("end").alias("_via")).join(inner, F.col("_via") == F.col("node"), "left_semi")
        if further.isEmpty():
            return ends
        ends = stage.keep(_move(ends, "end", ends))
