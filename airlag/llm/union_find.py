"""Distributed union-find. A forest is a table of `node` and `root` with no rows for root nodes.

Each iteration is materialized to truncate lineage. Both sides of each join are plain scans, which
lets adaptive query execution split the skewed partition of a root shared by many nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.sources.scratch import materialize


def find(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent in the forest, if it has one."""
    parents = forest.select(F.col("node").alias(column), F.col("root").alias("pointer"))
    resolved = df.join(parents, column, "left").withColumn(
        column, F.coalesce("pointer", column)
    )
    return resolved.select(*df.columns)


def compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node directly at its root. Each pointer-jumping iteration halves path lengths."""
    while not forest.isEmpty():
        updated = materialize(
            find(forest.withColumn("before", F.col("root")), "root", forest)
        )
        if updated.filter("root != before").isEmpty():
            break
        forest = updated.drop("before")
    return forest


def union_components(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the trees of a compressed forest along edges between `left` and `right` roots.

    Each root is attached to its smallest neighbour with a lower id. Every root with an edge merges
    with another within two iterations, so the number of iterations is logarithmic.
    """
    while not edges.isEmpty():
        by_larger_root = edges.groupBy(F.greatest("left", "right").alias("node"))
        root_mapping = compress_paths(
            materialize(
                by_larger_root.agg(F.min(F.least("left", "right")).alias("root"))
            )
        )
        forest = find(forest, "root", root_mapping).unionByName(root_mapping)
        edges = find(find(edges, "left", root_mapping), "right", root_mapping)
        edges = materialize(edges.filter(F.col("left") != F.col("right")).distinct())
    return forest
