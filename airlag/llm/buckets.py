"""Compute connected components from candidate buckets without enumerating all pairs.

The result is equivalent to verifying every pair in every bucket. Each node is first compared with
two central nodes of its buckets, which resolves a cluster of near-duplicates in linear time. Pairs
within a component need no verification, so only a bucket's outsiders (nodes outside its largest
component) remain. They are compared with its members in bounded-size tiles, using sketches that
have no false negatives. In buckets with many outsiders, typically caused by shared boilerplate,
nodes with too much unique content are pruned first.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.llm.key_filter import mark_possible_matches
from airlag.llm.union_find import compress_paths, find, union_components
from airlag.sources.scratch import materialize

TILE_ROWS = 1024
# At this many outsider tiles or more, counting a bucket's elements is cheaper than comparing pairs.
_CROWD_TILES = 4


class Similarity(Protocol):
    """Items are linked if the Jaccard similarity of their elements meets the threshold."""

    threshold: float

    def elements(self, item: Column) -> Column:
        """Return an item's distinct elements."""

    def prepared(self, item: Column) -> Column:
        """Preprocess an item for `linked`. The result is computed once and reused."""

    def linked(self, left: Column, right: Column) -> Column:
        """Apply the exact similarity check to two prepared items."""

    def sketches(self, items: DataFrame) -> DataFrame:
        """Compute a fixed-size `sketch` for each `node`."""

    def may_link(self, left: Column, right: Column) -> Column:
        """Apply a cheap prefilter to two sketches, with no false negatives."""


def filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries (`bucket`, `node`, `copies`) that share a bucket, and add the bucket `size`."""
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    sizes = materialize(sizes, release_shuffles=True)
    candidates = (
        mark_possible_matches(entries, "bucket", sizes)
        .filter("possible")
        .drop("possible")
    )
    return candidates.join(sizes, "bucket")


def rank_members(entries: DataFrame) -> DataFrame:
    """Materialize members with their `centrality`: total bucket size, then duplicate count."""
    total_bucket_size = F.sum("size").over(Window.partitionBy("node")).alias("company")
    centrality = F.struct(total_bucket_size, "copies", "node").alias("centrality")
    return materialize(
        entries.select("bucket", "node", centrality), release_shuffles=True
    )


def link_members(
    members: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the path-compressed union-find forest of all links within buckets.

    `items` must have the columns `node` and `item`.
    """
    items = materialize(items, release_shuffles=True)
    checked_pairs = _tested(_select_leaders(members), items, similarity)
    parents = (
        checked_pairs.filter("linked")
        .groupBy("node")
        .agg(F.expr("min_by(other, choice) AS root"))
    )
    forest = compress_paths(materialize(parents))
    rejected = checked_pairs.filter("NOT linked").select(
        *_ordered_pair("node", "other", "node", "other")
    )

    unresolved = _find_unresolved_nodes(members, forest, rejected, tile_rows)
    memberships = unresolved.select("node", "root", F.inline("places"))
    in_hot_bucket = F.col("outsider_tiles") >= _CROWD_TILES
    if not memberships.filter(in_hot_bucket).isEmpty():
        retained = _prune_isolated_nodes(
            memberships.filter(in_hot_bucket), items, similarity
        )
        unresolved = _find_unresolved_nodes(
            retained.union(memberships.filter(~in_hot_bucket)),
            forest,
            rejected,
            tile_rows,
        )
    if unresolved.isEmpty():
        return forest

    sketches = similarity.sketches(items.join(unresolved, "node", "left_semi"))
    node_sketches = materialize(
        unresolved.join(sketches, "node"), release_shuffles=True
    )
    pairs = _find_candidate_pairs(node_sketches, similarity).join(
        rejected, rejected.columns, "left_anti"
    )
    links = _tested(pairs, items, similarity).filter("linked")
    return materialize(union_components(forest, links.select("left", "right")))


def meets_jaccard_threshold(common: Column, union: Column, threshold: float) -> Column:
    """Check whether `common / union` is at least the threshold, using integer arithmetic."""
    ratio = Fraction(threshold).limit_denominator(10**6)
    return (
        common.cast("long") * ratio.denominator >= union.cast("long") * ratio.numerator
    )


def passes_bitmap_filter(
    left: Column,
    right: Column,
    bitmap_words: Callable[[Column], list[Column]],
    threshold: float,
) -> Column:
    """Check whether two sets can meet a Jaccard threshold, given their `size` and bitmaps.

    Each element flips one bit, so the Hamming distance is a lower bound on the size of the
    symmetric difference. This is the bitmap filter of Sandes et al. (2020).
    """
    hamming_distance = sum(
        F.bit_count(a.bitwiseXOR(b))
        for a, b in zip(bitmap_words(left), bitmap_words(right))
    )
    sizes = (left["size"], right["size"])
    # With d differing elements, the similarity is (total - d) / (total + d). Add 1 for rounding.
    distance_limit = (sizes[0] + sizes[1]) * ((1 - threshold) / (1 + threshold)) + 1
    return meets_jaccard_threshold(F.least(*sizes), F.greatest(*sizes), threshold) & (
        hamming_distance < distance_limit
    )


def _select_leaders(members: DataFrame) -> DataFrame:
    """Select each node's most central bucket head and, as second `choice`, its most frequent one.

    A head has the highest centrality in its bucket, so linking to it cannot create a cycle.
    """
    heads = materialize(
        members.groupBy("bucket").agg(F.max("centrality").alias("head"))
    )
    candidates = members.join(heads, "bucket").filter("node != head.node")
    leaders = F.array(F.max("head")["node"], F.mode("head.node", deterministic=True))
    node_leaders = candidates.groupBy("node").agg(
        F.array_distinct(leaders).alias("leaders")
    )
    return node_leaders.select("node", F.posexplode("leaders").alias("choice", "other"))


def _ordered_pair(
    a: str, b: str, min_alias: str, max_alias: str
) -> tuple[Column, Column]:
    return F.least(a, b).alias(min_alias), F.greatest(a, b).alias(max_alias)


def _tested(pairs: DataFrame, items: DataFrame, similarity: Similarity) -> DataFrame:
    other_items = items.select(
        F.col("node").alias("other"), F.col("item").alias("other_item")
    )
    prepared_cols = {
        name: similarity.prepared(F.col(name)) for name in ("item", "other_item")
    }
    prepared = (
        pairs.join(items, "node").join(other_items, "other").withColumns(prepared_cols)
    )
    is_linked = similarity.linked(*map(F.col, prepared_cols)).alias("linked")
    # Materialize before filtering so the check is not pushed down into the joins and recomputed.
    return materialize(
        prepared.select(*pairs.columns, is_linked), release_shuffles=True
    )


def _find_unresolved_nodes(
    members: DataFrame, forest: DataFrame, rejected: DataFrame, tile_rows: int
) -> DataFrame:
    """Return each node's root and memberships (`places`) in buckets with unverified pairs."""
    member_roots = find(
        members.select("bucket", "node", F.col("node").alias("root")), "root", forest
    )
    components = member_roots.groupBy("bucket", "root").agg(
        F.expr("count(*) count"), F.expr("min(node) node")
    )
    buckets = components.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main_root"),
        F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("outsider_tiles"),
        F.ceil(F.sum("count") / tile_rows).alias("member_tiles"),
        F.when(F.sum("count") == 2, F.min("node")).alias("node"),
        F.max("node").alias("other"),
    )
    unresolved_buckets = buckets.filter("outsider_tiles > 0").join(
        rejected, rejected.columns, "left_anti"
    )
    is_outsider = (F.col("root") != F.col("main_root")).alias("outsider")
    membership = F.struct("bucket", is_outsider, "outsider_tiles", "member_tiles")
    unresolved = member_roots.join(
        materialize(unresolved_buckets.drop(*rejected.columns)), "bucket"
    )
    return materialize(
        unresolved.groupBy("node", "root").agg(
            F.collect_list(membership).alias("places")
        )
    )


def _prune_isolated_nodes(
    memberships: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop nodes that share too few elements with other components to meet the threshold."""
    nodes = memberships.select("node", "root").distinct().join(items, "node")
    exploded = nodes.select(
        "node", "root", F.explode(similarity.elements(F.col("item")))
    )
    elements = materialize(
        exploded.select("node", "root", F.xxhash64("col").alias("element"))
    )
    shared_flags = elements.groupBy("element").agg(
        (F.min("root") < F.max("root")).alias("shared")
    )
    flagged = elements.join(
        materialize(shared_flags.filter("shared")), "element", "left"
    )
    can_match = meets_jaccard_threshold(
        F.count("shared"), F.count("*"), similarity.threshold
    ).alias("hopeful")
    retained = materialize(flagged.groupBy("node").agg(can_match).filter("hopeful"))
    return memberships.join(retained, "node", "left_semi")


def _find_candidate_pairs(
    node_sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return outsider-member pairs from different components that pass the sketch filter."""
    memberships = node_sketches.select("node", "root", "sketch", F.inline("places"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.withColumn(
            f"{side}_tile", F.pmod(F.xxhash64("node"), F.col(f"{side}_tiles"))
        )
        all_tiles = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1))
        return df.withColumn(f"{other_side}_tile", all_tiles)

    outsiders = assign_tiles(
        memberships.filter("outsider"), "outsider", "member"
    ).alias("a")
    members = assign_tiles(memberships, "member", "outsider").alias("b")
    pairs = (
        outsiders.join(
            members.hint("merge"), ["bucket", "outsider_tile", "member_tile"]
        )
        .filter("a.root != b.root AND (a.node < b.node OR NOT b.outsider)")
        .filter(similarity.may_link(F.col("a.sketch"), F.col("b.sketch")))
    )
    node_cols = _ordered_pair("a.node", "b.node", "node", "other")
    return pairs.select(
        *node_cols, *_ordered_pair("a.root", "b.root", "left", "right")
    ).distinct()
