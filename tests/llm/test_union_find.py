from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from airlag.llm import buckets
from airlag.llm.union_find import union_components
from airlag.sources.local import create_local_dataframe


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((n, n + 1) for n in range(100, 130))]
    edges += [(999, n) for n in range(200, 260)] * 2
    empty_df = create_local_dataframe(spark, [], "node bigint, root bigint")
    forest_df = union_components(
        empty_df, create_local_dataframe(spark, edges, "left bigint, right bigint")
    )
    expected = {0: range(1, 40), 100: range(101, 131), 200: [*range(201, 260), 999]}
    assert sorted(forest_df.collect()) == sorted(
        (n, r) for r in expected for n in expected[r]
    )


class NumericProximity:
    """Similarity stub that expands n to the set n..n+26, so numbers match if at most 3 apart."""

    threshold = 0.8

    def elements(self, item):
        return F.sequence(item, item + 26)

    def prepared(self, item):
        return item

    def linked(self, left, right):
        return F.abs(left - right) <= 3

    def sketches(self, items_df):
        self.sketched = items_df.count()
        return items_df.select("node", F.col("item").alias("sketch"))

    def may_link(self, left, right):
        return F.abs(left - right) <= 5


@pytest.mark.parametrize(
    ("tile_rows", "sketched"), [(32, 366), (2, 5)], ids=["tiles", "crowd"]
)
def test_large_bucket_is_clustered_exactly_with_few_comparisons(
    spark, monkeypatch, tile_rows, sketched
):
    values = [0] * 300 + [50, 53, 56, 60, 63, 80] + list(range(200, 2000, 30))
    items_df = create_local_dataframe(
        spark, enumerate(values), "node bigint, item bigint"
    )
    entries_df = items_df.selectExpr(
        "0L AS bucket", "node", "if(node = 0, 2L, 1L) AS copies"
    )
    compare_pairs, pair_counts = buckets._tested, []

    def compare_pairs_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return compare_pairs(pairs_df, *args)

    monkeypatch.setattr(buckets, "_tested", compare_pairs_spy)
    members_df = buckets.rank_members(buckets.filter_shared_buckets(entries_df))
    similarity = NumericProximity()
    components = {}
    for node, root in buckets.link_members(
        members_df, items_df, similarity, tile_rows
    ).collect():
        components.setdefault(root, {root}).add(node)
    assert sorted(map(sorted, components.values())) == [
        list(range(300)),
        [300, 301, 302],
        [303, 304],
    ]
    assert sum(pair_counts) < len(values) + 10 and similarity.sketched == sketched
