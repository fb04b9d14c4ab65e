from __future__ import annotations

import pytest

from airlag.llm.buckets import filter_shared_buckets
from airlag.llm.key_filter import MAX_WORDS, mark_possible_matches
from tests.support.session import configured, sum_operator_metric


@pytest.mark.parametrize(("max_words", "most"), [(MAX_WORDS, 3_000), (1, 20_000)])
def test_filter_has_no_false_negatives_even_when_saturated(spark, max_words, most):
    input_df = spark.range(-10_000, 10_000)
    keys_df = spark.range(-10_000, 10_000, 20)
    marked_rows = mark_possible_matches(input_df, "id", keys_df, max_words).collect()
    candidate_keys = {key for key, is_candidate in marked_rows if is_candidate}
    assert len(marked_rows) == 20_000
    assert (
        candidate_keys >= set(range(-10_000, 10_000, 20))
        and len(candidate_keys) <= most
    )


def test_empty_key_set_matches_nothing(spark):
    marked_df = mark_possible_matches(spark.range(3), "id", spark.range(0))
    assert sorted(marked_df.collect()) == [(0, False), (1, False), (2, False)]


def test_singleton_buckets_are_pruned_before_shuffle_join(spark):
    entries_df = spark.range(20_000).selectExpr(
        "id % 19900 AS bucket", "id AS node", "1L AS copies"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shared_df = filter_shared_buckets(entries_df)
        assert (
            sum_operator_metric(shared_df, "Exchange", "shuffleRecordsWritten") < 4_000
        )
    expected = [
        (bucket, node, 1, 2)
        for bucket in range(100)
        for node in (bucket, bucket + 19_900)
    ]
    assert sorted(shared_df.collect()) == expected
