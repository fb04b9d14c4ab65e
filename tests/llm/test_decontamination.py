from __future__ import annotations

import math
import random
import re

import pytest

from airlag.llm import decontamination
from airlag.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from airlag.operators import joins
from tests.llm.support import documents, apply_random_edits, generate_random_words
from tests.support.session import get_query_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, config):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_tokenize(item)
        length = min(len(item), config.passage_words or len(item))
        width = min(length, config.shingle_words)
        offsets = range(length - width + 1)
        for item_start in range(len(item) - length + 1) if item else ():
            for doc_start in range(len(words) - length + 1):
                n_matches = sum(
                    words[doc_start + i : doc_start + i + width]
                    == item[item_start + i : item_start + i + width]
                    for i in offsets
                )
                if n_matches >= math.ceil(config.containment * len(offsets)):
                    hit_positions.update(range(doc_start, doc_start + length))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def generate_synthetic_tables():
    rng = random.Random(3)
    long_item, short_item, filler = (
        generate_random_words(rng, count) for count in (24, 14, 8)
    )
    items = [
        " ".join(long_item),
        " ".join(short_item),
        " ".join(long_item[5:18]),
        "Two Words",
        "É",
        "la " * 11,
    ]
    items = [
        *enumerate([*items, "", "?!", None]),
        (None, "nameless item here"),
        (1, items[1]),
    ]
    texts = [
        *(" ".join(filler + long_item[:count] + filler) for count in (9, 10, 17, 24)),
        ", ".join(long_item[3:16]).upper() + "\n" + "_".join(short_item),
        " ".join(short_item + filler + short_item[2:]),
        " ".join(apply_random_edits(rng, long_item, 1)),
        " ".join(reversed(long_item)),
        *(
            "two-words",
            "two",
            "é",
            "É",
            "la " * 9,
            "la " * 30,
            "a nameless item here",
            "",
            None,
        ),
    ]
    return list(enumerate(texts)), items


@pytest.mark.parametrize(
    ("overlap", "large_benchmark"),
    [
        (OverlapConfig(), False),
        (OverlapConfig(), True),
        (OverlapConfig(passage_words=None, shingle_words=2, containment=0.75), False),
    ],
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, overlap, large_benchmark
):
    if large_benchmark:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "_SHINGLES_PER_PASS", 10)
    texts, items = generate_synthetic_tables()
    result_df = find_contamination(
        documents(spark, texts), documents(spark, items, ITEMS_SCHEMA), overlap
    )
    for row, (_, text) in zip(sorted(result_df.collect()), texts, strict=True):
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            text, items, overlap
        )
        assert row.n_hit == len(hit_positions)


def test_preserves_uncontaminated_rows(spark):
    rows = [
        (1, "x " * 200_000 + "the answer"),
        (None, "the answer"),
        (None, "fine"),
        (1, "fine"),
    ]
    input_df = documents(spark, [*rows, (2, None), (2, None)])
    benchmark_df = documents(spark, [(0, "The answer")], ITEMS_SCHEMA)
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.dtypes == input_df.dtypes
    expected = [(1, "fine"), (2, None), (2, None), (None, "fine")]
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == expected
    assert not re.search(
        "Python|Pandas|Arrow",
        get_query_plan(find_contamination(input_df, benchmark_df)),
    )


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), documents(spark, [], ITEMS_SCHEMA)
    )
    assert result_df.drop("document_key").collect() == [(1, 2, 0, [], [])]
    assert find_contamination(
        documents(spark, []), documents(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
