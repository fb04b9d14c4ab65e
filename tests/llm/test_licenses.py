from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlag.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from airlag.llm.licenses import scan_licenses
from airlag.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import documents

TOKENS = st.lists(st.integers(0, 2), max_size=12)


@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_match_brute_force(sequences, text):
    def find_occurrences(pattern):
        return [
            (sequence_index, end)
            for sequence_index, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if sequence[end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), start=1):
        assert length == sum(
            bool(find_occurrences(text[start:end])) for start in range(end)
        )
        for suffix_length in range(1, length + 1):
            assert automaton.occurrences(state, suffix_length) == find_occurrences(
                text[end - suffix_length : end]
            )


def collect_license_spans(spark, texts, **options):
    input_df = documents(spark, enumerate(texts)).withColumn("n_words", F.lit("old"))
    rows = sorted(scan_licenses(input_df, **options).collect())
    return [(row.n_words, [tuple(span) for span in row.license_spans]) for row in rows]


def test_matches_complete_license_names_at_any_position(spark):
    texts = [
        "MIT\nlicense, cc cc-BY_mit license",
        "mit licenses; GNU Public License",
        "",
        None,
    ]
    assert collect_license_spans(
        spark, [*texts, "word " * 300_000 + "Apache License"]
    ) == [
        (7, [(0, 2, "mit", 1.0), (3, 5, "cc-by", 1.0), (5, 7, "mit", 1.0)]),
        (5, []),
        (0, []),
        (0, []),
        (300_002, [(300_000, 300_002, "apache", 1.0)]),
    ]


def test_matches_are_chained_across_edits(spark):
    words = [f"w{n}" for n in range(30)]
    texts = [
        ["intro", *words[:10], "two", "more", *words[10:18], *words[21:]],
        words[:15] + ["far"] * 20 + words[15:],
        words[15:] + words[:15],
        words + words,
    ]
    results = collect_license_spans(
        spark, map(" ".join, texts), templates=[LicenseTemplate("own", " ".join(words))]
    )
    assert [spans for _, spans in results] == [
        [(1, 30, "own", 0.9)],
        [],
        [],
        [(0, 30, "own", 1.0), (30, 60, "own", 1.0)],
    ]


def test_prefers_exact_notice_over_similar_templates(spark):
    for notice, (_, spans) in zip(
        NOTICE_TEMPLATES,
        collect_license_spans(spark, [template.text for template in NOTICE_TEMPLATES]),
    ):
        assert [span[2:] for span in spans if span[2].endswith("notice")] == [
            (notice.label, 1.0)
        ]


def test_duplicate_rows_empty_input_and_invalid_templates(spark):
    result_df = scan_licenses(documents(spark, [(None, "cc by")] * 2))
    assert [len(row.license_spans) for row in result_df.collect()] == [1, 1]
    assert collect_license_spans(spark, []) == []
    with pytest.raises(ValueError, match="at least one word"):
        collect_license_spans(spark, [], templates=[LicenseTemplate("none", "...")])
