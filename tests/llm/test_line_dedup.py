from __future__ import annotations

import random
import re
import struct
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from airlag.llm.line_dedup import LineSimilarity, deduplicate_lines
from airlag.llm.line_hashing import VectorisedLineSimilarity
from airlag.sources.local import create_local_dataframe
from tests.llm.support import (
    brute_force_components,
    documents,
    apply_random_edits,
    generate_random_words,
    shingles,
)
from tests.support.session import configured, sum_operator_metric, get_query_plan

parametrize_implementations = pytest.mark.parametrize(
    "resemblance",
    [LineSimilarity(), VectorisedLineSimilarity()],
    ids=["native", "vectorised"],
)


def corpus() -> dict[int, str | None]:
    rng = random.Random(8)
    lines = [
        "Home",
        "Home",
        "home",
        "",
        "  ",
        "",
        "😀" * 30,
        "😀" * 12,
        "語" * 9,
        "語" * 9,
    ]
    for n_words, n_variants in ((60, 80), (25, 20), (9_000, 2)):
        base_words = generate_random_words(rng, n_words)
        lines += [
            " ".join(apply_random_edits(rng, base_words, rng.randint(0, 5)))
            for _ in range(n_variants)
        ]
    lines += [" ".join(generate_random_words(rng, 12)) for _ in range(60)]
    lines += ["Subscribe to our newsletter today"] * 70 + [
        "Subscribe to our newsletter today\r"
    ]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::40]) for doc_id in range(40)}
    return texts | {40: None, 41: "", 42: texts[3], 43: "\n\n"}


@parametrize_implementations
def test_keeps_first_line_per_component(spark, resemblance):
    texts = corpus()
    lines = {
        (doc_id, line_number): line
        for doc_id, text in texts.items()
        for line_number, line in enumerate([] if text is None else text.split("\n"))
    }
    roots = brute_force_components(
        {key: shingles(line, 10) for key, line in lines.items() if line.strip()}
    )
    expected = []
    for doc_id, text in texts.items():
        line_keys = [key for key in lines if key[0] == doc_id]
        retained_lines = [lines[key] for key in line_keys if roots.get(key, key) == key]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(line_keys),
                len(line_keys) - len(retained_lines),
            )
        )

    deduped_df = deduplicate_lines(documents(spark, texts.items()), resemblance)
    assert (
        sorted(deduped_df.select("doc_id", "text", "n_lines", "n_removed").collect())
        == expected
    )


@parametrize_implementations
def test_lsh_recall_at_similarity_threshold(spark, resemblance):
    rng = random.Random(4)
    # The shorter line in each pair contains 80 of the longer line's 100 shingles.
    full_lines = [" ".join(generate_random_words(rng, 60))[:109] for _ in range(1500)]
    rows = [
        (2 * n + truncate, line[: 109 - 20 * truncate])
        for n, line in enumerate(full_lines)
        for truncate in (0, 1)
    ]
    buckets = defaultdict(set)
    signatures_df = resemblance.signatures(
        create_local_dataframe(spark, rows, "node bigint, line string")
    )
    for row in resemblance.band_entries(signatures_df).collect():
        buckets[row.node].add(row.bucket)
    n_matched = sum(
        bool(buckets[2 * n] & buckets[2 * n + 1]) for n in range(len(full_lines))
    )
    assert n_matched >= 0.985 * len(full_lines)
    assert not any(
        buckets[2 * n] & buckets[2 * n + 2] for n in range(len(full_lines) - 1)
    )


@parametrize_implementations
def test_lsh_recall_for_short_lines(spark, resemblance):
    rng, n_pairs = random.Random(5), 2000
    # Pair each synthetic line with a prefix that contains at least 80% of its shingles.
    length_pairs = [
        (13, 14),
        (14, 15),
        (17, 19),
        (21, 24),
        (25, 29),
        (33, 39),
        (42, 50),
    ]
    lines = []
    for lengths in length_pairs * n_pairs:
        text = " ".join(generate_random_words(rng, 20))
        lines += [text[:length] for length in lengths]
    lines_df = create_local_dataframe(
        spark, list(enumerate(lines)), "node bigint, line string"
    )
    entries_df = resemblance.band_entries(resemblance.signatures(lines_df))
    buckets = dict(entries_df.groupBy("node").agg(F.collect_set("bucket")).collect())
    false_negatives = dict.fromkeys(length_pairs, 0)
    for n, lengths in enumerate(length_pairs * n_pairs):
        false_negatives[lengths] += set(buckets[2 * n]).isdisjoint(buckets[2 * n + 1])
    assert max(false_negatives.values()) <= 0.01 * n_pairs, str(false_negatives)


def reference_band_hashes(line: str, bands: int, band_rows: int) -> list[int]:
    spark_seed = 42
    encoded = ["".join(shingle).encode("utf-32-be") for shingle in shingles(line, 10)]
    hashes = [
        xxhash.xxh64_intdigest(shingle, spark_seed) >> 32 | 1 for shingle in encoded
    ]
    multipliers = LineSimilarity(bands=bands, band_rows=band_rows).multipliers
    assert len(set(multipliers)) == bands * band_rows
    minhashes = [
        min(shingle_hash * multiplier % 2**32 for shingle_hash in hashes)
        for multiplier in multipliers
    ]
    band_hashes = [
        xxhash.xxh64_intdigest(struct.pack("<i", band), spark_seed)
        for band in range(bands)
    ]
    for n, minhash in enumerate(minhashes):
        band_hashes[n % bands] = xxhash.xxh64_intdigest(
            struct.pack("<q", minhash), band_hashes[n % bands]
        )
    return band_hashes


@pytest.mark.parametrize(("bands", "band_rows"), [(10, 4), (21, 3), (1, 1)])
def test_signatures_match_reference_minhash(spark, bands, band_rows):
    text = "😀" + " ".join(generate_random_words(random.Random(2), 400))
    lines = {length: text[:length] for length in (9, 10, 11, 17, 18, 19, 60, 1500)}
    lines_df = create_local_dataframe(
        spark, [*lines.items(), (60, lines[60])], "node bigint, line string"
    )
    signatures = (
        LineSimilarity(bands=bands, band_rows=band_rows).signatures(lines_df).collect()
    )
    assert {
        node: (copies, [key % 2**64 for key in keys])
        for node, copies, *keys in signatures
    } == {
        node: (1 + (node == 60), reference_band_hashes(line, bands, band_rows))
        for node, line in lines.items()
        if node >= 10
    }


def test_duplicate_lines_are_shingled_once(spark):
    line = " ".join(generate_random_words(random.Random(6), 40))

    def count_shingle_rows(n_copies: int) -> int:
        lines_df = create_local_dataframe(
            spark, [(1, line)] * n_copies, "node bigint, line string"
        )
        return sum_operator_metric(
            LineSimilarity().signatures(lines_df), "Generate", "numOutputRows"
        )

    assert count_shingle_rows(50) == count_shingle_rows(1) > 0


def test_signature_codegen_is_within_jit_method_size_limit(spark):
    lines_df = create_local_dataframe(
        spark, [(1, "a line of some length")], "node bigint, line string"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(LineSimilarity().signatures(lines_df), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@parametrize_implementations
def test_exact_similarity_enforces_threshold_on_distinct_shingles(spark, resemblance):
    # The full line has 100 distinct shingles.
    full_line = "".join(map(chr, range(0x1F300, 0x1F300 + 109)))
    pairs = [
        (full_line, full_line[:89], True),
        (full_line, full_line[:88], False),
        ("ab" * 6, "ab" * 500, True),
    ]
    pairs_df = create_local_dataframe(
        spark, pairs, "a string, b string, expected boolean"
    )
    prepared_cols = (
        resemblance.prepared(F.struct(F.col(name).alias("text"))) for name in "ab"
    )
    actual = pairs_df.select("a", "b", resemblance.linked(*prepared_cols)).collect()
    assert sorted(actual) == sorted(pairs)


def test_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [(None, "a\nz"), (2, "a\nb"), (2, "a\nb"), (7, "b\nc\nc")]
    input_df = documents(spark, rows).withColumn("n_removed", F.lit("old"))
    deduped_df = deduplicate_lines(input_df)
    assert deduped_df.columns == [*input_df.columns, "n_lines"]
    assert sorted(deduped_df.select("text", "n_removed", "row").collect()) == [
        ("a\nb", 0, "extra"),
        ("a\nb", 0, "extra"),
        ("c", 2, "extra"),
        ("z", 1, "extra"),
    ]


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
