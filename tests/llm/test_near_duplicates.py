from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from airlag.llm.near_duplicates import (
    CHUNK_SYMBOLS,
    SYMBOL_BITS,
    DocumentSimilarity,
    candidate_buckets,
    drop_near_duplicates,
    find_near_duplicates,
    hamming_distance,
)
from airlag.sources.local import create_local_dataframe
from tests.llm.support import (
    brute_force_components,
    documents,
    apply_random_edits,
    generate_random_words,
    shingles,
)


def corpus() -> list[str | None]:
    rng = random.Random(5)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        " ONE\x0b",
        "a b c",
        "a  b\nC",
        "É b c",
        "é b c",
    ]
    texts += ["a b", "a b", "x " * 50, "x " * 4]
    for n_words, n_variants in ((150, 120), (40, 30), (30_000, 2)):
        base_words = generate_random_words(rng, n_words)
        texts += [
            " ".join(apply_random_edits(rng, base_words, rng.randint(0, 7)))
            for _ in range(n_variants)
        ]
    # Add a pair exactly at the threshold (8 of 10 shingles), then a transitive chain with disjoint endpoints.
    words = generate_random_words(rng, 13)
    texts += [" ".join(words), " ".join(words[:11]), " ".join(words[3:])]
    words = generate_random_words(rng, 300)
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    shared_prefix = generate_random_words(rng, 60)
    texts += [
        " ".join(shared_prefix + generate_random_words(rng, rng.randint(5, 60)))
        for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = dict(enumerate(corpus(), start=-5))
    shingle_sets = {
        doc_id: shingles(
            re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), 4
        )
        for doc_id, text in texts.items()
    }
    roots = brute_force_components(shingle_sets)
    result_df = find_near_duplicates(
        documents(spark, texts.items()), DocumentSimilarity(shingle_words=4)
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in texts
    ]
    assert sorted(result_df.drop("document_key").collect()) == expected


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.97])
def test_signatures_within_max_hamming_distance_share_a_bucket(spark, threshold):
    rng = random.Random(2)
    similarity = DocumentSimilarity(threshold=threshold)
    n_chunks = similarity.chunks
    max_distance = similarity.max_distance
    # Worst cases: errors distributed evenly, or just enough per chunk to exceed its tolerance.
    even_errors = [(n % n_chunks, n // n_chunks) for n in range(max_distance)]
    concentrated_errors = [
        divmod(n, similarity.chunk_errors + 1) for n in range(max_distance)
    ]
    all_positions = [
        (chunk, position)
        for chunk in range(n_chunks)
        for position in range(CHUNK_SYMBOLS)
    ]
    base_signature = [
        rng.getrandbits(SYMBOL_BITS * CHUNK_SYMBOLS) for _ in range(n_chunks)
    ]
    signatures = [base_signature]
    for errors in [
        even_errors,
        concentrated_errors,
        *(rng.sample(all_positions, max_distance) for _ in range(20)),
    ]:
        signatures.append(list(base_signature))
        for chunk, position in errors:
            signatures[-1][chunk] ^= (
                rng.randrange(1, 2**SYMBOL_BITS) << position * SYMBOL_BITS
            )
    signatures_df = create_local_dataframe(
        spark, enumerate(signatures), "node bigint, signature array<bigint>"
    )

    bucket_rows = candidate_buckets(
        signatures_df.withColumn("copies", F.lit(1)), similarity
    ).collect()
    base_buckets = {row.bucket for row in bucket_rows if row.node == 0}
    assert {row.node for row in bucket_rows if row.bucket in base_buckets} == set(
        range(len(signatures))
    )
    distances_df = signatures_df.filter("node > 0").select(
        hamming_distance(F.col("signature"), F.lit(base_signature))
    )
    assert {row[0] for row in distances_df.collect()} == {max_distance}


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    rows = [
        (3, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "c"),
        (4, None),
        (5, "d"),
        (5, "e"),
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    canonical_row, null_text_row, duplicate_id_row = sorted(
        row[:3] for row in deduped_df.collect()
    )
    assert (canonical_row, null_text_row) == ((1, "A b", "extra"), (4, None, "extra"))
    assert duplicate_id_row in [(5, "d", "extra"), (5, "e", "extra")]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_threshold_below_supported_range():
    with pytest.raises(ValueError, match="so low a threshold"):
        DocumentSimilarity(threshold=0.01)
