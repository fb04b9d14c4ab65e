from __future__ import annotations

import math
import random
import string
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlag.llm.corpus import resolve_tokenizer_path
from airlag.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from airlag.llm.token_pieces import tokenize_into_pieces
from tests.llm.support import documents, generate_random_words

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "It's 2024, ISN'T it?\r\n e\u0301 \u0301e ΟΔΟΣ İ\u00a0x\u2003y\x1cz\x00 😀",
    "before<|endoftext|>after <|ENDOFTEXT|>",
    "x" * 3000,
    "".join(f"a{mark}s{mark}{mark}B'{mark} " for mark in string.punctuation)
    + "a=\u0338 J\u030c",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packing(spark, name):
    rng = random.Random(1)
    tokenizer_path = resolve_tokenizer_path(name)
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_random_words(rng, rng.randint(1, 40))) for _ in range(300)
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, enumerate(texts)), tokenizer_path, 1, max_tokens=128
    )
    packed_df = pack_pieces(pieces_df, PackingConfig(tokens=128), group_pieces=200)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(restored[row.doc_id]) == 128 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]

    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert list(restored.values()) == expected
    lengths = list(map(len, sequences.values()))
    assert max(lengths) <= 128 and sum(lengths) == sum(map(len, expected))
    assert len(lengths) <= 1.03 * math.ceil(sum(lengths) / 128)


@given(st.lists(st.integers(0, 60), max_size=80), st.sampled_from(["norm", "dot"]))
def test_respects_all_capacity_limits(lengths, rule):
    lengths = np.array(lengths, np.int64)
    config = PackingConfig(
        tokens=100, documents=4, attention=0.4, rule=rule, weights=(1, 1, 1)
    )
    sequence_ids, offsets = pack_best_fit(lengths, config)
    for sequence_id in set(sequence_ids):
        piece_lengths = lengths[sequence_ids == sequence_id]
        assert (
            piece_lengths.sum() <= 100
            and len(piece_lengths) <= 4
            and (piece_lengths**2).sum() <= 4000
        )
        assert offsets[sequence_ids == sequence_id].tolist() == [
            0,
            *accumulate(piece_lengths[:-1]),
        ]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_weights_determine_sequence_assignment(rule):
    def assign_last_piece(weights):
        # One sequence holds 90 tokens in one document, and the other 60 in three.
        config = PackingConfig(tokens=100, documents=4, rule=rule, weights=weights)
        return pack_best_fit(np.array([90, 20, 20, 20, 5]), config)[0][-1]

    assert [
        assign_last_piece(weights) for weights in [(1, 0, 0), (0, 1, 0), (0, 0, 1)]
    ] == [0, 1, 0]


def test_packs_duplicate_null_and_oversized_pieces(spark):
    rows = [(1, 6), (1, 6), (None, 4), (None, 4), (2, None), (3, 25)]
    pieces_df = documents(spark, rows, "doc_id bigint, length int").withColumn(
        "offset", F.lit("old")
    )
    sequences = defaultdict(list)
    for row in pack_pieces(pieces_df, PackingConfig(tokens=10)).collect():
        sequences[row.sequence_id].append((row.offset, row.length or 0))
        assert row["a.b"] == row.row == "extra"
    expected = [[(0, 6), (6, 4)], [(0, 6), (6, 4), (10, 0)], [(0, 25)]]
    assert sorted(map(sorted, sequences.values())) == expected


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 1, 8
    )
    assert pack_pieces(pieces_df).isEmpty()
