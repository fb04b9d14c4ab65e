from __future__ import annotations

import random
import struct

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers.models import Unigram

from airlag.llm.corpus import resolve_tokenizer_path
from airlag.llm.token_counts import count_tokens
from tests.llm.support import documents, generate_random_words

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b     c\n\n\td ",
    "😀🦩𓀀 x𓀀𓀀y",
    "▁mark",
    "\x00",
    "=" * 700,
]


def reference_unigram_counts(path, texts):
    """Count tokens with the Hugging Face unigram tokenizer, using the same pieces and scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = [(model.id_to_piece(n), model.get_score(n)) for n in range(len(model))]
    unigram = Unigram(
        pieces, model.unk_id(), any(map(model.is_byte, range(len(model))))
    )
    return [len(unigram.tokenize(model.normalize(text or ""))) for text in texts]


def collect_token_counts(spark, path, texts):
    input_df = documents(spark, enumerate(texts)).withColumn("n_tokens", F.lit("old"))
    return [row.n_tokens for row in sorted(count_tokens(input_df, path).collect())]


def test_counts_match_reference_unigram_tokenizer(spark):
    rng = random.Random(6)
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    texts = [
        *EDGE_CASE_TEXTS,
        *(". ".join(generate_random_words(rng, size)) for size in (1, 30, 30, 40_000)),
    ]
    assert collect_token_counts(spark, path, texts) == reference_unigram_counts(
        path, texts
    )


@pytest.fixture
def tied_model(tmp_path):
    """Write a SentencePiece model with no byte fallback and many equally scored segmentations."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "ca",
        "abc",
        "bca",
        "▁a",
        "aaaa",
        "cabca",
        "ad",
    ]
    path = tmp_path / "tied.model"
    path.write_bytes(
        encode_piece("<unk>", 0, 2)
        + b"".join(encode_piece(text, -len(text)) for text in pieces)
    )
    return path


def test_counts_match_both_libraries_for_ties_and_unknown_characters(spark, tied_model):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("aaabbcc dé", k=rng.randint(0, 30))) for _ in range(500)
    ]
    model = sentencepiece.SentencePieceProcessor(model_file=str(tied_model))
    expected = list(map(len, model.encode(texts)))
    assert (
        collect_token_counts(spark, tied_model, texts)
        == expected
        == reference_unigram_counts(tied_model, texts)
    )


def test_duplicate_rows_and_empty_input(spark, tied_model):
    counts_df = count_tokens(documents(spark, [(None, "a")] * 2), tied_model)
    assert [row.n_tokens for row in counts_df.collect()] == [1, 1]
    assert collect_token_counts(spark, tied_model, []) == []
