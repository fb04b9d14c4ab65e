"""Helpers for corpus tables, tokenizer files and document keys."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `embeddings` or `pages` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_key() -> Column:
    """Return a non-null join key by hashing the document id and text."""
    return F.xxhash64("doc_id", "text")


def sanitized_text() -> Column:
    """Sanitize text for tokenization: convert null to an empty string and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))
