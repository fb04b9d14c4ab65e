"""A Bloom filter for pruning unmatched rows before a shuffle join.

Spark's built-in runtime filters do not apply to keys produced by `explode`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 8
# Limits the broadcast size. A saturated filter has more false positives, but no false negatives.
MAX_WORDS = 2**20


def mark_possible_matches(
    df: DataFrame, key_col: str, keys: DataFrame, max_words: int = MAX_WORDS
) -> DataFrame:
    """Add `possible`, true for every row whose `key_col` is in `keys` and for some false positives.

    `keys` is read twice, so it should be materialized.
    """
    n_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
    hash_expr = f"xxhash64({key_col})"
    word_index = F.expr(f"({hash_expr} >>> 12) % {n_words}")
    mask = F.expr(
        f"(1L << int({hash_expr} & 63)) | (1L << int(({hash_expr} >> 6) & 63))"
    )
    bitmap = keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("filter_word"), "left")
    may_match = F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.select(*df.columns, may_match.alias("possible"))
