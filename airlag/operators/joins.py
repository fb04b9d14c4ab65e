"""Broadcast and salted joins for lookup tables whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from airlag.functions.values import quoted
from airlag.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20

_HOT_KEY_SHARE = 0.001
_SALTS = 512


def _field_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"16 + coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"24 + 8 * coalesce(array_size({quoted(field.name)}), 0)"
    return "8"


def within_broadcast_limit(table: DataFrame) -> Column:
    """Return an aggregate testing if a table of scalars and numeric arrays fits the size limit."""
    row_bytes = " + ".join(_field_bytes_sql(field) for field in table.schema)
    return F.expr(f"coalesce(sum({row_bytes}), 0) <= {BROADCAST_BYTES}")


def fits_broadcast(table: DataFrame) -> bool:
    """Check the broadcast size limit by scanning the rows, as compressed file size is unreliable.

    A table that is expensive to compute should be materialized first.
    """
    return table.agg(within_broadcast_limit(table)).first()[0]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Inner or left join `rows`, whose join keys may be heavily skewed, to a lookup table.

    A small lookup is broadcast to avoid shuffling `rows`. A larger one uses a shuffle join with
    hot keys salted across tasks. Pass `small` to skip the size check if the result is already
    known. Streams must be joined per micro-batch, since detecting hot keys requires an action.
    """
    if small is None:
        small = fits_broadcast(lookup)
    if small:
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return _salted_join(rows, lookup, join_keys, how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    # Random salts also spread exact duplicates. Materializing keeps them stable on task retries.
    randomized = materialize(rows.withColumn("_salt", F.rand(seed=0)))
    key_hash = F.xxhash64(*join_keys)
    # A frequent-items sketch returns at most 1 / _HOT_KEY_SHARE keys, with no false negatives.
    hot_hashes = (
        randomized.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_SHARE)
        .first()[0]
    )
    num_salts = F.when(key_hash.isin(hot_hashes), _SALTS).otherwise(1)
    salted = randomized.withColumn("_salt", (F.col("_salt") * num_salts).cast("int"))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
