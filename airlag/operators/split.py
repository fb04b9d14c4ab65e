"""Split rows into a training set with validation folds and a held-out test set.

A split adds three columns: `split_bucket` (0 to 99), `split_name` (train or test) and `fold`
(null for test rows). Each set is a filter on them, so no sorting, sampling or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.functions.values import quoted
from airlag.settings import STANDARD, Settings

BUCKETS = 100


def key_bucket(
    salt: int | str, num_buckets: int = BUCKETS, key: str = "flight_id"
) -> Column:
    """Compute a hash bucket from the first eight hex digits of the MD5 of ``salt:key``.

    MD5 is widely available, so other tools can reproduce the split.
    """
    digest = f"md5(concat('{salt}:', string({quoted(key)})))"
    return F.expr(f"int(bigint(conv(substr({digest}, 1, 8), 16, 10)) % {num_buckets})")


def _add_split_columns(
    rows: DataFrame, bucket: Column, fold: Column, train_percent: int
) -> DataFrame:
    is_train = F.col("split_bucket") < train_percent
    return rows.withColumn("split_bucket", bucket).withColumns(
        {
            "split_name": F.when(is_train, "train").otherwise("test"),
            "fold": F.when(is_train, fold),
        }
    )


def hash_split(
    rows: DataFrame, settings: Settings = STANDARD, key: str = "flight_id"
) -> DataFrame:
    """Split by a hash of `key`, so each assignment is independent of other rows and row order.

    Rows with a null key are assigned to the test set.
    """
    bucket = key_bucket(settings.seed, BUCKETS, key)
    return _add_split_columns(
        rows, bucket, key_bucket("fold", settings.folds, key), settings.train_percent
    )


def random_split(rows: DataFrame, settings: Settings = STANDARD) -> DataFrame:
    """Split rows that have no key, using one seeded random value per row.

    The values depend on how the rows are partitioned. Materialize the result before reusing it.
    """
    # Spark adds the partition index to the seed, so hash with the seed to decorrelate nearby seeds.
    randomized = rows.withColumn(
        "_draw", F.xxhash64(F.rand(settings.seed), F.lit(settings.seed))
    )
    bucket = F.pmod("_draw", BUCKETS).cast("int")
    fold = F.pmod(F.shiftright("_draw", 32), settings.folds).cast("int")
    return _add_split_columns(randomized, bucket, fold, settings.train_percent).drop(
        "_draw"
    )


def filter_train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("split_name = 'train'")


def filter_test_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("split_name = 'test'")
