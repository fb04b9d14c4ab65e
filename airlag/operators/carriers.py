"""Frequency-based index encoding of carrier codes, with 0 for the most frequent carrier."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.operators.joins import fits_broadcast, join_lookup
from airlag.operators.preparation import drop_unlabelled
from airlag.operators.running_totals import add_running_totals
from airlag.sources.local import create_local_dataframe
from airlag.sources.scratch import materialize

# Maximum number of codes ranked on the driver. Larger inputs use an equivalent distributed ranking.
MAX_CARRIERS_IN_MEMORY = 50_000


def _count_labelled_flights(flights: DataFrame, label: str) -> DataFrame:
    with_carrier = flights.select("uniquecarrier", label).filter(
        "uniquecarrier IS NOT NULL"
    )
    return (
        drop_unlabelled(with_carrier, label)
        .groupBy("uniquecarrier")
        .agg(F.expr("count(*) row_count"))
    )


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Add a double column `name` with row numbers from `start`, in ascending `order_by` order."""
    first_rows = df.orderBy(*order_by).limit(MAX_CARRIERS_IN_MEMORY + 1).toArrow()
    if len(first_rows) <= MAX_CARRIERS_IN_MEMORY:
        row_numbers = pa.array(range(start, start + len(first_rows)), pa.float64())
        return df.sparkSession.createDataFrame(
            first_rows.append_column(name, row_numbers)
        )
    ranked = add_running_totals(
        df.withColumn("codes", F.lit(1)), [], order_by, ["codes"]
    )
    row_number = (F.col("codes_before") + start).cast("double")
    return materialize(ranked.select(*df.columns, row_number.alias(name)))


def index_carriers(flights: DataFrame, label: str = "arrdelay") -> DataFrame:
    """Index carriers by descending labelled flight count, breaking ties by carrier code."""
    most_frequent_first = [-F.col("row_count"), "uniquecarrier"]
    return numbered(
        _count_labelled_flights(flights, label), most_frequent_first, "uniquecarrierint"
    )


def index_new_carriers(
    index: DataFrame, flights: DataFrame, label: str = "arrdelay"
) -> DataFrame:
    """Return rows for carriers missing from `index`, assigning the next indices in code order."""
    new_carriers = _count_labelled_flights(flights, label).join(
        index, "uniquecarrier", "anti"
    )
    return numbered(
        new_carriers, ["uniquecarrier"], "uniquecarrierint", start=index.count()
    )


def join_carrier_index(
    rows: DataFrame, index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `uniquecarrierint`. Unmatched rows are dropped, or get null with ``how="left"``."""
    lookup = index.select("uniquecarrier", "uniquecarrierint")
    can_broadcast = index.isLocal() or fits_broadcast(lookup)
    return join_lookup(rows, lookup, ["uniquecarrier"], how, can_broadcast)


def carrier_codes(index: DataFrame) -> tuple[str, ...]:
    """Collect the carrier codes in index order, one per carrier parameter of a model."""
    rows = index.select("uniquecarrierint", "uniquecarrier").collect()
    return tuple(code for _, code in sorted(rows))


def carrier_index_from_codes(spark: SparkSession, codes: Sequence[str]) -> DataFrame:
    """Build a carrier index from ordered codes. This is the inverse of `carrier_codes`."""
    rows = [(code, float(position)) for position, code in enumerate(codes)]
    return create_local_dataframe(
        spark, rows, "uniquecarrier string, uniquecarrierint double"
    )
