"""Finding benchmark passages in documents by a prefix-filtered set join.

A passage is a set of word shingles, each tied to its offset. If a stretch of a document must hold
`needed` of a passage's n shingles, it holds one of any n - needed + 1 of them. So only that many,
the rarest in the corpus, are joined. Each match fixes where the passage would lie, and the
document's words there are compared with it. Only DataFrame functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.llm.corpus import document_key
from airlag.operators.joins import join_lookup
from airlag.sources.scratch import materialize

# Digits, lower-case letters and all beyond ASCII. Java is 25 times slower on the negated class.
_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# Bounds a broadcast at some 250 MB. A larger benchmark takes more passes over the documents.
_SHINGLES_PER_PASS = 4_000_000


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as an occurrence of a benchmark item."""

    # Every run of so many words of an item is a passage. A shorter item, or any with None, is one.
    passage_words: int | None = 10
    shingle_words: int = 3
    # The share of a passage's shingles that must stand in their places. 1 means word for word.
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")
        if self.shingle_words < 1 or (
            self.passage_words is not None and self.passage_words < 1
        ):
            raise ValueError("passages and shingles need at least one word")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """For each document, where passages of `benchmark` (item_id, text) occur in it.

    Returns `doc_id`, `document_key`, `n_words`, `n_hit` (words inside an occurrence), `spans`
    (their runs, as word positions from 0 with the end excluded) and the sorted `item_ids`.
    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.

    Null and empty texts, in either table, have no words; texts of any length are read whole.
    Rows equal in id and text give one result, and a null `doc_id` is an id like any other. An
    item without an id hits words but is not listed. With no items, nothing is hit. Other columns
    are ignored. Whatever the benchmark's size, only the matches leave their task.
    """
    tokens = materialize(_passage_shingles(benchmark, overlap))
    widths, longest = tokens.agg(F.collect_set("width"), F.max("length")).first()
    places = _document_shingles(documents, sorted(widths) or [1], longest or 1)
    prefixes = _prefix_filter_shingles(tokens, places)
    # The first place stands in for a document without any match.
    probes = (
        places.join(some, "shingle", "left")
        for some in _iter_broadcast_batches(prefixes)
    )
    probed = _materialize_and_union(
        probe.filter("wanted OR place = 0") for probe in probes
    )
    matches = join_lookup(probed, prefixes, ["shingle"], "left")

    start = F.col("place") - F.col("offset")
    long_enough = F.col("n_words") >= F.col("length")
    inside = start.between(0, F.col("n_words") - F.col("length"))
    window = F.slice("context", start - F.col("context_start") + 1, F.col("length"))
    hit = F.when(long_enough & inside, _contains_passage(window))
    covered = F.sequence(start, start + F.col("length") - 1)
    hits = matches.groupBy("doc_id", "document_key", "n_words").agg(
        F.flatten(F.collect_set(F.when(hit, covered))).alias("covered"),
        F.sort_array(F.collect_set(F.when(hit, F.col("item_id")))).alias("item_ids"),
    )
    return hits.withColumn("covered", F.sort_array(F.array_distinct("covered"))).select(
        "doc_id",
        "document_key",
        F.col("n_words").cast("long"),
        F.array_size("covered").cast("long").alias("n_hit"),
        _positions_to_spans(F.col("covered")).alias("spans"),
        "item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The rows, unchanged, in which `find_contamination` finds no passage."""
    found = find_contamination(documents, benchmark, overlap).filter("n_hit > 0")
    keyed = documents.select(
        F.struct("*").alias("row"), document_key().alias("document_key")
    )
    contaminated = materialize(found.select("document_key"))
    return keyed.join(contaminated, "document_key", "left_anti").select("row.*")


def _words() -> Column:
    text = F.coalesce("text", F.lit(""))
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD), 0).alias("words")


def _explode_start_positions(width: Column) -> Column:
    """A row for each place at which `width` words fit, and for the first place in any case."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.array_size("words") - width, F.lit(0)))
    )


def _passage_shingles(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """A row for each shingle of each distinct passage of each item."""
    items = benchmark.select("item_id", _words()).filter(F.array_size("words") > 0)
    length = F.least(F.array_size("words"), F.lit(overlap.passage_words))
    passages = (
        items.withColumn("first", _explode_start_positions(length))
        .select("item_id", F.slice("words", F.col("first") + 1, length).alias("words"))
        .distinct()
    )
    width = F.least(F.array_size("words"), F.lit(overlap.shingle_words))
    shingles = F.array_size("words") - width + 1
    return passages.withColumn("offset", _explode_start_positions(width)).select(
        "item_id",
        F.array_join("words", " ").alias("passage"),
        F.array_size("words").alias("length"),
        width.alias("width"),
        (shingles - F.ceil(F.round(shingles * overlap.containment, 9))).alias(
            "may_miss"
        ),
        "offset",
        F.xxhash64(F.slice("words", F.col("offset") + 1, width)).alias("shingle"),
    )


def _document_shingles(
    documents: DataFrame, widths: list[int], reach: int
) -> DataFrame:
    """A row for each shingle of each document, with the words within `reach` of it.

    Items shorter than a shingle bring narrower `widths`. Generated code builds the context only
    for the rows that survive a broadcast join.
    """
    texts = documents.select("doc_id", document_key().alias("document_key"), _words())
    places = texts.withColumn("span", F.explode(F.lit(widths)))
    places = places.withColumn("place", _explode_start_positions(F.col("span")))
    context_start = F.greatest(F.col("place") - reach, F.lit(0))
    return places.select(
        "doc_id",
        "document_key",
        F.array_size("words").alias("n_words"),
        "place",
        F.xxhash64(F.slice("words", F.col("place") + 1, F.col("span"))).alias(
            "shingle"
        ),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * reach).alias("context"),
    )


def _iter_broadcast_batches(tokens: DataFrame) -> Iterator[DataFrame]:
    """The distinct shingles in portions small enough to broadcast, one for each pass."""
    shingles = tokens.select("shingle", F.lit(True).alias("wanted")).distinct()
    passes = shingles.count() // _SHINGLES_PER_PASS + 1
    return (
        F.broadcast(shingles.filter(F.pmod("shingle", passes) == n))
        for n in range(passes)
    )


def _materialize_and_union(passes: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, map(materialize, passes))


def _prefix_filter_shingles(tokens: DataFrame, places: DataFrame) -> DataFrame:
    """Of each passage's rarest shingles, one more than may be missed, those that occur at all."""
    occurrences = (
        places.join(some, "shingle") for some in _iter_broadcast_batches(tokens)
    )
    counts = _materialize_and_union(
        found.groupBy("shingle").count() for found in occurrences
    )
    rarest_first = Window.partitionBy("item_id", "passage").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = tokens.join(counts, "shingle", "left")
    ranked = ranked.withColumn("rank", F.row_number().over(rarest_first))
    return materialize(
        ranked.filter("rank <= may_miss + 1 AND count > 0").drop("rank", "count")
    )


def _contains_passage(window: Column) -> Column:
    passage = F.split("passage", " ")
    width = F.col("width")
    missed = F.filter(
        F.sequence(F.lit(1), F.col("length") - width + 1),
        lambda first: F.slice(window, first, width) != F.slice(passage, first, width),
    )
    word_for_word = F.array_join(window, " ") == F.col("passage")
    return F.when(F.col("may_miss") == 0, word_for_word).otherwise(
        F.array_size(missed) <= F.col("may_miss")
    )


def _positions_to_spans(positions: Column) -> Column:
    following = F.transform(positions, lambda position: position + 1)
    return F.zip_with(
        F.array_except(positions, following),
        F.array_except(following, positions),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
