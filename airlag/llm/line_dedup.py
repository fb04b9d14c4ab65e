"""Remove exact and near-duplicate lines across a corpus using only DataFrame functions.

MinHash signatures are computed over character shingles, LSH banding generates candidates, exact
Jaccard similarity verifies them, and union-find clusters the lines. The first line of each cluster
is kept.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.llm.buckets import (
    link_members,
    passes_bitmap_filter,
    rank_members,
    meets_jaccard_threshold,
    filter_shared_buckets,
)
from airlag.llm.corpus import document_key
from airlag.llm.key_filter import mark_possible_matches
from airlag.llm.union_find import find
from airlag.sources.scratch import materialize, materialize_steps
from airlag.sources.sessions import bind_to_session, clone_session

_CHARACTER_BYTES = 4
_SIGN_BIT = 2**31
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}
# Must be a power of two so that an offset within the row can be OR-ed onto its start. The generated
# method that hashes a row must stay under the JVM's 8,000-byte JIT compilation limit.
_SHINGLES_PER_ROW = 32


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH similarity for lines. Default recall is 99.5% at Jaccard 0.8, 99.9% at 0.85."""

    shingle_characters: int = 10
    threshold: float = 0.8
    bands: int = 10
    band_rows: int = 4
    # Number of 64-bit words in the bitmap that prefilters pairs before the exact check.
    parity_words: int = 16

    def __post_init__(self) -> None:
        counts = (self.shingle_characters, self.bands, self.band_rows)
        if min(counts) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "counts must be positive, and the threshold above 0 and at most 1"
            )

    def elements(self, item: Column) -> Column:
        """Return the 64-bit hashes of a line's distinct shingles."""
        width = self.shingle_characters * _CHARACTER_BYTES

        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.length(encoded) - width + 1, F.lit(_CHARACTER_BYTES)
            )
            return F.transform(
                starts, lambda start: F.xxhash64(F.substring(encoded, start, width))
            )

        # Bind the line to a lambda argument so it is encoded once and not copied for each shingle.
        return F.array_distinct(
            F.transform(F.array(F.encode(item["text"], "UTF-32")), hash_shingles)[0]
        )

    def prepared(self, item: Column) -> Column:
        return self.elements(item)

    def linked(self, left: Column, right: Column) -> Column:
        n_left_only = F.array_size(F.array_except(left, right))
        return meets_jaccard_threshold(
            F.array_size(left) - n_left_only,
            F.array_size(right) + n_left_only,
            self.threshold,
        )

    def sketches(self, items: DataFrame) -> DataFrame:
        shingle_sets = items.select(
            "node", self.elements(F.col("item")).alias("shingles")
        )
        bit = (
            F.pmod(F.xxhash64("shingle"), F.lit(64 * self.parity_words))
            .cast("int")
            .alias("bit")
        )
        # The arrays are never empty, but a plain explode would recompute each one to check that.
        exploded = shingle_sets.select(
            "node", F.explode_outer("shingles").alias("shingle")
        )
        bitmap_words = [
            F.expr(
                f"coalesce(bit_xor(1L << bit) FILTER (WHERE bit >> 6 = {i}), 0) word{i}"
            )
            for i in range(self.parity_words)
        ]
        sketch = F.struct(F.count("*").alias("size"), *bitmap_words)
        return exploded.select("node", bit).groupBy("node").agg(sketch.alias("sketch"))

    def may_link(self, left: Column, right: Column) -> Column:
        def get_bitmap_words(sketch: Column) -> list[Column]:
            return [sketch[f"word{i}"] for i in range(self.parity_words)]

        return passes_bitmap_filter(left, right, get_bitmap_words, self.threshold)

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Return `node`, `copies` and the band hashes for each distinct line that has a shingle.

        Each MinHash value uses its own permutation, so band misses are independent even for lines
        with few shingles.
        """
        minhash_cols = [f"minimum{i}" for i in range(self.bands * self.band_rows)]
        band_hashes = (
            F.xxhash64(F.lit(band), *minhash_cols[band :: self.bands]).alias(name)
            for band, name in enumerate(self.band_names)
        )
        return self._minima(lines).select("node", "copies", *band_hashes)

    def band_entries(self, signatures: DataFrame) -> DataFrame:
        """Explode each signature into one `bucket` entry per band."""
        bucket = F.explode(F.array(*self.band_names)).alias("bucket")
        return signatures.select(bucket, "node", "copies")

    @property
    def band_names(self) -> list[str]:
        return [f"band{band}" for band in range(self.bands)]

    @property
    def multipliers(self) -> list[int]:
        """Odd multipliers, each defining a permutation of the 32-bit hashes."""
        rng = random.Random(0)
        return [rng.getrandbits(31) | 1 for _ in range(self.bands * self.band_rows)]

    def _minima(self, lines: DataFrame) -> DataFrame:
        """Compute the MinHash values. Hashes are forced odd, since 0 would always be the minimum.

        Lines are deduplicated first, so each is hashed once and its MinHash values need no shuffle.

        Shingles exist only inside the generated loop that feeds the partial aggregate. Each row
        holds several, since the group lookup costs more than hashing. They are sliced from UTF-32,
        which allows constant-time access to any character.

        Each permutation is one wrapping 32-bit multiplication. An odd multiplier propagates the
        flipped sign bit to the product, so signed order matches the order of the unsigned values.
        """
        width = self.shingle_characters * _CHARACTER_BYTES
        offsets = range(0, _SHINGLES_PER_ROW * _CHARACTER_BYTES, _CHARACTER_BYTES)
        hash_cols = [f"hash{offset}" for offset in offsets]
        shingles = (
            f"substring(bytes, least(start | {offset}, last), {width})"
            for offset in offsets
        )
        hash_exprs = (
            f"int((xxhash64({shingle}) >>> 32) ^ {_SIGN_BIT}L)" for shingle in shingles
        )
        hashed = (
            bind_to_session(
                lines, clone_session(lines.sparkSession, _ANSI_DISABLED_CONF)
            )
            .filter(self.has_shingle("line"))
            .groupBy("node")
            .agg(F.count("*").alias("copies"), F.first("line").alias("line"))
            .selectExpr("node", "copies", "encode(line, 'UTF-32') AS bytes")
            .selectExpr("*", f"length(bytes) - {width - 1} AS last")
            .selectExpr("*", f"explode(sequence(1, last, {offsets.stop})) AS start")
            .selectExpr(
                "node", "copies", *map("{} AS {}".format, hash_exprs, hash_cols)
            )
        )

        def build_minhash(index: int, multiplier: int) -> Column:
            # Subexpression elimination stores each odd hash once instead of passing it to each min.
            permuted = ", ".join(f"({name} | 1) * {multiplier}" for name in hash_cols)
            return F.expr(f"min(least({permuted})) + {_SIGN_BIT}L AS minimum{index}")

        minhashes = (build_minhash(*args) for args in enumerate(self.multipliers))
        return bind_to_session(
            hashed.groupBy("node", "copies").agg(*minhashes), lines.sparkSession
        )

    def has_shingle(self, line_col: str) -> Column:
        return F.substring(line_col, self.shingle_characters, 1) != ""


def deduplicate_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Rewrite `text` to keep one line per near-duplicate cluster; add `n_lines` and `n_removed`.

    Lines are split on line feeds and compared without normalization. Lines and shingles are
    identified by 64-bit hashes, and lines shorter than a shingle match only exact duplicates. The
    first occurrence in the smallest `doc_id` is kept, with null ids sorted last.

    Blank lines are always kept. A null text stays null and has no lines, and long texts and lines
    are not truncated. Rows with the same id and text count as one document and get the same result.
    Empty input produces empty output. Other columns are preserved, and existing `n_lines` and
    `n_removed` columns are overwritten.
    """
    duplicates = materialize_steps(
        documents.sparkSession, lambda: _find_duplicate_lines(documents, similarity)
    )
    df = documents.select(
        F.struct("*").alias("row"), document_key().alias("document_key")
    )
    df = df.join(duplicates, "document_key", "left")
    df = df.withColumn("lines", F.split("row.text", "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.get("lines", line_no)), "\n"
    )
    row = (
        F.col("row")
        .withField(
            "text", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(text)
        )
        .withField("n_lines", F.coalesce(F.array_size("lines"), F.lit(0)))
        .withField("n_removed", F.coalesce(F.array_size("removed"), F.lit(0)))
    )
    return df.select(row.alias("row")).select("row.*")


def _find_duplicate_lines(
    documents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the line numbers to drop (`removed`) for each `document_key` that has any."""
    lines = (
        documents.select("doc_id", document_key().alias("document_key"), "text")
        .select("doc_id", "document_key", F.posexplode(F.split("text", "\n")))
        .toDF("doc_id", "document_key", "line_no", "line")
        .filter((F.col("line") >= "!") | F.col("line").rlike(r"\S"))
        .withColumn("node", F.xxhash64("line"))
    )
    signatures = materialize(similarity.signatures(lines), release_shuffles=True)
    members = rank_members(filter_shared_buckets(similarity.band_entries(signatures)))

    # A second pass collects locations of all possible duplicates and the text of fuzzy candidates.
    exact_duplicates = signatures.filter("copies > 1").selectExpr(
        "node", "false AS fuzzy"
    )
    candidates = exact_duplicates.union(members.selectExpr("node", "true")).groupBy(
        "node"
    )
    candidates = materialize(candidates.agg(F.max("fuzzy").alias("fuzzy")))
    location = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "document_key", "line_no"
    )
    is_short = ~similarity.has_shingle("line")
    occurrences = materialize(
        mark_possible_matches(lines, "node", candidates)
        .filter(F.col("possible") | is_short)
        .join(candidates, "node", "left")
        .filter(F.isnotnull("fuzzy") | is_short)
        .select(
            "node",
            location.alias("place"),
            F.when(F.col("fuzzy"), F.col("line")).alias("text"),
        ),
        release_shuffles=True,
    )
    items = (
        occurrences.drop("place")
        .dropna()
        .distinct()
        .selectExpr("node", "struct(text) AS item")
    )
    clustered = find(
        occurrences.drop("text"), "node", link_members(members, items, similarity)
    )
    first_occurrences = materialize(
        clustered.groupBy("node").agg(F.min("place").alias("first"))
    )
    duplicates = (
        clustered.join(first_occurrences, "node")
        .filter("place != first")
        .select("place.*")
    )
    return duplicates.groupBy("document_key").agg(
        F.collect_set("line_no").alias("removed")
    )
