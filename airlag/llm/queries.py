"""Corpus queries over a data directory, with reference SQL for those expressible in SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.corpus import read_corpus_table, resolve_tokenizer_path
from airlag.llm.decontamination import OverlapConfig, find_contamination
from airlag.llm.license_templates import FAMILY_TEMPLATES
from airlag.llm.licenses import scan_licenses
from airlag.llm.line_dedup import deduplicate_lines
from airlag.llm.near_duplicates import DocumentSimilarity, find_near_duplicates
from airlag.llm.neighbours import SearchConfig, find_nearest_neighbours
from airlag.llm.packing import PackingConfig, pack_pieces
from airlag.llm.quality import CoTrainingConfig, co_train
from airlag.llm.sharding import shuffle_into_shards
from airlag.llm.token_counts import count_tokens
from airlag.llm.token_pieces import tokenize_into_pieces

CO_TRAINING_CONFIG = CoTrainingConfig(wanted={"quality": 1, "toxic": 0})
PACKING_CONFIG = PackingConfig(tokens=4096)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality and toxicity probabilities and a `keep` flag for each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = co_train(
        documents, read_corpus_table(spark, data_dir, "labels"), CO_TRAINING_CONFIG
    )
    return model.score(documents).select(
        "doc_id", "quality_score", "toxic_score", "keep"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 80%."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, DocumentSimilarity(shingle_words=4)).drop(
        "document_key"
    )


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1 : i + 4], ' ')
        FOR i IN range(greatest(len(words) - 3, sign(len(words))))
    ]) AS shingles
    FROM texts
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS near, b.doc_id AS far FROM members a JOIN members b USING (shingle)
    GROUP BY near, far, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, near) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, far FROM reached JOIN links USING (near)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(near) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return deduplicate_lines(documents.select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        documents, benchmark, OverlapConfig(passage_words=10)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
passages AS (
    SELECT item_id, width,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE width > 0
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM passages)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM windows JOIN passages USING (passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit one sequence, each with a token id checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, PACKING_CONFIG.tokens
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return their positions."""
    pieces = training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("token_ids"), PACKING_CONFIG)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count unigram tokens per document, for budgeting the mix of sources and languages."""
    documents = read_corpus_table(spark, data_dir, "documents")
    with_counts = count_tokens(
        documents, resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return with_counts.select("doc_id", "lang", "source", "n_tokens")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards balanced by row count and return their positions."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=8
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate licence family mentions and list all licences detected in each document.

    The score is the highest coverage of any template, or 0 if none matches.
    """

    def concat_labels(spans_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{spans_column}.label")), ","
        )

    family_labels = [template.label for template in FAMILY_TEMPLATES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    family_spans = F.filter(
        "license_spans", lambda span: span["label"].isin(family_labels)
    )
    return scanned.withColumn("base", family_spans).select(
        "doc_id",
        "n_words",
        F.array_size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("license_spans").alias("labels"),
        F.coalesce(F.array_max("license_spans.coverage"), F.lit(0.0)).alias("score"),
    )


LICENSE_FAMILIES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
phrases(label, phrase) AS (
    VALUES {", ".join(str((label, text.lower().split())) for label, text in FAMILY_TEMPLATES)}
),
places AS (
    SELECT doc_id, label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(phrase)] = phrase]) AS start
    FROM texts, phrases
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product neighbours of every twentieth one."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), SearchConfig(k=20)
    )


EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector) AS score
    FROM usable q JOIN usable v ON q.vec_id <> v.vec_id AND len(q.vector) = len(v.vector)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""
