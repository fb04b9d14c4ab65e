"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory.
All stages except the last preserve the input columns, including any extras. Empty input yields
empty output, and text is never truncated. See each stage's operator for its tie-breaking rules.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.corpus import read_corpus_table
from airlag.llm.decontamination import drop_contaminated
from airlag.llm.line_dedup import deduplicate_lines
from airlag.llm.near_duplicates import drop_near_duplicates
from airlag.llm.packing import pack_pieces
from airlag.llm.quality import co_train
from airlag.llm.queries import CO_TRAINING_CONFIG, PACKING_CONFIG, training_pieces
from airlag.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those the co-trained classifier flags as low quality or toxic."""
    return co_train(
        docs, read_corpus_table(spark, sf_dir, "labels"), CO_TRAINING_CONFIG
    ).accepted(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop documents that become blank as a result.

    Null and empty texts pass through unchanged, and duplicate rows are rewritten identically.
    """
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("document")
    deduped_df = deduplicate_lines(docs.select("doc_id", "text", passthrough_struct))
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return filtered_df.select(document.alias("document")).select("document.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with Jaccard similarity of at least 0.8 over five-word shingles.

    Null and empty texts are retained. Rows with a null ID are dropped, and one row is kept per ID.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item.

    All other rows pass through unchanged, including null or empty texts and duplicates.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence.

    Every row is packed regardless of its ID. Null or empty text yields only the EOS token.
    """
    return pack_pieces(training_pieces(docs), PACKING_CONFIG)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), release_shuffles=True)
    return docs


def main() -> None:
    parser = ArgumentParser(description="Clean, deduplicate and pack a corpus.")
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
