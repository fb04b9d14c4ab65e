"""Integration tests for the corpus queries and pipeline using the sample tables."""

from __future__ import annotations

import random
import re
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from airlag.llm import queries
from airlag.llm.corpus import read_corpus_table
from airlag.llm.quality import co_train
from airlag.sources.local import create_local_dataframe
from airlag.sources.scratch import materialize
from tests.llm.support import documents, generate_random_words
from tests.support.compare import assert_same_rows
from tests.support.session import get_query_plan


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near_duplicate_components", "benchmark_overlap"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(query(spark, sample_dir), run_sql(statement, sample_dir))


def test_license_families_match_reference_sql(spark, sample_dir):
    result_df = queries.license_mentions(spark, sample_dir)
    expected = run_sql(queries.LICENSE_FAMILIES_SQL, sample_dir)
    assert_same_rows(result_df.drop("labels", "score"), expected)


def test_embedding_neighbours_meet_recall_target(spark, sample_dir):
    actual = queries.embedding_neighbours(spark, sample_dir).collect()
    expected = run_sql(queries.EXACT_NEIGHBOURS_SQL, sample_dir).to_pylist()
    exact_scores = {(row["query_id"], row["vec_id"]): row["score"] for row in expected}
    matches = [
        row.score == pytest.approx(exact_scores.get((row.query_id, row.vec_id)))
        for row in actual
    ]
    assert len(actual) == len(expected) and sum(matches) >= 0.98 * len(expected)


def test_line_dedup_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    line = " ".join(generate_random_words(random.Random(3), 40))
    rows = [(1, line), (2, f"{line}!\nkept")]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    deduped_df = queries.deduplicated_lines(spark, str(tmp_path))
    assert sorted(deduped_df.collect()) == [(1, line, 1, 0), (2, "kept", 2, 1)]
    assert plans
    assert not re.findall(
        "EvalPython|InArrow|InPandas", "".join([*plans, get_query_plan(deduped_df)])
    )


def test_shards_contain_all_documents(spark, sample_dir):
    texts_df = read_corpus_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "binary(text)"
    )
    result_df = queries.shuffled_shards(spark, sample_dir).select(
        "doc_id", "size", "text_crc32"
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts_df.collect()
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_classifier_holdout_accuracy(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = co_train(
        docs_df, labels_df.where("doc_id % 3 > 0"), queries.CO_TRAINING_CONFIG
    )
    holdout_pdf = (
        model.score(docs_df)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    assert (holdout_pdf.quality_score.round() == holdout_pdf.quality).mean() >= 0.98
    assert (
        holdout_pdf.toxic_score.round() == holdout_pdf.toxic
    ).mean() > 1 - holdout_pdf.toxic.mean()
    assert (
        holdout_pdf.keep[(holdout_pdf.quality == 1) & (holdout_pdf.toxic == 0)].mean()
        >= 0.98
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(11)
    doc_words = [generate_random_words(rng, 60) for _ in range(60)]
    question = " ".join(generate_random_words(rng, 15))
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(doc_words[:40])}
    texts |= {doc_id: "$$$ ".join(doc_words[doc_id]) for doc_id in range(40, 60)}
    texts[1] += "\nA footer that two pages share"
    texts[2] += "\nA footer that two pages share"
    texts[3] += f" {question}"
    texts[60] = texts[4]
    # A duplicate with different line breaks passes line dedup and is removed by document dedup.
    texts[61] = "\n".join(
        " ".join(doc_words[5][start : start + 20]) for start in (0, 20, 40)
    )
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    rows += [rows[0], (62, None, None, None, None), (63, "", "en", None, 0)]
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(10, 56)]
    for name, table_rows, schema in [
        ("labels", labels, "doc_id bigint, quality int, toxic int"),
        ("benchmark", [(0, question)], "item_id bigint, text string"),
    ]:
        create_local_dataframe(spark, table_rows, schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    stage_dfs = [documents(spark, rows, schema)]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    docs_by_stage = [{row.doc_id: row for row in df.collect()} for df in stage_dfs]
    removed_ids = [
        set(before) - set(after)
        for before, after in zip(docs_by_stage, docs_by_stage[1:])
    ]
    assert removed_ids == [{*range(40, 60), 62, 63}, {60}, {61}, {3}, set()]
    cleaned_docs = docs_by_stage[-2]
    assert (cleaned_docs[1].text, cleaned_docs[2].text) == (
        texts[1],
        " ".join(doc_words[2]),
    )
    assert all(row.n_chars == len(row.text) for row in cleaned_docs.values())
    assert stage_dfs[-1].count() == len(cleaned_docs)


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
