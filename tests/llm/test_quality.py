from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlag.llm.quality import CoTrainingConfig, co_train
from tests.llm.support import documents, generate_random_words

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def two_kinds_of_spam(spark):
    """Synthetic pages with two spam categories, only one labelled, both mostly from the same source."""
    rng = random.Random(9)
    vocabulary = generate_random_words(rng, 3000)
    rows = []
    categories = []
    for doc_id in range(2400):
        category = rng.choice(
            ["good", "pills"] if doc_id < 600 else ["good", "good", "pills", "casino"]
        )
        words = rng.sample(vocabulary, 40)
        if category != "good":
            words[:3] = [f"{category[:4]}{letter}" for letter in "abc"]
        source = (
            "unseen" if doc_id >= 2000 else "library" if category == "good" else "farm"
        )
        rows.append((doc_id, " ".join(words), source, "en"))
        categories.append(category)
    labels = [
        (doc_id, int(category == "good"))
        for doc_id, category in enumerate(categories[:600])
    ]
    return (
        documents(spark, rows, DOCUMENTS_SCHEMA),
        documents(spark, labels, LABELS_SCHEMA),
        np.array(categories),
    )


def test_co_training_generalizes_to_unlabelled_spam_category(two_kinds_of_spam):
    docs_df, labels_df, categories = two_kinds_of_spam

    def train_and_score_unseen_source(rounds):
        model = co_train(docs_df, labels_df, CoTrainingConfig(rounds=rounds))
        rows = sorted(model.score(docs_df.filter("source = 'unseen'")).collect())
        scores = np.array([row.quality_score for row in rows])
        return model, {
            category: scores[categories[2000:] == category]
            for category in set(categories)
        }

    _, baseline_scores = train_and_score_unseen_source(rounds=0)
    model, co_trained_scores = train_and_score_unseen_source(rounds=2)
    assert min(model.judges["quality"].received.values()) > 0
    assert (baseline_scores["casino"] < 0.5).mean() < 0.2
    assert (co_trained_scores["casino"] < 0.5).mean() > 0.9
    assert (co_trained_scores["pills"] < 0.5).mean() > 0.95 and (
        co_trained_scores["good"] > 0.5
    ).mean() > 0.95


def test_edge_case_rows_and_labels(spark):
    texts = [
        None,
        "",
        " \n",
        "fine words " * 200_000,
        "fine words here",
        "fine words here",
        "$$$",
    ]
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in zip([0, 1, 2, None, 4, 4, 6], texts)
    ]
    input_df = documents(spark, rows, DOCUMENTS_SCHEMA).withColumn("keep", F.lit("old"))
    labels = [(4, 1), (4, 1), (6, 0), (6, 1), (0, None), (None, 0), (9, 0)]
    model = co_train(input_df, documents(spark, labels, LABELS_SCHEMA))
    scored_rows = model.score(input_df).collect()
    assert len(scored_rows) == len(rows) and all(
        0.5 < row.quality_score < 1 for row in scored_rows
    )
    assert all(row.keep == bool(row.text and row.text.strip()) for row in scored_rows)
    accepted_df = model.accepted(input_df)
    assert (
        accepted_df.dtypes == input_df.dtypes
        and accepted_df.filter("keep = 'old'").count() == 4
    )


def test_empty_tables(spark):
    single_row_df = documents(spark, [(1, "text", "web", "en")], DOCUMENTS_SCHEMA)
    scored_df = co_train(single_row_df, documents(spark, [], LABELS_SCHEMA)).score(
        single_row_df
    )
    assert scored_df.select("quality_score", "keep").collect() == [(0.5, True)]
    empty_df = documents(spark, [], DOCUMENTS_SCHEMA)
    assert (
        co_train(empty_df, documents(spark, [(1, 1)], LABELS_SCHEMA))
        .score(empty_df)
        .isEmpty()
    )
