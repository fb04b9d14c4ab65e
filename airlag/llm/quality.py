"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and the other uses its page metadata and layout. In each
round, both score every unlabelled document and each provides high-confidence pseudo-labels for the
other. A third model then blends the two calibrated views, weighting each by held-out performance.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airlag.llm.batches import map_chunks
from airlag.llm.corpus import document_key
from airlag.llm.quality_views import VIEW_TYPE, content_view, page_tags, page_view
from airlag.llm.view_classifier import (
    ViewClassifier,
    fit_calibrated,
    fit_calibration,
    linear_score,
    sigmoid,
)
from airlag.sources.scratch import materialize, scratch_scope

_VIEWS = ("content", "page")


@dataclass(frozen=True)
class CoTrainingConfig:
    """Target labels and limits on the training rows collected to the driver."""

    # Maps each binary label column to the value that a document must have to be kept.
    wanted: Mapping[str, int] = field(default_factory=lambda: {"quality": 1})
    metadata: tuple[str, ...] = ("source", "lang")
    # Maximum number of labelled documents used for training, sampled by hash.
    max_labelled: int = 10_000
    rounds: int = 2
    # Maximum number of pseudo-labels per view and class in each round, sampled by hash from the
    # predictions with a calibrated probability of at least `confidence`.
    per_round: int = 250
    confidence: float = 0.97


@dataclass(frozen=True)
class TwoViewClassifier:
    """The per-view classifiers for one label and the weights used to blend them."""

    classifiers: Mapping[str, ViewClassifier]
    blend: np.ndarray
    # Number of pseudo-labels each view received from the other.
    received: Mapping[str, int]

    def chances(self, views: Mapping[str, pa.Array]) -> np.ndarray:
        logits = [self.classifiers[name].logits(views[name]) for name in _VIEWS]
        return sigmoid(linear_score(np.column_stack(logits), self.blend))


@dataclass(frozen=True)
class QualityModel:
    training: CoTrainingConfig
    judges: Mapping[str, TwoViewClassifier]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `keep` flag and, for each label, `LABEL_score`: the probability that it is 1.

        A document is kept if every required label value has a probability of at least 0.5. A label
        with no trained classifier scores 0.5, so it rejects nothing. Null or blank texts are scored
        but never kept, null metadata is treated as its own value, and long texts are not truncated.
        Rows are scored independently, without a shuffle. Existing output columns are replaced.
        """
        return documents.withColumns(self._decisions())

    def accepted(self, documents: DataFrame) -> DataFrame:
        """Return the rows that `score` would keep, unmodified."""
        return documents.where(self._decisions()["keep"])

    def _decisions(self) -> dict[str, Column]:
        required_values = self.training.wanted
        models = self.judges
        labels = list(required_values)

        def predict_chunk(texts: pa.Array, tags: pa.Array) -> pa.Array:
            views = {"content": content_view(texts), "page": page_view(texts, tags)}
            probabilities = [
                (
                    models[label].chances(views)
                    if label in models
                    else np.full(len(texts), 0.5)
                )
                for label in labels
            ]
            return pa.StructArray.from_arrays(probabilities, labels)

        @F.arrow_udf(from_arrow_type(pa.struct(dict.fromkeys(labels, pa.float64()))))
        def predict(texts: pa.Array, tags: pa.Array) -> pa.Array:
            return map_chunks(predict_chunk, texts, tags)

        scores = predict("text", page_tags(self.training.metadata))
        keep = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
        for label, value in required_values.items():
            keep &= F.abs(scores[label] - value) <= 0.5
        return {f"{label}_score": scores[label] for label in labels} | {"keep": keep}


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train a model on `labels` (`doc_id` plus the target columns) and the unlabelled documents.

    Null labels, conflicting labels and labels for unknown documents are excluded, and duplicate
    texts count once. Either input may be empty, and other columns are ignored.
    """
    consistent_labels = [
        F.when(
            F.min(label) == F.max(label), (F.min(label).cast("int") != 0).cast("int")
        )
        for label in config.wanted
    ]
    known_labels = labels.groupBy("doc_id").agg(
        F.array(*consistent_labels).alias("labels")
    )
    known_labels = known_labels.where(F.array_max("labels").isNotNull())
    view_type = from_arrow_type(VIEW_TYPE)
    features = documents.select(
        "doc_id",
        document_key().alias("key"),
        F.xxhash64("text").alias("text_key"),
        F.arrow_udf(content_view, view_type)("text").alias("content"),
        F.arrow_udf(page_view, view_type)("text", page_tags(config.metadata)).alias(
            "page"
        ),
    )
    with scratch_scope():
        views = materialize(features, release_shuffles=True)
        sample = _sample_labelled_rows(views, known_labels, config.max_labelled)
        pseudo_labels: list[pa.Table] = []
        models = _fit_label_classifiers(sample, pseudo_labels, config)
        for round_idx in range(config.rounds if models else 0):
            pseudo_labels.append(
                _select_pseudo_labels(views, known_labels, models, config, round_idx)
            )
            models = _fit_label_classifiers(sample, pseudo_labels, config)
    del sample, pseudo_labels
    pa.default_memory_pool().release_unused()
    return QualityModel(config, models)


def _sample_labelled_rows(
    views: DataFrame, known_labels: DataFrame, limit: int
) -> pa.Table:
    by_text = (
        views.select("doc_id", "key", "text_key")
        .join(known_labels, "doc_id")
        .groupBy("text_key")
    )
    deduplicated = by_text.agg(F.min(F.struct("key", "labels")).alias("first"))
    return _collect_with_views(
        deduplicated.orderBy("text_key").limit(limit).select("first.*"), views
    )


def _select_pseudo_labels(
    views: DataFrame,
    known_labels: DataFrame,
    models: Mapping[str, TwoViewClassifier],
    config: CoTrainingConfig,
    round_idx: int,
) -> pa.Table:
    """Return one round of pseudo-labels: `label`, `teacher` view, class (`guess`), both views."""
    label_view_pairs = [(label, view) for label in models for view in _VIEWS]

    @F.arrow_udf("array<double>")
    def predict_logits(content: pa.Array, page: pa.Array) -> pa.Array:
        features = {"content": content, "page": page}
        logits = [
            models[label].classifiers[view].logits(features[view])
            for label, view in label_view_pairs
        ]
        return pa.array(np.column_stack(logits).tolist())

    # Mark the UDF nondeterministic so that it runs before the join and only logits are shuffled.
    logits = predict_logits.asNondeterministic()(*_VIEWS).alias("logits")
    unlabelled = views.select("doc_id", "key", logits).join(
        known_labels, "doc_id", "left_anti"
    )
    predictions = unlabelled.select(
        "key", F.posexplode("logits").alias("voter", "logit")
    )
    high_confidence = predictions.where(
        F.abs("logit") >= math.log(config.confidence / (1 - config.confidence))
    )
    sample_hash = F.xxhash64("key", F.lit(round_idx))
    buckets = high_confidence.groupBy(
        F.lit([label for label, _ in label_view_pairs])[F.col("voter")].alias("label"),
        F.lit([view for _, view in label_view_pairs])[F.col("voter")].alias("teacher"),
        (F.col("logit") > 0).cast("int").alias("guess"),
        F.pmod(sample_hash, F.lit(config.per_round)).alias("lot"),
    )
    return _collect_with_views(
        buckets.agg(F.max_by("key", sample_hash).alias("key")).drop("lot"), views
    )


def _collect_with_views(sample_df: DataFrame, views: DataFrame) -> pa.Table:
    """Join both views onto a bounded sample and collect it to the driver."""
    joined = views.select("key", *_VIEWS).join(
        F.broadcast(materialize(sample_df)), "key"
    )
    return joined.dropDuplicates(sample_df.columns).toArrow().sort_by("key")


def _fit_label_classifiers(
    sample: pa.Table, pseudo_labels: list[pa.Table], config: CoTrainingConfig
) -> dict[str, TwoViewClassifier]:
    models = {}
    for label_idx, label in enumerate(config.wanted):
        labelled = sample.append_column(
            "guess", pc.list_element(sample["labels"], label_idx)
        )
        labelled = labelled.filter(pc.field("guess").is_valid())
        if len(labelled):
            pseudo_labelled = [
                table.filter(pc.field("label") == label) for table in pseudo_labels
            ]
            models[label] = _fit_two_view_classifier(labelled, pseudo_labelled)
    return models


def _fit_two_view_classifier(
    labelled: pa.Table, pseudo_labelled: list[pa.Table]
) -> TwoViewClassifier:
    classifiers = {}
    held_out = {}
    pseudo_label_counts = {}
    for view in _VIEWS:
        from_other_view = [
            table.filter(pc.field("teacher") != view) for table in pseudo_labelled
        ]
        features = pa.chunked_array(
            [
                chunk
                for table in (labelled, *from_other_view)
                for chunk in table[view].chunks
            ]
        )
        labels = np.concatenate(
            [table["guess"].to_numpy() for table in (labelled, *from_other_view)]
        )
        classifiers[view], held_out[view] = fit_calibrated(
            features, labels, len(labelled)
        )
        pseudo_label_counts[view] = len(features) - len(labelled)
    blend_weights = fit_calibration(
        np.column_stack(list(held_out.values())), labelled["guess"].to_numpy()
    )
    return TwoViewClassifier(classifiers, blend_weights, pseudo_label_counts)
