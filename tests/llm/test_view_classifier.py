from __future__ import annotations

import numpy as np
import pyarrow as pa

from airlag.llm.quality_views import VIEW_TYPE
from airlag.llm.view_classifier import _fit_view_classifier, fit_calibrated, sigmoid


def make_view_array(numeric_features, tokens) -> pa.Array:
    packed_tokens = [np.array(doc_tokens, np.uint32).tobytes() for doc_tokens in tokens]
    return pa.array(list(zip(numeric_features.tolist(), packed_tokens)), VIEW_TYPE)


def test_classifier_uses_all_predictive_tokens():
    # Each of the 400 sources has 30 pages with the same label. The source token is the only signal.
    sources = np.repeat(np.arange(400), 30)
    view = make_view_array(np.zeros((len(sources), 1)), sources[:, None])
    labels = sources % 2
    classifier, _ = fit_calibrated(view, labels, len(labels))
    assert (abs(sigmoid(classifier.logits(view)) - labels) < 0.1).mean() == 1
    assert sorted(classifier.tokens) == list(range(400))


def test_sparse_fit_minimizes_dense_objective():
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=3000)
    numeric_features = rng.normal(size=(3000, 2))
    token_presence = rng.random((3000, 300)) < 0.05 + 0.1 * labels[:, None]
    token_presence[::7] = token_presence[-1] = False
    view = make_view_array(numeric_features, map(np.flatnonzero, token_presence))
    train_mask = np.arange(3000) % 3 > 0
    classifier = _fit_view_classifier(view, labels, train_mask)

    standardized = (numeric_features - classifier.center) / classifier.scale
    design_matrix = np.column_stack(
        [standardized, token_presence[:, classifier.tokens], np.ones(3000)]
    )
    assert np.allclose(classifier.logits(view), design_matrix @ classifier.weights)
    penalty = np.append(np.full(design_matrix.shape[1] - 1, 0.5), 0.01)
    errors = (sigmoid(design_matrix @ classifier.weights) - labels) * train_mask
    assert abs(errors @ design_matrix + penalty * classifier.weights).max() < 0.01
