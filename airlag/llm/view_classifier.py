"""Calibrated logistic regression on a single feature view, fitted to a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airlag.llm.batches import to_bytes_and_offsets

# G-test threshold that about one in 100,000 label-independent tokens reaches by chance.
_MIN_G_STATISTIC = 19.5
_MAX_DEVIATIONS = 5.0
_FOLDS = 3
# Tokens are read in row batches and counted one bucket at a time to keep temporary arrays small.
_ROW_BATCH_SIZE = 512
_PARTS = 4

View = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class DesignMatrix:
    """Dense features, followed by a sparse indicator column per token and a bias column of ones."""

    measures: np.ndarray
    # CSR-style layout: token column indices in row order, and the number of tokens in each row.
    present: np.ndarray
    counts: np.ndarray
    token_count: int

    @classmethod
    def without_tokens(cls, features: np.ndarray) -> DesignMatrix:
        return cls(features, np.zeros(0, np.intp), np.zeros(len(features), np.intp), 0)

    def times(self, weights: np.ndarray) -> np.ndarray:
        num_dense = self.measures.shape[1]
        has_tokens = self.counts > 0
        row_offsets = (np.cumsum(self.counts) - self.counts)[has_tokens]
        sums = self.measures @ weights[:num_dense] + weights[-1]
        sums[has_tokens] += np.add.reduceat(
            weights[num_dense:-1].take(self.present), row_offsets
        )
        return sums

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        token_sums = np.bincount(
            self.present, np.repeat(values, self.counts), self.token_count
        )
        return np.concatenate([values @ self.measures, token_sums, [values.sum()]])


@dataclass(frozen=True)
class ViewClassifier:
    """Linear classifier over standardised dense features and selected tokens, with a bias term."""

    center: np.ndarray
    scale: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray | None = None

    def logits(self, view: View) -> np.ndarray:
        return self.design(view, np.ones(len(view), bool)).times(self.weights)

    def design(self, view: View, row_mask: np.ndarray) -> DesignMatrix:
        z_scores = (_dense_features(view)[row_mask] - self.center) / self.scale
        vocabulary = pa.array(self.tokens)
        token_indices = []
        counts = np.zeros(len(view), np.intp)
        for tokens, row_indices in _iter_token_batches(view):
            batch_indices = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
            token_mask = (batch_indices >= 0) & row_mask[row_indices]
            token_indices.append(batch_indices[token_mask])
            counts += np.bincount(row_indices[token_mask], minlength=len(view))
        features = z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS)
        return DesignMatrix(
            features,
            np.concatenate(token_indices, dtype=np.intp),
            counts[row_mask],
            len(vocabulary),
        )


def linear_score(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute linear scores, using the last weight as the bias."""
    return features @ weights[:-1] + weights[-1]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_calibrated(
    view: View, labels: np.ndarray, num_trusted: int
) -> tuple[ViewClassifier, np.ndarray]:
    """Fit on all rows and calibrate on the out-of-fold logits of the first `num_trusted` rows.

    Returns the classifier and those rows' calibrated out-of-fold logits.
    """
    row_indices = np.arange(len(labels))
    held_out_logits = np.zeros((num_trusted, 1))
    for fold in range(_FOLDS):
        fold_mask = (row_indices % _FOLDS == fold) & (row_indices < num_trusted)
        if fold_mask.any() and not fold_mask.all():
            held_out_logits[fold_mask[:num_trusted], 0] = _fit_view_classifier(
                view, labels, ~fold_mask
            ).logits(view)[fold_mask]
    calibration = fit_calibration(held_out_logits, labels[:num_trusted])
    classifier = _fit_view_classifier(view, labels, row_indices >= 0)
    weights = classifier.weights * calibration[0]
    weights[-1] += calibration[1]
    return replace(classifier, weights=weights), linear_score(
        held_out_logits, calibration
    )


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to the scores. Label smoothing avoids overconfidence on separable data."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    smoothed_labels = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return _fit_logistic(
        DesignMatrix.without_tokens(logits), smoothed_labels, ridge=1.0
    )


def _fit_view_classifier(
    view: View, labels: np.ndarray, train_mask: np.ndarray
) -> ViewClassifier:
    features = _dense_features(view)[train_mask]
    scale = np.maximum(features.std(axis=0), 0.01)
    tokens = _select_informative_tokens(view, train_mask & (labels == 1), train_mask)
    unfitted = ViewClassifier(features.mean(axis=0), scale, tokens)
    weights = _fit_logistic(
        unfitted.design(view, train_mask), labels[train_mask], ridge=0.5
    )
    return replace(unfitted, weights=weights)


def _fit_logistic(
    design: DesignMatrix, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method with backtracking line search.

    Uses Hessian-vector products without forming the Hessian, so memory is linear in token count.
    """
    penalty = np.append(
        np.full(design.measures.shape[1] + design.token_count, ridge), 0.01
    )

    def loss(weights: np.ndarray, logits: np.ndarray) -> float:
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty @ weights**2 / 2

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        return (
            design.transposed_times(curvature * design.times(vector)) + penalty * vector
        )

    weights, logits = np.zeros(len(penalty)), np.zeros(len(targets))
    for _ in range(50):
        probabilities = sigmoid(logits)
        gradient = design.transposed_times(probabilities - targets) + penalty * weights
        # The penalty is a lower bound on the Hessian, so this upper-bounds the Newton decrement.
        if gradient @ (gradient / penalty) < 1e-4:
            break
        curvature = probabilities * (1 - probabilities)
        step = _conjugate_gradients(hessian_vector_product, gradient)
        logit_step = design.times(step)
        while loss(weights - step, logits - logit_step) > loss(weights, logits):
            step, logit_step = step / 2, logit_step / 2
        weights, logits = weights - step, logits - logit_step
    return weights


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system to 10% relative residual; later Newton steps refine it."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def _select_informative_tokens(
    view: View, positive_mask: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Use a G-test to select tokens whose presence in the training rows depends on the label."""

    def count_occurrences(
        row_mask: np.ndarray, bucket: int
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = [
            tokens[row_mask[row_indices] & (tokens % _PARTS == bucket)]
            for tokens, row_indices in _iter_token_batches(view)
        ]
        return np.unique(np.concatenate(matches), return_counts=True)

    def log_likelihood(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
        class_counts = (positives, total - positives)
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(total, 1))
            for count in class_counts
        )

    selected_tokens = []
    for bucket in range(_PARTS):
        (vocabulary, doc_freq), (positive_tokens, counts) = count_occurrences(
            train_mask, bucket
        ), count_occurrences(positive_mask, bucket)
        positive_freq = np.zeros(len(vocabulary))
        positive_freq[np.searchsorted(vocabulary, positive_tokens)] = counts
        split_log_likelihood = log_likelihood(positive_freq, doc_freq) + log_likelihood(
            positive_mask.sum() - positive_freq, train_mask.sum() - doc_freq
        )
        g_statistic = 2 * (
            split_log_likelihood - log_likelihood(positive_mask.sum(), train_mask.sum())
        )
        selected_tokens.append(vocabulary[g_statistic >= _MIN_G_STATISTIC])
    return np.concatenate(selected_tokens)


def _iter_batches(view: View) -> Iterator[pa.Array]:
    for chunk in view.chunks if isinstance(view, pa.ChunkedArray) else [view]:
        yield from (
            chunk.slice(offset, _ROW_BATCH_SIZE)
            for offset in range(0, len(chunk), _ROW_BATCH_SIZE)
        )


def _dense_features(view: View) -> np.ndarray:
    values = [
        batch.field("measures").flatten().to_numpy() for batch in _iter_batches(view)
    ]
    return np.concatenate(values, dtype=float).reshape(len(view), -1)


def _iter_token_batches(view: View) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's flattened tokens and the row index of each token."""
    start_row = 0
    for batch in _iter_batches(view):
        data, offsets = to_bytes_and_offsets(batch.field("tokens"))
        tokens = np.frombuffer(data, np.uint32)
        yield tokens, np.repeat(
            start_row + np.arange(len(batch)), np.diff(offsets) // tokens.itemsize
        )
        start_row += len(batch)
