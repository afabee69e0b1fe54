"""Gradient-boosted tree classifier for candidate PII spans, with calibrated probabilities and per-kind thresholds.

The model is a few small arrays, so it is serialized with the task that generates candidates, avoiding a shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from boxmart.llm.pii.candidates import (
    FEATURE_BINS,
    PII_KINDS,
    Span,
    features,
    find_candidate_spans,
)
from boxmart.llm.tasks import map_rows

_TREE_DEPTH = 5
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of oblivious trees: all nodes at a given depth split on the same feature and threshold."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        leaf_indices = (feature_matrix[:, self.columns] > self.cuts) @ (
            1 << np.arange(_TREE_DEPTH)
        )
        return self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(axis=1)


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble with its Platt scaling coefficients and a probability threshold for each PII kind."""

    forest: Forest
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, text: str, spans: list[Span]) -> np.ndarray:
        feature_matrix = _to_feature_matrix([features(text, span) for span in spans])
        return _logistic(
            np.polyval(self.calibration, self.forest.margins(feature_matrix))
        )


def fit_span_model(
    labelled_df: DataFrame,
    max_candidates: int = 50_000,
    n_trees: int = 60,
    min_precision: float = 0.97,
) -> SpanModel:
    """Train a span classifier on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    Spark extracts candidate spans and their features from all rows, then collects at most ``max_candidates``, sampled
    by text hash. A third of the texts are held out to calibrate the margins with Platt scaling and to tune the
    thresholds: each kind gets the lowest threshold, starting at 0.5, that achieves ``min_precision``.
    """
    features_df = map_rows(
        labelled_df,
        _extract_candidate_features,
        "draw long, kind string, features binary, truth boolean",
    )
    sample = features_df.orderBy(*features_df.columns).limit(max_candidates).toArrow()
    labels, kinds, held_out = (
        sample["truth"].to_numpy(),
        sample["kind"].to_numpy(),
        sample["draw"].to_numpy() % 3 == 0,
    )
    if held_out.all() or not held_out.any():
        raise ValueError(
            "the labelled texts hold too few candidate spans to learn from"
        )
    feature_matrix = _to_feature_matrix(sample["features"].to_pylist())
    forest = _fit_boosted_trees(feature_matrix[~held_out], labels[~held_out], n_trees)

    margins, labels, kinds = (
        forest.margins(feature_matrix[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = _fit_platt_scaling(margins, labels)
    probs = _logistic(np.polyval(calibration, margins))
    thresholds = {
        kind: _find_precision_threshold(
            probs[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return SpanModel(forest, calibration, thresholds)


def _extract_candidate_features(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        text = row["text"] or ""
        true_spans = {Span(**span) for span in row["spans"] or ()}
        text_hash = zlib.crc32(text.encode())
        for span in find_candidate_spans(text):
            yield {
                "draw": text_hash,
                "kind": span.kind,
                "features": features(text, span),
                "truth": span in true_spans,
            }


def _to_feature_matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_boosted_trees(
    feature_matrix: np.ndarray, labels: np.ndarray, n_trees: int
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    n_features = feature_matrix.shape[1]
    bin_indices = feature_matrix + np.arange(n_features) * FEATURE_BINS
    margins, trees = np.zeros(len(feature_matrix)), []
    for _ in range(n_trees):
        probs = _logistic(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        leaf_indices, splits = np.zeros(len(feature_matrix), np.int64), []
        for level in range(_TREE_DEPTH):
            shape = (1 << level, n_features, FEATURE_BINS)
            hist_indices = (
                bin_indices + leaf_indices[:, None] * (n_features * FEATURE_BINS)
            ).ravel()
            residual_sum, hessian_sum = (
                np.bincount(hist_indices, np.repeat(values, n_features), np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gains = residual_sum**2 / (hessian_sum + _L2_PENALTY) + (
                residual_sum[..., -1:] - residual_sum
            ) ** 2 / (hessian_sum[..., -1:] - hessian_sum + _L2_PENALTY)
            split_feature, split_bin = divmod(gains.sum(axis=0).argmax(), FEATURE_BINS)
            leaf_indices += (feature_matrix[:, split_feature] > split_bin) * (
                1 << level
            )
            splits.append((split_feature, split_bin))
        residual_sum, hessian_sum = (
            np.bincount(leaf_indices, values, 1 << _TREE_DEPTH)
            for values in (residuals, hessians)
        )
        leaf_values = _LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += leaf_values[leaf_indices]
        trees.append((*zip(*splits), leaf_values))
    return Forest(*map(np.array, zip(*trees)))


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of labels on margins with Newton's method and return its slope and intercept."""
    design_matrix = np.vander(margins, 2)
    coefs = np.zeros(2)
    for _ in range(25):
        probs = _logistic(design_matrix @ coefs)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + _L2_PENALTY * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - _L2_PENALTY * coefs
        )
    return coefs


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(0.5, 1, 0.01):
        accepted_labels = labels[probs >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return 1.0
