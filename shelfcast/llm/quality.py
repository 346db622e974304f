"""A text quality classifier that compares compression under two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. The bytes saved by the good dictionary, per
byte of text, are calibrated to a probability by logistic regression on out-of-fold texts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.execution import map_texts, encode_utf8
from shelfcast.llm.selection import sample_training_texts

# Compress blocks independently, or a long text would match against itself, not the dictionary.
_BLOCK_BYTES = 128
_COMPRESSION_LEVEL = 3

# Cap the training blocks per text, so that a few long texts can't dominate a dictionary.
_BLOCKS_PER_TEXT = 4

# Savings are noisy for short texts. At this length, savings and shortness each get half weight.
_SHORT_BYTES = 64
_FOLDS = 4
_RIDGE_PENALTY = 1e-5
_NEWTON_STEPS = 50


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split ``text`` into evenly sized blocks."""
    count = math.ceil(len(text) / _BLOCK_BYTES)
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw sample blocks if there are too few texts."""
    samples = []
    for blocks in map(_split_into_blocks, texts):
        samples += blocks[:: math.ceil(len(blocks) / _BLOCKS_PER_TEXT)]
    try:
        dictionary = zstandard.train_dictionary(
            size, samples, k=50, d=8, level=_COMPRESSION_LEVEL, dict_id=1
        )
    except zstandard.ZstdError:
        return b" ".join([b"", *samples])[:size]
    return dictionary.as_bytes()


@dataclass(frozen=True)
class _Dictionaries:
    bad: bytes
    good: bytes

    @classmethod
    def train(
        cls, texts: np.ndarray, labels: np.ndarray, max_size: int
    ) -> "_Dictionaries":
        """Train both dictionaries with the same size, capped at what the smaller class can fill."""
        texts_by_class = [texts[labels == label] for label in (0, 1)]
        size = min(
            max_size,
            max(1, min(map(len, texts_by_class))) * _BLOCKS_PER_TEXT * _BLOCK_BYTES,
        )
        return cls(
            *(_train_dictionary(class_texts, size) for class_texts in texts_by_class)
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = map(zstandard.ZstdCompressionDict, (self.bad, self.good))
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, data, write_dict_id=False)
            for data in dictionaries
        ]

    def evidence(self, text: bytes) -> tuple[float, float, float]:
        """Return the features: intercept, the good dictionary's savings per byte, and shortness."""
        bad, good = self._compressors
        bytes_saved = sum(
            len(bad.compress(block)) - len(good.compress(block))
            for block in _split_into_blocks(text)
        )
        return (
            1.0,
            bytes_saved / (len(text) + _SHORT_BYTES),
            _SHORT_BYTES / (len(text) + _SHORT_BYTES),
        )


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(
    features: np.ndarray, labels: np.ndarray, class_counts: Mapping[int, int]
) -> np.ndarray:
    """Fit logistic weights to Platt's smoothed targets, which keep them finite on separable data.

    Samples are reweighted to match the class proportions in ``class_counts``.
    """
    sample_counts = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, 1 - 1 / (sample_counts[1] + 2), 1 / (sample_counts[0] + 2)
    )
    sample_weights = (
        np.array([class_counts[label] for label in labels]) / sample_counts[labels]
    )
    sample_weights /= sample_weights.mean()

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + _RIDGE_PENALTY * (weights @ weights) / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + _RIDGE_PENALTY * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        newton_step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        while loss(weights - newton_step) > loss(weights):
            newton_step /= 2
        weights -= newton_step
    return weights


def _fit(
    sample: pa.Table, dictionary_bytes: int, class_counts: Mapping[int, int]
) -> pa.Table:
    """Train dictionaries on the full sample and calibrate on out-of-fold features."""
    # Deduplicate first: a duplicate in another fold would leak into training and bias calibration.
    sample = sample.group_by(["label", "text"]).aggregate([("draw", "min")])
    sample = sample.sort_by([("label", "ascending"), ("draw_min", "ascending")])
    texts = sample["text"].to_numpy()
    labels = sample["label"].to_numpy()
    folds = np.arange(len(texts)) % _FOLDS
    features = np.zeros((len(texts), 3))
    for fold in np.unique(folds):
        fold_dicts = _Dictionaries.train(
            texts[folds != fold], labels[folds != fold], dictionary_bytes
        )
        features[folds == fold] = [
            fold_dicts.evidence(text) for text in texts[folds == fold]
        ]
    if labels.min() == labels.max():
        features[:, 1:] = 0
    final_dicts = _Dictionaries.train(texts, labels, dictionary_bytes)
    weights = _calibrate(features, labels, class_counts).tolist()
    return pa.table(
        {"bad": [final_dicts.bad], "good": [final_dicts.good], "weights": [weights]}
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: two dictionaries and the weights that map their features to log odds."""

    dictionaries: _Dictionaries
    weights: tuple[float, ...]

    def _score(self, text: bytes) -> float:
        return float(_sigmoid(np.dot(self.weights, self.dictionaries.evidence(text))))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good.

        Null and empty texts are scored as very short texts.
        """
        return map_texts(self._score, encode_utf8(text), "double")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    dictionary_bytes: int = 110 << 10,
    max_docs: int = 4000,
    max_bytes: int = 24 << 20,
) -> QualityClassifier:
    """Fit a classifier on the ``docs`` that ``labels`` marks as good (1) or bad (0).

    A single task fits the model on a random sample of at most ``max_docs`` texts and ``max_bytes``,
    half for each class, and calibrates it to the class proportions across all labels. Other label
    values, null labels and empty texts are ignored. With only one class, every text scores the
    smoothed class prior; with no training data, every text scores 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), encode_utf8(text_col).alias("text"))
    doc_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    doc_labels = doc_labels.where("label IN (0, 1)")
    sample = sample_training_texts(texts, doc_labels, max_docs // 2, max_bytes // 2)
    class_counts = dict(doc_labels.groupBy("label").count().collect())

    def fit(table: pa.Table) -> pa.Table:
        return _fit(table, dictionary_bytes, class_counts)

    schema = "bad binary, good binary, weights array<double>"
    model_rows = sample.groupBy().applyInArrow(fit, schema).collect()
    bad_dict, good_dict, weights = (
        model_rows[0] if model_rows else (b"", b"", (0.0, 0.0, 0.0))
    )
    return QualityClassifier(
        _Dictionaries(bytes(bad_dict), bytes(good_dict)), tuple(weights)
    )
