"""A NumPy language classifier: averaged hashed subword embeddings and a linear softmax layer (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keepwell.llm.arrays import lengths_to_offsets, concat_ranges
from keepwell.llm.words import SPACE, normalize_texts

UNDETERMINED = "und"
# Words consist of Unicode letters and marks. Subwords are character 1- to 4-grams, including word boundaries.
WORD_CATEGORIES, LONGEST_SUBWORD = "LM", 4
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Embeddings are quantized to integers of magnitude up to QUANTUM and summed BLOCK characters at a time to prevent
# overflow. Integer sums are exact, so a score does not depend on the other texts in the batch.
QUANTUM, BLOCK = 8_000, 1 << 13
BATCH, WINDOW = 64, 48
CALIBRATION_WINDOWS = (6, 12, 24, 48, 96, 192)


@dataclass(frozen=True)
class LanguageParams:
    """Training and calibration parameters for the classifier.

    The sample consists of full texts, roughly balanced across languages and capped at ``max_examples`` texts and
    ``max_characters`` in total. Every fifth text is held out for calibration. A text is rejected if its calibrated
    probability is below ``min_confidence``. That threshold is lowered if it would reject more than
    ``max_false_rejection`` of the correctly classified calibration texts.
    """

    max_examples: int = 4_000
    max_characters: int = 6_000_000
    bucket_bits: int = 17
    dimensions: int = 16
    steps_per_language: int = 150
    learning_rate: float = 0.5
    min_confidence: float = 0.6
    max_false_rejection: float = 0.002
    seed: int = 42


class NormalizedTexts(NamedTuple):
    """Normalized texts, stored as a flat array of code points with row offsets."""

    codes: np.ndarray
    bounds: np.ndarray

    def windows(
        self, rows: np.ndarray, width: int, rng: np.random.Generator
    ) -> NormalizedTexts:
        """Sample a random window of ``width`` characters from each given row and return it as a separate text."""
        lengths = np.diff(self.bounds)[rows]
        widths = np.minimum(lengths, width + 2)
        codes = self.codes[
            concat_ranges(
                self.bounds[rows] + rng.integers(lengths - widths + 1), widths
            )
        ]
        bounds = lengths_to_offsets(widths)
        codes[bounds[:-1]] = codes[bounds[1:] - 1] = SPACE
        return NormalizedTexts(codes, bounds)


def subword_buckets(codes: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket for each subword length and start position, or 0 if not within a single word."""
    padded = np.append(codes, np.full(LONGEST_SUBWORD, SPACE, np.uint32))
    shifted = [padded[shift : shift + len(codes)] for shift in range(LONGEST_SUBWORD)]
    first, second, third = (characters != SPACE for characters in shifted[:3])
    buckets = np.empty((LONGEST_SUBWORD, len(codes)), np.intp)
    hashes = np.zeros(len(codes), np.uint32)
    for length, within_word in enumerate(
        (first, first | second, second, second & third)
    ):
        hashes = (hashes ^ shifted[length]) * HASH_MULTIPLIER
        buckets[length] = ((hashes >> (32 - bucket_bits)) + 1) * within_word
    return buckets


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class LanguageModel(NamedTuple):
    """A trained classifier. The logits of a text with n subwords are scaled by ``sharpness * n / (n + doubt)``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    doubt: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count for each full text."""
        codes, bounds = texts
        bucket_bits = len(self.embeddings).bit_length() - 1
        sums = np.zeros((len(bounds) - 1, len(self.weights)), np.int64)
        counts = np.zeros(len(bounds) - 1, np.int64)
        for start in range(0, len(codes), BLOCK):
            buckets = subword_buckets(
                codes[start : start + BLOCK + LONGEST_SUBWORD], bucket_bits
            )[:, :BLOCK]
            rows = slice(
                bounds.searchsorted(start, "right") - 1,
                bounds.searchsorted(start + buckets.shape[1]),
            )
            row_starts = np.maximum(bounds[rows] - start, 0)
            vectors = self.embeddings.take(buckets, axis=0).sum(axis=0, dtype=np.int16)
            sums[rows] += np.add.reduceat(vectors, row_starts, dtype=np.int32)
            counts[rows] += np.add.reduceat(
                (buckets > 0).sum(axis=0, dtype=np.int8), row_starts, dtype=np.int32
            )
        means = sums / np.maximum(counts, 1)[:, None]
        return np.einsum("td,dl->tl", means, self.weights), counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return softmax(
            logits * (self.sharpness * counts / (counts + self.doubt))[:, None]
        )

    def predict(self, texts: pa.Array) -> dict[str, Any]:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each text."""
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            probs = self.probabilities(
                *self.logits(NormalizedTexts(*normalize_texts(texts, WORD_CATEGORIES)))
            )[has_letters]
            labels[has_letters], scores[has_letters] = np.take(
                self.languages, probs.argmax(axis=1)
            ), probs.max(axis=1)
        return {
            "lang_pred": labels,
            "score": scores,
            "rejected": ~has_letters | (scores < self.threshold),
        }


def fit(
    texts: pa.Array, labels: Sequence[str], params: LanguageParams
) -> LanguageModel:
    """Train on 80% of each language's texts and calibrate on the holdout, or on all texts if the holdout is empty."""
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    if not len(languages):
        return LanguageModel((), np.zeros((0, 0), np.int16), np.zeros((0, 0)))
    is_holdout = np.zeros(len(class_ids), bool)
    for class_id in range(len(languages)):
        is_holdout[np.flatnonzero(class_ids == class_id)[4::5]] = True
    rng = np.random.default_rng(params.seed)
    embeddings, weights = _fit_sgd(
        NormalizedTexts(*normalize_texts(texts.filter(~is_holdout), WORD_CATEGORIES)),
        class_ids[~is_holdout],
        params,
        rng,
    )
    scale = float(np.abs(embeddings).max()) / QUANTUM or 1.0
    model = LanguageModel(
        tuple(languages),
        np.rint(embeddings / scale).astype(np.int16),
        weights.astype(float) * scale,
    )
    is_holdout |= not is_holdout.any()
    return _calibrate(
        model,
        NormalizedTexts(*normalize_texts(texts.filter(is_holdout), WORD_CATEGORIES)),
        class_ids[is_holdout],
        params,
        rng,
    )


def _fit_sgd(
    texts: NormalizedTexts,
    class_ids: np.ndarray,
    params: LanguageParams,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run stochastic gradient descent on random text windows, so the model also handles short texts.

    Embeddings are zero-initialized and there is no bias term, so unseen subwords do not favour any language.
    """
    class_sizes = np.bincount(class_ids)
    rows_by_class = np.argsort(class_ids, kind="stable")
    embeddings = np.zeros(
        ((1 << params.bucket_bits) + 1, params.dimensions), np.float32
    )
    weights = rng.standard_normal((params.dimensions, len(class_sizes)), np.float32)
    for learning_rate in np.linspace(
        params.learning_rate,
        0,
        params.steps_per_language * len(class_sizes),
        False,
        dtype=np.float32,
    ):
        targets = rng.integers(len(class_sizes), size=BATCH)
        rows = rows_by_class[
            lengths_to_offsets(class_sizes)[targets]
            + rng.integers(class_sizes[targets])
        ]
        codes, bounds = texts.windows(rows, WINDOW, rng)
        buckets = subword_buckets(codes, params.bucket_bits)
        counts = np.maximum(
            np.add.reduceat((buckets > 0).sum(axis=0, dtype=np.float32), bounds[:-1]), 1
        )[:, None]
        hidden = (
            np.add.reduceat(embeddings.take(buckets, axis=0).sum(axis=0), bounds[:-1])
            / counts
        )
        errors = softmax(hidden @ weights)
        errors[np.arange(BATCH), targets] -= 1
        embedding_updates = np.repeat(
            learning_rate * errors @ weights.T / counts, np.diff(bounds), axis=0
        ).ravel()
        for ngram_buckets in buckets:
            flat_indices = ngram_buckets[:, None] * params.dimensions + np.arange(
                params.dimensions
            )
            np.subtract.at(
                embeddings.reshape(-1), flat_indices.ravel(), embedding_updates
            )
        embeddings[0] = 0
        weights -= learning_rate * hidden.T @ errors / BATCH
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    texts: NormalizedTexts,
    class_ids: np.ndarray,
    params: LanguageParams,
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search the logit scaling for minimum log loss on full texts and windows, then set the rejection threshold."""
    rows = np.arange(len(class_ids))
    outputs = [
        model.logits(texts),
        *(model.logits(texts.windows(rows, n, rng)) for n in CALIBRATION_WINDOWS),
    ]
    logits, counts = map(np.concatenate, zip(*outputs))
    targets = np.tile(class_ids, len(outputs))
    # Platt's label smoothing keeps the scale finite when every example is classified correctly.
    smoothing = 1 / (len(class_ids) + 2)

    def log_loss(candidate: LanguageModel) -> float:
        nll = -np.log(np.maximum(candidate.probabilities(logits, counts), 1e-300))
        return (1 - smoothing) * nll[
            np.arange(len(targets)), targets
        ].mean() + smoothing * nll.mean()

    grid = product(
        np.geomspace(0.05, 8, 24).tolist(), np.geomspace(1, 512, 10).tolist()
    )
    model = min(
        (model._replace(sharpness=scale, doubt=shrinkage) for scale, shrinkage in grid),
        key=log_loss,
    )
    probs = model.probabilities(*outputs[0])
    correct_scores = np.sort(probs.max(axis=1)[probs.argmax(axis=1) == class_ids])
    threshold = correct_scores[
        int(params.max_false_rejection * len(correct_scores)) :
    ].min(initial=params.min_confidence)
    return model._replace(threshold=float(threshold))
