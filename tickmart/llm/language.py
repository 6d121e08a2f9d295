"""Language identification using averaged, hashed subword embeddings (Joulin et al., 2017).

Each text is represented by the mean of its character n-gram embeddings and classified by a linear
softmax layer. Both are trained with stochastic gradient descent. A holdout set is then used to
calibrate the probabilities and the n-gram coverage threshold for rejecting unfamiliar text.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickmart.llm import arrays, frames, text
from tickmart.llm.subwords import FeatureLists, Tokens

UNDETERMINED = "und"

_NGRAM_RANGE = (1, 4)
# Train on spans of up to this many tokens so the model also performs well on short texts.
_MAX_SPAN_LENGTH = 48
_BATCH_SIZE = 32
_LEARNING_RATE = 0.5
_CALIBRATION_EVERY = 5
_CALIBRATION_SPANS = 2_048
# Reject texts whose n-gram coverage is below this fraction of the holdout set's 1st percentile.
_FAMILIARITY_MARGIN = 0.6


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed character n-grams.

    ``embeddings`` has one column per hash bucket, and ``output`` has one row per language.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    log_prior: np.ndarray
    min_confidence: float
    sharpness: float = 1.0
    half_evidence: float = 0.0
    min_familiarity: float = 0.0

    def identify(self, texts: Column | str) -> Column:
        """Return a struct of ``lang``, its calibrated probability ``score``, and ``rejected``.

        Each prediction depends only on that row's full text. A text is rejected if its score is
        below ``min_confidence`` or too few of its n-grams were seen in training (e.g. an unknown
        script). ``lang`` still holds the top prediction, with ties broken alphabetically. A text
        that is null or has no letters is rejected as ``und`` with score 0. A model with no
        training data predicts ``und`` for every text and rejects only those without letters.
        """
        return text.per_text(
            self.predict, "lang string, score double, rejected boolean", texts
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens(texts)
        rejected = tokens.per_text(tokens.letters) == 0
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            logits, ngram_counts, coverage = self._measure(tokens)
            probs = self._chances(logits, ngram_counts)
            predictions = np.where(rejected, -1, probs.argmax(axis=1))
            scores = np.where(rejected, 0.0, probs.max(axis=1))
            rejected |= (scores < self.min_confidence) | (
                coverage < self.min_familiarity
            )
        labels = pa.array(
            np.array([*self.languages, UNDETERMINED], object)[predictions], pa.string()
        )
        return pa.StructArray.from_arrays(
            [labels, scores, rejected], ["lang", "score", "rejected"]
        )

    def _measure(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, n-gram count and fraction of n-grams seen in training."""
        sums = np.zeros((len(self.embeddings) + 2, len(tokens.distinct)))
        for token_ids, hashes in tokens.subwords(*_NGRAM_RANGE):
            buckets = _hashes_to_buckets(hashes, len(self.seen))
            sums[-1] += np.bincount(token_ids, minlength=sums.shape[1])
            for total, weights in zip(sums, [*self.embeddings, self.seen]):
                total += np.bincount(token_ids, weights[buckets], len(total))
        *hidden, seen_counts, ngram_counts = (tokens.per_text(total) for total in sums)
        divisor = np.maximum(ngram_counts, 1)
        return (
            (self.output @ np.array(hidden) / divisor).T,
            ngram_counts,
            seen_counts / divisor,
        )

    def _chances(self, logits: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        """Convert logits to calibrated probabilities using temperature scaling.

        Mean pooling discards text length, so the temperature decreases as the n-gram count grows.
        """
        scale = (
            self.sharpness
            * (ngram_counts + 1)
            / (ngram_counts + 1 + self.half_evidence)
        )
        return _softmax(logits * scale[:, None] + self.log_prior)


def fit_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 4_000,
    max_bytes: int = 6 << 20,
    buckets: int = 1 << 18,
    dimensions: int = 16,
    steps: int = 1_000,
    min_confidence: float = 0.5,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null ``lang``.

    Training runs ``steps`` mini-batches on a sample of full texts, balanced across languages and
    capped at ``max_rows`` and ``max_bytes``. Increase these as the number of languages grows. One
    fifth of the sample is held out for calibration.
    """
    sample = frames.collect_labelled_sample(docs, docs, "lang", max_rows, max_bytes)
    return fit_sample(sample, buckets, dimensions, steps, min_confidence)


def fit_sample(
    sample: frames.LabelledSample,
    n_buckets: int,
    dimensions: int,
    steps: int,
    min_confidence: float,
) -> LanguageModel:
    rng = np.random.default_rng(0)
    label_ids, classes = np.unique(sample.classes, return_inverse=True)
    languages = [str(sample.labels[i]) for i in label_ids]
    priors = sample.shares[label_ids]
    embeddings = (
        rng.uniform(-1, 1, (n_buckets, dimensions)).astype(np.float32) / dimensions
    )
    output = np.zeros((len(languages), dimensions), np.float32)
    seen = np.zeros(n_buckets, bool)

    is_holdout = np.zeros(len(classes), bool)
    for class_id in range(len(languages)):
        rows = np.flatnonzero(classes == class_id)
        is_holdout[rows[_CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY]] = True
    if languages:
        sampler = _SpanSampler(
            sample.texts.filter(~is_holdout), classes[~is_holdout], n_buckets
        )
        seen[sampler.lists.features] = True
        for step in range(steps):
            learning_rate = _LEARNING_RATE * (1 - step / steps)
            _apply_gradient_step(
                embeddings, output, *sampler.draw(rng, _BATCH_SIZE), learning_rate
            )

    embeddings = (embeddings * seen[:, None]).T
    if len(languages) < dimensions:
        # The model is linear, so inference can average precomputed per-n-gram logits instead.
        embeddings = output @ embeddings
        output = np.eye(len(languages))
    model = LanguageModel(
        languages,
        np.ascontiguousarray(embeddings),
        output,
        seen,
        np.log(priors),
        min_confidence,
    )
    if not is_holdout.any():
        return model
    return _calibrate_temperatures(
        model,
        _SpanSampler(sample.texts.filter(is_holdout), classes[is_holdout], n_buckets),
    )


class _SpanSampler:
    """Sample random token spans from labelled texts."""

    def __init__(self, texts: pa.Array, classes: np.ndarray, n_buckets: int):
        self.tokens, self.classes = Tokens(texts), classes
        ngrams = self.tokens.subwords(*_NGRAM_RANGE)
        self.lists = FeatureLists(
            self.tokens,
            (
                (token_ids, _hashes_to_buckets(hashes, n_buckets))
                for token_ids, hashes in ngrams
            ),
        )

    def draw(self, rng: np.random.Generator, count: int) -> tuple[np.ndarray, ...]:
        """Sample ``count`` spans and return their n-gram buckets, per-span offsets and classes."""
        rows = rng.integers(len(self.classes), size=count)
        starts = self.tokens.offsets[rows]
        sizes = np.diff(self.tokens.offsets)[rows]
        lengths = np.minimum(
            (_MAX_SPAN_LENGTH ** rng.random(count)).astype(np.int64), sizes
        )
        token_ids = self.tokens.codes[
            arrays.concat_ranges(starts + rng.integers(sizes - lengths + 1), lengths)
        ]
        offsets = arrays.counts_to_offsets(self.lists.counts[token_ids])[
            arrays.counts_to_offsets(lengths)
        ]
        return self.lists.of(token_ids), offsets, self.classes[rows]


def _apply_gradient_step(
    embeddings: np.ndarray,
    output: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    classes: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one in-place SGD update for the cross-entropy loss of a batch of spans."""
    active_buckets, columns = np.unique(buckets, return_inverse=True)
    pooling = np.zeros((len(classes), len(active_buckets)), np.float32)
    np.add.at(
        pooling.ravel(),
        arrays.offsets_to_group_ids(offsets) * len(active_buckets) + columns,
        np.float32(1),
    )
    pooling /= np.maximum(np.diff(offsets), 1)[:, None]
    hidden = pooling @ embeddings[active_buckets]
    grad_logits = _softmax(hidden @ output.T)
    grad_logits[np.arange(len(classes)), classes] -= 1
    embeddings[active_buckets] -= learning_rate * pooling.T @ (grad_logits @ output)
    output -= learning_rate / len(classes) * grad_logits.T @ hidden


def _calibrate_temperatures(
    model: LanguageModel, holdout: _SpanSampler
) -> LanguageModel:
    """Grid-search the temperature parameters to minimise log loss on holdout texts and spans.

    Also sets the minimum n-gram coverage from the holdout texts.
    """
    doc_logits, doc_ngram_counts, coverage = model._measure(holdout.tokens)
    buckets, offsets, span_classes = holdout.draw(
        np.random.default_rng(1), _CALIBRATION_SPANS
    )
    sums = arrays.group_sums(model.embeddings[:, buckets], offsets)
    logits = np.vstack(
        [doc_logits, (model.output @ sums / np.maximum(np.diff(offsets), 1)).T]
    )
    ngram_counts = np.append(doc_ngram_counts, np.diff(offsets))
    classes = np.append(holdout.classes, span_classes)
    weights = np.exp(model.log_prior)[classes] / np.bincount(classes)[classes]
    # Label smoothing keeps the fit finite when no holdout text is misclassified (Platt, 1999).
    smoothing = 1 / (len(holdout.classes) + 2)
    targets = (1 - smoothing) * np.eye(len(model.languages))[classes] + smoothing / len(
        model.languages
    )

    def compute_loss(candidate: LanguageModel) -> float:
        probs = candidate._chances(logits, ngram_counts)
        return -weights @ (targets * np.log(probs + 1e-300)).sum(axis=1)

    grid = itertools.product(np.geomspace(0.25, 8, 16), (0, 4, 8, 16, 32, 64, 128, 256))
    best_model = min(
        (replace(model, sharpness=s, half_evidence=h) for s, h in grid),
        key=compute_loss,
    )
    valid_coverage = coverage[doc_ngram_counts > 0]
    coverage_p1 = np.quantile(valid_coverage, 0.01) if len(valid_coverage) else 0.0
    return replace(best_model, min_familiarity=_FAMILIARITY_MARGIN * coverage_p1)


def _hashes_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
