"""Multiple-instance toxicity classifier that learns sentence scores from document labels.

Each sentence is scored by a logistic model over its cues, which are word and stem features. A
document is toxic if any sentence is, so its score is the noisy-OR of its sentence scores (Viola et
al., 2005). A leak term covers toxicity that the cues do not explain. Training maximises the
likelihood of the document labels, and the sentence scores then locate the toxic content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays, frames, text
from tickmart.llm.subwords import FeatureLists, Tokens

# Cues are word prefixes, from three letters up to the full word unless it is very long.
_CUE_LENGTHS = (4, 16)
# A sentence ends at a line break, or at terminal punctuation with optional closing quotes.
_SENTENCE_END = r"""\n$|[.!?]["')\]]*\s$"""
# A cue must be overrepresented in toxic texts with at least this G statistic.
_MIN_G_STATISTIC = 8.0
_INITIAL_BIAS = -7.0
_PENALTY = 0.4
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model holding the sorted hashes of the ``cues`` and their ``weights``.

    Weights are non-negative, so benign words cannot offset toxic ones. A sentence without cues
    scores zero, so length alone cannot make a document toxic.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def score(self, text_col: Column | str) -> Column:
        """Return the probability that each text is toxic, independently of other rows.

        Texts without cues, including null and empty ones, get the leak probability. Every text
        scores 0 if the training data had no toxic examples.
        """
        return text.per_text(self.predict, "double", text_col)

    def locate(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the sentences whose toxicity probability is at least ``threshold``.

        Output columns are ``doc_id``, ``start`` (0-based UTF-8 byte offset), ``sentence`` and
        ``score``. Rows are processed independently, so null and duplicate ids pass through. Null
        texts, empty texts and empty inputs produce no rows. Other columns are ignored.
        """

        def find_toxic_sentences(texts: pa.Array) -> pa.Array:
            sentences = _Sentences(texts)
            probabilities = -np.expm1(-self._hazards(sentences))
            toxic_idx = np.flatnonzero(probabilities >= threshold)
            data, text_starts = arrays.from_binary(texts)
            starts = sentences.byte_offsets()
            fields = {
                "start": starts[toxic_idx]
                - text_starts[
                    arrays.offsets_to_group_ids(sentences.offsets)[toxic_idx]
                ],
                "sentence": arrays.to_binary(data, starts).take(toxic_idx),
                "score": probabilities[toxic_idx],
            }
            entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            return arrays.to_lists(
                entries, np.searchsorted(toxic_idx, sentences.offsets)
            )

        schema = "array<struct<start: long, sentence: binary, score: double>>"
        exploded = F.inline_outer(text.per_text(find_toxic_sentences, schema, "text"))
        toxic_sentences = (
            text.select_id_and_text(docs)
            .select("doc_id", exploded)
            .dropna(subset="start")
        )
        return toxic_sentences.withColumn("sentence", F.col("sentence").cast("string"))

    def predict(self, texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        hazards = arrays.group_sums(self._hazards(sentences), sentences.offsets)
        return pa.array(-np.expm1(-self.leak - hazards))

    def _hazards(self, sentences: _Sentences) -> np.ndarray:
        """Return -log P(non-toxic) for each sentence. These terms are additive under noisy-OR."""
        sentence_idx, cue_idx = sentences.matches(self.cues)
        weight_sums = np.bincount(
            sentence_idx, self.weights[cue_idx], sentences.offsets[-1]
        )
        return np.where(weight_sums > 0, np.logaddexp(0, self.bias + weight_sums), 0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6_000,
    max_bytes: int = 16 << 20,
    max_cues: int = 20_000,
    steps: int = 300,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a non-null ``toxic`` (0 or 1) in ``labels``.

    Uses a class-balanced sample of whole texts, capped at ``max_rows`` and ``max_bytes``, and
    reweights it to the true class proportions.
    """
    boolean_labels = labels.select("doc_id", F.col("toxic").cast("boolean"))
    sample = frames.collect_labelled_sample(
        docs, boolean_labels, "toxic", max_rows, max_bytes
    )
    return fit_sample(sample, max_cues, steps)


def fit_sample(
    sample: frames.LabelledSample, max_cues: int, steps: int
) -> ToxicityModel:
    is_toxic = np.array(sample.labels, bool)[sample.classes]
    if not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), _INITIAL_BIAS, 0.0)
    sample_weights = (
        sample.shares[sample.classes] / np.bincount(sample.classes)[sample.classes]
    )
    labelled = pa.record_batch({"text": sample.texts, "toxic": is_toxic})
    cues, g_stats = _select_candidate_cues(labelled, max_cues)
    features = _SentenceFeatures.of(labelled, cues, sample_weights * len(is_toxic))
    # Apply a stronger L1 penalty to cues with a lower G statistic.
    weights, bias, leak = features.fit(
        _PENALTY * np.sqrt(_MIN_G_STATISTIC / g_stats), steps
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias, leak)


class _Sentences:
    """Sentence segmentation of a batch of texts. ``offsets`` delimits each text's sentences."""

    def __init__(self, texts: pa.Array):
        self.tokens = tokens = Tokens(texts)
        ends_sentence = pc.match_substring_regex(tokens.distinct, _SENTENCE_END)
        is_boundary = np.append(
            True, ends_sentence.to_numpy(zero_copy_only=False)[tokens.codes]
        )
        is_boundary[tokens.offsets] = True
        self._first_tokens = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(self._first_tokens, tokens.offsets)

    def byte_offsets(self) -> np.ndarray:
        token_lengths = pc.binary_length(self.tokens.distinct).to_numpy()
        return arrays.counts_to_offsets(token_lengths[self.tokens.codes])[
            self._first_tokens
        ]

    def stems(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return self.tokens.subwords(*_CUE_LENGTHS, prefixes_only=True)

    def matches(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches as two parallel arrays."""
        lookups = (
            (token_idx, arrays.find(cues, hashes)) for token_idx, hashes in self.stems()
        )
        token_cues = FeatureLists(
            self.tokens,
            (
                (token_idx[cue_idx >= 0], cue_idx[cue_idx >= 0])
                for token_idx, cue_idx in lookups
            ),
        )
        match_positions = np.flatnonzero(token_cues.counts[self.tokens.codes])
        codes = self.tokens.codes[match_positions]
        sentence_idx = np.searchsorted(self._first_tokens, match_positions, "right") - 1
        pairs = np.unique(
            np.repeat(sentence_idx, token_cues.counts[codes]) * len(cues)
            + token_cues.of(codes)
        )
        return np.divmod(pairs, max(len(cues), 1))


def _count_stems(chunk: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each length's distinct stems with their toxic and non-toxic document frequencies."""
    sentences = _Sentences(chunk["text"])
    num_docs = len(chunk)
    tokens = sentences.tokens
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
    pairs = _distinct(
        tokens.codes.astype(np.int64) * num_docs
        + arrays.offsets_to_group_ids(tokens.offsets)
    )
    codes, token_doc_idx = np.divmod(pairs, num_docs)
    for token_idx, hashes in sentences.stems():
        stems, inverse = np.unique(hashes, return_inverse=True)
        token_stems = FeatureLists(tokens, [(token_idx, inverse)])
        pairs = _distinct(
            token_stems.of(codes) * num_docs
            + np.repeat(token_doc_idx, token_stems.counts[codes])
        )
        stem_idx, doc_idx = np.divmod(pairs, num_docs)
        yield stems, _sum_by_class(
            stem_idx, [is_toxic[doc_idx], ~is_toxic[doc_idx]], len(stems)
        )


def _sum_by_class(
    indices: np.ndarray, values_by_class: Iterable[np.ndarray], size: int
) -> np.ndarray:
    return np.array(
        [np.bincount(indices, values, size) for values in values_by_class], np.int32
    )


def _select_candidate_cues(
    labelled: pa.RecordBatch, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stems most significantly overrepresented in toxic texts and their G statistics."""
    counts_by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for chunk in text.iter_chunks([labelled]):
        for length_idx, (stems, doc_freqs) in enumerate(_count_stems(chunk)):
            prev_stems, prev_freqs = counts_by_length.get(
                length_idx, (stems[:0], doc_freqs[:, :0])
            )
            stems, inverse = np.unique(
                np.append(prev_stems, stems), return_inverse=True
            )
            counts_by_length[length_idx] = stems, _sum_by_class(
                inverse, np.hstack([prev_freqs, doc_freqs]), len(stems)
            )

    num_docs, candidates = len(labelled), []
    class_sizes = np.array(
        [[labelled["toxic"].true_count], [labelled["toxic"].false_count]]
    )
    for stems, doc_freqs in counts_by_length.values():
        expected = doc_freqs.sum(axis=0) * class_sizes / num_docs
        g_stats = _deviance(doc_freqs, expected) + _deviance(
            class_sizes - doc_freqs, class_sizes - expected
        )
        is_candidate = (doc_freqs[0] > expected[0]) & (g_stats >= _MIN_G_STATISTIC)
        candidates.append((stems[is_candidate], g_stats[is_candidate]))
    stems, g_stats = map(np.concatenate, zip(*candidates, strict=True))
    top_idx = np.argsort(-g_stats, kind="stable")[:max_cues]
    top_idx = top_idx[np.argsort(stems[top_idx])]
    return stems[top_idx], g_stats[top_idx]


@dataclass(frozen=True)
class _SentenceFeatures:
    """A sparse sentence-by-cue matrix with document indices, labels and sample weights."""

    rows: np.ndarray
    columns: np.ndarray
    documents: np.ndarray
    toxic: np.ndarray
    importance: np.ndarray

    @classmethod
    def of(
        cls, labelled: pa.RecordBatch, cues: np.ndarray, sample_weights: np.ndarray
    ) -> _SentenceFeatures:
        """Build the feature matrix from the sentences that contain at least one cue."""
        parts, row_offset, doc_offset = [], 0, 0
        for chunk in text.iter_chunks([labelled]):
            sentences = _Sentences(chunk["text"])
            rows, columns = sentences.matches(cues)
            sentence_idx, rows = np.unique(rows, return_inverse=True)
            doc_idx = arrays.offsets_to_group_ids(sentences.offsets)[sentence_idx]
            parts.append((row_offset + rows, columns, doc_offset + doc_idx))
            row_offset = row_offset + len(sentence_idx)
            doc_offset = doc_offset + len(chunk)
        is_toxic = labelled["toxic"].to_numpy(zero_copy_only=False)
        return cls(
            *map(np.concatenate, zip(*parts, strict=True)), is_toxic, sample_weights
        )

    def fit(self, penalties: np.ndarray, steps: int) -> tuple[np.ndarray, float, float]:
        """Fit the weights, bias and leak with projected Adam on the L1-penalised log-likelihood."""
        params = np.append(np.full(len(penalties), 0.5), [_INITIAL_BIAS, -3.0])
        first_moment, second_moment = np.zeros((2, len(params)))
        for step in range(1, steps + 1):
            gradient = self._gradient(params)
            gradient[:-2] += penalties
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            params -= (
                _LEARNING_RATE
                * first_moment
                / (1 - 0.9**step)
                / np.sqrt(second_moment / (1 - 0.99**step) + 1e-12)
            )
            params[:-2] = np.maximum(params[:-2], 0)
        return params[:-2], float(params[-2]), float(np.exp(params[-1]))

    def _gradient(self, params: np.ndarray) -> np.ndarray:
        weights = params[:-2]
        bias = params[-2]
        leak = np.exp(params[-1])
        logits = bias + np.bincount(
            self.rows, weights[self.columns], len(self.documents)
        )
        hazards = np.logaddexp(0, logits)
        doc_hazards = leak + np.bincount(self.documents, hazards, len(self.toxic))
        hazard_grad = self.importance * np.where(
            self.toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1
        )
        logit_grad = hazard_grad[self.documents] * -np.expm1(-hazards)
        weight_grad = np.bincount(self.columns, logit_grad[self.rows], len(weights))
        return np.append(weight_grad, [logit_grad.sum(), hazard_grad.sum() * leak])


def _deviance(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    ratio = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    return 2 * (observed * np.log(ratio)).sum(axis=0)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[arrays.runs(values)[:-1]]
