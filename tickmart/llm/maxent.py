"""A hashed maximum-entropy language model with a class-factored softmax.

    P(word | history) = P(class | history) P(slot | class, history) P(word | class, slot)

The first two factors are softmaxes over the summed weights of hashed n-gram and skip-gram features
(Goodman, 2001; Mikolov et al., 2011). A (class, slot) pair is a cell. The most frequent words get
dedicated cells. All others share cells by suffix hash, with add-one smoothed counts giving the
probability within a cell. The weight matrix has a fixed size. The counts cover the full
vocabulary and stay distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays, frames, text
from tickmart.operators.lookup import LookupTable
from tickmart.sources.workspace import materialize

# Lookback distances for each feature template: a bigram, a trigram and two skip-grams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))

# Number of classes, and of slots per class. A token's low bits encode its suffix bucket.
WIDTH = 32
_SUFFIX_CELLS = 512
_WORD_CELLS = WIDTH * WIDTH - _SUFFIX_CELLS
_SUFFIX_BYTES = 3
_END_TOKEN = 0
_START_OF_TEXT = WIDTH * WIDTH

_BATCH_SIZE = 2_048
_BLOCK_ROWS = 1_024
_FAN_IN = 128
_MAX_LOGIT = 80.0


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes, with an end token after each text, and per-text offsets."""
    words = text.Words(texts)
    suffix_buckets = words.endings(_SUFFIX_BYTES) * arrays.GOLDEN_GAMMA >> (
        65 - _SUFFIX_CELLS.bit_length()
    )
    tokens = (words.hashes() * np.uint64(_SUFFIX_CELLS) + suffix_buckets).view(np.int64)
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(tokens, words.offsets[1:], _END_TOKEN), offsets


@dataclass(frozen=True)
class Network:
    """Model state replicated to every task. Its size depends only on the hyperparameters.

    ``frequent`` holds the most frequent tokens, sorted by descending ``counts``. ``mass`` is each
    cell's prior probability. ``weights`` has one row per hashed feature and one column per
    outcome, and ``hits`` counts the training tokens that have updated each row.
    """

    templates: Sequence[Sequence[int]]
    frequent: np.ndarray
    counts: np.ndarray
    mass: np.ndarray
    weights: np.ndarray
    hits: np.ndarray

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each chunk with its tokens, offsets, frequency ranks (-1 if rare) and cells."""
        index = pd.Index(self.frequent)
        for chunk in text.iter_chunks(batches):
            tokens, offsets = tokenize(chunk["text"])
            ranks = index.get_indexer(tokens)
            has_word_cell = (ranks >= 0) & (ranks < _WORD_CELLS)
            cells = np.where(
                has_word_cell, ranks, _WORD_CELLS + (tokens & _SUFFIX_CELLS - 1)
            )
            yield chunk, tokens, offsets, ranks, cells

    def cell_log_chances(self, cells: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token's cell given the preceding tokens."""
        log_probs = np.zeros(len(cells))
        for batch, rows, biases, labels in self._decisions(cells, offsets):
            exp_logits, totals = self._odds(rows, biases)
            log_probs[batch] += np.log(
                exp_logits[np.arange(len(labels)), labels]
            ) - np.log(totals)
        return log_probs

    def descend(self, cells: np.ndarray, offsets: np.ndarray, rate: float) -> None:
        """Run SGD in place. Each row's step size decays with the square root of its hit count."""
        # View weight pairs as complex numbers to halve the number of scatter-adds.
        weight_pairs = self.weights.view(np.complex64).ravel()
        columns = np.arange(WIDTH // 2)
        for _, rows, biases, labels in self._decisions(cells, offsets):
            gradients, totals = self._odds(rows, biases)
            gradients *= (-1 / totals)[:, None]
            gradients[np.arange(len(labels)), labels] += 1
            for row in rows:
                old_hits = self.hits[row]
                np.add.at(self.hits, row, 1.0)
                new_hits = self.hits[row]
                steps = (1 / (np.sqrt(new_hits) / rate + (new_hits - old_hits))).astype(
                    np.float32
                )
                deltas = (gradients * steps[:, None]).view(np.complex64).ravel()
                np.add.at(
                    weight_pairs,
                    (row[:, None] * len(columns) + columns).ravel(),
                    deltas,
                )

    def _decisions(self, cells: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield sparse mini-batches of (token slice, active weight rows, biases, labels).

        Each batch is yielded twice, once to predict the class and once to predict the slot.
        Batches are strided so that each one mixes tokens from many documents.
        """
        contexts = [
            self._context(cells, offsets, template) for template in self.templates
        ]
        rows_per_template = len(self.weights) // len(contexts)
        row_offsets = rows_per_template * np.arange(len(contexts))[:, None]
        priors = self.mass.reshape(WIDTH, WIDTH)
        class_bias = np.log(priors.sum(axis=1)).astype(np.float32)
        slot_bias = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

        def hashes_to_rows(hashes: np.ndarray) -> np.ndarray:
            return row_offsets + (
                (hashes >> 32) * np.uint64(rows_per_template) >> 32
            ).view(np.int64)

        stride = math.ceil(len(cells) / _BATCH_SIZE)
        for start in range(stride):
            batch = slice(start, None, stride)
            hashes = np.array([context[batch] for context in contexts])
            classes, slots = np.divmod(cells[batch], WIDTH)
            yield batch, hashes_to_rows(hashes), class_bias, classes
            slot_hashes = (hashes + (classes + 1).view(np.uint64)) * arrays.GOLDEN_GAMMA
            yield batch, hashes_to_rows(slot_hashes), slot_bias.take(
                classes, axis=0
            ), slots

    @staticmethod
    def _context(
        cells: np.ndarray, offsets: np.ndarray, template: Sequence[int]
    ) -> np.ndarray:
        hashes = np.zeros(len(cells), np.uint64)
        for lag in template:
            lagged_cells = np.roll(cells, lag)
            pad_positions = arrays.concat_ranges(
                offsets[:-1], np.minimum(np.diff(offsets), lag)
            )
            lagged_cells[pad_positions] = _START_OF_TEXT
            hashes = hashes * arrays.GOLDEN_GAMMA + lagged_cells.view(np.uint64)
        return arrays.mix64(hashes)

    def _odds(
        self, rows: np.ndarray, biases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self.weights.take(rows[0], axis=0) + biases
        for row in rows[1:]:
            logits += self.weights.take(row, axis=0)
        exp_logits = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        return exp_logits, np.einsum("ij->i", exp_logits)


@dataclass(frozen=True)
class MaxEntModel:
    """A trained ``network``, a lookup table of ``rare`` token counts, and training set totals."""

    network: Network
    rare: LookupTable
    tokens: int
    distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each document. Returns one row per input row.

        ``score`` is the model's log10 probability of the text, and ``base_score`` is an add-one
        smoothed unigram baseline. ``n_known`` is how many of the ``n_tokens`` were seen in
        training. ``perplexity`` is per token. A null or empty text consists of the end token only.
        Null and duplicate ids pass through, other columns are ignored, and empty input returns no
        rows.

        Frequent tokens are looked up within each task. Only tokens that are rare in the training
        set are shuffled to join with their counts.
        """
        schema = "doc_id long, n_tokens long, log_counts double, log_rest double, rare array<long>"
        scored = text.select_id_and_text(docs).mapInArrow(
            partial(_score_texts, self.network), schema
        )
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_tokens = scored.select("row", F.explode("rare").alias("token"))
        rare_stats = (
            self.rare.attach(rare_tokens)
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
            )
        )
        summary = scored.withColumn("rare", F.size("rare"))
        n_tokens = F.col("n_tokens")
        log_counts = F.expr("log_counts + coalesce(log_rare, 0)")
        # The baseline has a single unknown token. The model has one per suffix bucket.
        base_score = log_counts - n_tokens * math.log10(self.tokens + self.distinct + 1)
        total = self.tokens + self.distinct + _SUFFIX_CELLS
        score = log_counts - n_tokens * math.log10(total) + F.col("log_rest")
        return summary.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_tokens - rare + coalesce(known, 0)").alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(F.lit(10), -score / n_tokens).alias("perplexity"),
        )


def fit_maxent_model(
    docs: DataFrame,
    *,
    templates: Sequence[Sequence[int]] = TEMPLATES,
    rows_per_template: int = 1 << 15,
    shares: int = 3,
    rate: float = 0.08,
    frequent_tokens: int = 1 << 19,
) -> MaxEntModel:
    """Fit the model on all tokens in ``docs`` with one epoch of stochastic gradient descent.

    Texts are split on ASCII whitespace and A to Z is lowercased. Documents are hashed into
    ``shares`` shards, one per training round. In each round, every task trains a local copy of the
    weights and Spark averages the deltas row by row (McDonald et al., 2010). The weights, unlike
    the counts, therefore depend slightly on the input partitioning. At most ``frequent_tokens``
    counts are sent to the tasks.

    Null texts are treated as empty, and rows are not deduplicated. Empty input produces a model
    in which every token is out of vocabulary.
    """
    spark = docs.sparkSession
    docs = text.select_id_and_text(docs)
    with frames.eager_shuffle_cleanup(spark):
        partial_counts = docs.select("text").mapInArrow(
            _count_tokens, "token long, count long"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        is_frequent = F.col("count") >= frames.find_frequency_threshold(
            counts, frequent_tokens
        )
        suffix_bucket = F.col("token").bitwiseAND(_SUFFIX_CELLS - 1).alias("ending")
        suffix_stats = (
            counts.groupBy(suffix_bucket).agg(F.sum("count"), F.count("*")).toArrow()
        )
        suffix_bucket, n_tokens, n_distinct = (
            column.to_numpy() for column in suffix_stats.columns
        )
        network = _init_network(
            counts.where(is_frequent).toArrow(),
            1 + np.bincount(suffix_bucket, n_tokens + n_distinct, _SUFFIX_CELLS),
            templates,
            _BLOCK_ROWS * math.ceil(rows_per_template / _BLOCK_ROWS) * len(templates),
        )
        n_tasks = max(1, math.ceil(docs.rdd.getNumPartitions() / shares))
        for shard_id in range(shares):
            shard = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(shares)) == shard_id)
            network = _train_round(
                network, shard.select("text").coalesce(n_tasks), n_tasks, rate
            )
        rare_counts = LookupTable(counts.where(~is_frequent), ["token"])
    return MaxEntModel(network, rare_counts, int(n_tokens.sum()), int(n_distinct.sum()))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.iter_chunks(batches, 4 * text.CHUNK_BYTES):
        tokens = np.concatenate(
            [tokenize(chunk["text"])[0] for chunk in text.iter_chunks([batch])]
        )
        tokens.sort()
        run_offsets = arrays.runs(tokens)
        yield pa.record_batch(
            {"token": tokens[run_offsets[:-1]], "count": np.diff(run_offsets)}
        )


def _init_network(
    frequent: pa.Table,
    suffix_counts: np.ndarray,
    templates: Sequence[Sequence[int]],
    n_rows: int,
) -> Network:
    """Create a zero-weight network, equivalent to an add-one smoothed unigram model."""
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = frequent["token"].to_numpy()
    counts = frequent["count"].to_numpy()
    dedicated = counts[:_WORD_CELLS] + 1.0
    shared = suffix_counts - np.bincount(
        tokens[:_WORD_CELLS] & _SUFFIX_CELLS - 1, dedicated, _SUFFIX_CELLS
    )
    priors = (
        np.concatenate(
            [dedicated, np.full(_WORD_CELLS - len(dedicated), 1e-20), shared]
        )
        / suffix_counts.sum()
    )
    weights = np.zeros((n_rows, WIDTH), np.float32)
    return Network(templates, tokens, counts, priors, weights, np.zeros(n_rows))


def _train_round(
    network: Network, texts: DataFrame, n_tasks: int, rate: float
) -> Network:
    """Train on one shard. Tree aggregation keeps update groups bounded for any number of tasks."""
    schema = "task int, block int, hits binary, changes binary"
    updates = texts.mapInArrow(partial(_compute_local_updates, network, rate), schema)
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _FAN_IN)
        grouped = updates.withColumn("task", F.col("task") % n_tasks).groupBy(
            "task", "block"
        )
        updates = grouped.applyInArrow(_average_updates, schema)
    merged = updates.toArrow()
    rows = (
        merged["block"].to_numpy()[:, None] * _BLOCK_ROWS + np.arange(_BLOCK_ROWS)
    ).ravel()
    weights = network.weights.copy()
    hits = network.hits.copy()
    weights[rows] += arrays.from_binary(merged["changes"], np.float16)[0].reshape(
        -1, WIDTH
    )
    hits[rows] += arrays.from_binary(merged["hits"], np.float32)[0]
    return replace(network, weights=weights, hits=hits)


def _compute_local_updates(
    network: Network, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    local_network = replace(
        network, weights=network.weights.copy(), hits=network.hits.copy()
    )
    for _, _, offsets, _, cells in local_network.read(batches):
        local_network.descend(cells, offsets, rate)
    hits = (local_network.hits - network.hits).reshape(-1, _BLOCK_ROWS)
    deltas = (local_network.weights - network.weights).reshape(len(hits), -1)
    blocks = np.flatnonzero(hits.any(axis=1))
    yield _build_update_batch(
        TaskContext.get().partitionId(), blocks, hits[blocks], deltas[blocks]
    )


def _average_updates(updates: pa.Table) -> pa.Table:
    """Average each row's deltas across tasks, weighted by hit count."""
    hits = arrays.from_binary(updates["hits"], np.float32)[0].reshape(len(updates), -1)
    deltas = arrays.from_binary(updates["changes"], np.float16)[0].reshape(
        *hits.shape, WIDTH
    )
    total_hits = hits.sum(axis=0, keepdims=True)
    mean = np.einsum(
        "tr,trw->rw", hits / np.maximum(total_hits, 1), deltas.astype(np.float32)
    )
    task_id = updates["task"][0].as_py()
    block = updates["block"].to_numpy()[:1]
    return pa.Table.from_batches(
        [_build_update_batch(task_id, block, total_hits, mean.reshape(1, -1))]
    )


def _build_update_batch(
    task_id: int, blocks: np.ndarray, hits: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    offsets = np.arange(len(blocks) + 1) * _BLOCK_ROWS
    return pa.record_batch(
        {
            "task": np.full(len(blocks), task_id, np.int32),
            "block": blocks.astype(np.int32),
            "hits": arrays.to_binary(hits.astype(np.float32).ravel(), offsets),
            "changes": arrays.to_binary(
                deltas.astype(np.float16).ravel(), offsets * WIDTH
            ),
        }
    )


def _score_texts(
    network: Network, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's frequent-token log count sum, context log-prob gain and rare tokens."""
    log_counts = np.append(np.log10(network.counts + 1), 0)
    log_priors = np.log(network.mass)
    for chunk, tokens, offsets, ranks, cells in network.read(batches):
        log_ratios = network.cell_log_chances(cells, offsets) - log_priors[cells]
        rare_indices = np.flatnonzero(ranks < 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "log_counts": arrays.group_sums(log_counts[ranks], offsets),
                "log_rest": arrays.group_sums(log_ratios, offsets) / math.log(10),
                "rare": arrays.to_lists(
                    tokens[rare_indices], np.searchsorted(rare_indices, offsets)
                ),
            }
        )
