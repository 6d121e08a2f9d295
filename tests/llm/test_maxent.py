from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_vocabulary,
)
from tickmart.llm import maxent, queries


def reference_tokens(text: str | None) -> list[bytes | None]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def reference_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary count and add-one smoothed unigram score."""
    counts = Counter(token for text in train_texts for token in reference_tokens(text))
    total = counts.total() + len(counts) + 1
    freqs_per_text = [
        [counts[token] for token in reference_tokens(text)] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / total) for count in freqs),
        )
        for freqs in freqs_per_text
    ]


@pytest.mark.parametrize("frequent_tokens", [0, 40])
def test_counts_are_exact_regardless_of_frequent_token_limit(
    spark, at_scale, frequent_tokens
):
    rng = random.Random(0)
    vocab = generate_vocabulary(rng, "abcdefgh")
    train_texts = [
        generate_text(rng, vocab[:200], 5) for _ in range(40)
    ] + EDGE_CASE_TEXTS[:8] * 2
    texts = [generate_text(rng, vocab, 5) for _ in range(10)] + EDGE_CASE_TEXTS
    model = maxent.fit_maxent_model(
        documents(spark, enumerate(train_texts)),
        frequent_tokens=frequent_tokens,
        shares=1,
    )
    rows = [(None, texts[0]), (0, texts[0]), *enumerate(texts)]
    actual = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    np.testing.assert_allclose(
        [row[1:4] for row in actual],
        reference_unigram_scores(train_texts, [t for _, t in rows]),
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_model_is_normalised_and_learns_bigrams_and_skip_grams(spark):
    def generate_clause(rng: random.Random, shift: int = 0) -> str:
        # The second word depends on the first, and the fifth only on the third.
        first, third = rng.randrange(8), rng.randrange(8)
        return f"a{first} b{first} c{third} d{rng.randrange(8)} e{(third + shift) % 8}"

    rng = random.Random(1)
    train_texts = [
        " ".join(generate_clause(rng) for _ in range(60)) for _ in range(600)
    ]
    model = maxent.fit_maxent_model(
        documents(spark, enumerate(train_texts), partitions=6)
    )

    natural = " ".join(generate_clause(rng) for _ in range(60))
    broken_skip_grams = " ".join(generate_clause(rng, shift=1) for _ in range(60))
    shuffled = " ".join(rng.sample(natural.split(), 300))
    scored = model.score(
        documents(spark, enumerate([natural, broken_skip_grams, shuffled]))
    )
    natural, broken_skip_grams, shuffled = scored.orderBy("doc_id").collect()
    assert natural.base_score == pytest.approx(shuffled.base_score)
    assert (
        natural.score - 30
        > broken_skip_grams.score
        > natural.base_score
        > shuffled.score
    )
    assert natural.perplexity < 1.5 * 8 ** (3 / 5)

    # For a fixed history, the probabilities of all possible next cells sum to 1.
    batch = pa.record_batch({"text": ["a1 b1 c2"]})
    history = next(model.network.read([batch]))[-1][:3]
    n_cells = maxent.WIDTH**2
    cells = np.column_stack(
        [np.tile(history, (n_cells, 1)), np.arange(n_cells)]
    ).ravel()
    log_probs = model.network.cell_log_chances(cells, np.arange(n_cells + 1) * 4)
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-4)
    assert model.network.mass.sum() == pytest.approx(1)


def test_fit_and_score_handle_empty_input(spark):
    model = maxent.fit_maxent_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.score < 0


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs.doc_id]
    )
    actual = (
        queries.document_likelihoods(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    expected = reference_unigram_scores(docs.text[~held_out], docs.text)
    np.testing.assert_allclose(actual[["n_tokens", "n_known", "base_score"]], expected)
    assert (actual.held_out == held_out).all()
    assert (actual.train_tokens == actual.n_tokens[~held_out].sum()).all()
    assert (actual.score > actual.base_score)[held_out].mean() > 0.95
