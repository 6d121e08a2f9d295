from __future__ import annotations

import os
import random
import zlib

import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_vocabulary,
)
from tickmart.llm import queries
from tickmart.llm.toxicity import ToxicityModel, fit_toxicity_model

WORDS = generate_vocabulary(random.Random(0), "abcdefgh\xe9", 500)
# Synthetic toxic words consist of one of these stems and an arbitrary suffix.
TOXIC_STEMS = ("zork", "quuz")


def generate_toxic_sentence(rng: random.Random) -> str:
    before, suffix, after = (rng.choice(WORDS) for _ in range(3))
    return f"Dab {before} {rng.choice(TOXIC_STEMS)}{suffix[:3]} {after}!"


def generate_text_containing(rng: random.Random, sentence: str) -> str:
    before, after = (generate_text(rng, WORDS, rng.randint(1, 9)) for _ in range(2))
    return f"{before}\n{sentence} {after}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    toxic_flags = [int(doc_id % 8 == 0) for doc_id in range(600)]
    texts = [
        generate_text_containing(rng, generate_toxic_sentence(rng) if flag else "Dab.")
        for flag in toxic_flags
    ] + [None, "", "zork"]
    labels = [
        *enumerate(toxic_flags),
        (0, 1),
        (600, 0),
        (601, 1),
        (602, None),
        (None, 1),
        (9_999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_toxicity_model(documents(spark, enumerate(texts)), labels)


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    rng = random.Random(2)
    toxic_sentences = [generate_toxic_sentence(rng) for _ in range(40)]
    texts = [
        generate_text_containing(rng, sentence)
        for sentence in [*toxic_sentences, *["Dab."] * 40]
    ] + EDGE_CASE_TEXTS
    docs_df = documents(spark, enumerate(texts))

    scores = [
        row[1]
        for row in sorted(docs_df.select("doc_id", model.score("text")).collect())
    ]
    assert min(scores[:40]) > 0.5 and max(scores[:40]) <= 1
    assert min(scores[40:]) >= 0 and max(scores[40:]) < 0.1

    actual = sorted(model.locate(docs_df).collect())
    assert [(row.doc_id, row.sentence.strip()) for row in actual] == list(
        enumerate(toxic_sentences)
    )
    assert all(
        texts[row.doc_id].encode()[row.start :].decode().startswith(row.sentence)
        for row in actual
    )


def test_sentence_scores_combine_by_noisy_or_without_length_dilution(model):
    filler = generate_text(random.Random(3), WORDS, 20_000)
    texts = ["", "Zorkab.", "Quuzab.", "Zorkab. Quuzab.", filler, f"{filler} “ZORKAB”"]
    p_empty, p_first, p_second, p_both, p_long_clean, p_long_toxic = model.predict(
        pa.array(texts)
    ).to_pylist()
    assert (1 - p_both) * (1 - p_empty) == pytest.approx((1 - p_first) * (1 - p_second))
    assert p_long_clean < 0.5 < p_long_toxic


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, toxic):
    docs_df = documents(spark, [(0, "some words")][: len(labels)])
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scores = set(model.predict(pa.array(["", "some words", "others"])).to_pylist())
    assert len(scores) == 1 and (scores.pop() >= 0.5) == toxic
    assert model.locate(docs_df).collect() == []


def test_toxicity_job_is_accurate_on_held_out_labels(spark):
    # The default sample holds out only six toxic documents, too few to estimate recall.
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    actual = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert len(actual) == len(
        pd.read_parquet(f"{sample_dir}/documents.parquet", columns=["doc_id"])
    )
    assert actual.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in actual.doc_id
    ]
    assert (actual.predicted == (actual.score >= 0.5)).all()
    held_out = actual[actual.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.85
