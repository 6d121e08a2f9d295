from __future__ import annotations

import random
import zlib

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_vocabulary,
)
from tickmart.llm import frames, queries
from tickmart.llm.language import LanguageModel, fit_language_model

# Synthetic languages that differ only in letter frequency.
LETTERS = {"aa": "aaaabbcdeiou", "bb": "abcccddeeeiou", "cc": "abcdeiiiooouu"}


def generate_texts(lang: str, count: int, n_sentences: int, seed: int) -> list[str]:
    rng = random.Random(f"{lang}{seed}")
    vocab = generate_vocabulary(rng, LETTERS[lang], 3_000)
    return [generate_text(rng, vocab, n_sentences) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    texts = [text for lang in LETTERS for text in generate_texts(lang, 100, 8, seed=0)]
    lang = F.get(F.lit(list(LETTERS)), F.expr("int(doc_id DIV 100)"))
    edge_cases = [(5, None), (6, ""), (None, texts[0]), (1_000, "жук has no label")]
    return fit_language_model(
        documents(spark, [*enumerate(texts), *edge_cases]).withColumn("lang", lang)
    )


def predict_languages(model: LanguageModel, texts: list[str]) -> pd.DataFrame:
    return pd.DataFrame(model.predict(pa.array(texts, pa.string())).to_pylist())


def test_texts_with_unseen_words_are_identified_and_accepted(model):
    for lang in LETTERS:
        predictions = predict_languages(model, generate_texts(lang, 100, 4, seed=1))
        assert ((predictions.lang == lang) & ~predictions.rejected).mean() >= 0.98


def test_single_word_scores_are_calibrated(model):
    vocab = {
        lang: generate_vocabulary(random.Random(2), letters, 700)
        for lang, letters in LETTERS.items()
    }
    predictions = pd.concat(
        predict_languages(model, words).assign(truth=lang)
        for lang, words in vocab.items()
    )
    is_correct = predictions.lang == predictions.truth
    assert (
        0.5 < is_correct.mean() < 0.9
        and abs(is_correct.mean() - predictions.score.mean()) < 0.06
    )
    assert (
        is_correct[~predictions.rejected].mean()
        > is_correct[predictions.rejected].mean() + 0.15
    )


def test_rejects_unknown_script_and_scores_full_text(model):
    mixed_text = " ".join(
        generate_texts("aa", 1, 500, seed=3) + generate_texts("cc", 1, 3_000, seed=3)
    )
    unknown_script, mostly_cc = predict_languages(
        model, ["жук дом " * 50, mixed_text]
    ).itertuples()
    assert unknown_script.rejected and unknown_script.lang in LETTERS
    assert mostly_cc.lang == "cc"


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́ Ⅷ \xb2 \U0001f642"]
    docs = documents(spark, [*enumerate(texts)] * 2)
    actual = docs.select("text", model.identify("text").alias("verdict")).collect()
    assert len(actual) == 2 * len(texts)
    for text, prediction in actual:
        if any(character.isalpha() for character in text or ""):
            assert prediction.lang in LETTERS and 0 < prediction.score <= 1
        else:
            assert prediction == ("und", 0.0, True)


def test_model_fit_on_empty_input_rejects_only_texts_without_letters(spark):
    empty_df = documents(spark, []).withColumn("lang", F.lit("aa"))
    model = fit_language_model(empty_df)
    assert empty_df.select(model.identify("text")).collect() == []
    assert predict_languages(model, ["word", "1"]).to_numpy().tolist() == [
        ["und", 0, False],
        ["und", 0, True],
    ]


def test_sample_respects_size_limits_and_includes_rare_labels(spark):
    def collect_sample(partitions: int, max_bytes: int) -> frames.LabelledSample:
        docs = documents(
            spark,
            [(doc_id, f"text {doc_id:05d}") for doc_id in range(2_000)],
            partitions,
        )
        labels = docs.withColumn("lang", F.expr("if(doc_id < 30, 'rare', 'common')"))
        return frames.collect_labelled_sample(
            docs, labels, "lang", max_rows=100, max_bytes=max_bytes
        )

    row_limited = collect_sample(1, 10**6)
    byte_limited = collect_sample(5, 405)
    assert row_limited.labels == ["common", "rare"] and row_limited.shares.tolist() == [
        0.985,
        0.015,
    ]
    assert (len(row_limited.texts), row_limited.classes.sum()) == (100, 30)
    assert byte_limited.texts == row_limited.texts[:40]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    actual = (
        queries.document_languages(spark, sample_dir)
        .toPandas()
        .merge(docs, validate="1:1")
    )
    assert len(actual) == len(docs) and actual.score.between(0, 1).all()
    assert actual.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in actual.doc_id
    ]
    held_out = actual[actual.held_out]
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.98 and held_out.rejected.mean() < 0.02
