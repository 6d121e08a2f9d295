from __future__ import annotations

import random

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import (
    generate_text,
    generate_vocabulary,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    # The languages and the toxic phrase are synthetic.
    rng = random.Random(0)
    vocab = {
        "aa": generate_vocabulary(rng, "abcdef"),
        "bb": generate_vocabulary(rng, "mnoprs"),
    }
    clean = {
        n: (generate_text(rng, vocab[lang], 20), lang)
        for n, lang in enumerate([*vocab] * 100)
    }
    clean[200] = generate_text(rng, vocab["aa"], 2_000), None
    unknown_lang = {
        300: (None, "aa"),
        301: ("", "bb"),
        302: ("12 34", None),
        303: ("жук " * 40, None),
    }
    toxic = {
        400 + n: (f"{generate_text(rng, vocab['aa'], 20)} Abc zork.", "aa")
        for n in range(40)
    }
    duplicates = {
        500 + n: (clean[n // 2][0] + " Fade." * (n % 2), clean[n // 2][1])
        for n in range(20)
    }

    rows = [
        (n, *row, None, None)
        for n, row in (clean | unknown_lang | toxic | duplicates).items()
    ]
    labels = [(n, 0) for n in range(150)] + [(400 + n, 1) for n in range(25)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[50]], DOCUMENTS_SCHEMA)
    )

    input_dtypes = docs.dtypes
    expected_ids = {row[0] for row in rows}
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, [unknown_lang, toxic, duplicates, {}], strict=True
    ):
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs, expected_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            expected_ids - dropped.keys(),
        )
        assert {
            row.doc_id for row in docs.select("doc_id").collect()
        } == expected_ids, name
    assert docs.where("piece = 0").count() == len(clean)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_text_returns_no_sequences(spark, tmp_path, texts):
    rows = [(doc_id, text, "aa", None, None) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sample_corpus_keeps_clean_documents_without_duplicates(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir).select("doc_id").toPandas()
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    docs = docs.assign(
        kept=docs.doc_id.isin(packed.doc_id), copy=docs.text.duplicated()
    )
    assert not docs.kept[docs["copy"]].any()
    labelled = docs[~docs["copy"]].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    retention_rates = labelled.groupby("toxic").kept.mean()
    assert retention_rates[0] > 0.95 and retention_rates[1] < 0.15
