from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tickmart.llm import lattice, queries
from tickmart.llm.pieces import PieceTable
from tickmart.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def table() -> PieceTable:
    return PieceTable.load(tokenizer_path("piece_bpe_32k.model"))


def generate_edge_case_texts(processor: SentencePieceProcessor) -> list[str | None]:
    """Generate edge-case texts, repeats with overlapping BPE merges, and random piece sequences."""
    rng = random.Random(0)
    texts = [
        text
        for text in EDGE_CASE_TEXTS
        if text is None or " " in text or len(text) < 1_000
    ]
    texts += [
        f"{unit * count}x"
        for unit in (" ", "a", "-", "ab", "\r")
        for count in range(1, 40)
    ]
    return texts + [
        processor.decode(rng.choices(range(259, 32_000), k=12)) for _ in range(300)
    ]


def test_token_ids_match_sentencepiece_and_round_trip(spark, table):
    processor = SentencePieceProcessor(model_proto=table.model)
    rows = [
        *enumerate(generate_edge_case_texts(processor)),
        *[(None, "no identifier"), (3, "another text")] * 2,
    ]
    encoded = lattice.encode_documents(documents(spark, rows), table, frequent_words=20)
    actual = encoded.select("doc_id", "ids", table.decode("ids")).collect()
    expected = [
        (doc_id, processor.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_unigram_model_without_byte_fallback_matches_sentencepiece(spark, table):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    # Reuse the pieces with random scores and a normaliser that removes extra whitespace.
    model = model_pb2.ModelProto.FromString(table.model)
    rng = random.Random(0)
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.uniform(4, 12)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.remove_extra_whitespaces = True
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())

    texts = [
        "",
        "  spaces   between words ",
        "unknown \U00013000\U00013001 signs\n",
        "\n",
    ]
    texts += [processor.decode(rng.choices(range(3, 28_000), k=4)) for _ in range(100)]
    unigram = PieceTable.of(model.SerializeToString())
    actual = lattice.encode_documents(
        documents(spark, enumerate(texts)), unigram
    ).orderBy("doc_id")
    assert [row.ids for row in actual.collect()] == processor.encode(texts)


def test_segment_words_finds_minimum_cost_segmentation(spark, table):
    rng = random.Random(1)
    pieces = sorted(
        {
            b"a",
            b"b",
            *(bytes(rng.choices(b"ab", k=rng.randint(2, 4))) for _ in range(20)),
        }
    )
    costs = {piece: rng.uniform(1, 5) for piece in pieces}

    def compute_min_cost(word: bytes) -> float:
        prefixes = [piece for piece in pieces if word.startswith(piece)]
        return min(
            (costs[piece] + compute_min_cost(word[len(piece) :]) for piece in prefixes),
            default=0,
        )

    ids = [bytes([piece_id]) for piece_id in range(len(pieces))]
    edges = pa.table({"piece": pieces, "id": ids, "cost": list(costs.values())})
    words = {bytes(rng.choices(b"ab", k=rng.randint(1, 11))) for _ in range(200)}
    actual = lattice.segment_words(
        spark.createDataFrame(pa.table({"word": list(words)})),
        replace(table, edges=edges, by_merges=False),
    ).collect()
    assert {row.word for row in actual} == words
    for row in actual:
        assert b"".join(pieces[piece_id] for piece_id in row.ids) == row.word
        assert sum(costs[pieces[piece_id]] for piece_id in row.ids) == pytest.approx(
            compute_min_cost(row.word)
        )


def test_long_words_are_split_losslessly_at_character_boundaries(spark, table):
    texts = ["ab" * 50_000, "на" * 3_001, " " * 5_000]
    encoded = lattice.encode_documents(
        documents(spark, enumerate(texts)), table, longest_word=101
    )
    assert [
        row[0]
        for row in encoded.orderBy("doc_id").select(table.decode("ids")).collect()
    ] == texts


def test_empty_input_returns_no_rows(spark, table):
    assert lattice.encode_documents(documents(spark, []), table).collect() == []


def test_job_matches_sentencepiece_for_every_document(spark, sample_dir, table):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    actual = queries.sentence_pieces(spark, sample_dir).toPandas().sort_values("doc_id")
    expected = SentencePieceProcessor(model_proto=table.model).encode(
        docs.text.tolist()
    )
    assert [np.asarray(ids).tolist() for ids in actual.ids] == expected
    assert actual.round_trip.all() and actual.n_tokens.tolist() == [
        len(ids) for ids in expected
    ]


def test_lattice_prunes_guaranteed_merges_and_keeps_sentencepiece_boundaries(
    spark, table
):
    processor = SentencePieceProcessor(model_proto=table.model)
    rng = random.Random(2)
    syllables = ["th", "er", "in", "a", "ou", "ll", "st", "é", "tion", "Z"]
    texts = sorted({"".join(rng.choices(syllables, k=6)) for _ in range(300)})
    words = spark.createDataFrame(
        pa.table({"word": [f" {text}".encode() for text in texts]})
    )
    boundaries = dict(
        words.select(words.word.cast("string"), table.stops("word")).collect()
    )
    for text, pieces in zip(texts, processor.encode(texts, out_type=str), strict=True):
        end_offsets = np.cumsum(
            [len(piece.replace("\u2581", " ").encode()) for piece in pieces]
        )
        assert {0, *end_offsets} <= set(boundaries[f" {text}"])
    assert sum(map(len, boundaries.values())) < 0.8 * sum(
        len(word.encode()) + 1 for word in boundaries
    )
