from __future__ import annotations

import itertools
import random
import struct
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tickmart.llm import framing, queries, records
from tickmart.llm.tokens import Encoder, Vocabulary, tokenizer_path

WORD_BPE = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    "a",
    "Th",
    "'s",
    "'",
    ".",
    ",",
    "1",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
]
TEXT_FRAGMENTS += [
    "\u2003",
    "\u3000",
    "\u0301",
    "\u03a3",
    "<|endoftext|>",
    "<",
    "|",
    "\U0001f642",
]


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, end_id: int
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def split(values: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [values[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_path(WORD_BPE), end_id=1)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(Vocabulary.load(tokenizer_path(name), end_id=7))

    def assert_matches_reference(texts):
        actual = split(*encoder.encode(pa.array(texts, pa.string())))
        assert actual == [reference_token_ids(tokenizer, text, 7) for text in texts]

    assert_matches_reference(EDGE_CASE_TEXTS)
    assert_matches_reference(["a noncharacter \ufdd0 in the text"])
    texts = st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
    settings(max_examples=400, deadline=None, database=None)(
        given(texts)(assert_matches_reference)
    )()


def test_tokenizer_with_multiword_tokens_encodes_full_text():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "new york": 1, "new": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(",", "removed")
    encoder = Encoder(Vocabulary(tokenizer.to_str(), end_id=70_000))
    assert split(*encoder.encode(pa.array(["new york,new"]))) == [[1, 2, 70_000]]


def test_crc32c_matches_bitwise_reference():
    def reference_crc32c(message: bytes) -> int:
        crc = 0xFFFFFFFF
        for byte in message:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF

    messages = [
        random.Random(size).randbytes(size) for size in [*range(70), 1_000, 33_333]
    ]
    assert framing.crc32c(messages).tolist() == [
        reference_crc32c(message) for message in messages
    ]
    assert framing.crc32c([b"123456789", bytes(32)]).tolist() == [
        0xE3069283,
        0x8A9136AA,
    ]


def test_edge_case_documents_round_trip_in_doc_id_order(spark, vocabulary, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=-3),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    output_dir = str(tmp_path / "a folder")
    records.write_records(documents(spark, rows), vocabulary, output_dir, files=4)

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        (doc_id, reference_token_ids(tokenizer, text, 1))
        for doc_id, text in [rows[-1], *rows[:-1]]
    ]
    actual = records.read_records(spark, output_dir).collect()
    assert [(row.doc_id, row.ids) for row in actual] == expected
    token_counts = [len(ids) for _, ids in expected]
    assert [row.n_tokens for row in actual] == token_counts
    assert [row.start for row in actual] == list(
        itertools.accumulate(token_counts[:-1], initial=0)
    )

    # The length prefixes allow the files to be read sequentially without the index.
    data = b"".join(path.read_bytes() for path in sorted(tmp_path.glob("*/records/*")))
    for _, ids in expected:
        (length,) = struct.unpack_from("<Q", data)
        assert np.frombuffer(data[12 : 12 + length], "<u2").tolist() == ids
        data = data[length + 16 :]
    assert data == b""


def test_seeded_shuffle_is_deterministic_and_preserves_records(
    spark, vocabulary, tmp_path
):
    docs_df = documents(
        spark, [(doc_id, f"text number {doc_id}") for doc_id in range(200)]
    )
    records.write_records(docs_df, vocabulary, str(tmp_path))
    unshuffled, shuffled, same_seed, other_seed = (
        records.read_records(spark, str(tmp_path), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed and shuffled != other_seed and shuffled != unshuffled
    assert sorted(shuffled) == sorted(other_seed) == unshuffled
    with pytest.raises(FileExistsError):
        records.write_records(docs_df, vocabulary, str(tmp_path))


@pytest.mark.parametrize("place", [0, 9, 13, -1])
def test_detects_bit_flip_in_any_record_field(place):
    # Simulate corruption by flipping a single bit.
    record = bytearray(framing.encode_records([b"payload"])[0])
    record[place] ^= 1
    with pytest.raises(framing.CorruptRecordError, match="here"):
        framing.decode_records([bytes(record)], ["here"])


def test_empty_input_writes_empty_dataset(spark, vocabulary, tmp_path):
    records.write_records(documents(spark, []), vocabulary, str(tmp_path))
    assert records.read_records(spark, str(tmp_path)).collect() == []


def test_token_records_job_covers_every_document(spark, sample_dir, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected, start = [], 0
    for doc in (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .sort_values("doc_id")
        .itertuples()
    ):
        ids = np.array(reference_token_ids(tokenizer, doc.text, 1), "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_records(spark, sample_dir).collect()) == expected
