from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tickmart.llm import packing, queries
from tickmart.llm.tokens import Vocabulary, tokenizer_path


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_path("byte_bpe_50k.json"), end_id=2)


def reference_pieces(vocabulary: Vocabulary, rows, capacity: int) -> list[tuple]:
    """Return ``(doc_id, piece, start, ids)`` tuples, splitting each document from the end.

    Only the first piece of a document can be shorter than ``capacity``.
    """
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            pieces.append((doc_id, piece, start, ids[start:end]))
    return pieces


def assert_contiguous(pieces: pd.DataFrame, capacity: int) -> None:
    ordered = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        ordered.offset + ordered.length == end_offsets
    ).all() and end_offsets.max() <= capacity


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_packing_matches_linear_scan_best_fit(limit):
    rng = random.Random(limit)
    bins = packing.OpenBins(40, limit)
    free_spaces = []
    bins_used = 0
    for length in (rng.randint(1, 40) for _ in range(3_000)):
        space = min((space for space in free_spaces if space >= length), default=40)
        if space == 40:
            bins_used += 1
        else:
            free_spaces.remove(space)
        if space > length:
            if len(free_spaces) == limit:
                free_spaces.remove(min(free_spaces))
            free_spaces.append(space - length)
        assert bins.place(length)[1] == 40 - space
        assert (bins.open, bins.used) == (len(free_spaces), bins_used)


def test_packing_edge_cases_is_lossless_and_partition_independent(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(77, "the same row")] * 5, (None, "no id")]
    rows += [(100 + size, "a" + " a" * size) for size in (61, 62, 63, 126, 127)]
    single_partition_df, multi_partition_df = (
        packing.pack_documents(
            documents(spark, rows, num_partitions), vocabulary, 64, 2, lane_documents=8
        )
        for num_partitions in (1, 5)
    )
    actual = single_partition_df.collect()
    assert sorted(actual, key=repr) == sorted(multi_partition_df.collect(), key=repr)
    pieces = [(row.doc_id, row.piece, row.start, row.ids) for row in actual]
    assert sorted(pieces, key=repr) == sorted(
        reference_pieces(vocabulary, rows, 64), key=repr
    )
    assert_contiguous(pd.DataFrame(row.asDict() for row in actual), 64)

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(single_partition_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in actual
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert packing.pack_documents(documents(spark, []), vocabulary, 64).collect() == []


def test_packing_job_preserves_tokens_and_is_near_optimal(
    spark, sample_dir, vocabulary
):
    actual = queries.packed_pieces(spark, sample_dir).toPandas()
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    expected = [
        [doc_id, piece, start, len(ids), zlib.crc32(np.array(ids, "<u4"))]
        for doc_id, piece, start, ids in reference_pieces(
            vocabulary, zip(docs.doc_id, docs.text), 1_024
        )
    ]
    assert sorted(actual.iloc[:, :5].to_numpy().tolist()) == sorted(expected)
    assert_contiguous(actual, 1_024)
    min_sequences = max(
        math.ceil(actual.length.sum() / 1_024), (actual.length > 512).sum()
    )
    assert actual.sequence_id.nunique() <= 1.01 * min_sequences
