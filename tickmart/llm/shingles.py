"""Compute word shingle sets and count the shingles each document shares with other documents."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickmart.llm import arrays, frames, text

# Target number of shingles per counting task.
_BUCKET_SHINGLES = 2_000_000


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = text.Words(texts)
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles never span two texts.
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width - 1), 0)
    window_hashes = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        window_hashes = (
            window_hashes * arrays.GOLDEN_GAMMA
            + padded[shift : shift + len(window_hashes)]
        )
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    shingles = arrays.mix64(window_hashes[arrays.concat_ranges(starts, counts)]).view(
        np.int64
    )

    offsets = arrays.counts_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def fingerprint_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and a 128-bit ``fingerprint`` of its shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text.iter_chunks(batches):
            shingles, offsets = compute_shingle_sets(chunk["text"], width)
            digests = [
                hashlib.blake2b(shingles[start:end], digest_size=16).digest()
                for start, end in itertools.pairwise(offsets.tolist())
            ]
            counts = pa.array(np.diff(offsets))
            with_counts = chunk.drop_columns("text").append_column("n_shingles", counts)
            yield with_counts.append_column(
                "fingerprint", pa.array(digests, pa.binary())
            )

    passthrough_schema = docs.drop("text").schema.toDDL()
    return docs.mapInArrow(
        fingerprint_batches,
        f"{passthrough_schema}, n_shingles long, fingerprint binary",
    )


def extract_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with its array of hashed ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text.iter_chunks(batches):
            shingle_sets = arrays.to_lists(*compute_shingle_sets(chunk["text"], width))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingle_sets})

    return docs.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def count_shared_shingles(
    docs: DataFrame, width: int, estimated_shingles: int | None
) -> DataFrame:
    """Return ``shared``, an upper bound on each ``doc_id``'s shingles found in other documents.

    Documents with a count of zero are omitted. Every shingle is counted (about
    ``estimated_shingles`` in total), so they are shuffled in packed blocks: four bytes of the hash
    select a bucket, and only the other four are sent. Hash collisions can only increase ``shared``.
    Shingles are deduplicated within each chunk of documents to prevent skew from hot keys. Buckets
    also emit packed blocks, and only for shared shingles, which are the minority.
    """
    buckets = frames.estimate_task_count(
        docs.sparkSession, estimated_shingles, _BUCKET_SHINGLES
    )
    block_schema = "bucket int, owners binary, counts binary"
    keyed_schema = f"{block_schema}, keys binary, repeated binary"
    shingle_blocks = docs.mapInArrow(
        partial(_partition_shingles, width, buckets), keyed_schema
    )
    partial_counts = frames.map_numbered_groups(
        shingle_blocks,
        "bucket",
        buckets,
        partial(_count_shared_in_bucket, buckets),
        block_schema,
    )
    return frames.map_numbered_groups(
        partial_counts,
        "bucket",
        buckets,
        _sum_shared_counts,
        "doc_id long, shared long",
    )


def _partition_shingles(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each chunk's shingles into one block per non-empty bucket.

    A block holds the keys that occur once in the chunk, grouped by document, and the repeated keys.
    An extra block without keys holds each document's count of repeated shingles.
    """
    for chunk in text.iter_chunks(batches, 2 * text.CHUNK_BYTES):
        shingles, offsets = compute_shingle_sets(chunk["text"], width)
        shingles = shingles.view(np.uint64)
        doc_ids = chunk["doc_id"].to_numpy()
        sorted_shingles = np.sort(shingles)
        repeated = np.unique(
            sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        )
        singleton_idx = np.flatnonzero(arrays.find(repeated, shingles) < 0)
        repeated_counts = np.diff(offsets - np.searchsorted(singleton_idx, offsets))

        bucket_ids = _hashes_to_buckets(shingles[singleton_idx], buckets)
        order = np.argsort(bucket_ids, kind="stable")
        singleton_idx = singleton_idx[order]
        bucket_ids = bucket_ids[order]
        doc_idx = arrays.offsets_to_group_ids(offsets)[singleton_idx]
        runs = arrays.runs(bucket_ids, doc_idx)
        repeated_bucket_ids = _hashes_to_buckets(repeated, buckets)
        used_buckets = np.union1d(bucket_ids[runs[:-1]], repeated_bucket_ids)
        key_offsets = np.append(
            np.searchsorted(bucket_ids, used_buckets), len(bucket_ids)
        )
        repeated_offsets = np.append(
            np.searchsorted(repeated_bucket_ids, used_buckets), len(repeated)
        )
        key_columns = {
            "keys": arrays.to_binary(
                shingles[singleton_idx].astype(np.uint32), key_offsets
            ),
            "repeated": arrays.to_binary(repeated.astype(np.uint32), repeated_offsets),
        }
        run_offsets = np.searchsorted(runs, key_offsets)
        doc_columns = _pack_blocks(
            used_buckets, doc_ids[doc_idx[runs[:-1]]], np.diff(runs), run_offsets
        )
        yield pa.record_batch(doc_columns | key_columns)

        count_block = _pack_blocks(
            _doc_ids_to_buckets(doc_ids[:1], buckets),
            doc_ids,
            repeated_counts,
            np.array([0, len(chunk)]),
        )
        yield pa.record_batch(
            count_block | dict.fromkeys(key_columns, pa.nulls(1, pa.binary()))
        )


def _count_shared_in_bucket(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each document's shared keys in one bucket and emit blocks bucketed by document id."""
    blocks = pa.Table.from_batches(batches)
    keys, repeated = (
        arrays.from_binary(blocks[name], "<u4")[0] for name in ("keys", "repeated")
    )
    doc_ids, counts, offsets = _unpack_blocks(blocks)
    has_keys = np.repeat(blocks["keys"].is_valid().to_numpy(), np.diff(offsets))
    # Tag each key with its run index before sorting. Repeated keys are added twice, untagged,
    # so that they never count as singletons.
    tagged_keys = np.concatenate([keys, repeated, repeated], dtype=np.uint64) << 32
    tagged_keys[: len(keys)] |= np.repeat(
        np.arange(len(doc_ids), dtype=np.uint32), counts * has_keys
    )
    tagged_keys.sort()
    key_runs = arrays.runs(tagged_keys >> 32)
    singleton_tags = tagged_keys[key_runs[:-1][np.diff(key_runs) == 1]].astype(
        np.uint32
    )
    shared_counts = counts - np.bincount(singleton_tags, minlength=len(doc_ids))

    doc_ids = doc_ids[shared_counts > 0]
    shared_counts = shared_counts[shared_counts > 0]
    bucket_ids = _doc_ids_to_buckets(doc_ids, buckets)
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    offsets = arrays.runs(bucket_ids)
    yield pa.record_batch(
        _pack_blocks(
            bucket_ids[offsets[:-1]], doc_ids[order], shared_counts[order], offsets
        )
    )


def _sum_shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_ids, counts, _ = _unpack_blocks(pa.Table.from_batches(batches))
    unique_doc_ids, inverse = np.unique(doc_ids, return_inverse=True)
    shared_counts = np.bincount(inverse, counts).astype(np.int64)
    yield pa.record_batch({"doc_id": unique_doc_ids, "shared": shared_counts})


def _pack_blocks(
    buckets: np.ndarray, doc_ids: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "bucket": pa.array(buckets, pa.int32()),
        "owners": arrays.to_binary(doc_ids, offsets),
        "counts": arrays.to_binary(counts.astype(np.int32), offsets),
    }


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened document ids and counts of all blocks, with per-block offsets."""
    doc_ids, offsets = arrays.from_binary(blocks["owners"], np.int64)
    return doc_ids, arrays.from_binary(blocks["counts"], np.int32)[0], offsets


def _doc_ids_to_buckets(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return _hashes_to_buckets(arrays.mix64(doc_ids.view(np.uint64)), buckets)


def _hashes_to_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
