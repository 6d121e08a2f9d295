"""SentencePiece encoding using a segmentation lattice built in Spark SQL.

Each distinct word in the corpus is segmented once: its substrings are joined with the piece table,
the resulting edges are grouped by word, and an ``aggregate`` expression runs the Viterbi algorithm
over them. Documents are then encoded by looking up each word's segmentation.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays, frames, text
from tickmart.llm.pieces import MAX_MERGE_POSITIONS, PieceTable
from tickmart.session import configured
from tickmart.sources.workspace import materialize, materialize_with_metrics

# Approximate total word bytes per task. Each task builds and aggregates its lattices in memory.
_LATTICE_BYTES = 128 << 10
# Maximum word length in the frequent-word lookup, which bounds the data broadcast to tasks.
_MAX_FREQUENT_WORD_LENGTH = 64

# SQL for the initial path cost and the cost after appending a piece, keyed by ``by_merges``.
# Merge lists end in a sentinel so that a path with an additional merge compares as cheaper.
_PREFIX_COST_SQL = "best[edge.start].cost"
_POSITIONED_MERGES_SQL = "transform(edge.cost, merge -> merge + edge.place)"
_COST_EXPRESSIONS = {
    False: ("0D", f"{_PREFIX_COST_SQL} + edge.cost"),
    True: (
        f"array({2**63 - 1}L)",
        f"if(size(edge.cost) = 0, {_PREFIX_COST_SQL}, sort_array(flatten(array({_PREFIX_COST_SQL}, {_POSITIONED_MERGES_SQL}))))",
    ),
}


def segment_words(
    words: DataFrame, table: PieceTable, n_partitions: int | None = None
) -> DataFrame:
    """Add the packed ``ids`` of the minimum-cost path for each distinct, non-empty binary ``word``.

    Edges connect the boundaries from :meth:`PieceTable.stops`. They are sorted by end position, so
    ``best[n]``, the minimum-cost path to boundary n, is final before any outgoing edge is processed.
    The edge from the previous boundary initialises that entry, and longer edges relax it. Ties are
    broken by the smaller packed ids.
    """
    max_piece_bytes = pc.max(pc.binary_length(table.edges["piece"])).as_py()
    pieces = words.sparkSession.createDataFrame(table.edges)
    edges = (
        words.withColumn("stops", table.stops("word"))
        # Repartition by word before exploding so that grouping the edges needs no shuffle.
        .repartition(
            n_partitions or words.sparkSession.sparkContext.defaultParallelism, "word"
        )
        .withColumn("end", F.expr("explode(sequence(1, size(stops) - 1))"))
        .withColumn(
            "size", F.expr(f"explode(sequence(1, least(end, {max_piece_bytes})))")
        )
        .withColumn("start", F.expr("end - size"))
        .withColumn("place", F.expr("stops[start]"))
        .withColumn("piece", F.expr("substring(word, place + 1, stops[end] - place)"))
        .join(F.broadcast(pieces), "piece")
    )
    initial_cost, extended_cost = _COST_EXPRESSIONS[table.by_merges]
    path_sql = f"named_struct('cost', {extended_cost}, 'ids', concat(best[edge.start].ids, edge.id))"
    viterbi_sql = f"""
        aggregate(
            sort_array(collect_list(struct(end, size, start, place, id, cost))),
            array(named_struct('cost', {initial_cost}, 'ids', X'')),
            (best, edge) -> if(
                edge.size = 1,
                array_append(best, {path_sql}),
                array_append(slice(best, 1, edge.end), least(best[edge.end], {path_sql}))
            ),
            best -> element_at(best, -1).ids
        )
    """
    return edges.groupBy(*words.columns).agg(F.expr(viterbi_sql).alias("ids"))


def encode_documents(
    docs: DataFrame,
    table: PieceTable,
    *,
    with_decoded: bool = False,
    frequent_words: int = 1 << 19,
    longest_word: int = 1_024,
) -> DataFrame:
    """Encode each document's full text, returning ``doc_id``, ``text_hash`` and ``ids`` per row.

    The ids match the SentencePiece library's, and ``table.decode`` recovers the normalised text.
    The ids can differ only for spans over ``longest_word`` bytes with no safe split point. These
    are split at that limit, which bounds the lattice size and is still lossless. For round-trip
    checks, ``with_decoded`` adds a ``decoded`` column without needing a second Python worker.

    At most ``frequent_words`` segmentations are broadcast to the tasks. Rare and very long words
    are resolved with a join, while each text is carried as a compressed draft encoding.

    Null or empty text produces no ids. Null and duplicate document ids are preserved, other
    columns are ignored, and empty input produces no rows.
    """
    if not 8 <= longest_word < MAX_MERGE_POSITIONS - 4:
        raise ValueError(
            f"longest_word must lie between 8 and {MAX_MERGE_POSITIONS - 5}."
        )
    spark = docs.sparkSession
    docs = text.select_id_and_text(docs)
    split = partial(table.without_edges().words, longest=longest_word)
    with frames.eager_shuffle_cleanup(spark):
        lexicon = _build_lexicon(docs, table, split)
        is_short = F.length("word") <= _MAX_FREQUENT_WORD_LENGTH
        min_count = frames.find_frequency_threshold(
            lexicon.where(is_short), frequent_words
        )
        is_frequent = is_short & (F.col("count") >= min_count)
        frequent = lexicon.where(is_frequent).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])

        drafts = docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            partial(_build_draft_encodings, split, frequent["word"].combine_chunks()),
            "doc_id long, text_hash long, draft binary, rare array<binary>",
        )
        rare_words = drafts.select(
            "doc_id", "text_hash", F.posexplode("rare").alias("place", "word")
        )
        rare_encodings = materialize(
            rare_words.join(
                lexicon.where(~is_frequent).drop("count").hint("merge"), "word"
            )
            .groupBy(
                F.col("doc_id").alias("asker"), F.col("text_hash").alias("asker_hash")
            )
            .agg(
                F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"].alias(
                    "rare_ids"
                )
            )
        )
    join_condition = F.expr("doc_id <=> asker AND text_hash = asker_hash")
    with_rare_ids = drafts.drop("rare").join(
        rare_encodings.hint("merge"), join_condition, "left"
    )
    return with_rare_ids.select("doc_id", "text_hash", "draft", "rare_ids").mapInArrow(
        partial(
            _finalise_encodings,
            frequent["ids"].combine_chunks(),
            table.without_edges(),
            with_decoded,
        ),
        "doc_id long, text_hash long, ids array<int>"
        + ", decoded string" * with_decoded,
    )


def _build_lexicon(docs: DataFrame, table: PieceTable, split: partial) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and packed token ``ids``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text.iter_chunks(batches, 4 * text.CHUNK_BYTES):
            words = split(chunk["text"])[0]
            yield pa.record_batch(
                {"word": words.dictionary, "count": np.bincount(words.indices)}
            )

    spark = docs.sparkSession
    partial_counts = docs.select("text").mapInArrow(
        count_words, "word binary, count long"
    )
    word_counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        bytes=F.sum(F.length("word")),
    )
    n_partitions = frames.estimate_task_count(spark, metrics["bytes"], _LATTICE_BYTES)
    hash_agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": _LATTICE_BYTES
    }
    with configured(spark, hash_agg_conf):
        return materialize(segment_words(word_counts, table, n_partitions))


def _build_draft_encodings(
    split: partial, frequent: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's compressed word frequency ranks (0 for rare words) and its rare words."""
    compressor = zstandard.ZstdCompressor(level=1)
    for chunk in text.iter_chunks(batches, 2 * text.CHUNK_BYTES):
        words, offsets = split(chunk["text"])
        word_ids = words.indices.to_numpy()
        ranks = (arrays.find_indices(frequent, words.dictionary) + 1).astype("<u4")[
            word_ids
        ]
        rare_positions = np.flatnonzero(ranks == 0)
        # Split into byte planes: the high bytes are mostly zero and compress well when contiguous.
        byte_planes = ranks.view(np.uint8).reshape(-1, 4).T
        drafts = [
            compressor.compress(byte_planes[:, start:end].tobytes())
            for start, end in itertools.pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "draft": pa.array(drafts, pa.binary()),
                "rare": arrays.to_lists(
                    words.dictionary.take(word_ids[rare_positions]),
                    np.searchsorted(rare_positions, offsets),
                ),
            }
        )


def _finalise_encodings(
    frequent_ids: pa.Array,
    table: PieceTable,
    with_decoded: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        drafts = batch["draft"].to_pylist()
        word_counts = [zstandard.frame_content_size(draft) // 4 for draft in drafts]
        for rows in arrays.iter_group_slices(
            arrays.counts_to_offsets(word_counts), text.CHUNK_BYTES // 4
        ):
            byte_planes = [
                np.frombuffer(decompressor.decompress(draft), np.uint8)
                for draft in drafts[rows]
            ]
            byte_planes = np.concatenate(
                [buffer.reshape(4, -1) for buffer in byte_planes], axis=1
            )
            indices = byte_planes.T.copy().view("<i4").ravel() - 1
            rare_ids = batch["rare_ids"][rows].flatten().cast(pa.binary())
            indices[indices < 0] = len(frequent_ids) + np.arange(len(rare_ids))
            packed_ids = pa.concat_arrays(
                [frequent_ids.cast(pa.binary()), rare_ids]
            ).take(indices)
            ids, word_offsets = arrays.from_binary(packed_ids, table.id_type)
            offsets = word_offsets[arrays.counts_to_offsets(word_counts[rows])]
            # Collapse consecutive unknown bytes within a document into a single unknown piece.
            unknown_positions = np.flatnonzero(ids == table.unknown_id)
            duplicate_positions = np.setdiff1d(
                unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
            )
            ids = np.delete(ids, duplicate_positions)
            offsets = offsets - np.searchsorted(duplicate_positions, offsets)
            doc_keys = batch.select(["doc_id", "text_hash"])[rows]
            encoded = doc_keys.append_column(
                "ids", arrays.to_lists(ids.astype(np.int32), offsets)
            )
            if with_decoded:
                decoded = table.spell(ids, offsets).view(pa.string())
                encoded = encoded.append_column("decoded", decoded)
            yield encoded
