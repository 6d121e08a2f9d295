"""DataFrame utilities shared across operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import arrays, text
from tickmart.session import configured
from tickmart.sources.workspace import materialize

_MAX_LABELS = 4_096

Batches = Iterator[pa.RecordBatch]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete each query's shuffle files as soon as its result is checkpointed or collected."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def estimate_task_count(
    spark: SparkSession, total_work: int | None, max_per_task: int
) -> int:
    """Return a task count that uses every core and caps each task at ``max_per_task`` units."""
    return max(
        spark.sparkContext.defaultParallelism, -(-(total_work or 0) // max_per_task)
    )


def map_numbered_groups(
    df: DataFrame,
    group_col: str,
    n_groups: int,
    func: Callable[[Batches], Batches],
    schema: str,
    *sort_cols: Column | str,
) -> DataFrame:
    """Stream each group's Arrow batches through ``func``. ``group_col`` holds zero-based group IDs.

    Groups are assigned to partitions round-robin, which balances tasks even with few groups. Group
    size bounds task memory, and the session's shuffle partition count bounds the number of tasks.
    """

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in itertools.pairwise(
                arrays.runs(batch[group_col].to_numpy())
            )
        )
        for _, group in itertools.groupby(
            chunks, lambda chunk: chunk[group_col][0].as_py()
        ):
            yield from func(group)

    n_partitions = min(
        n_groups, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = df.repartitionById(n_partitions, F.col(group_col) % n_partitions)
    return partitioned_df.sortWithinPartitions(group_col, *sort_cols).mapInArrow(
        process_partition, schema
    )


def find_frequency_threshold(counts: DataFrame, limit: int) -> int:
    """Return the lowest ``count`` threshold that at most ``limit`` rows meet or exceed.

    Counts that sum to n have fewer than sqrt(2 n) distinct values, which bounds the histogram size.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("rows"))
    top_counts = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
    cutoff = np.searchsorted(np.cumsum(top_counts["rows"].to_numpy()), limit, "right")
    return top_counts["count"][cutoff].as_py() + 1 if cutoff < len(top_counts) else 1


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated ``texts`` in random order, with ``classes`` as their indices into ``labels``.

    ``shares`` holds each label's relative frequency among all labelled rows.
    """

    texts: pa.Array
    classes: np.ndarray
    labels: list[Any]
    shares: np.ndarray


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Collect a stratified sample of at most ``max_rows`` texts and ``max_bytes`` in total.

    Labels are sampled equally until their rows are exhausted. Sampling uses a hash of ``doc_id``,
    so it is independent of partitioning. Texts are deduplicated within each label. Rows with a null
    label or ID, and texts larger than an eighth of ``max_bytes``, are excluded.
    """
    labelled_df = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    counts_df = (
        labelled_df.groupBy("label").count().orderBy("label").limit(_MAX_LABELS + 1)
    )
    label_counts = counts_df.toArrow()
    if len(label_counts) > _MAX_LABELS:
        raise ValueError(f"{label_col} has more than {_MAX_LABELS} distinct values.")
    # Approximate each row's rank within its label to avoid sorting a whole label in one task.
    approx_rank = (F.xxhash64(F.col("doc_id").cast("long")) / 2.0**64 + 0.5) * F.col(
        "count"
    )
    sampled_ids = (
        labelled_df.join(
            F.broadcast(
                docs.sparkSession.createDataFrame(label_counts, counts_df.schema)
            ),
            "label",
        )
        .select("doc_id", "label", approx_rank.alias("turn"))
        .where(F.col("turn") < 2 * max_rows)
        .orderBy("turn", "label")
        .limit(max_rows)
    )
    texts = materialize(
        text.select_id_and_text(docs)
        .join(F.broadcast(sampled_ids), "doc_id")
        .where(F.octet_length("text") <= max_bytes // 8)
        .groupBy("label", "text")
        .agg(F.min("turn").alias("turn"))
        .withColumn("bytes", F.octet_length("text"))
    )
    lengths = (
        texts.select("turn", "bytes").orderBy("turn", "bytes").limit(max_rows).toArrow()
    )
    cutoff = int(
        np.searchsorted(np.cumsum(lengths["bytes"].to_numpy()), max_bytes, "right")
    )
    candidates = texts.where(
        F.col("turn") <= max(lengths["turn"][:cutoff].to_pylist(), default=0)
    )
    sample = (
        candidates.orderBy("turn", "bytes", "text", "label").limit(cutoff).toArrow()
    )
    names = label_counts["label"].to_pylist()
    counts = label_counts["count"].to_numpy()
    classes = np.array(
        [names.index(name) for name in sample["label"].to_pylist()], np.int64
    )
    return LabelledSample(
        sample["text"].combine_chunks(), classes, names, counts / counts.sum()
    )


def is_finite_vector(embedding: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    all_finite = F.forall(embedding, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def deduplicate_vectors(vectors: DataFrame, **columns: Column) -> DataFrame:
    """Select ``vec_id`` and ``columns``, keeping the maximum row per ID and dropping null IDs."""
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    keyed_df = vectors.select(F.col("vec_id").cast("long"), row.alias("row")).dropna(
        subset="vec_id"
    )
    return (
        keyed_df.groupBy("vec_id")
        .agg(F.max("row").alias("row"))
        .select("vec_id", "row.*")
    )
