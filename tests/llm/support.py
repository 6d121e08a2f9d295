"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "  Two  Words\r\n",
    "12345 67.89 ---",
    "na\xefve \u1e9e \u65e5\u672c\u8a9e \U0001f642 e\u0301 \xa0\u2003 \x00\x1c end",
    "it's <|endoftext|> \n\n<|startoftext|>, they'd",
    "ab" * 3_000,
    "a long text, again and again.\n\n" * 4_000,
]

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score key row rank shard slot run ids piece start length offset n_shingles component_id "
    "class_id size bucket word count node weight vector"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, plus ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(vec_id, embedding, label)`` DataFrame, plus ``CONFLICTING_COLUMNS``."""
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def generate_vocabulary(rng: random.Random, letters: str, size: int = 300) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size)]


def generate_text(rng: random.Random, words: Sequence[str], n_sentences: int) -> str:
    sentences = (
        " ".join(rng.choices(words, k=rng.randint(3, 12))) for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups.update(dict.fromkeys(merged := groups[src] | groups[dst], merged))
    return {node: min(group) for node, group in groups.items()}
