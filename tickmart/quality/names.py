"""Detection of near-duplicate coin names that the marts treat as distinct keys."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.lookup import LookupTable
from tickmart.schemas import TEXT
from tickmart.sources.workspace import materialize


def find_lookalike_names(prices_df: DataFrame) -> DataFrame:
    """Find coin names that differ only in case, surrounding whitespace or Unicode form.

    Returns each coin with its row count, the number of variants of its name (``spellings``) and
    the canonical variant (``main_coin``): the one with the most rows, with ties broken by
    code-point order.
    """

    @F.arrow_udf(TEXT)
    def normalise_names(names: pa.Array) -> pa.Array:
        return pa.array(
            [name and _normalise_name(name) for name in names.to_pylist()], pa.string()
        )

    coins_df = materialize(
        prices_df.groupBy("coin")
        .agg(
            F.count("*").alias("records_count"),
            F.max("extracted_at").alias("last_seen"),
        )
        .withColumn("plain_name", normalise_names("coin"))
    )
    sort_key = F.struct(-F.col("records_count"), "coin")
    name_groups_df = coins_df.groupBy("plain_name").agg(
        F.count("*").alias("spellings"), F.min_by("coin", sort_key).alias("main_coin")
    )
    variants_df = LookupTable(
        name_groups_df.where("spellings > 1"), ["plain_name"]
    ).attach(coins_df)
    return variants_df.select(
        "coin", "main_coin", "spellings", "records_count", "last_seen"
    )


def _normalise_name(name: str) -> str:
    """Normalise a name for Unicode caseless matching and strip all surrounding whitespace."""
    return normalize("NFKC", normalize("NFKD", name).casefold()).strip()
