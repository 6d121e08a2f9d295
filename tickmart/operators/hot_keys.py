"""Detect and salt hot keys, which have too many rows for a single task."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.session import MAX_CHUNKS

log = logging.getLogger(__name__)

SALT_BUCKETS = "_pieces"

# Row counts per key are estimated by sampling this many rows per bucket. Sampling only affects
# the plan: every row is processed regardless of which keys are detected.
SAMPLES_PER_BUCKET = 16
# A Python task holds a whole bucket in memory, which takes gigabytes above this row count.
_LARGE_BUCKET_ROWS = 5_000_000


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their ``SALT_BUCKETS`` counts, which total at most about ``MAX_CHUNKS``."""

    keys: list[str]
    table: DataFrame

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], rows_per_bucket: int
    ) -> HotKeys | None:
        """Return the keys with enough rows for two salt buckets, or ``None`` if there are none."""
        spark, total = df.sparkSession, df.count()
        rows_per_bucket = salt_bucket_size(spark, rows_per_bucket, total)
        if total < 2 * rows_per_bucket:
            return None
        samples_per_bucket = min(SAMPLES_PER_BUCKET, rows_per_bucket)
        hot_keys_df = (
            df.sample(samples_per_bucket / rows_per_bucket, seed=0)
            .groupBy(*keys)
            .agg(F.expr(f"int(count(*) DIV {samples_per_bucket})").alias(SALT_BUCKETS))
            .where(F.col(SALT_BUCKETS) >= 2)
        )
        # Collect the result so both sides of a join see the same hot keys, even after a task retry.
        arrow_table = hot_keys_df.toArrow()
        return (
            cls(list(keys), spark.createDataFrame(arrow_table, hot_keys_df.schema))
            if len(arrow_table)
            else None
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_BUCKETS``: the bucket count for each row's key, or 1 if the key is not hot."""
        return df.join(F.broadcast(self.table), self.keys, "left").fillna(
            1, SALT_BUCKETS
        )


def salt_bucket_size(spark: SparkSession, target_size: int, total: int) -> int:
    """Return rows per bucket: ``target_size``, or more if ``total`` rows need too many buckets."""
    size = max(target_size, math.ceil(total / MAX_CHUNKS.of(spark)))
    if size > max(target_size, _LARGE_BUCKET_ROWS):
        log.warning(
            "Pieces have %d rows. Raise %s if tasks lack memory.", size, MAX_CHUNKS.key
        )
    return size


def deterministic_salt(num_buckets_col: str, *hash_cols: str) -> Column:
    """Hash ``hash_cols`` into a salt bucket, so a retried task assigns each row the same salt."""
    return F.pmod(F.xxhash64(*hash_cols), num_buckets_col).cast("int")


def explode_salts(num_buckets_col: str) -> Column:
    """Replicate each row once per salt bucket."""
    return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col) - 1))
