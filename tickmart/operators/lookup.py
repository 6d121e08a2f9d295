"""Join a large, skewed table with a lookup table that has one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tickmart.operators.hot_keys import (
    SALT_BUCKETS,
    HotKeys,
    explode_salts,
    deterministic_salt,
)
from tickmart.operators.key_filter import KeyBloomFilter
from tickmart.session import BROADCAST_THRESHOLD_BYTES, ROWS_PER_CHUNK
from tickmart.sources.workspace import materialize_with_metrics

# Upper bound on the size of a non-nested field in a row, excluding string contents.
_FIELD_BYTES = 24


class LookupTable:
    """A materialized table with a flat schema and one row per key, sized during materialization.

    Lookup tables grow with the data, so they are broadcast only if the measured size allows it.
    Any extra ``metrics`` aggregates are computed in the same pass and stored in ``measured``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        self.table, self.measured = materialize_with_metrics(
            df,
            count=F.count("*"),
            bytes=F.sum(_estimate_row_bytes(df.schema)),
            **metrics,
        )
        self.count = self.measured["count"]
        self._limit = BROADCAST_THRESHOLD_BYTES.of(df.sparkSession)
        self.small = (self.measured["bytes"] or 0) <= self._limit

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` with the lookup table. ``how`` is 'inner', 'left', 'semi' or 'anti'.

        If the table is too large to broadcast, hot keys are salted and their lookup rows are
        replicated to each salt bucket. Identical rows get the same salt, so deduplicate or
        aggregate large numbers of exact duplicates first.
        """
        if self.small:
            return df.join(F.broadcast(self.table), self.keys, how)
        hot_keys = HotKeys.find(df, self.keys, ROWS_PER_CHUNK.of(df.sparkSession))
        if how == "semi":
            df = self._likely_matches(df)
        if hot_keys is None:
            return df.join(self.table.hint("merge"), self.keys, how)
        salted_df = hot_keys.attach(df).withColumn(
            SALT_BUCKETS, deterministic_salt(SALT_BUCKETS, *df.columns)
        )
        replicated_df = hot_keys.attach(self.table).withColumn(
            SALT_BUCKETS, explode_salts(SALT_BUCKETS)
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, SALT_BUCKETS], how
        ).drop(SALT_BUCKETS)

    def matches_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the table. ``df`` must have no hot keys.

        A small table is broadcast and filters ``df`` during the scan, avoiding a shuffle.
        """
        keys_df = self.table.select(*self.keys)
        if self.small:
            return df.join(F.broadcast(keys_df), self.keys, "semi")
        return self._likely_matches(df).join(keys_df.hint("merge"), self.keys, "semi")

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join the table with ``df``, which must be unique by key. ``how`` is 'left' or 'anti'."""
        return self.table.join(self._likely_matches(df), self.keys, how)

    def _likely_matches(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` before a shuffle by key hash, or by Bloom filter if there are many keys."""
        if self.count * _FIELD_BYTES > self._limit:
            return KeyBloomFilter(self.table, self.keys, self.count).likely(df)
        schema = self.table.schema
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(schema[key].dataType) for key in self.keys)
        )
        hashes_df = F.broadcast(self.table.select(key_hash.alias("_key_hash")))
        return df.join(hashes_df, key_hash == F.col("_key_hash"), "semi")


def _estimate_row_bytes(schema: StructType) -> Column:
    """Return an upper bound on each row's size in bytes."""
    size_exprs = [str(_FIELD_BYTES * len(schema))]
    for field in schema:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            raise TypeError(f"Cannot measure the nested column {field.name}.")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
    return F.expr(" + ".join(size_exprs))
