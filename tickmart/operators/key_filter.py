"""A Bloom filter of bounded size for identifying non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.session import BROADCAST_THRESHOLD_BYTES

# Each key sets this many bits in one 64-bit word, so a single equi-join tests all of them.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 4
_WORD_BYTES = 16


class KeyBloomFilter:
    """A Bloom filter over the ``keys`` of a table with ``count`` rows. It has no false negatives.

    The false positive rate is about 1%, and rises once the filter reaches the broadcast
    threshold. An exact join must follow.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], count: int):
        spark, schema = df.sparkSession, df.schema
        num_words = (
            min(
                count // _KEYS_PER_WORD,
                BROADCAST_THRESHOLD_BYTES.of(spark) // _WORD_BYTES,
            )
            or 1
        )
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(schema[key].dataType) for key in keys)
        )
        self._word = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
        self._bits = F.lit(0).cast("long")
        for index in range(_BITS_PER_KEY):
            bit_position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
            self._bits = self._bits.bitwiseOR(bit)
        self._table = df.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_bits")
        )

    def likely(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the table."""
        return self._tested(df, "semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the table."""
        return self._tested(df, "anti")

    def _tested(self, df: DataFrame, how: str) -> DataFrame:
        all_bits_set = F.col("_bits").bitwiseAND(self._bits) == self._bits
        return df.join(
            F.broadcast(self._table), (self._word == F.col("_word")) & all_bits_set, how
        )
