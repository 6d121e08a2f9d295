"""SparkSession setup and the library's tuning settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TuningSetting:
    """An integer tuning setting. Affects query plans, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target chunk size for splitting hot keys. A key is hot once it has twice this many rows.
ROWS_PER_CHUNK = TuningSetting("spark.tickmart.pieceRows", 50_000)
# Caps the size of the chunk metadata tables. Beyond this limit, chunks get larger instead.
MAX_CHUNKS = TuningSetting("spark.tickmart.maxPieces", 65_536)
# A lookup table is broadcast only if its measured size is at most this.
BROADCAST_THRESHOLD_BYTES = TuningSetting(
    "spark.tickmart.broadcastBytes", 32 * 1024 * 1024
)
# Target number of vectors in each tile that a similarity search task compares.
TILE_VECTORS = TuningSetting("spark.tickmart.tileVectors", 16_384)
# Target rows per task when computing and writing date partitions. Higher values give larger files.
TILE_ROWS = TuningSetting("spark.tickmart.tileRows", 1_000_000)

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets AQE use a shuffled hash join, avoiding both sorts, if all of one side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A run or micro-batch generates more classes than the default 100-entry cache can keep for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tickmart").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
