"""Predefined jobs. Each takes a Spark session and a data directory, and returns its result.

The data directory holds the input tables as ``<name>.parquet`` and is never modified. Jobs that
write tables use a new directory under ``spark.checkpoint.dir``, or under ``root`` if provided.

Each module has a DuckDB SQL reference implementation in ``<module>_sql.py``. It favours clarity
over performance, and the tests check every job's output against it.
"""
