"""Price marts, feed audits and market analytics over JSON price snapshots, on Spark."""

__version__ = "0.1.0"
