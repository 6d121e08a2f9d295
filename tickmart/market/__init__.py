"""Cross-coin analytics: market breadth, benchmark comparisons and co-movement."""
