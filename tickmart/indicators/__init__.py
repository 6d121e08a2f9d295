"""Per-coin indicators: calendar aggregations, moving statistics and risk metrics."""
