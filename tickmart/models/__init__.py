"""Models trained on price history: trends, forecasts, segments and anomaly scores."""
