"""Column expressions and distributed ranking, quantile and statistics helpers."""
