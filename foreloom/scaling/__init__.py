"""Exact window functions, ranks, quantiles and joins that handle heavily skewed keys."""
