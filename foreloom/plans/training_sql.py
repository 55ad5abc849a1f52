"""DuckDB reference query for the recency weights."""

from foreloom.plans.shared_sql import LABELLED, finite_or_null

RECENCY_WEIGHTS = f"""
SELECT id, horizon, 0.5 + 42 * (ts_index - lo) / (hi - lo + 1e-9) AS multiplier,
    {finite_or_null("weight")} * multiplier AS fit_weight
FROM {LABELLED} JOIN (SELECT horizon, min(ts_index) AS lo, max(ts_index) AS hi FROM {LABELLED} GROUP BY horizon)
    USING (horizon)"""
