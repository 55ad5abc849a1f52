"""DuckDB reference queries for the maintenance jobs."""

from foreloom.plans import features_sql as families
from foreloom.plans.shared_sql import (
    SERIES_WINDOW_SPEC,
    KEYS,
    PANEL_PROJECTION,
    SERIES,
    format_each,
    finite_or_null,
)

LATEST_UPDATES = f"""(
    SELECT *, count(DISTINCT update_id) OVER (PARTITION BY id) AS n_versions FROM panel_updates
    WHERE {format_each("{0} IS NOT NULL", ("id", *KEYS, "ts_index"), " AND ")} AND horizon IN (1, 3, 10, 25)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1
)"""

REJECTED_UPDATES = f"""
SELECT DISTINCT update_id, concat_ws(',',
    {format_each("if({0} IS NULL, 'missing_{0}', NULL)", ("id", *KEYS, "horizon", "ts_index"))},
    if(horizon NOT IN (1, 3, 10, 25), 'unknown_horizon', NULL)) AS reason
FROM panel_updates WHERE reason != ''
"""

_MERGED = f"""(
    SELECT *, if(id IN (SELECT id FROM panel_train), 'updated', 'inserted') AS merge_action FROM {LATEST_UPDATES}
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action FROM panel_train WHERE id NOT IN (SELECT id FROM {LATEST_UPDATES})
)"""

MERGED_PANEL = f"SELECT id, {PANEL_PROJECTION}, update_id, merge_action FROM {_MERGED}"

REFRESHED_SERIES_FEATURES = f"""
WITH touched AS (
    SELECT {SERIES}, true AS is_touched FROM {LATEST_UPDATES}
    UNION SELECT {SERIES}, true FROM panel_train WHERE id IN (SELECT id FROM {LATEST_UPDATES})
), merged AS (
    SELECT id, {SERIES}, ts_index, {format_each(finite_or_null("{0}") + " AS {0}", ("feature_al", "y_target"))} FROM {_MERGED}
)
SELECT id, is_touched IS NOT NULL AS refreshed, {families.LIFECYCLE_COLUMNS["obs_idx"]} AS obs_idx,
    {families.LAG_COLUMNS["feature_al_lag1"]} AS feature_al_lag1,
    {families.ROLLING_COLUMNS["feature_al_rmean_20"]} AS feature_al_rmean_20,
    {families.ROLLING_COLUMNS["feature_al_rstd_20"]} AS feature_al_rstd_20,
    {families.EWM_COLUMNS["feature_al_ewm10"]} AS feature_al_ewm10,
    {families.LABEL_COLUMNS["y_lag1"]} AS y_lag1, {families.LABEL_COLUMNS["y_expand_mean"]} AS y_expand_mean
FROM merged LEFT JOIN touched USING ({SERIES}) WINDOW series AS ({SERIES_WINDOW_SPEC})"""
