"""DuckDB reference queries for the output of the streaming jobs after all input has been processed."""

from foreloom.plans.maintenance_sql import LATEST_UPDATES
from foreloom.plans.postprocessing_sql import PREDICTIONS_SCALED_BY_CODE
from foreloom.plans.shared_sql import (
    FINITE_STACKED,
    FINITE_TRAIN,
    IS_COMPLETE,
    PANEL_PROJECTION,
    SERIES,
    format_each,
    finite_or_null,
    unpivot_category_keys,
    skill,
)

LATEST_VERSIONS = (
    f"SELECT id, {PANEL_PROJECTION}, update_id, n_versions FROM {LATEST_UPDATES}"
)

LABEL_MATCHES = f"""
SELECT DISTINCT update_id, id, y_target, {format_each(f"y_target - {finite_or_null('pred_{0}')} AS error_{{0}}", "abc")}
FROM panel_updates JOIN oof_predictions USING (id) WHERE isfinite(y_target)"""

SKILL_BY_BLOCK = f"""
WITH scored AS (
    SELECT DISTINCT *, (floor(ts_index / 50) * 50)::INT AS own_block, {IS_COMPLETE} AS is_complete
    FROM holdout_predictions
)
SELECT horizon, block_start, count(*) FILTER (own_block = block_start AND is_complete) AS n_scored,
    count(*) FILTER (own_block = block_start AND NOT is_complete) AS n_skipped,
    {skill(rows="own_block = block_start AND is_complete")} AS skill,
    {skill(rows="own_block <= block_start AND is_complete")} AS skill_to_date
FROM scored JOIN (SELECT DISTINCT horizon, own_block AS block_start FROM scored) USING (horizon)
GROUP BY horizon, block_start"""

CATEGORY_STATISTICS = f"""
SELECT horizon, key_name, category, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY horizon, key_name) AS row_share, count(y_target) AS n_labels,
    avg(y_target) AS y_mean, if(n_labels = 1, 1, stddev_samp(y_target)) AS y_std
FROM {unpivot_category_keys(FINITE_TRAIN)} GROUP BY horizon, key_name, category"""

CROSS_SECTION_STATISTICS = f"""
SELECT horizon, ts_index, feature, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM (
    SELECT *, feature_al - feature_am AS d_al_am, feature_cg - feature_by AS d_cg_by
    FROM {FINITE_STACKED} WHERE panel = 'test'
) UNPIVOT INCLUDE NULLS (value FOR feature IN (feature_al, feature_am, feature_cg, feature_by, d_al_am, d_cg_by))
GROUP BY horizon, ts_index, feature"""

SERIES_STATE = f"""
SELECT {SERIES}, count(*) AS n_rows, max(ts_index) AS last_ts,
    {format_each("max(feature_al) FILTER (k = {0}) AS al_lag{0}", (1, 3, 5, 10, 25))},
    avg(feature_al) FILTER (k <= 20) AS al_rmean_20, stddev_samp(feature_al) FILTER (k <= 20) AS al_rstd_20,
    sum(feature_al * (9 / 11) ** k) / sum((9 / 11) ** k) FILTER (feature_al IS NOT NULL) AS al_ewm10
FROM (SELECT *, row_number() OVER (PARTITION BY {SERIES} ORDER BY ts_index DESC, id DESC) AS k FROM {FINITE_STACKED})
GROUP BY {SERIES}"""

ACCEPTED_PREDICTIONS = f"""
SELECT * FROM ({PREDICTIONS_SCALED_BY_CODE}) WHERE prediction IS NOT NULL AND id IN (SELECT id FROM panel_test)"""
