"""DuckDB reference queries for the postprocessing jobs."""

from foreloom.plans.shared_sql import (
    LABELLED,
    SCOPE,
    SCORABLE,
    STACKED,
    finite_or_null,
    nan_to_null,
    skill,
)

# Candidate scale factors for the grid search.
_FINE_GRID = "[0.90, 0.92, 0.95, 0.97, 1, 1.02, 1.05, 1.07, 1.10, 1.12, 1.15, 1.17, 1.20, 1.25, 1.30, 1.35, 1.40]"
_COARSE_GRID = "[0.95, 1, 1.05, 1.10, 1.15, 1.20, 1.25, 1.30]"


def _best_scales_sql(relation: str, group_keys: str, grid: str = _FINE_GRID) -> str:
    return f"""(
        SELECT {group_keys}, max(n) AS n_rows, first(tried ORDER BY score DESC, tried) AS scale, max(score) AS skill
        FROM (
            SELECT {group_keys}, count(*) AS n, tried, {skill("tried * prediction")} AS score
            FROM (SELECT *, unnest({grid})::DOUBLE AS tried FROM {relation}) GROUP BY {group_keys}, tried
        ) GROUP BY {group_keys}
    )"""


def _join_scales_sql(relation: str, fit_relation: str = SCORABLE) -> str:
    return f"""(
        SELECT scaled.*, coalesce(horizons.scale, 1) AS horizon_scale,
            coalesce(if(codes.n_rows >= 30, codes.scale, horizons.scale), 1) AS scale
        FROM {relation} scaled
        LEFT JOIN {_best_scales_sql(fit_relation, "horizon")} horizons USING (horizon)
        LEFT JOIN {_best_scales_sql(fit_relation, "horizon, code")} codes USING (horizon, code)
    )"""


def _clip_sql(expr: str) -> str:
    return f"""CASE WHEN isnan({expr}) THEN NULL WHEN {expr} < clip_lo THEN clip_lo
        WHEN {expr} > clip_hi THEN clip_hi ELSE {expr} END"""


_SKILL_METRICS = f"""{skill()} AS skill_raw, {skill("horizon_scale * prediction")} AS skill_horizon_scaled,
    {skill("scale * prediction")} AS skill_code_scaled"""

_CLIP_BOUNDS = f"""(
    SELECT horizon, count(*) AS n_labels, quantile_cont(y_target, 0.005) AS clip_lo,
        quantile_cont(y_target, 0.995) AS clip_hi
    FROM {LABELLED} GROUP BY horizon
)"""

BEST_SCALE_BY_HORIZON = f"SELECT * FROM {_best_scales_sql(SCORABLE, 'horizon')}"

BEST_SCALE_BY_CODE = f"""
SELECT horizon, code, count(*) AS n_rows, n_rows >= 30 AS own_scale, scale, {skill("scale * prediction")} AS skill
FROM {_join_scales_sql(SCORABLE)} GROUP BY horizon, code, scale"""

VALIDATION_REPORT = f"""
SELECT {SCOPE}, count(*) AS n_rows, count(DISTINCT code) AS n_codes, {_SKILL_METRICS},
    if(horizon IS NULL, NULL, max(horizon_scale)) AS horizon_scale,
    min(scale) AS min_code_scale, max(scale) AS max_code_scale
FROM {_join_scales_sql(SCORABLE)} GROUP BY ROLLUP (horizon)"""

CALIBRATION_FORWARD_CHECK = f"""
WITH halves AS (
    SELECT *, ts_index <= (min(ts_index) OVER whole + max(ts_index) OVER whole) / 2 AS is_early
    FROM {SCORABLE} WINDOW whole AS (PARTITION BY horizon)
), early AS (FROM halves WHERE is_early), late AS (FROM halves WHERE NOT is_early)
SELECT horizon, n_early, count(*) AS n_late, horizon_scale, {_SKILL_METRICS}
FROM {_join_scales_sql("late", "early")}
JOIN (SELECT horizon, count(*) AS n_early FROM early GROUP BY horizon) USING (horizon)
GROUP BY horizon, n_early, horizon_scale"""

LINEAR_CALIBRATION = f"""
WITH lines AS (
    SELECT horizon, (xy - x * y) / (xx - x * x) AS fitted_slope, y - fitted_slope * x AS fitted_intercept
    FROM (
        SELECT horizon, weighted_avg(prediction, weight) AS x, weighted_avg(y_target, weight) AS y,
            weighted_avg(prediction ** 2, weight) AS xx, weighted_avg(prediction * y_target, weight) AS xy
        FROM {SCORABLE} WHERE weight > 0 GROUP BY horizon HAVING count(DISTINCT prediction) > 1
    )
)
SELECT id, horizon, coalesce(fitted_slope, 1) AS slope, coalesce(fitted_intercept, 0) AS intercept,
    slope * {finite_or_null("pred_raw")} + intercept AS calibrated
FROM raw_predictions LEFT JOIN lines USING (horizon)"""

PERCENTILE_CLIP_REPORT = f"""
SELECT horizon, n_labels, clip_lo, clip_hi, count(id) - count(value) AS n_missing,
    count(*) FILTER (value < clip_lo) AS n_below, count(*) FILTER (value > clip_hi) AS n_above,
    avg({_clip_sql("value")}) AS mean_clipped
FROM {_CLIP_BOUNDS} LEFT JOIN (SELECT *, {nan_to_null("pred_raw")} AS value FROM raw_predictions) USING (horizon)
GROUP BY horizon, n_labels, clip_lo, clip_hi"""

PREDICTIONS_SCALED_BY_CODE = f"""
SELECT id, horizon, code, scale, {_clip_sql("pred_raw * scale")} AS prediction
FROM {_join_scales_sql(f"(FROM raw_predictions LEFT JOIN (SELECT id, code FROM {STACKED}) USING (id))")}
LEFT JOIN {_CLIP_BOUNDS} USING (horizon)"""

PREDICTIONS_SCALED_BY_HORIZON = f"""
SELECT id, horizon, coalesce(best.scale, 1) AS scale, {_clip_sql("pred_raw * coalesce(best.scale, 1)")} AS prediction
FROM raw_predictions LEFT JOIN {_best_scales_sql(SCORABLE, "horizon", _COARSE_GRID)} best USING (horizon)
LEFT JOIN {_CLIP_BOUNDS} USING (horizon)"""

_SUBMISSION_VALIDATION_TEMPLATE = """
SELECT *, n_rows = n_expected AND n_null_predictions + n_missing_ids + n_extra_ids = 0 AS is_valid
FROM (
    SELECT file_name, count(*) AS n_rows, (SELECT count(*) FROM panel_test) AS n_expected,
        count(*) FILTER (prediction IS NULL OR isnan(prediction)) AS n_null_predictions,
        (SELECT count(*) FROM (
            SELECT id FROM panel_test EXCEPT SELECT id FROM {0} WHERE file_name = handed_in.file_name
        )) AS n_missing_ids,
        (SELECT count(*) FROM (
            SELECT id FROM {0} WHERE file_name = handed_in.file_name EXCEPT SELECT id FROM panel_test
        )) AS n_extra_ids,
        count(*) - count(DISTINCT [id]) AS n_repeats, count(*) FILTER (isinf(prediction)) AS n_infinite
    FROM {0} handed_in GROUP BY file_name
)"""

SUBMISSION_VALIDATION = _SUBMISSION_VALIDATION_TEMPLATE.format("submissions")

PREDICTION_FILE_VALIDATION = f"""
WITH exported AS MATERIALIZED (SELECT '' AS file_name, * FROM ({PREDICTIONS_SCALED_BY_CODE}))
SELECT * EXCLUDE (file_name), list_filter([
    if(n_rows != n_expected, 'wrong_row_count', NULL), if(n_null_predictions > 0, 'null_predictions', NULL),
    if(n_missing_ids > 0, 'missing_ids', NULL), if(n_extra_ids > 0, 'extra_ids', NULL)
], lambda fault: fault IS NOT NULL) AS faults,
    (SELECT min({finite_or_null("prediction")}) FROM exported) AS min_prediction,
    (SELECT max({finite_or_null("prediction")}) FROM exported) AS max_prediction,
    (SELECT avg({finite_or_null("prediction")}) FROM exported) AS mean_prediction
FROM ({_SUBMISSION_VALIDATION_TEMPLATE.format("exported")})"""

PREDICTION_SUMMARY = f"""
SELECT file_name, count(*) AS n_rows, count(value) AS n_finite, min(value) AS min_prediction,
    max(value) AS max_prediction, avg(value) AS mean_prediction
FROM (SELECT file_name, {finite_or_null("prediction")} AS value FROM submissions) GROUP BY file_name"""
