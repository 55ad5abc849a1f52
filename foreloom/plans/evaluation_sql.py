"""DuckDB reference queries for the evaluation jobs."""

from foreloom.plans.shared_sql import (
    FINITE_TRAIN,
    SERIES_WINDOW_SPEC,
    IS_COMPLETE,
    KEYS,
    LABELLED,
    SCOPE,
    SCORABLE,
    format_each,
    finite_or_null,
    skill,
)

_MODELS = ("pred_a", "pred_b", "pred_c")

SKILL_BY_HORIZON = f"""
SELECT {SCOPE}, count(*) AS n_rows, count(*) FILTER (NOT {IS_COMPLETE}) AS n_incomplete,
    if(n_incomplete = 0, {skill()}, NULL) AS skill, {skill(rows=IS_COMPLETE)} AS skill_complete
FROM holdout_predictions GROUP BY ROLLUP (horizon)"""

SKILL_BY_CODE = f"""
SELECT horizon, code, count(*) AS n_rows, {skill()} AS skill,
    sum(weight) / nullif(sum(sum(weight)) OVER (PARTITION BY horizon), 0) AS weight_share,
    sum(loss) / nullif(sum(sum(loss)) OVER (PARTITION BY horizon), 0) AS error_share
FROM (SELECT *, weight * (y_target - prediction) ** 2 AS loss FROM {SCORABLE}) GROUP BY horizon, code"""

PUBLIC_PRIVATE_SKILL = f"""
SELECT {SCOPE}, board, count(*) AS n_rows, {skill()} AS skill
FROM (SELECT *, if(md5(id)[1] IN ('0', '1', '2', '3'), 'public', 'private') AS board FROM {SCORABLE})
GROUP BY board, ROLLUP (horizon)"""

BASELINE_FORECAST_SKILL = f"""
SELECT {SCOPE}, count(*) AS n_rows, {skill()} AS skill
FROM (
    SELECT *,
        0.5 * (coalesce(feature_al, 0)
            - coalesce(avg(feature_al) OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0))
        + coalesce(avg(y_target) FILTER (ts_index <= 3500) OVER (PARTITION BY horizon, code),
            avg(y_target) FILTER (ts_index <= 3500) OVER (PARTITION BY horizon), 0) AS prediction
    FROM {FINITE_TRAIN}
) WHERE ts_index > 3500 AND {IS_COMPLETE} GROUP BY ROLLUP (horizon)"""

_ROWS_WITH_FOLDS = f"""(
    SELECT *, if(block > 0 AND step >= lead_in, 1 + (step - lead_in) // block, 0)::INT AS fold
    FROM (
        SELECT id, horizon, ts_index, {", ".join(KEYS)}, y_target, weight,
            dense_rank() OVER (PARTITION BY horizon ORDER BY ts_index) - 1 AS step,
            count(DISTINCT ts_index) OVER (PARTITION BY horizon) AS n_steps,
            n_steps // 6 AS block, n_steps - 5 * block AS lead_in
        FROM {LABELLED}
    )
)"""

TIME_SERIES_FOLDS = f"""
SELECT horizon, k AS fold, max(ts_index) FILTER (own_fold < k) AS fit_end_ts,
    min(ts_index) FILTER (own_fold = k) AS val_start_ts, max(ts_index) FILTER (own_fold = k) AS val_end_ts,
    count(*) FILTER (own_fold < k) AS n_fit, count(*) FILTER (own_fold = k) AS n_val
FROM (SELECT horizon, ts_index, fold AS own_fold, unnest([1, 2, 3, 4, 5]) AS k FROM {_ROWS_WITH_FOLDS})
GROUP BY horizon, k HAVING n_val > 0"""

_FOLD_MEANS_JOIN_TEMPLATE = """LEFT JOIN (SELECT horizon, k AS fold, {0}, avg(y_target) AS {0}_mean FROM fitting GROUP BY ALL)
    USING (horizon, fold, {0})"""

FOLD_TARGET_ENCODING = f"""
WITH folded AS MATERIALIZED {_ROWS_WITH_FOLDS},
fitting AS (SELECT *, unnest(range(fold + 1, 6))::INT AS k FROM folded)
SELECT id, horizon, fold, {format_each("coalesce({0}_mean, fold_mean) AS {0}_enc", KEYS)}
FROM folded JOIN (SELECT horizon, k AS fold, avg(y_target) AS fold_mean FROM fitting GROUP BY ALL) USING (horizon, fold)
{format_each(_FOLD_MEANS_JOIN_TEMPLATE, KEYS, " ")}"""

MODEL_COMPARISON = f"""
WITH predictions AS (
    SELECT *, list_avg([{", ".join(_MODELS)}]) AS mean
    FROM (SELECT id, {format_each(finite_or_null("{0}") + " AS {0}", _MODELS)} FROM oof_predictions)
), scores AS (
    SELECT {SCOPE}, model_name, count(*) AS n_rows, count(value) AS n_predicted, {skill("coalesce(value, 0)")} AS skill
    FROM (FROM predictions UNPIVOT INCLUDE NULLS (value FOR model_name IN ({", ".join(_MODELS)}, mean)))
    JOIN {LABELLED} USING (id) WHERE isfinite(weight) GROUP BY model_name, ROLLUP (horizon)
)
SELECT *, rank() OVER (PARTITION BY scope ORDER BY round(skill, 9) DESC)::INT AS skill_rank FROM scores"""

SKILL_BY_FOLD = f"""
SELECT *, avg(skill) OVER folds AS mean_skill, stddev_samp(skill) OVER folds AS std_skill
FROM (
    SELECT horizon, fold, model_name, count(*) AS n_rows, {skill()} AS skill
    FROM (FROM oof_predictions UNPIVOT (prediction FOR model_name IN ({", ".join(_MODELS)})))
    JOIN {_ROWS_WITH_FOLDS} USING (id) WHERE fold > 0 AND {IS_COMPLETE} GROUP BY horizon, fold, model_name
) WINDOW folds AS (PARTITION BY horizon, model_name)"""
