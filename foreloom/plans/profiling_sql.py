"""DuckDB reference queries for the exact profiling jobs."""

from foreloom.plans.shared_sql import (
    FEATURES,
    FINITE_STACKED,
    FINITE_TRAIN,
    SERIES_WINDOW_SPEC,
    KEYS,
    LABELLED,
    SERIES,
    correlation,
    format_each,
    unpivot_category_keys,
)

_SUMMARY_TEMPLATE = """
SELECT '{0}' AS panel, count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE panel_{0})) AS n_columns,
    min(ts_index) AS ts_min, max(ts_index) AS ts_max, list_sort(list(DISTINCT horizon)) AS horizons,
    count(DISTINCT code) AS n_codes, count(DISTINCT sub_code) AS n_sub_codes,
    count(DISTINCT sub_category) AS n_sub_categories
FROM panel_{0}"""

PANEL_SUMMARY = format_each(_SUMMARY_TEMPLATE, ("train", "test"), " UNION ALL ")

_MISSING_REPORT_TEMPLATE = """
SELECT '{0}' AS panel, column_name, count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
    100 * n_missing / count(*) AS pct_missing
FROM panel_{0} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(feature_.*|y_target|weight)$')))
GROUP BY column_name HAVING n_missing > 0"""

MISSING_REPORT = format_each(_MISSING_REPORT_TEMPLATE, ("train", "test"), " UNION ALL ")

SERIES_INTEGRITY = f"""
SELECT {SERIES}, count(*) FILTER (panel = 'train') AS n_train, count(*) FILTER (panel = 'test') AS n_test,
    n_train - count(y_target) AS n_unlabelled, min(ts_index) AS first_ts, max(ts_index) AS last_ts,
    count(*) - count(DISTINCT ts_index) AS n_repeats, greatest(max(unused), 0) AS longest_gap,
    coalesce(min(ts_index) FILTER (panel = 'test') <= max(ts_index) FILTER (panel = 'train'), false) AS has_overlap
FROM (SELECT *, lead(ts_index) OVER ({SERIES_WINDOW_SPEC}) - ts_index - 1 AS unused FROM {FINITE_STACKED})
GROUP BY {SERIES}"""

UNSEEN_CATEGORIES = f"""
SELECT horizon, key_name, count(*) AS n_test_rows, count(*) FILTER (seen IS NULL) AS n_unseen_rows,
    count(DISTINCT category) FILTER (seen IS NULL) AS n_unseen_values, n_unseen_rows / n_test_rows AS unseen_share
FROM {unpivot_category_keys("panel_test")}
LEFT JOIN (SELECT DISTINCT horizon, key_name, category, true AS seen FROM {unpivot_category_keys(LABELLED)})
    USING (horizon, key_name, category)
GROUP BY horizon, key_name"""

_UNPIVOT_FEATURES = (
    f"UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(FEATURES)}))"
)

TRAIN_TEST_DRIFT = f"""
WITH profiles AS (
    SELECT panel, horizon, feature, 1 - count(value) / count(*) AS missing, avg(value) AS mean,
        stddev_samp(value) AS std, count(DISTINCT value) AS n_distinct
    FROM {FINITE_STACKED} {_UNPIVOT_FEATURES} GROUP BY ALL
)
SELECT horizon, feature, {format_each("train.{0} AS train_{0}, test.{0} AS test_{0}", ("missing", "mean", "std"))},
    if(train.n_distinct > 1, (test.mean - train.mean) / train.std, NULL) AS mean_shift
FROM profiles train JOIN profiles test USING (horizon, feature) WHERE train.panel = 'train' AND test.panel = 'test'"""

FEATURE_TARGET_CORRELATION = f"""
SELECT *, CASE WHEN correlation IS NOT NULL THEN
    rank() OVER (PARTITION BY horizon ORDER BY round(abs(correlation), 9) DESC NULLS LAST)::INT END AS strength_rank
FROM (
    SELECT horizon, feature, count(value + y_target) AS n_pairs, {correlation("value", "y_target")} AS correlation
    FROM {FINITE_TRAIN} {_UNPIVOT_FEATURES} GROUP BY horizon, feature
)"""

_NUMBERED_ROWS = f"""(
    SELECT {SERIES}, y_target, feature_al, feature_am, feature_cg, feature_s, row_number() OVER ({SERIES_WINDOW_SPEC}) AS place
    FROM {FINITE_TRAIN}
)"""
_SERIES_JOIN_CONDITION = format_each("own.{0} = other.{0}", [*KEYS, "horizon"], " AND ")

BEST_FEATURE_SHIFT = f"""
WITH pairs AS (
    SELECT own.horizon, own.y_target, rows_ahead, {format_each("other.feature_{0}", ("al", "am", "cg", "s"))}
    FROM (SELECT *, unnest(range(-27, 28))::INT AS rows_ahead FROM {_NUMBERED_ROWS}) own
    LEFT JOIN {_NUMBERED_ROWS} other ON {_SERIES_JOIN_CONDITION} AND other.place = own.place + rows_ahead
)
SELECT *, correlation IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY horizon, feature ORDER BY round(abs(correlation), 9) DESC NULLS LAST, rows_ahead) AS is_best
FROM (
    SELECT horizon, feature, rows_ahead, count(value + y_target) AS n_pairs,
        {correlation("value", "y_target")} AS correlation
    FROM pairs UNPIVOT INCLUDE NULLS (value FOR feature IN (feature_al, feature_am, feature_cg, feature_s))
    GROUP BY horizon, feature, rows_ahead
)"""

TARGET_AUTOCORRELATION = f"""
SELECT own.horizon, own.code, lag_rows, count(*) AS n_pairs,
    {correlation("own.y_target", "other.y_target")} AS correlation
FROM (SELECT *, unnest([1, 3, 5, 10, 25]) AS lag_rows FROM {_NUMBERED_ROWS}) own
JOIN {_NUMBERED_ROWS} other ON {_SERIES_JOIN_CONDITION} AND other.place = own.place - lag_rows
WHERE own.y_target IS NOT NULL AND other.y_target IS NOT NULL
GROUP BY own.horizon, own.code, lag_rows"""
