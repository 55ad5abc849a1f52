"""DuckDB reference queries for the preparation jobs."""

from foreloom.plans.shared_sql import (
    FEATURES,
    FINITE_STACKED,
    KEYS,
    PANEL_PROJECTION,
    SERIES,
    STACKED,
    format_each,
    nan_to_null,
    unpivot_category_keys,
)

_FORWARD_FILLED = f"""(
    SELECT * REPLACE ({format_each(f"last_value({nan_to_null('{0}')} IGNORE NULLS) OVER so_far AS {{0}}", FEATURES)})
    FROM {STACKED} WINDOW so_far AS (PARTITION BY panel, {SERIES} ORDER BY ts_index, id ROWS UNBOUNDED PRECEDING)
)"""

STACKED_PANEL = f"SELECT id, panel, {PANEL_PROJECTION} FROM {STACKED}"

PREPARED_PANEL = f"""
WITH filled AS MATERIALIZED {_FORWARD_FILLED},
medians AS (SELECT {format_each("median({0}) AS median_{0}", FEATURES)} FROM filled WHERE panel = 'train')
SELECT id, panel, {SERIES}, ts_index, {format_each("(dense_rank() OVER (ORDER BY {0}) - 1)::INT AS {0}_idx", KEYS)},
    [{format_each("coalesce({0}, median_{0})::FLOAT", FEATURES)}] AS features,
    ({nan_to_null("y_target")})::FLOAT AS y_target, ({nan_to_null("weight")})::FLOAT AS weight
FROM filled, medians"""

SHARED_CATEGORIES = f"""
SELECT key_name, category, (row_number() OVER (PARTITION BY key_name ORDER BY category) - 1)::INT AS category_idx,
    bool_or(panel = 'train') AS in_train, bool_or(panel = 'test') AS in_test
FROM {unpivot_category_keys(STACKED)} GROUP BY key_name, category"""

FORWARD_FILL = (
    f"SELECT id, panel, [{', '.join(FEATURES)}] AS features FROM {_FORWARD_FILLED}"
)

IMPUTATION_MEDIANS = f"""
SELECT feature, median(value) FILTER (panel = 'train') AS fill_value,
    count(*) FILTER (panel = 'train' AND value IS NULL) AS n_train_open,
    count(*) FILTER (panel = 'test' AND value IS NULL) AS n_test_open
FROM {_FORWARD_FILLED} UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)})) GROUP BY feature"""

_NARROW_TYPES_TEMPLATE = """
SELECT '{0}' AS panel, column_name,
    CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'DOUBLE' THEN 'float'
        WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
        WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint' ELSE 'int' END AS new_type,
    min_value, max_value
FROM (DESCRIBE panel_{0}) LEFT JOIN (
    SELECT column_name, min(value)::BIGINT AS min_value, max(value)::BIGINT AS max_value
    FROM panel_{0} UNPIVOT (value FOR column_name IN (horizon, ts_index)) GROUP BY column_name
) USING (column_name)"""

NARROW_TYPES = format_each(_NARROW_TYPES_TEMPLATE, ("train", "test"), " UNION ALL ")

TIME_SPLIT = "SELECT id, horizon, ts_index, if(ts_index <= 3000, 'train', 'validation') AS split_name FROM panel_train"

MODEL_INPUT_SETS = f"""
SELECT id, horizon,
    CASE WHEN y_target IS NULL THEN 'score' WHEN ts_index <= 3500 THEN 'fit' ELSE 'validation' END AS row_role,
    [{format_each("coalesce({0}, 0)", FEATURES)}] AS features, y_target, weight
FROM {FINITE_STACKED}"""
