"""DuckDB reference queries for the three feature tables."""

from foreloom.plans import features_sql as families
from foreloom.plans.shared_sql import FEATURES, SERIES, format_each, finite_or_null

_PAST_COLUMNS = {
    **families.ROW_COLUMNS,
    **families.PAIR_COLUMNS,
    **families.target_columns(),
    **families.FREQUENCY_COLUMNS,
    **families.ZSCORE_COLUMNS,
    **families.RANK_COLUMNS,
    **families.GROUP_ZSCORE_COLUMNS,
    **families.TIME_COLUMNS,
    **families.LIFECYCLE_COLUMNS,
    **families.LAG_COLUMNS,
    **families.DIFFERENCE_COLUMNS,
    **families.ROLLING_COLUMNS,
    **families.EWM_COLUMNS,
    **families.MOMENTUM_COLUMNS,
    **families.LABEL_COLUMNS,
}
_LOOKAHEAD_COLUMNS = families.LEAD_COLUMNS | families.LEAD_PAIR_COLUMNS


def _feature_table_sql(derived_exprs: dict[str, str]) -> str:
    zero_fill_template = f"coalesce({finite_or_null('{0}::DOUBLE')}, 0)"
    passthrough_sql = f"id, {SERIES}, ts_index, [{format_each(zero_fill_template, FEATURES)}] AS raw_features, y_target, weight"
    return f"""
    SELECT id, {SERIES}, ts_index, raw_features, y_target, weight,
        [{format_each(zero_fill_template, sorted(derived_exprs))}] AS derived_features
    FROM ({families.feature_query_sql(derived_exprs, passthrough_sql)}) WHERE horizon IN (1, 3, 10, 25)"""


FULL_FEATURE_TABLE = _feature_table_sql(_PAST_COLUMNS | _LOOKAHEAD_COLUMNS)

COMPACT_FEATURE_TABLE = _feature_table_sql(
    _PAST_COLUMNS
    | {
        name: _LOOKAHEAD_COLUMNS[name]
        for name in (
            "pseudo_al",
            "pseudo_am",
            "pseudo_cg",
            "pseudo_s",
            "pseudo_al_diff",
        )
    }
    | families.zscore_columns(["mean_al_bp"])
    | families.rank_columns(["mean_al_bp"])
    | families.group_zscore_columns(["mean_al_bp"])
)

PAST_ONLY_FEATURE_TABLE = _feature_table_sql(
    _PAST_COLUMNS
    | families.target_columns("if(ts_index <= 3500, y_target, NULL)")
    | {"y_diff1": "lag(y_target, 1) OVER series - lag(y_target, 2) OVER series"}
)

# Each rebuild reruns the full feature query against CTEs that shadow the stored panel tables.
FEATURE_LEAKAGE = f"""
WITH train AS (FROM panel_train), test AS (FROM panel_test),
rebuilt AS (
    SELECT id, 'later_rows' AS withheld, derived_features AS after FROM (
        WITH panel_train AS (FROM train WHERE ts_index <= 3500), panel_test AS (FROM test WHERE ts_index <= 3500)
        {FULL_FEATURE_TABLE}
    )
    UNION ALL
    SELECT id, 'later_labels', derived_features FROM (
        WITH panel_train AS (SELECT * REPLACE (if(ts_index > 3500, NULL, y_target) AS y_target) FROM train)
        {FULL_FEATURE_TABLE}
    ) WHERE id IN (SELECT id FROM train WHERE ts_index > 3500)
),
names AS (SELECT {sorted(_PAST_COLUMNS | _LOOKAHEAD_COLUMNS)} AS features),
changes AS (
    SELECT horizon, withheld, unnest(features) AS feature, abs(unnest(derived_features) - unnest(after)) AS change
    FROM ({FULL_FEATURE_TABLE}) JOIN rebuilt USING (id), names
),
lines AS (
    FROM (SELECT unnest([1, 3, 10, 25]) AS horizon), (SELECT unnest(['later_rows', 'later_labels']) AS withheld),
        (SELECT unnest(features) AS feature FROM names)
)
SELECT horizon, withheld, feature, count(change) AS n_rows, coalesce(avg(change), 0) AS mean_change,
    coalesce(max(change), 0) AS max_change, max_change > 1e-4 AS is_affected
FROM lines LEFT JOIN changes USING (horizon, withheld, feature) GROUP BY horizon, withheld, feature"""
