"""Shared SQL fragments for the DuckDB reference queries that define the expected job results.

The queries in the ``*_sql`` modules are written for clarity rather than scalability and share no
code with the jobs. The tests compare job output against them. Each input table is available as a
view of the same name.
"""

from collections.abc import Iterable
from itertools import product
from string import ascii_lowercase

_FEATURE_SUFFIXES = [
    *ascii_lowercase,
    *map("".join, product(ascii_lowercase, repeat=2)),
]
FEATURES = [f"feature_{suffix}" for suffix in _FEATURE_SUFFIXES[:85]]

KEYS = ("code", "sub_code", "sub_category")
SERIES = "code, sub_code, sub_category, horizon"
SERIES_WINDOW_SPEC = f"PARTITION BY {SERIES} ORDER BY ts_index, id"


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Format the template with each value as ``{0}`` and join the results."""
    return separator.join(template.format(value) for value in values)


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinities with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def skill(prediction: str = "prediction", rows: str = "true") -> str:
    """Return a SQL aggregate for the skill score of a prediction, filtered by the ``rows`` predicate."""
    error_sum_squares = (
        f"sum(weight * (y_target - ({prediction})) ** 2) FILTER ({rows})"
    )
    target_sum_squares = f"sum(weight * y_target ** 2) FILTER ({rows})"
    score = (
        f"sqrt(1 - least(greatest({error_sum_squares} / {target_sum_squares}, 0), 1))"
    )
    return f"CASE WHEN {target_sum_squares} = 0 THEN 0 WHEN {target_sum_squares} != 0 THEN {score} END"


def correlation(left: str, right: str) -> str:
    """Return a SQL aggregate for the correlation of non-null pairs, yielding null if either side is constant."""
    non_null_filter = f"FILTER ({left} IS NOT NULL AND {right} IS NOT NULL)"
    has_variance = format_each(
        f"count(DISTINCT {{0}}) {non_null_filter} > 1", (left, right), " AND "
    )
    return f"CASE WHEN {has_variance} THEN corr({left}, {right}) END"


def unpivot_category_keys(table: str) -> str:
    """Return a subquery that unpivots the category keys into ``key_name`` and ``category``, keeping all columns."""
    queries = (
        f"SELECT '{key}' AS key_name, {key} AS category, * FROM {table}" for key in KEYS
    )
    return f"({' UNION ALL '.join(queries)})"


_FINITE_PROJECTION = f"* REPLACE ({format_each(finite_or_null('{0}') + ' AS {0}', [*FEATURES, 'y_target', 'weight'])})"

STACKED = "(SELECT *, 'train' AS panel FROM panel_train UNION ALL BY NAME SELECT *, 'test' AS panel FROM panel_test)"
FINITE_STACKED = f"(SELECT {_FINITE_PROJECTION} FROM {STACKED})"
FINITE_TRAIN = f"(SELECT {_FINITE_PROJECTION} FROM panel_train)"
LABELLED = "(SELECT * FROM panel_train WHERE isfinite(y_target))"

IS_COMPLETE = (
    "coalesce(isfinite(y_target) AND isfinite(weight) AND isfinite(prediction), false)"
)
SCORABLE = f"(SELECT * FROM holdout_predictions WHERE {IS_COMPLETE})"
SCOPE = "coalesce(horizon::VARCHAR, 'overall') AS scope"

PANEL_PROJECTION = f"""code, sub_code, sub_category, horizon, ts_index, [{format_each(nan_to_null("{0}"), FEATURES)}] AS features,
    {nan_to_null("y_target")} AS y_target, {nan_to_null("weight")} AS weight"""
