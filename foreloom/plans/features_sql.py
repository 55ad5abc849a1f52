"""DuckDB reference queries for the feature jobs."""

from collections.abc import Mapping

from foreloom.plans.shared_sql import (
    FEATURES,
    FINITE_STACKED,
    SERIES_WINDOW_SPEC,
    KEYS,
    LABELLED,
    format_each,
    finite_or_null,
    unpivot_category_keys,
)

_ZERO_FILLED = f"[{format_each('coalesce({0}, 0)', FEATURES)}]"
ROW_COLUMNS = {
    "feat_mean": f"list_reduce({_ZERO_FILLED}, lambda total, x: total + x) / {len(FEATURES)}",
    "feat_std": f"list_stddev_pop({_ZERO_FILLED})",
    "feat_range": f"list_max({_ZERO_FILLED}) - list_min({_ZERO_FILLED})",
    "feat_pos_frac": f"len([x FOR x IN {_ZERO_FILLED} IF x > 0]) / {len(FEATURES)}",
    "feat_l2": f"sqrt(list_sum([x * x FOR x IN {_ZERO_FILLED}]))",
}

PAIR_COLUMNS = {
    "d_al_am": "feature_al - feature_am",
    "r_al_am": "feature_al / (abs(feature_am) + 1e-7)",
    "p_al_am": "feature_al * feature_am",
    "d_cg_by": "feature_cg - feature_by",
    "r_cg_by": "feature_cg / (abs(feature_by) + 1e-7)",
    "mean_cg_by": "(feature_cg + feature_by) / 2",
    "d_al_bp": "feature_al - feature_bp",
    "mean_al_bp": "(feature_al + feature_bp) / 2",
    "r_al_bp": "feature_al / (abs(feature_bp) + 1e-7)",
    "d_s_t": "feature_s - feature_t",
    "s_al_prod": "feature_s * feature_al",
    "s_am_prod": "feature_s * feature_am",
    "s_cg_prod": "feature_s * feature_cg",
    "p_am_bz": "feature_am * feature_bz",
    "al_x_cg": "feature_al * feature_cg",
    "d_a_b": "feature_a - feature_b",
    "d_c_d": "feature_c - feature_d",
    "d_e_f": "feature_e - feature_f",
    "wap": finite_or_null(
        "(feature_al * feature_bq + feature_bp * feature_am) / (feature_am + feature_bq + 1e-7)"
    ),
}


def _aliased_columns_sql(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{sql} AS {name}" for name, sql in columns.items())


_PANEL = f"(SELECT *, {_aliased_columns_sql(ROW_COLUMNS | PAIR_COLUMNS)} FROM {FINITE_STACKED})"


def feature_query_sql(columns: Mapping[str, str], passthrough: str = "id") -> str:
    """Build a query over both panels. Expressions may reference row-wise features and the ``series`` window."""
    return f"SELECT {passthrough}, {_aliased_columns_sql(columns)} FROM {_PANEL} WINDOW series AS ({SERIES_WINDOW_SPEC})"


def zscore_columns(
    columns: list[str], suffix: str = "cs", partition_by: str = "horizon, ts_index"
) -> dict[str, str]:
    """Build expressions for the z-score of each column within its window partition."""
    over = f"OVER (PARTITION BY {partition_by})"
    return {
        f"{col}_{suffix}": f"""CASE WHEN {col} IS NULL OR count({col}) {over} < 2 THEN NULL
            WHEN min({col}) {over} = max({col}) {over} THEN 0
            ELSE ({col} - avg({col}) {over}) / (stddev_samp({col}) {over} + 1e-7) END"""
        for col in columns
    }


def group_zscore_columns(columns: list[str]) -> dict[str, str]:
    """Build z-score expressions partitioned by cross-section and sub-category."""
    return zscore_columns(columns, "gcs", "horizon, ts_index, sub_category")


def rank_columns(columns: list[str]) -> dict[str, str]:
    """Build percentile rank expressions partitioned by cross-section."""
    return {
        f"{col}_rank": f"""CASE WHEN {col} IS NOT NULL THEN (
            rank() OVER (PARTITION BY horizon, ts_index ORDER BY {col} NULLS LAST)
            + (count(*) OVER (PARTITION BY horizon, ts_index, {col}) - 1) / 2
        ) / count({col}) OVER (PARTITION BY horizon, ts_index) END""" for col in columns
    }


def target_columns(label: str = "y_target") -> dict[str, str]:
    """Build target encoding expressions for the given label."""

    def category_stat_sql(
        agg_expr: str,
        key: str,
        default: str = f"avg({label}) OVER (PARTITION BY horizon)",
    ) -> str:
        return f"coalesce({agg_expr} OVER (PARTITION BY horizon, {key}), {default})"

    means = {
        f"{key}_enc": category_stat_sql(f"avg({label})", key)
        for key in ("code", "sub_category", "sub_code")
    }
    q10, q90 = (
        category_stat_sql(f"quantile_cont({label}, {quantile})", "sub_code")
        for quantile in (0.1, 0.9)
    )
    stddev = category_stat_sql(f"stddev_samp({label})", "sub_code", "1")
    return means | {
        "sc_q10": q10,
        "sc_q90": q90,
        "sc_qrange": f"{q90} - {q10}",
        "sc_std": stddev,
        "scat_std": category_stat_sql(f"stddev_samp({label})", "sub_category", "1"),
        "code_snr": f"abs({means['sub_code_enc']}) / ({stddev} + 1e-7)",
    }


def _lag(col: str, offset: int = 1) -> str:
    return f"lag({col}, {offset}) OVER series"


def _trailing_window_sql(agg_expr: str, window_size: int | str = "UNBOUNDED") -> str:
    return (
        f"{agg_expr} OVER (series ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    )


def _horizon_lead_sql(feature_id: str, extra_offset: int = 0) -> str:
    return f"CASE WHEN horizon IN (1, 3, 10, 25) THEN lead(feature_{feature_id}, horizon + {extra_offset}) OVER series END"


def _previous_row_lead_sql(feature_id: str) -> str:
    return f"CASE WHEN row_number() OVER series > 1 THEN {_horizon_lead_sql(feature_id, -1)} END"


def _ewm_sql(col: str) -> str:
    history = f"list_reverse({_trailing_window_sql(f'list({col})')})"
    weighted_sum = (
        f"list_sum(list_transform({history}, lambda x, k: x * (9 / 11) ** k))"
    )
    total_weight = f"list_sum(list_transform({history}, lambda x, k: if(x IS NULL, NULL, (9 / 11) ** k)))"
    return f"{weighted_sum} / {total_weight}"


_KEY_FEATURES = ["feature_al", "feature_am", "feature_cg", "feature_by", "mean_al_bp"]
_INTERACTION_FEATURES = ["d_al_am", "d_cg_by", "d_s_t", "mean_cg_by", "d_al_bp", "wap"]
_CROSS_SECTION_FEATURES = [
    "feature_al",
    "feature_am",
    "feature_cg",
    "feature_by",
    "d_al_am",
    "d_cg_by",
    "feat_mean",
]


def _rolling_columns(**aggregations: str) -> dict[str, str]:
    return {
        f"{col}_{suffix}_{window_size}": _trailing_window_sql(
            f"{agg_func}({col})", window_size
        )
        for col in _KEY_FEATURES
        for window_size in (5, 10, 20)
        for suffix, agg_func in aggregations.items()
    }


TIME_COLUMNS = {
    **{
        f"ts_mod_{n}": f"((ts_index % {n} + {n}) % {n})::TINYINT"
        for n in (2, 3, 5, 7, 12, 24, 30)
    },
    "t_sin": "sin(2 * pi() * ts_index / 100)",
    "t_cos": "cos(2 * pi() * ts_index / 100)",
    "t_sin2": "sin(2 * pi() * ts_index / 52)",
    "t_cos2": "cos(2 * pi() * ts_index / 52)",
    "ts_norm": "ts_index / 4000",
    "horizon_log": "CASE WHEN horizon >= 0 THEN ln(1 + horizon) END",
}
_CATEGORY_FREQUENCIES = {
    f"{key}_freq": f"count(*) OVER (PARTITION BY horizon, {key}) / count(*) OVER (PARTITION BY horizon)"
    for key in KEYS
}
FREQUENCY_COLUMNS = _CATEGORY_FREQUENCIES | {
    "sc_log_freq": f"ln(1 + {_CATEGORY_FREQUENCIES['sub_code_freq']})"
}
ZSCORE_COLUMNS = zscore_columns(_CROSS_SECTION_FEATURES)
GROUP_ZSCORE_COLUMNS = group_zscore_columns(["feature_al", "feature_am", "d_al_am"])
RANK_COLUMNS = rank_columns([*_CROSS_SECTION_FEATURES, "feature_s"])
LIFECYCLE_COLUMNS = {
    "obs_idx": "(row_number() OVER series - 1)::INT",
    "time_since_start": "ts_index - first_value(ts_index) OVER series",
}
LAG_COLUMNS = {
    f"{col}_lag{offset}": _lag(col, offset)
    for columns, offsets in (
        (_KEY_FEATURES, (1, 3, 5, 10, 25)),
        (["feature_s"], (1, 3, 5)),
        (_INTERACTION_FEATURES, (1, 3)),
    )
    for col in columns
    for offset in offsets
}
DIFFERENCE_COLUMNS = {
    f"{col}_diff1": f"{col} - {_lag(col)}"
    for col in [*_KEY_FEATURES, "feature_s", *_INTERACTION_FEATURES]
}
ROLLING_COLUMNS = _rolling_columns(rmean="avg", rstd="stddev_samp") | {
    "feature_s_rmean_5": _trailing_window_sql("avg(feature_s)", 5)
}
EWM_COLUMNS = {f"{col}_ewm10": _ewm_sql(col) for col in [*_KEY_FEATURES, "feature_s"]}
MOMENTUM_COLUMNS = {
    f"{col}_{suffix}": f"{_lag(col)} - {baseline}"
    for col in _KEY_FEATURES
    for suffix, baseline in (
        ("mom15", _lag(col, 5)),
        ("dev5", _trailing_window_sql(f"avg({col})", 5)),
    )
}
LEAD_COLUMNS = {
    f"pseudo_{feature_id}{suffix}": _horizon_lead_sql(feature_id, extra_offset)
    for feature_id in ("al", "am", "cg", "s")
    for suffix, extra_offset in (("", 0), ("_om2", 2), ("_om1", 1), ("_o1", -1))
}
LEAD_PAIR_COLUMNS = {
    "pseudo_al_am_diff": f"{_horizon_lead_sql('al')} - {_horizon_lead_sql('am')}",
    "pseudo_al_am_ratio": f"{_horizon_lead_sql('al')} / (abs({_horizon_lead_sql('am')}) + 1e-7)",
    "pseudo_al_am_prod": f"{_horizon_lead_sql('al')} * {_horizon_lead_sql('am')}",
    "pseudo_al_cg_diff": f"{_horizon_lead_sql('al')} - {_horizon_lead_sql('cg')}",
    "pseudo_al_cg_ratio": f"{_horizon_lead_sql('al')} / (abs({_horizon_lead_sql('cg')}) + 1e-7)",
    "pseudo_al_diff": f"{_horizon_lead_sql('al')} - {_previous_row_lead_sql('al')}",
    "pseudo_al_lag1": _previous_row_lead_sql("al"),
    "pseudo_am_diff": f"{_horizon_lead_sql('am')} - {_previous_row_lead_sql('am')}",
}
LABEL_COLUMNS = {
    "y_lag1": _lag("y_target"),
    "y_lag3": _lag("y_target", 3),
    "y_diff1": f"y_target - {_lag('y_target')}",
    "y_expand_mean": f"""CASE WHEN {_lag("y_target")} IS NOT NULL
        THEN {_trailing_window_sql("sum(y_target)")} / ({_trailing_window_sql("count(*)")} + 1e-9) END""",
}

ROW_STATISTICS = feature_query_sql(ROW_COLUMNS)
PAIR_INTERACTIONS = feature_query_sql(PAIR_COLUMNS)
TIME_FEATURES = feature_query_sql(TIME_COLUMNS)
TIME_PHASES = feature_query_sql(
    {
        "time_phase": "ts_index / 100 - floor(ts_index / 100)",
        "time_phase2": "ts_index / 52 - floor(ts_index / 52)",
    }
)
TARGET_ENCODING = feature_query_sql(target_columns())
FREQUENCY_ENCODING = feature_query_sql(FREQUENCY_COLUMNS)
CROSS_SECTION_ZSCORES = feature_query_sql(ZSCORE_COLUMNS)
GROUP_ZSCORES = feature_query_sql(GROUP_ZSCORE_COLUMNS)
CROSS_SECTION_RANKS = feature_query_sql(RANK_COLUMNS)
SERIES_LIFECYCLE = feature_query_sql(LIFECYCLE_COLUMNS)
SERIES_LAGS = feature_query_sql(LAG_COLUMNS)
SERIES_DIFFERENCES = feature_query_sql(DIFFERENCE_COLUMNS)
PERCENT_CHANGES = feature_query_sql(
    {f"{col}_pct1": f"{col} / nullif({_lag(col)}, 0) - 1" for col in _KEY_FEATURES}
)
ROLLING_MEAN_STD = feature_query_sql(ROLLING_COLUMNS)
ROLLING_MIN_MAX = feature_query_sql(_rolling_columns(rmin="min", rmax="max"))
EXPONENTIAL_MEANS = feature_query_sql(EWM_COLUMNS)
SERIES_MOMENTUM = feature_query_sql(MOMENTUM_COLUMNS)
HORIZON_LEADS = feature_query_sql(LEAD_COLUMNS)
LEAD_INTERACTIONS = feature_query_sql(LEAD_PAIR_COLUMNS)
TARGET_HISTORY = feature_query_sql(LABEL_COLUMNS)

TARGET_STATISTICS = f"""
SELECT horizon, key_name, category, count(*) AS n_labels, avg(y_target) AS y_mean,
    if(key_name = 'sub_code', quantile_cont(y_target, 0.1), NULL) AS y_q10,
    if(key_name = 'sub_code', quantile_cont(y_target, 0.9), NULL) AS y_q90,
    if(key_name IN ('sub_code', 'sub_category'), coalesce(stddev_samp(y_target), 1), NULL) AS y_std
FROM (SELECT * FROM {unpivot_category_keys(LABELLED)} UNION ALL SELECT 'overall', 'overall', * FROM {LABELLED})
GROUP BY horizon, key_name, category"""

DELAYED_TARGET_HISTORY = f"""
SELECT own.id, count(known.id) AS n_known, avg(known.y_target) AS y_known_mean,
    last(known.y_target ORDER BY known.ts_index, known.id) AS y_known_last,
    own.ts_index - max(known.ts_index) AS label_age
FROM {FINITE_STACKED} own LEFT JOIN {LABELLED} known
    ON {format_each("own.{0} = known.{0}", [*KEYS, "horizon"], " AND ")}
    AND known.ts_index < own.ts_index AND known.ts_index <= own.ts_index - own.horizon
GROUP BY own.id, own.ts_index"""
