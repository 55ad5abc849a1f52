"""Data profiling and data quality reports for panels."""

from pyspark.sql import DataFrame

from foreloom.functions.frames import aggregate, column_name, melt, with_columns
from foreloom.functions.statistics import varies
from foreloom.functions.values import array, double, finite, quoted, text
from foreloom.operators.categories import OVERALL, STATISTIC_KEYS, explode_categories
from foreloom.operators.cleaning import IS_LABELLED, nans_to_nulls
from foreloom.operators.clipping import CLIP_QUANTILES
from foreloom.operators.encoding import SUB_CODE_QUANTILES
from foreloom.operators.series import select_series_columns, series_window
from foreloom.schema import CATEGORY_KEYS, SERIES_KEYS, raw_features


def summarise_panel(panel: DataFrame) -> DataFrame:
    """Return one row with the panel's size, time range, horizons and exact distinct category counts."""
    series_stats_df = aggregate(
        panel,
        SERIES_KEYS,
        {"n": "count(*)", "first_ts": "min(ts_index)", "last_ts": "max(ts_index)"},
    )
    return series_stats_df.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        f"{len(panel.columns)} AS n_columns",
        "min(first_ts) AS ts_min",
        "max(last_ts) AS ts_max",
        "sort_array(collect_set(horizon)) AS horizons",
        "count(DISTINCT code) AS n_codes",
        "count(DISTINCT sub_code) AS n_sub_codes",
        "count(DISTINCT sub_category) AS n_sub_categories",
    )


def count_missing(rows: DataFrame) -> DataFrame:
    """Return the count and percentage of null or NaN values for each column that has any."""
    non_null_counts_expr = array(f"count({quoted(name)})" for name in rows.columns)
    totals_df = nans_to_nulls(rows).selectExpr(
        "count(*) AS n_rows", f"{non_null_counts_expr} AS present"
    )
    counts_df = totals_df.selectExpr(
        "n_rows", "posexplode(present) AS (column_no, n_present)"
    )
    return counts_df.filter("n_present < n_rows").selectExpr(
        f"{column_name(rows.columns)} AS column_name",
        "n_rows - n_present AS n_missing",
        "100d * (n_rows - n_present) / n_rows AS pct_missing",
    )


def estimate_key_counts(
    train_test_df: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct key counts per panel and for ``both`` by merging HyperLogLog sketches.

    The standard error is about 0.6% by default. Keys are hashed because sketches ignore empty strings.
    """
    keys = {
        "n_codes": "code",
        "n_sub_codes": "sub_code",
        "n_steps": "ts_index",
        "n_series": ", ".join(SERIES_KEYS),
    }
    sketch_exprs = {
        name: f"hll_sketch_agg(xxhash64({key}), {precision_bits})"
        for name, key in keys.items()
    }
    sketches_df = aggregate(
        train_test_df, ["panel"], {"n_rows": "count(*)"} | sketch_exprs
    )

    def build_counts_struct(panel: str, condition: str) -> str:
        filter_clause = f"FILTER (WHERE {condition})"
        count_fields = (
            f"'{name}', hll_sketch_estimate(hll_union_agg({name}) {filter_clause})"
            for name in keys
        )
        return f"named_struct('panel', '{panel}', 'n_rows', coalesce(sum(n_rows) {filter_clause}, 0), {', '.join(count_fields)})"

    structs = [
        build_counts_struct("train", "panel = 'train'"),
        build_counts_struct("test", "panel = 'test'"),
        build_counts_struct("both", "true"),
    ]
    return sketches_df.selectExpr(f"{array(structs)} AS entries").selectExpr(
        "inline(entries)"
    )


def estimate_label_quantiles(train_df: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate the clipping bounds and the label quantiles of each sub-code in one pass."""
    quantiles = CLIP_QUANTILES | SUB_CODE_QUANTILES
    labels_df = explode_categories(
        train_df.filter(IS_LABELLED), "horizon", "y_target", keys=(OVERALL, "sub_code")
    )
    percentiles_expr = f"percentile_approx(y_target, {array(map(double, quantiles.values()))}, {accuracy})"
    quantile_map_expr = (
        f"map_from_arrays({array(map(text, quantiles))}, {percentiles_expr})"
    )
    grouped_df = aggregate(
        labels_df,
        STATISTIC_KEYS,
        {"n_labels": "count(*)", "estimates": quantile_map_expr},
    )
    estimates_df = grouped_df.selectExpr(
        "*", "explode(estimates) AS (quantile_name, estimate)"
    )
    quantile_filter = f"(key_name = '{OVERALL}') = array_contains({array(map(text, CLIP_QUANTILES))}, quantile_name)"
    return estimates_df.filter(quantile_filter).select(
        *STATISTIC_KEYS, "quantile_name", "n_labels", "estimate"
    )


def check_series(train_test_df: DataFrame) -> DataFrame:
    """Report duplicate time steps, the longest gap, missing labels and train/test overlap per series."""
    window = series_window()
    step_diff_expr = f"bigint(ts_index) - {window.earlier('ts_index', 1)}"
    step_diffs_df = window.apply(
        select_series_columns(train_test_df, ["panel", "y_target"]),
        {"stride": step_diff_expr},
    )
    first_test_ts = "min(IF(panel = 'test', ts_index, NULL))"
    last_train_ts = "max(IF(panel = 'train', ts_index, NULL))"
    agg_exprs = {
        "n_train": "count_if(panel = 'train')",
        "n_test": "count_if(panel = 'test')",
        "n_unlabelled": f"count_if(panel = 'train' AND NOT {IS_LABELLED})",
        "first_ts": "min(ts_index)",
        "last_ts": "max(ts_index)",
        "n_repeats": "count_if(stride = 0)",
        "longest_gap": "int(greatest(max(stride) - 1, 0))",
        "has_overlap": f"coalesce({first_test_ts} <= {last_train_ts}, false)",
    }
    return aggregate(step_diffs_df, [*CATEGORY_KEYS, "horizon"], agg_exprs)


def count_unseen_categories(train_test_df: DataFrame) -> DataFrame:
    """Count, per horizon and key, the test rows whose category has no training label."""
    categories_df = aggregate(
        explode_categories(train_test_df, "horizon", "panel", "y_target"),
        STATISTIC_KEYS,
        {"n_test": "count_if(panel = 'test')", "seen": f"bool_or({IS_LABELLED})"},
    )
    count_exprs = {
        "n_test_rows": "sum(n_test)",
        "n_unseen_rows": "sum(IF(seen, 0, n_test))",
        "n_unseen_values": "count_if(NOT seen)",
    }
    report_df = aggregate(
        categories_df.filter("n_test > 0"), ["horizon", "key_name"], count_exprs
    )
    return with_columns(report_df, {"unseen_share": "n_unseen_rows / n_test_rows"})


def measure_drift(train_test_df: DataFrame) -> DataFrame:
    """Compare each raw feature's missing rate, mean and standard deviation between train and test."""
    features = raw_features(train_test_df)
    melted_df = melt(
        train_test_df, ["panel = 'train' AS is_train", "horizon"], features, finite
    )
    stat_exprs = {
        "missing": "count_if(value IS NULL) / count(*)",
        "mean": "avg(value)",
        "std": "stddev_samp(value)",
    }
    stats_df = aggregate(
        melted_df,
        ["horizon", "column_no", "is_train"],
        stat_exprs | {"varies": varies("value")},
    )
    pivot_exprs = {
        f"{panel}_{name}": f"max({name}) FILTER (WHERE is_train = {panel == 'train'})"
        for name in stat_exprs
        for panel in ("train", "test")
    }
    check_exprs = {
        "n_panels": "count(*)",
        "train_varies": "bool_or(is_train AND varies)",
    }
    pivoted_df = aggregate(
        stats_df, ["horizon", "column_no"], pivot_exprs | check_exprs
    ).filter("n_panels = 2")
    return pivoted_df.selectExpr(
        "horizon",
        f"{column_name(features)} AS feature",
        *pivot_exprs,
        "IF(train_varies, try_divide(test_mean - train_mean, train_std), NULL) AS mean_shift",
    )
