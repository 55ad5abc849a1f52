"""Feature jobs. Each computes one feature family for all train and test rows, keyed by ``id``."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.frames import with_columns
from foreloom.operators import cross_section, encoding, lookahead, rowwise, series
from foreloom.operators.cleaning import (
    non_finite_to_null,
    split_by_time,
    with_feature_array,
)
from foreloom.plans.job import job
from foreloom.scaling.sizing import materialize_for_reuse
from foreloom.scaling.window import GroupWindow
from foreloom.schema import CROSS_SECTION_KEYS, LAST_TRAINING_STEP, raw_features
from foreloom.sources.scratch import materialize
from foreloom.sources.tables import (
    read_panels,
    read_stacked_panel,
    read_table,
    union_panels,
)


@job
def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise summary statistics over the raw features.

    Returns the mean, standard deviation, range, fraction of positive values and L2 norm. Non-finite
    values are treated as 0.
    """
    return _read_with_row_statistics(spark, data_dir).select(
        "id", *rowwise.ROW_STATISTICS
    )


@job
def pair_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arithmetic feature interactions, which tree models need many splits to approximate.

    See `rowwise.PAIR_INTERACTIONS` for the formulas. A result is null unless it and its inputs are
    finite.
    """
    return _read_with_interactions(spark, data_dir).select(
        "id", *rowwise.PAIR_INTERACTIONS
    )


@job
def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonality and trend features from the time index.

    Includes modulo and sine/cosine encodings, the normalised time index and the log-transformed horizon.
    """
    columns = rowwise.time_columns()
    return with_columns(read_stacked_panel(spark, data_dir), columns).select(
        "id", *columns
    )


@job
def time_phase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phase (0 to 1) of the time index within 100-step and 52-step cycles."""
    columns = rowwise.time_phase_columns()
    return with_columns(read_stacked_panel(spark, data_dir), columns).select(
        "id", *columns
    )


@job
def target_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted statistics of the finite training labels per horizon and category.

    This is the fit step of `target_encoding`: means for every key and for the horizon overall, 10th and 90th
    percentiles for sub-codes, and standard deviations for sub-codes and sub-categories.
    """
    return encoding.fit_target_statistics(read_table(spark, data_dir, "panel_train"))


@job
def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the categorical columns using training label statistics.

    Uses all training labels, including the row's own; use `fold_target_encoding` to avoid target
    leakage. Categories without labels fall back to the horizon mean and a standard deviation of 1.
    """
    train, test = read_panels(spark, data_dir)
    encoded = encoding.with_target_encodings(
        union_panels(train, test), encoding.fit_target_statistics(train)
    )
    return encoded.select("id", *encoding.TARGET_ENCODINGS)


@job
def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the categorical columns per horizon, across the train and test panels.

    Labels are not used, so there is no target leakage.
    """
    panel = read_stacked_panel(spark, data_dir)
    encoded = encoding.with_frequency_encodings(panel, encoding.fit_frequencies(panel))
    return encoded.select("id", *encoding.FREQUENCY_ENCODINGS)


@job
def cross_section_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of the key features within each cross-section (horizon and time step).

    This removes effects common to all series. The z-score is null when there are fewer than two values,
    and 0 when all values are equal.
    """
    columns = cross_section.STANDARDISED
    df = materialize(
        _read_with_row_statistics(spark, data_dir).select(
            "id", *CROSS_SECTION_KEYS, *columns
        )
    )
    return cross_section.with_zscores(df, columns).select(
        "id", *_add_suffix(columns, "cs")
    )


@job
def group_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores as in `cross_section_zscores`, additionally partitioned by sub-category."""
    columns = cross_section.STANDARDISED_IN_GROUP
    df = cross_section.with_group_zscores(
        _read_with_interactions(spark, data_dir), columns
    )
    return df.select("id", *_add_suffix(columns, "gcs"))


@job
def cross_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile ranks in (0, 1] for the key features within each cross-section.

    Unlike z-scores, ranks are robust to outliers. Ties get their average rank; missing values get
    null.
    """
    columns = cross_section.RANKED
    df = materialize_for_reuse(
        _read_with_row_statistics(spark, data_dir).select(
            "id", *CROSS_SECTION_KEYS, *columns
        )
    )
    return cross_section.rank_rows(df, columns)


@job
def approx_cross_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the cross-sectional ranks of the key raw features to within 0.01, without sorting.

    Much cheaper than `cross_section_ranks` when cross-sections contain millions of rows.
    """
    panel = non_finite_to_null(read_stacked_panel(spark, data_dir))
    columns = [name for name in cross_section.RANKED if name in panel.columns]
    df = cross_section.with_estimated_ranks(
        panel.select("id", *CROSS_SECTION_KEYS, *columns), columns
    )
    return df.select("id", *CROSS_SECTION_KEYS, *_add_suffix(columns, "rank"))


@job
def series_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's index within its series and the time steps elapsed since the series started."""
    return _compute_series_features(
        spark, data_dir, (), lambda window, _: series.lifecycle_columns(window)
    )


@job
def series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags of the key features and interactions, at offsets between 1 and 25 rows.

    Lags for the first test rows of a series come from its last training rows. A lag is null if the
    source row or value is missing.
    """
    return _compute_series_features(spark, data_dir, series.LAG_STEPS, series.lags)


@job
def series_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first differences of the key features and interactions within each series.

    Missing values are not skipped: the result is null if either value is missing.
    """
    return _compute_series_features(
        spark, data_dir, series.LAG_STEPS, series.differences
    )


@job
def percent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractional change in each key feature from the previous row.

    The result is null if the previous value is 0 or either value is missing.
    """
    return _compute_series_features(
        spark, data_dir, series.KEY_FEATURES, series.relative_changes
    )


@job
def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of key features over the preceding 5, 10 and 20 rows.

    The window excludes the current row. Missing values count towards the window size but are not aggregated.
    """
    return _compute_series_features(
        spark, data_dir, series.SMOOTHED_FEATURES, series.rolling_moments
    )


@job
def rolling_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling min and max of key features over the 5, 10 and 20 rows preceding the current row."""
    return _compute_series_features(
        spark, data_dir, series.KEY_FEATURES, series.rolling_extremes
    )


@job
def exponential_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted means of key features, with a decay factor of 9/11 per row.

    Uses all preceding rows and excludes the current row. The mean carries forward across gaps of any length.
    """
    return _compute_series_features(
        spark, data_dir, series.SMOOTHED_FEATURES, series.exponential_means
    )


@job
def series_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the momentum of key features over the five preceding rows.

    ``_mom15`` is lag 1 minus lag 5, and ``_dev5`` is lag 1 minus the mean of those five rows.
    """
    return _compute_series_features(
        spark, data_dir, series.KEY_FEATURES, series.momentum
    )


@job
def horizon_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature leads at a row offset equal to the horizon, and at neighbouring offsets.

    Uses look-ahead data: the leads act as a proxy for the label when a whole period is scored in batch.
    """
    return _compute_series_features(
        spark, data_dir, lookahead.LEAD_FEATURES, lookahead.leads
    )


@job
def lead_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive differences, ratios, products and row-to-row changes from `horizon_leads`.

    These features also use look-ahead data.
    """
    return _compute_series_features(
        spark, data_dir, lookahead.LEAD_FEATURES, lookahead.lead_combinations
    )


@job
def target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label history features per series: two lags, the first difference and an expanding mean.

    ``y_diff1`` uses the current row's label, so it leaks the target. All four features become null
    shortly after the last training row.
    """
    return _compute_series_features(
        spark,
        data_dir,
        ["y_target"],
        lambda window, _: series.label_history_columns(window, use_own_label=True),
    )


@job
def delayed_target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time correct label history features as of each row's time step.

    A label becomes available after ``horizon`` time steps. Returns the count and mean of the available
    labels, plus the latest label and its age.
    """
    return series.known_label_history(read_stacked_panel(spark, data_dir))


@job
def combined_proxy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine six lead features into a single proxy for the label. Uses look-ahead data.

    ``combined_proxy`` comes from a ridge regression of the label on the leads, fitted per horizon on
    the training time steps only. The output also includes the leads of ``feature_bp`` and
    ``feature_bq``, which no other job produces.
    """
    window = series.series_window()
    leads = lookahead.plain_leads(window, lookahead.PROXY_FEATURES)
    panel = series.select_series_columns(
        _read_with_interactions(spark, data_dir),
        ["y_target", *lookahead.PROXY_FEATURES],
    )
    leads_df = materialize_for_reuse(
        window.apply(panel, leads).select("id", *CROSS_SECTION_KEYS, "y_target", *leads)
    )
    proxy_df = lookahead.with_combined_proxy(
        leads_df, split_by_time(leads_df, LAST_TRAINING_STEP)[0], leads
    )
    return proxy_df.select("id", *lookahead.PROXY_COLUMNS)


def _read_with_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rowwise.with_interactions(
        non_finite_to_null(read_stacked_panel(spark, data_dir))
    )


def _read_with_row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = read_stacked_panel(spark, data_dir)
    feature_array_df = with_feature_array(panel, raw_features(panel))
    return rowwise.with_row_statistics(
        rowwise.with_interactions(non_finite_to_null(feature_array_df))
    )


def _compute_series_features(
    spark: SparkSession,
    data_dir: str,
    inputs: Iterable[str],
    family: Callable[[GroupWindow, Iterable[str]], dict[str, str]],
) -> DataFrame:
    window = series.series_window()
    columns = family(window, inputs)
    df = series.select_series_columns(_read_with_interactions(spark, data_dir), inputs)
    return window.apply(df, columns).select("id", *columns)


def _add_suffix(columns: Iterable[str], suffix: str) -> list[str]:
    return [f"{column}_{suffix}" for column in columns]
