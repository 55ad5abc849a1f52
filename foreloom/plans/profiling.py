"""Data profiling and correlation analysis jobs for the panels."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foreloom.operators import correlations, profiling
from foreloom.operators.lookahead import EXTRA_ROWS_AHEAD, LEAD_FEATURES
from foreloom.plans.job import job
from foreloom.schema import HORIZONS
from foreloom.sources.tables import read_panels, read_stacked_panel, read_table

LABEL_LAGS = (1, 3, 5, 10, 25)
MAX_SHIFT_ROWS = max(HORIZONS) + max(EXTRA_ROWS_AHEAD.values())


@job
def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each panel's row and column counts, time range, horizons and category cardinalities."""
    return _report_by_panel(spark, data_dir, profiling.summarise_panel)


@job
def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per panel and column, omitting columns with no missing values."""
    return _report_by_panel(spark, data_dir, profiling.count_missing)


@job
def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of codes, sub-codes, time steps and series without shuffling the keys.

    Returns one row per panel and one for both combined. Estimates are accurate to within a few percent.
    """
    return profiling.estimate_key_counts(read_stacked_panel(spark, data_dir))


@job
def approx_label_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clipping bounds and each sub-code's 10th and 90th label percentiles in a single pass.

    The relative rank error within each group is at most 0.001.
    """
    return profiling.estimate_label_quantiles(
        read_table(spark, data_dir, "panel_train")
    )


@job
def series_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series for duplicate time steps, gaps, missing labels and train/test overlap.

    Lags and windows are row-based, so these issues silently change their meaning.
    """
    return profiling.check_series(read_stacked_panel(spark, data_dir))


@job
def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of test rows whose category has no training label in the same horizon.

    Target encoding falls back to its defaults for these rows.
    """
    return profiling.count_unseen_categories(read_stacked_panel(spark, data_dir))


@job
def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw feature's mean, standard deviation and missing rate in train and test, per horizon.

    ``mean_shift`` is the difference in means, measured in training standard deviations. A large shift
    indicates that a feature may be unreliable for modelling.
    """
    return profiling.measure_drift(read_stacked_panel(spark, data_dir))


@job
def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw features of each horizon by their absolute Pearson correlation with the label.

    Top-ranked features are candidates for lagging and smoothing. Constant or all-null features yield null.
    """
    return correlations.correlate_features(read_table(spark, data_dir, "panel_train"))


@job
def best_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate four key features with the label at lags and leads of up to 27 rows.

    ``is_best`` marks the offset with the strongest correlation. If it is a lead, future rows leak the label.
    """
    return correlations.cross_correlate_features(
        read_table(spark, data_dir, "panel_train"), LEAD_FEATURES, MAX_SHIFT_ROWS
    )


@job
def target_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label autocorrelation at lags of 1, 3, 5, 10 and 25 rows, per horizon and code.

    Lagged labels are only useful where the autocorrelation differs clearly from 0.
    """
    return correlations.autocorrelate_labels(
        read_table(spark, data_dir, "panel_train"), LABEL_LAGS
    )


def _report_by_panel(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    train_report_df, test_report_df = map(report, read_panels(spark, data_dir))
    return train_report_df.selectExpr("'train' AS panel", "*").unionByName(
        test_report_df.selectExpr("'test' AS panel", "*")
    )
