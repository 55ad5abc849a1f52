"""Validation of prediction files before submission."""

from pyspark.sql import DataFrame

from foreloom.functions.frames import aggregate, create_from_records, with_columns
from foreloom.functions.values import array, finite, text
from foreloom.sources.prediction_files import (
    PREDICTION_COLUMNS,
    inspect_parts,
    read_unchecked,
)

# Conditions that invalidate a file. Duplicate ids and infinite predictions are counted but are not errors.
_VALIDATION_CHECKS = {
    "wrong_row_count": "n_rows != n_expected",
    "null_predictions": "n_null_predictions > 0",
    "missing_ids": "n_missing_ids > 0",
    "extra_ids": "n_extra_ids > 0",
}


def summarise_predictions(submissions_df: DataFrame) -> DataFrame:
    """Return the row count and the count, range and mean of finite predictions per ``file_name``."""
    agg_exprs = {
        "n_rows": "count(*)",
        "n_finite": "count(prediction)",
        "min_prediction": "min(prediction)",
        "max_prediction": "max(prediction)",
        "mean_prediction": "avg(prediction)",
    }
    return aggregate(
        with_columns(submissions_df, {"prediction": finite("prediction")}),
        ["file_name"],
        agg_exprs,
    )


def check_submissions(submissions_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Count validation errors per ``file_name`` and list all failed checks in ``faults``."""
    has_wrong_columns = submissions_df.drop("file_name").columns != list(
        PREDICTION_COLUMNS
    )
    return _apply_validation_checks(
        _count_rows_and_ids(submissions_df, test_df),
        test_df,
        {"wrong_columns": has_wrong_columns},
    )


def check_prediction_file(path: str, test_df: DataFrame) -> DataFrame:
    """Validate a CSV file or directory as in `check_submissions`, and report the prediction range and mean.

    Every part file must have the exact header ``id,prediction``, and every data row must have two fields.
    """
    spark = test_df.sparkSession
    count_exprs = (
        "count(*)",
        "count_if(has_header)",
        "sum(n_malformed) FILTER (WHERE has_header)",
    )
    n_parts, n_with_header, n_malformed = (
        inspect_parts(spark, path).selectExpr(*count_exprs).first()
    )
    raw_df = read_unchecked(spark, path, by_position=n_with_header > 0)
    cast_exprs = (
        f"try_cast({name if name in raw_df.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in PREDICTION_COLUMNS.items()
    )
    predictions_df = raw_df.selectExpr(f"{text(path)} AS file_name", *cast_exprs)
    # An empty file produces no aggregate row, but must still be reported.
    counts_df = (
        create_from_records(spark, [(path,)], "file_name string")
        .join(_count_rows_and_ids(predictions_df, test_df), "file_name", "left")
        .fillna(0)
    )
    validation_df = _apply_validation_checks(
        counts_df,
        test_df,
        {
            "wrong_columns": n_with_header < max(n_parts, 1),
            "malformed_rows": bool(n_malformed),
        },
    )
    return validation_df.join(
        summarise_predictions(predictions_df).drop("n_rows", "n_finite"),
        "file_name",
        "left",
    )


def _count_rows_and_ids(submissions_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Count rows and ids per file. Duplicate ids are pre-aggregated before the shuffle and join."""
    count_exprs = {
        "n_rows": "count(*)",
        "n_null_predictions": "count_if(prediction IS NULL OR isnan(prediction))",
        "n_infinite": "count_if(abs(prediction) = double('inf'))",
    }
    id_counts_df = aggregate(submissions_df, ["file_name", "id"], count_exprs)
    joined_df = id_counts_df.join(
        test_df.selectExpr("id", "true AS is_expected"), "id", "left"
    )
    total_exprs = {name: f"sum({name})" for name in count_exprs} | {
        "n_ids": "count(*)",
        "n_matched": "count(is_expected)",
    }
    return aggregate(joined_df, ["file_name"], total_exprs)


def _apply_validation_checks(
    counts_df: DataFrame, test_df: DataFrame, format_errors: dict[str, bool]
) -> DataFrame:
    metrics_df = counts_df.selectExpr(
        "file_name",
        "n_rows",
        f"{test_df.count()}L AS n_expected",
        "n_null_predictions",
        "n_expected - n_matched AS n_missing_ids",
        "n_ids - n_matched AS n_extra_ids",
        "n_rows - n_ids AS n_repeats",
        "n_infinite",
    )
    error_conditions = {
        name: str(failed) for name, failed in format_errors.items()
    } | _VALIDATION_CHECKS
    errors_expr = f"array_compact({array(f'IF({condition}, {text(name)}, NULL)' for name, condition in error_conditions.items())})"
    return with_columns(
        metrics_df, {"is_valid": f"size({errors_expr}) = 0", "faults": errors_expr}
    )
