"""SQL expressions for the skill score and other statistics."""


def squared_error(
    prediction: str, label: str = "y_target", weight: str = "weight"
) -> str:
    """Compute the weighted sum of squared errors of a prediction."""
    return f"sum({weight} * (({label} - {prediction}) * ({label} - {prediction})))"


def weighted_label_sum_squares(label: str = "y_target", weight: str = "weight") -> str:
    """Compute the weighted sum of squared labels, which is the error of a baseline that always predicts 0."""
    return f"sum({weight} * ({label} * {label}))"


def skill(error: str, baseline_error: str) -> str:
    """Convert a squared error to a skill score from 0 (no better than predicting 0) to 1 (perfect).

    The score is ``sqrt(1 - error / baseline_error)`` with the ratio clipped to [0, 1]. It is 0 when
    the baseline error is 0, and null when no rows were aggregated.
    """
    return (
        f"CASE WHEN {baseline_error} = 0 THEN 0d WHEN {baseline_error} IS NOT NULL"
        f" THEN sqrt(1 - least(greatest(({error}) / {baseline_error}, 0d), 1d)) END"
    )


def varies(value: str) -> str:
    """Check whether a group contains at least two distinct values.

    Comparing min and max is exact, whereas rounding can give a constant column a nonzero variance.
    """
    return f"min({value}) < max({value})"


def correlation(left: str, right: str) -> str:
    """Compute the Pearson correlation over non-null pairs; null if either side is constant."""
    paired_left = f"IF({right} IS NULL, NULL, {left})"
    paired_right = f"IF({left} IS NULL, NULL, {right})"
    stddev_product = f"stddev_pop({paired_left}) * stddev_pop({paired_right})"
    return (
        f"IF({varies(paired_left)} AND {varies(paired_right)},"
        f" try_divide(covar_pop({left}, {right}), {stddev_product}), NULL)"
    )


def label_stddev(label: str) -> str:
    """Compute the sample standard deviation; 1 for a single label and null for no labels."""
    return f"IF(count({label}) = 1, 1d, stddev_samp({label}))"
