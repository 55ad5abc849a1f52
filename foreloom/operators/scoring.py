"""Skill scores of predictions by horizon, code, leaderboard split, model and fold.

A score is a function of two sums, so rows are always pre-aggregated into partial sums before pooling.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from foreloom.functions.frames import (
    aggregate,
    column_name,
    map_columns,
    melt,
    with_columns,
)
from foreloom.functions.statistics import (
    weighted_label_sum_squares,
    skill,
    squared_error,
)
from foreloom.functions.values import finite, is_finite, quoted
from foreloom.operators.folds import labelled_rows_by_fold
from foreloom.scaling.lookup import lookup_join
from foreloom.scaling.sizing import materialize_for_reuse

HAS_OUTCOME = is_finite("y_target", "weight")
IS_SCORABLE = is_finite("y_target", "weight", "prediction")


def skill_score_sql(prediction_expr: str) -> str:
    """Build the SQL aggregate for a prediction's skill score. Requires ``y_target`` and ``weight``."""
    return skill(squared_error(prediction_expr), weighted_label_sum_squares())


def aggregate_by_scope(
    partial_df: DataFrame, agg_exprs: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate partial results per horizon and across all horizons (``scope`` = ``overall``)."""
    by_horizon_df = aggregate(
        partial_df, ["horizon", *group_cols], agg_exprs
    ).selectExpr("string(horizon) AS scope", *group_cols, *agg_exprs)
    overall_df = aggregate(partial_df, group_cols, agg_exprs).selectExpr(
        "'overall' AS scope", *group_cols, *agg_exprs
    )
    return by_horizon_df.unionByName(overall_df)


def score_by_scope(
    df: DataFrame, prediction_exprs: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count and score complete rows per scope; ``prediction_exprs`` maps score names to prediction SQL."""
    error_exprs = {
        f"{name}_error": squared_error(f"({expr})")
        for name, expr in prediction_exprs.items()
    }
    sums_df = aggregate(
        df,
        ["horizon", *group_cols],
        {"n": "count(*)", "energy": weighted_label_sum_squares()} | error_exprs,
    )
    score_exprs = {
        name: skill(f"sum({name}_error)", "sum(energy)") for name in prediction_exprs
    }
    return aggregate_by_scope(
        sums_df, {"n_rows": "coalesce(sum(n), 0)"} | score_exprs, group_cols
    )


def evaluate(
    df: DataFrame,
    prediction_col: str = "prediction",
    label_col: str = "y_target",
    weight_col: str | None = "weight",
    horizon_col: str = "horizon",
) -> DataFrame:
    """Score predictions per horizon and overall. Without a weight column, rows are weighted equally.

    ``skill`` is null if any row lacks a finite label, weight or prediction, so that missing data
    is not silently ignored; ``skill_complete`` scores only the complete rows.
    """
    column_mapping = {
        "horizon": horizon_col,
        "y_target": label_col,
        "weight": weight_col,
        "prediction": prediction_col,
    }
    renamed_df = df.selectExpr(
        *(
            f"{quoted(name) if name else '1d'} AS {alias}"
            for alias, name in column_mapping.items()
        )
    )
    sums_df = aggregate(renamed_df, ["horizon"], partial_score_aggregates())
    skill_expr = skill("sum(error)", "sum(energy)")
    score_exprs = {
        "n_rows": "coalesce(sum(n_scored + n_skipped), 0)",
        "n_incomplete": "coalesce(sum(n_skipped), 0)",
        "skill": f"IF(sum(n_skipped) = 0, {skill_expr}, NULL)",
        "skill_complete": skill_expr,
    }
    return aggregate_by_scope(sums_df, score_exprs)


def partial_score_aggregates() -> dict[str, str]:
    """Build the additive SQL aggregates for a skill score, counting and skipping incomplete rows."""
    return {
        "n_scored": f"count_if({IS_SCORABLE})",
        "n_skipped": f"count_if(NOT {IS_SCORABLE})",
        "error": f"{squared_error('prediction')} FILTER (WHERE {IS_SCORABLE})",
        "energy": f"{weighted_label_sum_squares()} FILTER (WHERE {IS_SCORABLE})",
    }


def score_codes(df: DataFrame) -> DataFrame:
    """Score each code, with its share of the horizon's weight and squared error."""
    agg_exprs = {
        "n_rows": "count(*)",
        "weight": "sum(weight)",
        "error": squared_error("prediction"),
    }
    code_totals_df = materialize_for_reuse(
        aggregate(
            df.filter(IS_SCORABLE),
            ["horizon", "code"],
            agg_exprs | {"energy": weighted_label_sum_squares()},
        )
    )
    horizon_totals_df = aggregate(
        code_totals_df,
        ["horizon"],
        {"all_weight": "sum(weight)", "all_error": "sum(error)"},
    )
    return lookup_join(
        code_totals_df, horizon_totals_df, ["horizon"], spread_by="code"
    ).selectExpr(
        "horizon",
        "code",
        "n_rows",
        f"{skill('error', 'energy')} AS skill",
        "try_divide(weight, all_weight) AS weight_share",
        "try_divide(error, all_error) AS error_share",
    )


def score_leaderboards(df: DataFrame) -> DataFrame:
    """Split ids by MD5 hash into ``public`` (25%) and ``private`` (75%) sets and score each."""
    split_expr = "IF(md5(id) < '4', 'public', 'private')"
    return score_by_scope(
        with_columns(df.filter(IS_SCORABLE), {"board": split_expr}),
        {"skill": "prediction"},
        ["board"],
    )


def compare_models(
    predictions_df: DataFrame, train_df: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Rank models and their ``mean`` by skill on the same rows; a missing prediction counts as 0."""
    joined_df = train_df.filter(HAS_OUTCOME).join(
        map_columns(predictions_df, model_cols, finite), "id"
    )
    sum_expr = " + ".join(f"coalesce({model}, 0)" for model in model_cols)
    non_null_count_expr = " + ".join(
        f"int({model} IS NOT NULL)" for model in model_cols
    )
    prediction_cols = [*model_cols, "mean"]
    joined_df = with_columns(
        joined_df, {"mean": f"try_divide({sum_expr}, {non_null_count_expr})"}
    )
    sums_df = aggregate(
        melt(joined_df, ["horizon", "y_target", "weight"], prediction_cols),
        ["horizon", "column_no"],
        {
            "n": "count(*)",
            "n_present": "count(value)",
            "error": squared_error("coalesce(value, 0)"),
            "energy": weighted_label_sum_squares(),
        },
    )
    score_exprs = {
        "n_rows": "sum(n)",
        "n_predicted": "sum(n_present)",
        "skill": skill("sum(error)", "sum(energy)"),
    }
    return aggregate_by_scope(sums_df, score_exprs, ["column_no"]).selectExpr(
        "scope",
        f"{column_name(prediction_cols)} AS model_name",
        *score_exprs,
        "rank() OVER (PARTITION BY scope ORDER BY round(skill, 9) DESC) AS skill_rank",
    )


def score_folds(
    predictions_df: DataFrame, train_df: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Score each model per time-series fold, with the mean and standard deviation across folds."""
    joined_df = (
        labelled_rows_by_fold(train_df)
        .filter(f"fold > 0 AND {HAS_OUTCOME}")
        .join(predictions_df, "id")
    )
    melted_df = melt(
        joined_df, ["horizon", "fold", "y_target", "weight"], model_cols
    ).filter(is_finite("value"))
    scores_df = aggregate(
        melted_df,
        ["horizon", "fold", "column_no"],
        {"n_rows": "count(*)", "skill": skill_score_sql("value")},
    )
    model_window = "OVER (PARTITION BY horizon, column_no)"
    return scores_df.selectExpr(
        "horizon",
        "fold",
        f"{column_name(model_cols)} AS model_name",
        "n_rows",
        "skill",
        f"avg(skill) {model_window} AS mean_skill",
        f"stddev_samp(skill) {model_window} AS std_skill",
    )
