"""Row-wise features, each computed from a single row."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from foreloom.functions.frames import with_columns
from foreloom.functions.values import (
    cross_weighted_price,
    difference,
    finite,
    midpoint,
    product,
    ratio,
)


class Interaction(NamedTuple):
    """An interaction feature, defined by a formula and its input columns."""

    formula: Callable[..., str]
    inputs: tuple[str, ...]


# Default interactions between raw features.
PAIR_INTERACTIONS = {
    "d_al_am": Interaction(difference, ("feature_al", "feature_am")),
    "r_al_am": Interaction(ratio, ("feature_al", "feature_am")),
    "p_al_am": Interaction(product, ("feature_al", "feature_am")),
    "d_cg_by": Interaction(difference, ("feature_cg", "feature_by")),
    "r_cg_by": Interaction(ratio, ("feature_cg", "feature_by")),
    "mean_cg_by": Interaction(midpoint, ("feature_cg", "feature_by")),
    "d_al_bp": Interaction(difference, ("feature_al", "feature_bp")),
    "mean_al_bp": Interaction(midpoint, ("feature_al", "feature_bp")),
    "r_al_bp": Interaction(ratio, ("feature_al", "feature_bp")),
    "d_s_t": Interaction(difference, ("feature_s", "feature_t")),
    "s_al_prod": Interaction(product, ("feature_s", "feature_al")),
    "s_am_prod": Interaction(product, ("feature_s", "feature_am")),
    "s_cg_prod": Interaction(product, ("feature_s", "feature_cg")),
    "p_am_bz": Interaction(product, ("feature_am", "feature_bz")),
    "al_x_cg": Interaction(product, ("feature_al", "feature_cg")),
    "d_a_b": Interaction(difference, ("feature_a", "feature_b")),
    "d_c_d": Interaction(difference, ("feature_c", "feature_d")),
    "d_e_f": Interaction(difference, ("feature_e", "feature_f")),
    "wap": Interaction(
        cross_weighted_price, ("feature_al", "feature_am", "feature_bp", "feature_bq")
    ),
}

# Periods, in time steps, of the modulo features and the cyclical features (keyed by column suffix).
MODULO_PERIODS = (2, 3, 5, 7, 12, 24, 30)
CYCLE_PERIODS = {"": 100, "2": 52}
TIME_SPAN = 4000

ROW_STATISTICS = ("feat_mean", "feat_std", "feat_range", "feat_pos_frac", "feat_l2")


def interaction_columns(
    interactions: Mapping[str, Interaction], input_exprs: Mapping[str, str]
) -> dict[str, str]:
    """Build SQL expressions for the interactions whose inputs are all in ``input_exprs``."""
    return {
        name: formula(*(input_exprs[column] for column in inputs))
        for name, (formula, inputs) in interactions.items()
        if input_exprs.keys() >= set(inputs)
    }


def with_interactions(
    df: DataFrame, interactions: Mapping[str, Interaction] = PAIR_INTERACTIONS
) -> DataFrame:
    """Add interaction features, skipping any with a missing input column.

    Inputs must be finite or null. Non-finite results become null.
    """
    interaction_exprs = interaction_columns(
        interactions, {name: name for name in df.columns}
    )
    return with_columns(
        df, {name: finite(expr) for name, expr in interaction_exprs.items()}
    )


def with_row_statistics(df: DataFrame, array_col: str = "features") -> DataFrame:
    """Add the mean, standard deviation, range, positive fraction and L2 norm of an array of finite values."""

    def build_mean_expr(term: str) -> str:
        return f"aggregate({array_col}, 0d, (total, x) -> total + {term}) / size({array_col})"

    df = with_columns(df, {"feat_mean": build_mean_expr("x")})
    stat_exprs = {
        "feat_std": f"sqrt({build_mean_expr('pow(x - feat_mean, 2)')})",
        "feat_range": f"array_max({array_col}) - array_min({array_col})",
        "feat_pos_frac": f"size(filter({array_col}, x -> x > 0)) / size({array_col})",
    }
    l2_norm_expr = f"sqrt(size({array_col})) * hypot(feat_mean, feat_std)"
    return with_columns(with_columns(df, stat_exprs), {"feat_l2": l2_norm_expr})


def time_columns(
    modulo_periods: Sequence[int] = MODULO_PERIODS,
    cycle_periods: Mapping[str, int] = CYCLE_PERIODS,
    time_span: int = TIME_SPAN,
) -> dict[str, str]:
    """Build SQL expressions for the modulo, cyclical and normalised time features and the log horizon."""
    exprs = {
        f"ts_mod_{period}": f"tinyint(pmod(ts_index, {period}))"
        for period in modulo_periods
    }
    for suffix, period in cycle_periods.items():
        exprs |= {
            f"t_{trig_fn}{suffix}": f"{trig_fn}(2 * pi() * ts_index / {period})"
            for trig_fn in ("sin", "cos")
        }
    return exprs | {
        "ts_norm": f"ts_index / {time_span}",
        "horizon_log": "log1p(horizon)",
    }


def time_phase_columns(
    cycle_periods: Mapping[str, int] = CYCLE_PERIODS,
) -> dict[str, str]:
    """Build SQL expressions for the time step's phase within each cycle, in the range [0, 1).

    A sine takes each value twice per cycle. The phase takes it once, so a tree model can isolate any
    interval of the cycle by splitting on this column alone.
    """
    return {
        f"time_phase{suffix}": f"pmod(ts_index, {period}) / {period}"
        for suffix, period in cycle_periods.items()
    }
