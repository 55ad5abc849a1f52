"""Build the model's feature table, combining every feature family in one query plan for all horizons."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foreloom.functions.frames import map_columns, with_columns
from foreloom.functions.values import transform_array, finite, finite_or_zero
from foreloom.operators import cross_section, encoding, lookahead, rowwise, series
from foreloom.operators.cleaning import split_by_time
from foreloom.operators.feature_set import FeatureSet
from foreloom.scaling.sizing import estimate_wide_task_count
from foreloom.schema import (
    CATEGORY_KEYS,
    KEY_COLUMNS,
    LAST_TRAINING_STEP,
    OUTCOME_COLUMNS,
    raw_features,
)
from foreloom.session import releasing_shuffles
from foreloom.sources.scratch import materialize
from foreloom.sources.tables import union_panels

PERCENT_CHANGES = "percent_changes"
TIME_PHASE = "time_phase_features"
ROLLING_EXTREMES = "rolling_min_max"
COMBINED_PROXY = "combined_proxy_features"
OPTIONAL_FAMILIES = (PERCENT_CHANGES, TIME_PHASE, ROLLING_EXTREMES, COMBINED_PROXY)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature engineering configuration. The defaults prevent data leakage into validation.

    Attributes:
        key_features: Columns for which to compute lags, rolling and exponential means, and momentum.
        lags: Lag offsets for the key features, in rows.
        windows: Rolling window sizes for the key features, in rows.
        families: Which of the `OPTIONAL_FAMILIES` to add.
        standardised: Columns to standardise within their cross-section.
        standardised_in_group: Columns to standardise within their cross-section's sub-category.
        ranked: Columns to rank within their cross-section.
        read_ahead: The look-ahead features to build.
        use_own_label: Whether ``y_diff1`` uses the current row's label.
        last_encoded_step: The last time step whose labels are used to fit the encodings and proxy; None for all.
    """

    key_features: tuple[str, ...] = series.KEY_FEATURES
    lags: tuple[int, ...] = series.KEY_LAGS
    windows: tuple[int, ...] = series.ROLLING_SIZES
    families: tuple[str, ...] = ()
    standardised: tuple[str, ...] = cross_section.STANDARDISED
    standardised_in_group: tuple[str, ...] = cross_section.STANDARDISED_IN_GROUP
    ranked: tuple[str, ...] = cross_section.RANKED
    read_ahead: tuple[str, ...] = ()
    use_own_label: bool = False
    last_encoded_step: int | None = LAST_TRAINING_STEP

    def __post_init__(self):
        if unknown := set(self.families) - set(OPTIONAL_FAMILIES):
            raise ValueError(
                f"Unknown feature families {sorted(unknown)}; choose among {OPTIONAL_FAMILIES}"
            )
        if min((*self.lags, *self.windows), default=1) < 1:
            raise ValueError("Lags and windows must be at least 1 row")

    def family_columns(self, family: str) -> list[str]:
        """Return the column names added by an optional family, assuming all its inputs exist."""
        window = series.series_window()
        columns_by_family = {
            PERCENT_CHANGES: series.relative_changes(window, self.key_features),
            TIME_PHASE: rowwise.time_phase_columns(),
            ROLLING_EXTREMES: series.rolling_columns(
                window, self.key_features, ("min", "max"), self.windows
            ),
            COMBINED_PROXY: lookahead.PROXY_COLUMNS,
        }
        return list(columns_by_family[family])

    @property
    def compared(self) -> list[str]:
        """All columns that are standardised or ranked."""
        return list(
            dict.fromkeys(
                [*self.standardised, *self.standardised_in_group, *self.ranked]
            )
        )


PAST_ONLY_FEATURES = FeatureConfig()
FULL_FEATURES = FeatureConfig(
    read_ahead=lookahead.all_names(), use_own_label=True, last_encoded_step=None
)
COMPACT_FEATURES = FeatureConfig(
    standardised=(*cross_section.STANDARDISED, "mean_al_bp"),
    standardised_in_group=(*cross_section.STANDARDISED_IN_GROUP, "mean_al_bp"),
    ranked=(*cross_section.RANKED, "mean_al_bp"),
    read_ahead=("pseudo_al", "pseudo_am", "pseudo_cg", "pseudo_s", "pseudo_al_diff"),
    use_own_label=True,
    last_encoded_step=None,
)


def build_features(
    train: DataFrame,
    test: DataFrame,
    recipe: FeatureConfig = PAST_ONLY_FEATURES,
    precision: str = "double",
    n_tasks: int | None = None,
) -> FeatureSet:
    """Union the train and test panels and add every derived feature whose input columns exist.

    The wide rows are shuffled once, by series. Cross-series features are computed on a narrow
    projection and merged in during that same shuffle, regardless of lookup size. Missing values
    propagate through the expressions as null and are zero-filled only in the last step; labels and
    weights stay null. Features are computed as doubles, and a ``precision`` of ``float`` halves their
    size afterwards. Call ``unpack()`` on the result for one column per feature. The shuffle uses
    ``n_tasks`` partitions, or lets Spark choose if unset.
    """
    combined_df = map_columns(union_panels(train, test), OUTCOME_COLUMNS, finite)
    raw_cols = raw_features(combined_df)
    feature_set = FeatureSet.pack(combined_df, raw_cols)

    df = _with_row_features(feature_set, raw_cols, recipe)
    narrow_df = materialize(
        df.select(*KEY_COLUMNS, "y_target", *_present(df, recipe.compared))
    )
    feature_set = feature_set.absorb(
        *_add_series_features(
            feature_set, _peer_features(narrow_df, recipe), recipe, n_tasks
        )
    )

    # Recomputing the row-level features is cheaper than shuffling them.
    time_exprs = rowwise.time_columns() | (
        rowwise.time_phase_columns() if TIME_PHASE in recipe.families else {}
    )
    df = with_columns(_with_row_features(feature_set, raw_cols, recipe), time_exprs)
    return feature_set.absorb(
        df, _get_added_columns(df, [*feature_set.rows.columns, *raw_cols])
    ).zero_filled(precision)


def build_horizon_batch_features(
    train: DataFrame,
    test: DataFrame,
    horizon_filter: str,
    recipe: FeatureConfig,
    precision: str = "double",
) -> FeatureSet:
    """Run `build_features` on the horizons matching a filter, so intermediate tables hold only that batch."""
    train = train.filter(horizon_filter)
    test = test.filter(horizon_filter)
    with releasing_shuffles(train.sparkSession):
        return build_features(
            train,
            test,
            recipe,
            precision,
            estimate_wide_task_count(union_panels(train, test)),
        )


def _present(rows: DataFrame, names: Iterable[str]) -> list[str]:
    return [name for name in names if name in rows.columns]


def _get_added_columns(rows: DataFrame, original_cols: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in original_cols]


def _with_row_features(
    feature_set: FeatureSet, raw_cols: Sequence[str], recipe: FeatureConfig
) -> DataFrame:
    """Unpack the raw features referenced by feature expressions, and add the row-level features."""
    if not raw_cols:
        return feature_set.rows
    referenced_cols = {
        *recipe.compared,
        *recipe.key_features,
        *series.MINOR_LAG_STEPS,
        *lookahead.PROXY_FEATURES,
    }
    referenced_cols.update(
        *(interaction.inputs for interaction in rowwise.PAIR_INTERACTIONS.values())
    )
    column_exprs = {
        name: finite(feature_set.element(name))
        for name in raw_cols
        if name in referenced_cols
    }
    column_exprs["_raw"] = transform_array(
        f"slice(features, 1, {len(raw_cols)})", finite_or_zero
    )
    df = rowwise.with_interactions(with_columns(feature_set.rows, column_exprs))
    return rowwise.with_row_statistics(df, "_raw").drop("_raw")


def _filter_encoder_training_rows(rows: DataFrame, recipe: FeatureConfig) -> DataFrame:
    return (
        rows
        if recipe.last_encoded_step is None
        else split_by_time(rows, recipe.last_encoded_step)[0]
    )


def _peer_features(narrow_df: DataFrame, recipe: FeatureConfig) -> list[DataFrame]:
    """Compute cross-sectional ranks, z-scores and category encodings, keyed by `KEY_COLUMNS`."""
    stats_df = cross_section.with_zscores(
        narrow_df, _present(narrow_df, recipe.standardised)
    )
    stats_df = cross_section.with_group_zscores(
        stats_df,
        _present(narrow_df, recipe.standardised_in_group),
        population=narrow_df,
    )
    stats_df = encoding.with_target_encodings(
        stats_df,
        encoding.fit_target_statistics(
            _filter_encoder_training_rows(narrow_df, recipe)
        ),
    )
    stats_df = encoding.with_frequency_encodings(
        stats_df, encoding.fit_frequencies(narrow_df)
    )
    ranks_df = cross_section.rank_rows(
        narrow_df, _present(narrow_df, recipe.ranked), keep=KEY_COLUMNS
    )
    return [
        ranks_df,
        stats_df.select(*KEY_COLUMNS, *_get_added_columns(stats_df, narrow_df.columns)),
    ]


def _add_series_features(
    feature_set: FeatureSet,
    peer_dfs: list[DataFrame],
    recipe: FeatureConfig,
    n_tasks: int | None,
) -> tuple[DataFrame, list[str]]:
    """Add cross-series and time-series features in one pass, returning the DataFrame and the new column names."""

    def derive_row_features(rows: DataFrame) -> DataFrame:
        return _with_row_features(
            FeatureSet(rows, feature_set.types), feature_set.names, recipe
        )

    df = derive_row_features(feature_set.rows)
    window = series.series_window()
    key_features = _present(df, recipe.key_features)
    extra_features = _present(df, series.EXTRA_FEATURES)
    minor_features = _present(df, series.MINOR_LAG_STEPS)
    lead_features = _present(df, lookahead.LEAD_FEATURES)
    lookahead_exprs = lookahead.leads(
        window, lead_features
    ) | lookahead.lead_combinations(window, lead_features)
    window_exprs = {
        **series.lifecycle_columns(window),
        **series.lags(window, dict.fromkeys(key_features, recipe.lags)),
        **series.lags(
            window, {name: series.MINOR_LAG_STEPS[name] for name in minor_features}
        ),
        **series.differences(window, key_features + minor_features),
        **series.rolling_columns(window, key_features, ("mean", "std"), recipe.windows),
        **series.rolling_columns(
            window, extra_features, ("mean",), series.EXTRA_ROLLING_SIZES
        ),
        **series.exponential_means(window, key_features + extra_features),
        **series.momentum(window, key_features),
        **series.label_history_columns(window, recipe.use_own_label),
        **{
            name: sql
            for name, sql in lookahead_exprs.items()
            if name in recipe.read_ahead
        },
    }
    if PERCENT_CHANGES in recipe.families:
        window_exprs |= series.relative_changes(window, key_features)
    if ROLLING_EXTREMES in recipe.families:
        window_exprs |= series.rolling_columns(
            window, key_features, ("min", "max"), recipe.windows
        )
    proxy_features = (
        _present(df, lookahead.PROXY_FEATURES)
        if COMBINED_PROXY in recipe.families
        else []
    )
    lead_exprs = lookahead.plain_leads(window, proxy_features)
    wide_df = window.apply(
        feature_set.rows,
        window_exprs | lead_exprs,
        extras=peer_dfs,
        derive=derive_row_features,
        n_tasks=n_tasks,
    )
    if lead_exprs:
        wide_df = lookahead.with_combined_proxy(
            wide_df, _build_proxy_training_rows(df, proxy_features, recipe), lead_exprs
        )
    peer_cols = [
        name
        for peer_df in peer_dfs
        for name in _get_added_columns(peer_df, KEY_COLUMNS)
    ]
    return wide_df, [
        *peer_cols,
        *window_exprs,
        *_present(wide_df, lookahead.PROXY_COLUMNS),
    ]


def _build_proxy_training_rows(
    rows: DataFrame, proxy_features: Sequence[str], recipe: FeatureConfig
) -> DataFrame:
    """Compute leads on a narrow projection, so the proxy can be fitted before any wide rows are built."""
    window = series.series_window()
    narrow_df = series.select_series_columns(rows, ["y_target", *proxy_features])
    # Deduplicate by key for consistency with the feature table.
    leads_df = window.apply(
        narrow_df.dropDuplicates(list(KEY_COLUMNS)),
        lookahead.plain_leads(window, proxy_features),
    )
    return materialize(
        _filter_encoder_training_rows(leads_df, recipe).drop(
            "id", *CATEGORY_KEYS, *proxy_features
        )
    )
