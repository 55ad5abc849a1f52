"""Jobs that ingest, impute, downcast and split the raw panels.

Jobs write their tables to ``output_dir``, or to a scratch folder if none is given.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.frames import map_columns, select_columns
from foreloom.functions.values import finite, nan_to_null
from foreloom.operators.categories import fit_category_indexes, with_category_indexes
from foreloom.operators.cleaning import (
    nans_to_nulls,
    with_feature_array,
    with_row_roles,
    with_split_name,
)
from foreloom.operators.imputation import (
    count_nulls,
    estimate_medians,
    fill_forward,
    fill_with_medians,
    fit_medians,
)
from foreloom.operators.narrowing import describe_types, downcast_numeric_columns
from foreloom.plans.job import job
from foreloom.plans.results import listed_features
from foreloom.scaling.sizing import materialize_for_reuse
from foreloom.schema import (
    CATEGORY_KEYS,
    KEY_COLUMNS,
    OUTCOME_COLUMNS,
    SERIES_KEYS,
    SERIES_ORDER,
    get_feature_columns,
    raw_features,
)
from foreloom.session import tuned
from foreloom.sources.scratch import resolve_output_folder, scratch_scope
from foreloom.sources.tables import (
    read_panels,
    read_stacked_panel,
    read_table,
    union_panels,
    store_table,
)

DEFAULT_SPLIT_TS = 3000


@job
def ingest_stacked_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test to one table, partitioned by horizon and sorted by series and time.

    This enables partition pruning on horizon; see `read_horizons`. NaN is stored as null, infinities and
    duplicate time steps are preserved, and test rows have null labels and weights.
    """
    # Including id in the sort key distributes even a single large series across many files.
    sorted_df = nans_to_nulls(read_stacked_panel(spark, data_dir)).orderBy(
        *SERIES_KEYS, *SERIES_ORDER
    )
    stored_df = store_table(
        sorted_df,
        f"{resolve_output_folder(spark, output_dir)}/stacked_panel",
        "horizon",
    )
    return stored_df.selectExpr(
        "id", "panel", *KEY_COLUMNS[1:], listed_features(stored_df), *OUTCOME_COLUMNS
    )


@job
def prepare_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    narrow: bool = True,
) -> DataFrame:
    """Write sorted, imputed copies of both panels with indexed category keys for analysis.

    Null and NaN features are forward-filled within each panel and series, falling back to the median of
    the forward-filled training rows. Labels and weights are never imputed. If ``narrow`` is true, numeric
    columns are downcast to 32-bit floats and the smallest integer types that fit.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    stacked_df = read_stacked_panel(spark, data_dir)
    category_indexes_df = store_table(
        fit_category_indexes(stacked_df), f"{output_dir}/categories"
    )
    index_columns = [f"{key}_idx" for key in CATEGORY_KEYS]

    def write_panel(df: DataFrame, panel: str, *excluded_columns: str) -> DataFrame:
        df = select_columns(
            df.filter(f"panel = '{panel}'"), [*stacked_df.columns, *index_columns]
        ).drop("panel", *excluded_columns)
        return store_table(
            downcast_numeric_columns(df) if narrow else df,
            f"{output_dir}/prepared_{panel}",
        )

    with scratch_scope(spark), tuned(spark):
        indexed_df = with_category_indexes(
            map_columns(stacked_df, OUTCOME_COLUMNS, nan_to_null), category_indexes_df
        )
        filled_df = fill_forward(
            indexed_df,
            raw_features(stacked_df),
            ("panel", *CATEGORY_KEYS, "horizon"),
            in_order=True,
        )
        # The fill and sort share one shuffle. Caching preserves the sort order; writing and rereading would not.
        filled_df.persist(StorageLevel.DISK_ONLY)
        try:
            imputed_df = fill_with_medians(
                filled_df,
                fit_medians(
                    filled_df.filter("panel = 'train'"), raw_features(stacked_df)
                ),
            )
            prepared_df = union_panels(
                write_panel(imputed_df, "train"),
                write_panel(imputed_df, "test", *OUTCOME_COLUMNS),
            )
        finally:
            filled_df.unpersist()
    int_casts = (
        f"int({name}) AS {name}" for name in ("horizon", "ts_index", *index_columns)
    )
    return prepared_df.selectExpr(
        "id",
        "panel",
        *CATEGORY_KEYS,
        *int_casts,
        listed_features(stacked_df),
        *OUTCOME_COLUMNS,
    )


@job
def shared_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 0-based indexes to the values of each category key, in code-point order across both panels.

    Each category has the same index in train and test. Two flags indicate which panels contain it.
    """
    return fit_category_indexes(read_stacked_panel(spark, data_dir))


@job
def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing raw feature values within each series.

    Train and test are filled independently. Leading missing values remain null, and infinities are not
    treated as missing.
    """
    stacked_df = read_stacked_panel(spark, data_dir)
    return _forward_fill_by_panel(stacked_df).selectExpr(
        "id", "panel", listed_features(stacked_df)
    )


@job
def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's imputation fallback: its exact training median after forward filling.

    Medians are computed across all horizons. ``n_train_open`` and ``n_test_open`` count the remaining
    nulls to impute.
    """
    stacked_df = read_stacked_panel(spark, data_dir)
    features = raw_features(stacked_df)
    filled_df = _forward_fill_by_panel(stacked_df)
    filled_train_df = materialize_for_reuse(
        select_columns(filled_df.filter("panel = 'train'"), features)
    )
    medians_df = fit_medians(filled_train_df, features).withColumnRenamed(
        "n_open", "n_train_open"
    )
    test_null_counts_df = count_nulls(
        filled_df.filter("panel = 'test'"), features
    ).withColumnRenamed("n_open", "n_test_open")
    return medians_df.join(test_null_counts_df, "feature", "full").fillna(
        0, ["n_train_open", "n_test_open"]
    )


@job
def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the imputation medians in one pass instead of the two needed for exact medians.

    The relative rank error is at most 0.001. ``n_values`` is exact.
    """
    train_df = read_table(spark, data_dir, "panel_train")
    return estimate_medians(
        fill_forward(train_df, raw_features(train_df)), raw_features(train_df)
    )


@job
def downcast_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both panels with downcast numeric columns and return the resulting column types.

    Types are chosen per panel. Integer casts are lossless; floating-point columns are rounded to 32 bits.
    """
    output_dir = resolve_output_folder(spark, output_dir)

    def write_and_describe(panel: str, df: DataFrame) -> DataFrame:
        types_df = describe_types(
            store_table(downcast_numeric_columns(df), f"{output_dir}/narrow_{panel}")
        )
        return types_df.selectExpr(f"'{panel}' AS panel", "*").withColumnRenamed(
            "data_type", "new_type"
        )

    train_df, test_df = read_panels(spark, data_dir)
    return write_and_describe("train", train_df).unionByName(
        write_and_describe("test", test_df)
    )


@job
def time_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: int = DEFAULT_SPLIT_TS,
) -> DataFrame:
    """Write the training panel as a train split (``ts_index <= cut``) and a validation split (later rows).

    Splitting by time rather than at random prevents leakage of future data. Columns are unchanged.
    """
    split_df = with_split_name(read_table(spark, data_dir, "panel_train"), cut)
    stored_df = store_table(
        split_df, f"{resolve_output_folder(spark, output_dir)}/time_split", "split_name"
    )
    return stored_df.select("id", "horizon", "ts_index", "split_name")


@job
def model_input_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each row's raw features into an array and assign its role: fit, validation or score.

    Features that are null, non-finite or absent from the test panel become 0. Unlabelled training rows
    are scored like test rows.
    """
    stacked_df = map_columns(
        read_stacked_panel(spark, data_dir), OUTCOME_COLUMNS, finite
    )
    inputs_df = with_row_roles(
        with_feature_array(stacked_df, get_feature_columns(stacked_df))
    )
    return inputs_df.select("id", "horizon", "row_role", "features", *OUTCOME_COLUMNS)


def _forward_fill_by_panel(stacked_df: DataFrame) -> DataFrame:
    return fill_forward(
        stacked_df, raw_features(stacked_df), keys=("panel", *SERIES_KEYS)
    )
