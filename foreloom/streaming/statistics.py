"""Streaming aggregations that maintain the statistics used for features and scoring."""

from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.frames import aggregate, column_name, melt, with_columns
from foreloom.functions.statistics import label_stddev, skill
from foreloom.functions.windows import CUMULATIVE_FRAME, over
from foreloom.operators.categories import STATISTIC_KEYS, explode_categories
from foreloom.operators.cleaning import non_finite_to_null
from foreloom.operators.rowwise import with_interactions
from foreloom.operators.scoring import partial_score_aggregates
from foreloom.scaling.lookup import lookup_join
from foreloom.schema import CROSS_SECTION_KEYS
from foreloom.sources.keyed_table import KeyedTable
from foreloom.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    merge_stream,
    read_stream,
)

MONITORED_FEATURES = (
    "feature_al",
    "feature_am",
    "feature_cg",
    "feature_by",
    "d_al_am",
    "d_cg_by",
)
SKILL_BLOCK_STEPS = 50


def maintain_cross_section_statistics(
    spark: SparkSession, panel_path: str, output_dir: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the count, mean and standard deviation of each monitored feature per horizon and time step."""
    panel = with_interactions(
        non_finite_to_null(read_stream(spark, panel_path, trigger))
    )
    agg_exprs = {
        "n_values": "count(value)",
        "mean_value": "avg(value)",
        "std_value": "stddev_samp(value)",
    }
    unpivoted = melt(panel, CROSS_SECTION_KEYS, MONITORED_FEATURES)
    statistics = aggregate(
        unpivoted, [*CROSS_SECTION_KEYS, "column_no"], agg_exprs
    ).selectExpr(
        *CROSS_SECTION_KEYS, f"{column_name(MONITORED_FEATURES)} AS feature", *agg_exprs
    )
    table = KeyedTable(
        spark, f"{output_dir}/cross_section_stats", [*CROSS_SECTION_KEYS, "feature"]
    )
    return merge_stream(statistics, table, trigger)


def maintain_category_statistics(
    spark: SparkSession, train_path: str, output_dir: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the row count, label mean and label standard deviation of each category.

    ``row_share`` is computed at read time, since one new row changes it for every category.
    """
    labels = explode_categories(
        non_finite_to_null(read_stream(spark, train_path, trigger)),
        "horizon",
        "y_target",
    )
    agg_exprs = {
        "n_labels": "count(y_target)",
        "y_mean": "avg(y_target)",
        "y_std": label_stddev("y_target"),
    }
    statistics = aggregate(labels, STATISTIC_KEYS, {"n_rows": "count(*)"} | agg_exprs)
    table = KeyedTable(spark, f"{output_dir}/target_statistics", STATISTIC_KEYS)
    stored_statistics = merge_stream(statistics, table, trigger)
    totals = aggregate(
        stored_statistics, ["horizon", "key_name"], {"total": "sum(n_rows)"}
    )
    with_totals = lookup_join(
        stored_statistics, totals, ["horizon", "key_name"], spread_by="category"
    )
    return with_totals.selectExpr(
        *STATISTIC_KEYS, "n_rows", "n_rows / total AS row_share", *agg_exprs
    )


def maintain_skill_scores(
    spark: SparkSession,
    scored_path: str,
    output_dir: str,
    trigger: Pace = AVAILABLE_NOW,
    block_steps: int = SKILL_BLOCK_STEPS,
) -> DataFrame:
    """Maintain each horizon's skill score per block of time steps, along with its cumulative score."""
    deduplicated = deduplicate_stream(read_stream(spark, scored_path, trigger), "id")
    with_block_start = with_columns(
        deduplicated, {"block_start": f"ts_index - pmod(ts_index, {block_steps})"}
    )
    sums = aggregate(
        with_block_start, ["horizon", "block_start"], partial_score_aggregates()
    )
    table = KeyedTable(spark, f"{output_dir}/skill_monitor", ["horizon", "block_start"])
    # Use complete output mode, because a late row changes the cumulative score of every later block.
    return merge_stream(sums, table, trigger, "complete", _score_blocks)


def _score_blocks(sums: DataFrame) -> DataFrame:
    cumulative_window = over(["horizon"], ["block_start"], CUMULATIVE_FRAME)
    score_exprs = {
        "skill": skill("error", "energy"),
        "skill_to_date": skill(
            f"sum(error) {cumulative_window}", f"sum(energy) {cumulative_window}"
        ),
    }
    return with_columns(sums, score_exprs).drop("error", "energy")
