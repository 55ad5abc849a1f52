"""Size checks that choose between a simple query plan and one for large or skewed data.

These checks affect only the plan, never the results. Each limit is configurable through the Spark conf.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from foreloom.functions.frames import aggregate
from foreloom.functions.values import is_in, quoted
from foreloom.sources.scratch import materialize

NUM_SPLITS_COLUMN = "_pieces"

_CHUNKS_PER_TASK = 10
_SAMPLES_AT_THRESHOLD = 1000
_MIN_TASKS = 20
_MAX_HALVINGS = 3


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden in the Spark conf."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


SMALL_INPUT_BYTES = ConfigurableLimit("spark.foreloom.smallInputBytes", 16 * 2**20)
MAX_BROADCAST_BYTES = ConfigurableLimit("spark.foreloom.maxBroadcastBytes", 16 * 2**20)
MAX_GROUP_ROWS = ConfigurableLimit("spark.foreloom.maxGroupRows", 200_000)
MAX_SKEW_FACTOR = ConfigurableLimit("spark.foreloom.maxFairShares", 4)
LAST_BATCH_ROWS = ConfigurableLimit("spark.foreloom.lastTurnRows", 200_000)
WIDE_ROWS_PER_TASK = ConfigurableLimit("spark.foreloom.wideRowsPerTask", 80_000)


def has_small_inputs(df: DataFrame) -> bool:
    """Check plan statistics, without running a job, for whether every source fits easily in one task.

    If so, no group can overload a task, and skew detection would cost more than it could save.
    Sources are treated as large if their size is unknown or the query plan is inaccessible.
    """
    limit = SMALL_INPUT_BYTES.of(df)
    try:
        leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
        return all(
            leaf_nodes.apply(i).computeStats().sizeInBytes() <= limit
            for i in range(leaf_nodes.size())
        )
    except (AttributeError, Py4JError):
        return False


def materialize_for_reuse(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame for repeated reads, unless its inputs are small enough that recomputing is cheaper."""
    return df if has_small_inputs(df) else materialize(df, *partition_by)


def build_horizon_batch_filters(panel: DataFrame, horizons: Iterable[int]) -> list[str]:
    """Build batch filters for work that multiplies a panel's size: one per horizon, or just one for a small panel.

    Spark pushes these filters down through every shuffle whose keys include the horizon.
    """
    if has_small_inputs(panel):
        return [is_in("horizon", horizons)]
    return [f"horizon = {horizon}" for horizon in dict.fromkeys(horizons)]


def split_last_batch(
    df: DataFrame, batch_filter: str, keys: Sequence[str]
) -> list[str]:
    """Return filters that split a large final batch into a half, a quarter and so on, keeping key groups intact.

    Each batch written leaves less disk space for the next batch's shuffle files, so the last one
    should be small. Every batch rescans the input, so the number of halvings is capped.
    """
    if has_small_inputs(df):
        return [batch_filter]
    size_ratio = df.filter(batch_filter).count() / max(LAST_BATCH_ROWS.of(df), 1)
    if size_ratio <= 1:
        return [batch_filter]
    n_halvings = min(math.ceil(math.log2(size_ratio)), _MAX_HALVINGS)
    # Shuffles use a different hash function, so each sub-batch still spreads across all partitions.
    bucket_sql = f"pmod(xxhash64({', '.join(map(quoted, keys))}), {2**n_halvings})"
    return [
        f"{batch_filter} AND {bucket_sql} >= {2**n // 2} AND {bucket_sql} < {2**n}"
        for n in range(n_halvings, -1, -1)
    ]


def estimate_wide_task_count(df: DataFrame) -> int | None:
    """Estimate the tasks needed to sort wide rows without spilling, as a multiple of the core count; None for small inputs.

    Spark only coalesces the configured shuffle partitions, so task size would otherwise grow with the input.
    """
    if has_small_inputs(df):
        return None
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(
        math.ceil(df.count() / (cores * max(WIDE_ROWS_PER_TASK.of(df), 1))), 1
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame's uncompressed size and return whether it is within the broadcast limit."""
    row_bytes_sql = " + ".join(
        _value_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]
    return total_bytes <= MAX_BROADCAST_BYTES.of(df)


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Materialize a join side and hint a broadcast if its measured size allows. Small inputs are returned unchanged."""
    return df if has_small_inputs(df) else with_join_hint(materialize(df))


@dataclass(frozen=True)
class SkewedGroups:
    """Groups too large for one task. `NUM_SPLITS_COLUMN` holds the number of ``chunk_rows``-sized chunks in each."""

    pieces: DataFrame
    keys: list[str]
    chunk_rows: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a DataFrame into the rows of regular groups and the rows of skewed groups."""
        return df.join(self.pieces, self.keys, "left_anti"), df.join(
            self.pieces, self.keys, "left_semi"
        )


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], can_spill: bool = False
) -> SkewedGroups | None:
    """Detect groups too large for one task, reading only the key columns and shuffling very little.

    Group sizes are estimated from a sample, to within 10% near the limit. Misclassifying a group
    only changes which plan it uses. If the operation ``can_spill``, size alone is not a problem, so
    a group counts as skewed only if it also has several times the average number of rows per task.
    """
    if has_small_inputs(df):
        return None
    limit = MAX_GROUP_ROWS.of(df)
    sample_weight = max(limit // _SAMPLES_AT_THRESHOLD, 1)
    sample_df = df.select(*keys).sample(1 / sample_weight, seed=0)
    sizes_df = aggregate(sample_df, keys, {"_size": f"count(*) * {sample_weight}"})
    if can_spill:
        sizes_df = materialize(sizes_df)
        n_rows, n_groups = sizes_df.selectExpr(
            "coalesce(sum(_size), 0)", "count(*)"
        ).first()
        n_tasks = max(
            min(
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_groups
            ),
            _MIN_TASKS,
        )
        sizes_df = sizes_df.filter(
            f"_size > {max(limit, MAX_SKEW_FACTOR.of(df) * n_rows // n_tasks)}"
        )
    else:
        sizes_df = materialize(sizes_df.filter(f"_size > {limit}"))
    max_group_size = sizes_df.selectExpr("max(_size)").first()[0]
    if max_group_size is None:
        return None
    # Small chunks distribute evenly. Scaling them with the square root of the group size also limits their number.
    chunk_rows = max(limit // _CHUNKS_PER_TASK, math.isqrt(max_group_size))
    splits_df = sizes_df.selectExpr(
        *keys, f"ceil(_size / {chunk_rows}) AS {NUM_SPLITS_COLUMN}"
    )
    return SkewedGroups(with_join_hint(splits_df), list(keys), chunk_rows)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a materialized DataFrame if its measured size allows, otherwise a sort-merge join."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def _value_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _value_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if not isinstance(data_type, ArrayType):
        return "8L"
    element_size_sql = _value_size_sql("element", data_type.elementType)
    if element_size_sql == "8L":
        return f"8L + 8L * coalesce(array_size({expr}), 0)"
    return f"coalesce(aggregate({expr}, 8L, (total, element) -> total + {element_size_sql}), 8L)"
