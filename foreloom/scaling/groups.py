"""Whole-group and chunked strategies for evaluating window functions over ordered groups."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from foreloom.functions.frames import aggregate, with_columns
from foreloom.functions.values import array, double, quoted
from foreloom.functions.windows import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, over
from foreloom.scaling.sizing import broadcast_if_fits
from foreloom.sources.scratch import materialize

POSITION_COLUMN = "_position"

_CHUNK_COLUMN = "_chunk"
# Reset exponential weights once they span this ratio, well before a double would overflow.
_WEIGHT_RANGE = 1e-100
# After this many such spans, even the largest double decays below the smallest positive double.
_DECAY_CUTOFF_SPANS = 7


@dataclass(frozen=True)
class Term:
    """A window function and the metadata needed to evaluate it across chunk boundaries.

    ``call`` and ``summary`` are SQL templates formatted with ``value``. ``behind`` and ``ahead`` are
    the numbers of preceding and following rows that the function reads. Cumulative functions also
    provide ``summary``, the partial aggregate for one chunk.
    """

    call: str
    value: str
    frame: str = ""
    behind: int = 0
    ahead: int = 0
    summary: str | None = None

    @classmethod
    def last_present(cls, value: str, frame: str) -> "Term":
        """Create a term for the last non-null value in a window frame."""
        summary = f"max_by({{0}}, {POSITION_COLUMN}) FILTER (WHERE {{0}} IS NOT NULL)"
        return cls("last({}, true)", value, frame, summary=summary)


@dataclass(frozen=True)
class ExponentialDecay:
    """Decay parameters for an exponentially weighted mean (EWM) with a given span."""

    span: float

    def __post_init__(self):
        if self.span <= 1:
            raise ValueError(
                f"An exponential mean needs a span above 1, not {self.span}"
            )

    @property
    def decay(self) -> float:
        """The per-row decay factor."""
        return (self.span - 1) / (self.span + 1)

    @property
    def block_rows(self) -> int:
        """The number of rows over which a weight decays by a factor of `_WEIGHT_RANGE`."""
        return math.ceil(math.log(_WEIGHT_RANGE, self.decay))

    def faded(self, value: str, n_rows: str) -> str:
        """Return SQL that decays a value over ``n_rows`` rows, in two steps to avoid premature underflow."""
        half_decay = f"pow({double(self.decay)}, ({n_rows}) / 2)"
        return f"({value} * {half_decay} * {half_decay})"


# Maps each decay specification to {input column: EWM output column}.
EwmSpecs = Mapping[ExponentialDecay, Mapping[str, str]]


@dataclass(frozen=True)
class WholeGroupStrategy:
    """Window strategy for groups that each fit in one task, using one shuffle and standard window functions.

    EWM sums begin at position ``start`` and are initialized from a seed row if one exists.
    `attach` uses ``n_tasks`` partitions, or lets Spark choose if it is None.
    """

    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    start: str = "0"
    n_tasks: int | None = None

    def attach(self, df: DataFrame, extra_dfs: Sequence[DataFrame]) -> DataFrame:
        """Merge ``extra_dfs`` one-to-one by union and aggregation, reusing the shuffle needed for the windows."""
        row_keys = [*self.keys, *self.order]
        for extra_df in extra_dfs:
            df = df.unionByName(extra_df, allowMissingColumns=True)
        agg_exprs = {
            name: f"any_value({quoted(name)}, true)"
            for name in df.columns
            if name not in row_keys
        }
        repartition_args = (
            self.keys if self.n_tasks is None else [self.n_tasks, *self.keys]
        )
        return aggregate(df.repartition(*repartition_args), row_keys, agg_exprs)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add each row's 0-based position in its group."""
        return with_columns(df, {POSITION_COLUMN: f"row_number() {self._over()} - 1L"})

    def evaluate(
        self, df: DataFrame, ewm_specs: EwmSpecs, terms: Mapping[str, Term]
    ) -> DataFrame:
        """Add EWM columns to numbered rows, then evaluate the window terms, which may reference them."""
        strategy = self
        for decay_spec, ewm_columns in ewm_specs.items():
            # Ordering by block and position is equivalent and reuses the sort needed for the block windows.
            strategy = WholeGroupStrategy(
                self.keys, ["_block", POSITION_COLUMN], start=self.start
            )
            df = strategy._with_means_so_far(df, decay_spec, ewm_columns)
        window_exprs = {
            name: f"{term.call.format(term.value)} {strategy._over(term.frame)}"
            for name, term in terms.items()
        }
        return with_columns(df, window_exprs)

    def _over(self, frame: str = "") -> str:
        return over(
            self.keys,
            [f"{column} DESC" if self.descending else column for column in self.order],
            frame,
        )

    def _with_means_so_far(
        self,
        df: DataFrame,
        decay_spec: ExponentialDecay,
        ewm_columns: Mapping[str, str],
    ) -> DataFrame:
        """Add the EWM up to and including the current row, or null where the input value is null.

        Scaling up new weights instead of decaying old ones turns the recurrence into two running
        sums. The sums reset at each block boundary to stay finite, and each row adds the decayed
        totals of all preceding blocks.
        """
        decay = decay_spec.decay
        block_size = decay_spec.block_rows
        position = f"({POSITION_COLUMN} - {self.start})"
        rows_to_end = f"({block_size - 1} - pmod({position}, {block_size}))"
        weight = f"{double(1 - decay)} * pow({double(decay)}, {rows_to_end})"
        df = with_columns(
            df, {"_block": f"floor({position} / {block_size})", "_weight": weight}
        )

        block_window = over([*self.keys, "_block"], [POSITION_COLUMN], CUMULATIVE_FRAME)
        sum_exprs = {}
        for column, name in ewm_columns.items():
            sum_exprs[f"{name}_values"] = (
                f"sum(coalesce({column} * _weight, 0)) {block_window}"
            )
            sum_exprs[f"{name}_weights"] = (
                f"sum(IF({column} IS NULL, 0, _weight)) {block_window}"
            )
        initial_sums = (
            _initial_sums_column(ewm_columns)
            if _initial_sums_column(ewm_columns) in df.columns
            else "NULL"
        )
        block_totals = (
            f"IF(_block >= 0 AND {rows_to_end} = 0, {array(sum_exprs)}, {initial_sums})"
        )
        prior_block_terms = {
            "_blocks": Term("collect_list({})", block_totals, PRECEDING_ROWS_FRAME)
        }
        df = self.evaluate(with_columns(df, sum_exprs), {}, prior_block_terms)
        df = with_columns(
            df, {"_carried": _merge_decayed_sums_sql("_blocks", decay_spec, block_size)}
        )

        def build_total_expr(name: str) -> str:
            return f"({name} + {double(decay**block_size)} * coalesce(get(_carried, {list(sum_exprs).index(name)}), 0))"

        ewm_exprs = {
            name: f"IF({column} IS NULL, NULL, {build_total_expr(f'{name}_values')} / {build_total_expr(f'{name}_weights')})"
            for column, name in ewm_columns.items()
        }
        return with_columns(df, ewm_exprs).drop(
            "_weight", "_blocks", "_carried", *sum_exprs
        )


@dataclass(frozen=True)
class ChunkedGroupStrategy:
    """Window strategy that splits groups of any size into chunks of consecutive rows.

    Each chunk gets overlapping rows from its neighbours for bounded frames, plus seed rows that aggregate
    all preceding chunks for cumulative functions and EWMs. It is then evaluated with `WholeGroupStrategy`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk_rows: int
    descending: bool = False

    @property
    def own_chunk(self) -> str:
        """SQL expression for the chunk index of a numbered row."""
        return f"{POSITION_COLUMN} div {self.chunk_rows}"

    def attach(self, df: DataFrame, extra_dfs: Sequence[DataFrame]) -> DataFrame:
        """Left-join ``extra_dfs`` one-to-one on the group keys and ordering columns."""
        for extra_df in extra_dfs:
            df = df.join(extra_df.hint("merge"), [*self.keys, *self.order], "left")
        return df

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add each row's 0-based position in its group, using a global sort to spread groups across partitions."""
        sorted_df = df.orderBy(*self.keys, *self.order, ascending=not self.descending)
        # Range partition boundaries are sampled, so materialize the result to keep them stable across reads.
        sorted_df = materialize(
            with_columns(
                sorted_df,
                {
                    "_task": "spark_partition_id()",
                    "_serial": "monotonically_increasing_id()",
                },
            )
        )
        segment_keys = [*self.keys, "_task"]
        segments_df = aggregate(
            sorted_df, segment_keys, {"_rows": "count(*)", "_first": "min(_serial)"}
        )
        preceding_count = f"coalesce(sum(_rows) {over(self.keys, ['_task'], PRECEDING_ROWS_FRAME)}, 0)"
        offsets_df = segments_df.selectExpr(
            *segment_keys, f"{preceding_count} - _first AS _offset"
        )
        joined_df = sorted_df.join(broadcast_if_fits(offsets_df), segment_keys, "left")
        return with_columns(joined_df, {POSITION_COLUMN: "_serial + _offset"}).drop(
            "_task", "_serial", "_offset"
        )

    def evaluate(
        self, df: DataFrame, ewm_specs: EwmSpecs, terms: Mapping[str, Term]
    ) -> DataFrame:
        """Add EWM columns to numbered rows, then evaluate the window terms, which may reference them."""
        chunk_strategy = WholeGroupStrategy(
            [*self.keys, _CHUNK_COLUMN],
            [POSITION_COLUMN],
            start=f"{_CHUNK_COLUMN} * {self.chunk_rows}",
        )
        is_own_chunk = f"{_CHUNK_COLUMN} = {self.own_chunk}"
        initial_sums_dfs = [
            self._opening_sums(df, decay_spec, ewm_columns)
            for decay_spec, ewm_columns in ewm_specs.items()
        ]
        df = self._lent_to_neighbours(df, terms)
        for sums_df in initial_sums_dfs:
            df = df.unionByName(sums_df, allowMissingColumns=True)
        cumulative_terms = {name: term for name, term in terms.items() if term.summary}
        if cumulative_terms:
            seed_df = self._opening_rows(
                chunk_strategy.evaluate(df, ewm_specs, {}).filter(is_own_chunk),
                cumulative_terms,
            )
            df = df.unionByName(seed_df, allowMissingColumns=True)
        seeded_terms = {
            name: replace(
                term, value=f"IF({is_own_chunk}, {term.value}, {name}_opening)"
            )
            for name, term in cumulative_terms.items()
        }
        return chunk_strategy.evaluate(df, ewm_specs, {**terms, **seeded_terms}).filter(
            is_own_chunk
        )

    def _lent_to_neighbours(
        self, df: DataFrame, terms: Mapping[str, Term]
    ) -> DataFrame:
        """Assign each row to its own chunk and replicate it to every chunk whose window frames include it."""
        max_preceding = max((term.behind for term in terms.values()), default=0)
        max_following = max((term.ahead for term in terms.values()), default=0)
        first_chunk = (
            f"greatest({POSITION_COLUMN} - {max_following}, 0) div {self.chunk_rows}"
        )
        last_chunk = f"({POSITION_COLUMN} + {max_preceding}) div {self.chunk_rows}"
        return with_columns(
            df,
            {
                _CHUNK_COLUMN: (
                    f"explode(sequence({first_chunk}, {last_chunk}))"
                    if max_preceding or max_following
                    else first_chunk
                )
            },
        )

    def _opening_rows(
        self, df: DataFrame, cumulative_terms: Mapping[str, Term]
    ) -> DataFrame:
        """Build a seed row per chunk that aggregates all preceding chunks. Its null position sorts first."""
        seed_terms = {
            f"{name}_opening": term for name, term in cumulative_terms.items()
        }
        agg_exprs = {
            name: term.summary.format(term.value) for name, term in seed_terms.items()
        }
        cumulative_window = over(self.keys, [_CHUNK_COLUMN], CUMULATIVE_FRAME)
        cumulative_exprs = {
            name: f"{term.call.format(name)} {cumulative_window}"
            for name, term in seed_terms.items()
        }
        return with_columns(
            aggregate(df, [*self.keys, _CHUNK_COLUMN], agg_exprs),
            cumulative_exprs | {_CHUNK_COLUMN: f"{_CHUNK_COLUMN} + 1"},
        )

    def _opening_sums(
        self,
        df: DataFrame,
        decay_spec: ExponentialDecay,
        ewm_columns: Mapping[str, str],
    ) -> DataFrame:
        """Build a seed row per chunk, with no position, holding the EWM sums of all preceding rows."""
        rows_to_end = f"{self.chunk_rows - 1} - {POSITION_COLUMN} % {self.chunk_rows}"
        alpha = double(1 - decay_spec.decay)
        weighted_exprs = (
            expr
            for column in ewm_columns
            for expr in (f"{column} * {alpha}", f"IF({column} IS NULL, 0, {alpha})")
        )
        sums_expr = array(
            f"coalesce(sum({decay_spec.faded(expr, rows_to_end)}), 0)"
            for expr in weighted_exprs
        )
        chunk_totals_df = aggregate(
            with_columns(df, {_CHUNK_COLUMN: self.own_chunk}),
            [*self.keys, _CHUNK_COLUMN],
            {"_sums": sums_expr},
        )
        lookback_chunks = math.ceil(
            _DECAY_CUTOFF_SPANS * decay_spec.block_rows / self.chunk_rows
        )
        recent_sums_expr = f"collect_list(_sums) {over(self.keys, [_CHUNK_COLUMN], f'ROWS {lookback_chunks} PRECEDING')}"
        initial_sums_expr = f"{_merge_decayed_sums_sql('_sums', decay_spec, self.chunk_rows)} AS {_initial_sums_column(ewm_columns)}"
        return with_columns(chunk_totals_df, {"_sums": recent_sums_expr}).selectExpr(
            *self.keys, f"{_CHUNK_COLUMN} + 1 AS {_CHUNK_COLUMN}", initial_sums_expr
        )


def _initial_sums_column(ewm_columns: Mapping[str, str]) -> str:
    return f"{min(ewm_columns.values())}_opening_sums"


def _merge_decayed_sums_sql(
    block_sums: str, decay_spec: ExponentialDecay, block_size: int
) -> str:
    """Return SQL that merges the sum arrays of consecutive blocks, decayed to the end of the last block."""
    merge_expr = f"zip_with(carried, sums, (old, new) -> {decay_spec.faded('coalesce(old, 0)', str(block_size))} + new)"
    return f"aggregate({block_sums}, CAST(array() AS array<double>), (carried, sums) -> {merge_expr})"
