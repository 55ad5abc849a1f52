"""Window functions over ordered groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from foreloom.functions.values import quoted
from foreloom.functions.windows import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME
from foreloom.scaling.groups import (
    POSITION_COLUMN,
    ChunkedGroupStrategy,
    ExponentialDecay,
    Term,
    WholeGroupStrategy,
)
from foreloom.scaling.sizing import find_skewed_groups
from foreloom.sources.scratch import materialize


class GroupWindow:
    """Collects window functions that share a partitioning and ordering, then evaluates them together.

    Each window method returns SQL that can be used in the expressions passed to `apply`::

        window = GroupWindow(["sensor"], ["time", "id"])
        window.apply(readings, {"change": f"level - {window.earlier('level', 1)}"})

    Regular groups use native Spark windows. Groups too large for one task are split into chunks,
    with identical results. The ordering columns must uniquely identify each row within its group.
    """

    position = POSITION_COLUMN

    def __init__(
        self, keys: Sequence[str], order_by: Sequence[str], descending: bool = False
    ):
        self._keys = tuple(keys)
        self._order = tuple(order_by)
        self._descending = descending
        self._term_names: dict[Term, str] = {}
        self._mean_names: dict[ExponentialDecay, dict[str, str]] = {}

    def earlier(self, column: str, offset: int) -> str:
        """Lag a column by ``offset`` rows, or lead it if ``offset`` is negative."""
        if offset == 0:
            return column
        if offset < 0:
            return self._name(Term(f"lead({{}}, {-offset})", column, ahead=-offset))
        return self._name(Term(f"lag({{}}, {offset})", column, behind=offset))

    def later(self, column: str, offset: int) -> str:
        """Lead a column by ``offset`` rows."""
        return self.earlier(column, -offset)

    def trailing(self, function: str, column: str, window_size: int) -> str:
        """Return a rolling aggregate over the previous ``window_size`` rows, excluding the current row."""
        frame = f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING"
        return self._name(Term(f"{function}({{}})", column, frame, behind=window_size))

    def running(self, function: str, expr: str, include_current: bool = False) -> str:
        """Return the cumulative ``sum``, ``min`` or ``max`` of an expression over all preceding rows."""
        if function not in ("sum", "min", "max"):
            raise ValueError(
                f"A running {function} cannot be continued from partial results"
            )
        sql_template = f"{function}({{}})"
        frame = CUMULATIVE_FRAME if include_current else PRECEDING_ROWS_FRAME
        return self._name(Term(sql_template, expr, frame, summary=sql_template))

    def last_present(self, expr: str, include_current: bool = False) -> str:
        """Return the last non-null value in the preceding rows, with unbounded lookback."""
        return self._name(
            Term.last_present(
                expr, CUMULATIVE_FRAME if include_current else PRECEDING_ROWS_FRAME
            )
        )

    def exponential_mean(self, column: str, span: float) -> str:
        """Return the exponentially weighted mean of preceding values. Weights decay on every row, including nulls."""
        decay = ExponentialDecay(span)
        n_means = sum(map(len, self._mean_names.values()))
        name = self._mean_names.setdefault(decay, {}).setdefault(
            column, f"_mean{n_means}"
        )
        # A null row decays all weights equally, so the mean can be forward-filled from the last non-null row.
        return self._name(Term.last_present(name, PRECEDING_ROWS_FRAME))

    def apply(
        self,
        df: DataFrame,
        columns: Mapping[str, str],
        extras: Sequence[DataFrame] = (),
        in_order: bool = False,
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Add or replace columns using SQL that may reference any expression registered on this window.

        The shuffle of regular groups can be reused either to join ``extras`` (DataFrames that match the input
        one-to-one on the key and ordering columns) or to sort the whole result when ``in_order`` is set.
        Columns computed from a single row need not be shuffled: ``derive`` adds them after the shuffle for the
        SQL to use, and they are excluded from the result. ``n_tasks`` sets the partition count of a shuffle with extras.
        """
        passthrough_exprs = {
            name: quoted(name)
            for input_df in (df, *extras)
            for name in input_df.columns
        }
        select_exprs = (
            passthrough_exprs
            | {name: f"{sql} AS {quoted(name)}" for name, sql in columns.items()}
        ).values()

        def evaluate(
            strategy: WholeGroupStrategy | ChunkedGroupStrategy,
            subset_df: DataFrame,
            *extra_dfs: DataFrame,
        ) -> DataFrame:
            terms = {name: term for term, name in self._term_names.items()}
            numbered_df = strategy.numbered(
                strategy.attach(subset_df, extra_dfs) if extra_dfs else subset_df
            )
            return strategy.evaluate(
                derive(numbered_df), self._mean_names, terms
            ).selectExpr(*select_exprs)

        whole_group_strategy = WholeGroupStrategy(
            self._keys, self._order, self._descending, n_tasks=n_tasks
        )
        skewed_groups = find_skewed_groups(df, self._keys)
        if skewed_groups is None and in_order and not extras and not self._descending:
            return evaluate(whole_group_strategy, df.repartitionByRange(*self._keys))
        if skewed_groups is None:
            result_df = evaluate(whole_group_strategy, df, *extras)
        else:
            chunked_strategy = ChunkedGroupStrategy(
                self._keys, self._order, skewed_groups.chunk_rows, self._descending
            )
            regular_df, skewed_df = map(
                evaluate,
                (whole_group_strategy, chunked_strategy),
                *map(skewed_groups.split, (df, *map(materialize, extras))),
            )
            result_df = regular_df.unionByName(skewed_df)
        return result_df.orderBy(*self._keys, *self._order) if in_order else result_df

    def _name(self, term: Term) -> str:
        return self._term_names.setdefault(term, f"_term{len(self._term_names)}")
