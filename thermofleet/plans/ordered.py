"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts a whole group in one task. Here skewed groups are split into slices, and
each slice is padded with the few context rows from other slices needed for exact results. The input
is still scanned and shuffled once, because the context rows are selected from the same shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermofleet.functions.names import quoted
from thermofleet.plans.barriers import pushdown_barrier
from thermofleet.plans.skew import (
    SLICE_COLUMN,
    assign_slices,
    group_sizes,
    max_rows_per_task,
    row_count_and_limit,
)
from thermofleet.plans.sorted_rows import (
    OPENS,
    OWN,
    POSITION,
    SortedRows,
    rebatch_by_group,
)
from thermofleet.plans.workspace import materialize

# -1 for context rows preceding a slice, 0 for its own rows and 1 for context rows following it.
_SIDE_COLUMN = "_side"

_BATCH_ROWS = 20_000

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class _Window:
    keys: Sequence[str]
    order: Sequence[str]
    direction: str = "ASC"

    def over(self, frame: str = "") -> str:
        partition_by = (
            f"PARTITION BY {', '.join(map(quoted, self.keys))}" if self.keys else ""
        )
        order_by = ", ".join(
            f"{quoted(column)} {self.direction}" for column in self.order
        )
        return f"OVER ({partition_by} ORDER BY {order_by} {frame})"


@dataclass(frozen=True)
class Lookup:
    """A lookup of ``value`` at a row offset in the group, skipping rows where ``known`` is null.

    Both are SQL expressions, and ``value`` must be non-null wherever ``known`` is non-null.
    """

    value: str
    known: str
    steps: int

    def sql(self, window: _Window) -> str:
        value = self.value
        if self.known != value:
            value = f"IF(isnull({self.known}), NULL, {value})"
        if self.steps == 0:
            return f"last({value}) IGNORE NULLS {window.over(_RUNNING_FRAME)}"
        if self.steps == -1:
            return f"last({value}) IGNORE NULLS {window.over(_PRECEDING_FRAME)}"
        function = "lag" if self.steps < 0 else "lead"
        return f"{function}({value}, {abs(self.steps)}) IGNORE NULLS {window.over()}"


def carried(value: str, known: str | None = None) -> Lookup:
    """Build a forward-fill lookup: the last non-null value at or before the current row."""
    return Lookup(value, known or value, 0)


def earlier(value: str, known: str | None = None, steps: int = 1) -> Lookup:
    """Build a lag lookup with an offset of ``steps``, ignoring nulls."""
    return Lookup(value, known or value, -steps)


def later(value: str, known: str | None = None, steps: int = 1) -> Lookup:
    """Build a lead lookup with an offset of ``steps``, ignoring nulls."""
    return Lookup(value, known or value, steps)


@dataclass(frozen=True)
class WindowAggregate:
    """The ``sum``, ``min`` or ``max`` of a SQL expression over a window frame."""

    function: str
    value: str
    frame: str


def running_aggregate(function: str, value: str) -> WindowAggregate:
    """Build an aggregate over all rows up to and including the current row."""
    return WindowAggregate(function, value, _RUNNING_FRAME)


def group_aggregate(function: str, value: str) -> WindowAggregate:
    """Build an aggregate over the whole group."""
    return WindowAggregate(function, value, _UNBOUNDED_FRAME)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first.

    Create instances with :func:`build_ordered_groups`. The sort key must be unique within each
    group, and its last column should be nearly unique on its own.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slices: int | None = None
    least_tasks: int = 1

    @property
    def is_sliced(self) -> bool:
        """Whether any group was large enough to be split into slices."""
        return self.slices is not None

    def with_neighbours(
        self, lookups: Mapping[str, Lookup], counts: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add a column for each lookup and each running count.

        A count numbers the rows where its SQL expression is non-null, starting at 1, so
        ``{"seq": "1"}`` numbers every row. A lookup's value may reference the count columns.
        """
        window, df, count_exprs = self._prepared(lookups.values(), counts or {})
        lookup_exprs = {name: lookup.sql(window) for name, lookup in lookups.items()}
        return self._own_rows(
            _with_sql_columns(_with_sql_columns(df, count_exprs), lookup_exprs)
        )

    def map_arrays(
        self,
        func: Callable[[SortedRows], pa.Table],
        columns: Sequence[str],
        lookups: Iterable[Lookup],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to sorted Arrow batches containing ``columns`` and ``POSITION``.

        With dozens of lookups, this is faster than one window function per lookup. ``func``
        receives every row the ``lookups`` need, and must emit results only for rows marked ``own``.
        """
        window, df, count_exprs = self._prepared(lookups, {POSITION: "1"})
        flag_exprs = {
            OWN: f"{_SIDE_COLUMN} = 0" if self.is_sliced else "true",
            OPENS: f"row_number() {window.over()} = 1",
        }

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for groups in rebatch_by_group(batches):
                yield from filter(len, func(groups).to_batches(_BATCH_ROWS))

        return (
            _with_sql_columns(df, count_exprs | flag_exprs)
            .sortWithinPartitions(*map(quoted, [*window.keys, *window.order]))
            .select(*map(quoted, columns), POSITION, *flag_exprs)
            .mapInArrow(process_batches, schema)
        )

    def with_totals(self, aggregates: Mapping[str, WindowAggregate]) -> DataFrame:
        """Add a column for each running or whole-group aggregate."""
        df = _with_sql_columns(
            self.rows, {name: agg.value for name, agg in aggregates.items()}
        )
        agg_exprs = {
            name: f"{agg.function}({quoted(name)})" for name, agg in aggregates.items()
        }
        window = self._group_window
        if self.is_sliced:
            window = self._slice_window
            sliced_df = self._by_slice(df)
            df = self._with_context(
                sliced_df, self._totals_of_other_slices(df, agg_exprs)
            )
        window_exprs = {
            name: f"{agg_exprs[name]} {window.over(aggregates[name].frame)}"
            for name in aggregates
        }
        return self._own_rows(_with_sql_columns(df, window_exprs))

    def narrowed(self, rows: DataFrame, *extra_keys: str) -> "OrderedGroups":
        """Regroup derived rows with extra keys. Expects at most one per source row and new group."""
        keys = (*self.keys, *extra_keys)
        if self.is_sliced:
            return build_ordered_groups(materialize(rows), keys, self.order)
        return OrderedGroups(rows, keys, self.order)

    @property
    def _group_window(self) -> _Window:
        return _Window(self.keys, self.order)

    @property
    def _slice_window(self) -> _Window:
        return _Window((*self.keys, SLICE_COLUMN), (_SIDE_COLUMN, *self.order))

    def _prepared(
        self, lookups: Iterable[Lookup], counts: Mapping[str, str]
    ) -> tuple[_Window, DataFrame, dict[str, str]]:
        """Return the window, the rows including any context rows, and the SQL for each count."""
        if not self.is_sliced:
            window = self._group_window
            count_exprs = {
                name: f"count({expr}) {window.over(_RUNNING_FRAME)}"
                for name, expr in counts.items()
            }
            return window, self.rows, count_exprs
        window, sliced_df = self._slice_window, self._by_slice(self.rows)
        count_exprs = {
            name: f"IF({_SIDE_COLUMN} = 0, coalesce(max({quoted(name)}) {window.over(_RUNNING_FRAME)}, 0)"
            f" + count(IF({_SIDE_COLUMN} = 0, {expr}, NULL)) {window.over(_RUNNING_FRAME)},"
            f" {quoted(name)})"
            for name, expr in counts.items()
        }
        return (
            window,
            self._with_context(
                sliced_df, self._borrowed_rows(sliced_df, lookups, counts)
            ),
            count_exprs,
        )

    def _by_slice(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice with a fixed partition count, so unions need no further shuffle."""
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return rows.repartition(
            max(shuffle_partitions, self.slices // 4, self.least_tasks),
            *self.keys,
            SLICE_COLUMN,
        )

    def _with_context(self, sliced_df: DataFrame, context_df: DataFrame) -> DataFrame:
        sliced_df = sliced_df.withColumn(_SIDE_COLUMN, F.lit(0))
        return sliced_df.unionByName(
            self._by_slice(context_df), allowMissingColumns=True
        )

    def _own_rows(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(f"{_SIDE_COLUMN} = 0").drop(SLICE_COLUMN, _SIDE_COLUMN)
            if self.is_sliced
            else rows
        )

    def _totals_of_other_slices(
        self, rows: DataFrame, agg_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Return two rows per slice, aggregating all preceding and all following slices."""
        slice_totals = (
            rows.filter(F.col(SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
        )

        def aggregate_side(side: int, direction: str) -> DataFrame:
            over_preceding = _Window(self.keys, [SLICE_COLUMN], direction).over(
                _PRECEDING_FRAME
            )
            window_exprs = {
                name: f"{expr} {over_preceding}" for name, expr in agg_exprs.items()
            }
            return _with_sql_columns(
                slice_totals, window_exprs | {_SIDE_COLUMN: str(side)}
            )

        return aggregate_side(-1, "ASC").unionByName(aggregate_side(1, "DESC"))

    def _borrowed_rows(
        self, sliced_df: DataFrame, lookups: Iterable[Lookup], counts: Mapping[str, str]
    ) -> DataFrame:
        """Build context rows by replicating each row to the other slices whose lookups need it.

        A lookup with offset n needs a row as far away as the n-th next non-null row. Every slice
        also receives the row immediately before it, which seeds its running counts.
        """
        lookback, lookahead = {SLICE_COLUMN: 1}, {}
        for lookup in lookups:
            offsets = lookahead if lookup.steps > 0 else lookback
            offsets[lookup.known] = max(offsets.get(lookup.known, 1), abs(lookup.steps))
        max_offsets = {
            known: max(lookback.get(known, 0), lookahead.get(known, 0))
            for known in lookback | lookahead
        }
        window = self._group_window

        def build_slice_bound(
            function: str, offsets: Mapping[str, int], sign: int, default_bound: str
        ) -> str:
            slice_exprs = (
                f"IF(isnull({known}), NULL,"
                f" coalesce({Lookup(SLICE_COLUMN, known, sign * steps).sql(window)}, {default_bound}))"
                for known, steps in offsets.items()
            )
            return (
                f"{function}({', '.join([SLICE_COLUMN, *slice_exprs])})"
                if offsets
                else SLICE_COLUMN
            )

        boundary_df = _with_sql_columns(
            self._edge_rows(sliced_df, max_offsets, counts),
            {
                "_first": build_slice_bound("least", lookahead, -1, "0"),
                "_last": build_slice_bound(
                    "greatest",
                    lookback,
                    1,
                    f"max({SLICE_COLUMN}) {window.over(_UNBOUNDED_FRAME)}",
                ),
            },
        )
        replicated_df = boundary_df.withColumn(
            "_target", F.explode(F.sequence("_first", "_last"))
        )
        target_exprs = {
            _SIDE_COLUMN: f"IF({SLICE_COLUMN} < _target, -1, 1)",
            SLICE_COLUMN: "_target",
        }
        context_df = _with_sql_columns(
            replicated_df.filter(f"_target != {SLICE_COLUMN}"), target_exprs
        )
        return context_df.drop("_first", "_last", "_target")

    def _edge_rows(
        self,
        sliced_df: DataFrame,
        max_offsets: Mapping[str, int],
        counts: Mapping[str, str],
    ) -> DataFrame:
        """Return each slice's first and last n non-null rows per expression, with group-wide counts."""
        slice_window = _Window((*self.keys, SLICE_COLUMN), self.order)
        over_running = slice_window.over(_RUNNING_FRAME)
        over_slice = slice_window.over(_UNBOUNDED_FRAME)
        is_near_boundary = " OR ".join(
            f"(isnotnull({known}) AND (count({known}) {over_running} <= {offset}"
            f" OR count({known}) {over_running} > count({known}) {over_slice} - {offset}))"
            for known, offset in max_offsets.items()
        )
        slice_counts = {
            name: f"count({expr}) {over_running}" for name, expr in counts.items()
        }
        flag_exprs = {
            "_near_edge": is_near_boundary,
            "_closes": f"count(1) {over_running} = count(1) {over_slice}",
        }
        # A plain filter would be pushed below the shuffle, causing a second scan and shuffle.
        flagged_df = sliced_df.withColumn(
            "_is_sliced", pushdown_barrier(F.col(SLICE_COLUMN).isNotNull())
        )
        counted_df = _with_sql_columns(
            flagged_df.filter("_is_sliced").drop("_is_sliced"),
            slice_counts | flag_exprs,
        )

        over_preceding = self._group_window.over(_PRECEDING_FRAME)
        group_counts = {
            name: f"{quoted(name)} + coalesce(sum(IF(_closes, {quoted(name)}, 0)) {over_preceding}, 0)"
            for name in counts
        }
        return _with_sql_columns(counted_df.filter("_near_edge"), group_counts).drop(
            *flag_exprs
        )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> OrderedGroups:
    """Prepare rows for window functions, splitting skewed groups into slices.

    This eagerly counts the rows per key. If that is expensive, pass as ``sizes`` the
    :func:`~thermofleet.plans.skew.group_sizes` of a cheaper DataFrame with groups at least as large.
    If any group is skewed, the key and sort columns are scanned again to choose slice boundaries.
    """
    max_rows = max_rows_per_task(df)
    total_rows, limit = row_count_and_limit(
        group_sizes(df, keys) if sizes is None else sizes, max_rows
    )
    prepared_df, num_slices = (
        (df, None) if limit is None else assign_slices(df, keys, order_by, limit)
    )
    return OrderedGroups(
        prepared_df,
        tuple(keys),
        tuple(order_by),
        num_slices,
        total_rows // max_rows + 1,
    )


def _with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return (
        df.withColumns({name: F.expr(sql) for name, sql in columns.items()})
        if columns
        else df
    )
