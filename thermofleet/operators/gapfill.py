"""Per-series forward fill, backfill and interpolation for sparse reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermofleet.functions.names import quoted
from thermofleet.functions.text import strip_text
from thermofleet.operators.columns import columns_by_rule, with_event_time
from thermofleet.plans.ordered import Lookup, carried, build_ordered_groups, later
from thermofleet.plans.skew import group_sizes
from thermofleet.plans.sorted_rows import POSITION, SortedRows
from thermofleet.schema import (
    ALARM_PREFIX,
    IDENTITIES,
    MEASURED,
    SERIES_KEYS,
    STATES,
    TIME_ORDER,
)
from thermofleet.sources.tables import nan_to_null


@dataclass(frozen=True)
class FillRules:
    """The fill strategy for each column. Columns missing from the DataFrame are skipped.

    ``forward`` columns are forward-filled. ``both_ways`` columns are forward-filled, and their
    leading nulls are backfilled. ``interpolated`` columns are linearly interpolated, with trailing
    nulls forward-filled and leading nulls left unfilled.
    """

    forward: Sequence[str] = ()
    both_ways: Sequence[str] = ()
    interpolated: Sequence[str] = ()


DEFAULT_RULES = FillRules(forward=STATES, both_ways=IDENTITIES, interpolated=MEASURED)


def fill_gaps(
    df: DataFrame,
    rules: FillRules = DEFAULT_RULES,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = TIME_ORDER,
    *,
    number_as: str | None = None,
    axis: Column | None = None,
    sizes: DataFrame | None = None,
    vectorized: bool = False,
) -> DataFrame:
    """Apply all fill rules in one shuffle, preserving rows, columns and non-null values.

    Groups are filled independently, and rows with a null key are left unchanged. ``order`` must be
    unique within each group. Interpolation is by row position, unless ``axis`` provides another
    coordinate; rows where it is null are also left unchanged. ``number_as`` adds the position as a
    column. For ``sizes``, see :func:`~thermofleet.plans.ordered.build_ordered_groups`.

    ``vectorized`` computes the same result with arrays instead of window functions. It requires
    Python workers, and is faster when many columns and rows are filled and all are used downstream.
    """
    rows = with_event_time(df) if "event_time" in order else df
    required_cols = list(keys)
    if axis is not None:
        rows, required_cols = rows.withColumn("_axis", axis), [*keys, "_axis"]
    if sizes is None:
        sizes = group_sizes(df.dropna(subset=list(keys)), keys)

    # Put each row with a null key or axis in its own group to avoid skew.
    has_null = " OR ".join(
        ["false", *(f"isnull({quoted(name)})" for name in required_cols)]
    )
    rows = rows.withColumn(
        "_stray", F.when(F.expr(has_null), F.struct(*order).cast("string"))
    )

    x = POSITION if axis is None else "_axis"
    lookups, fill_exprs = _fill_expressions(df, rules, x)
    groups = build_ordered_groups(rows, [*keys, "_stray"], order, sizes)
    if vectorized:
        schema = StructType()
        for field in df.schema:
            schema.add(
                field.name,
                "double" if field.name in rules.interpolated else field.dataType,
            )
        input_cols = df.columns if axis is None else [*df.columns, x]
        fill = partial(_fill_arrays, columns=df.columns, rules=rules, x=x)
        result = groups.map_arrays(
            fill, input_cols, lookups.values(), schema.add(POSITION, "long")
        )
        return (
            result.withColumnRenamed(POSITION, number_as)
            if number_as
            else result.drop(POSITION)
        )
    columns = [
        f"{fill_exprs.get(name, quoted(name))} AS {quoted(name)}" for name in df.columns
    ]
    if number_as:
        columns.append(f"{POSITION} AS {quoted(number_as)}")
    return groups.with_neighbours(lookups, {POSITION: "1"}).selectExpr(*columns)


def _fill_expressions(
    df: DataFrame, rules: FillRules, x: str
) -> tuple[dict[str, Lookup], dict[str, str]]:
    """Build the window lookups and the SQL expressions that use them to fill each column."""
    lookups, fill_exprs = {}, {}
    for index, name in enumerate(df.columns):
        value = quoted(name)
        before = f"_before_{index}"
        after = f"_after_{index}"
        if name in rules.interpolated:
            point = f"named_struct('x', {x}, 'y', double({value}))"
            lookups |= {before: carried(point, value), after: later(point, value)}
            numerator = f"({after}.y - {before}.y) * ({x} - {before}.x)"
            interpolated = (
                f"{before}.y + try_divide({numerator}, {after}.x - {before}.x)"
            )
            fill_exprs[name] = f"coalesce({value}, {interpolated}, {before}.y)"
        elif name in rules.both_ways:
            lookups |= {before: carried(value), after: later(value)}
            fill_exprs[name] = f"coalesce({before}, {after})"
        elif name in rules.forward:
            lookups[before] = carried(value)
            fill_exprs[name] = before
    return lookups, fill_exprs


def _fill_arrays(
    rows: SortedRows, columns: Sequence[str], rules: FillRules, x: str
) -> pa.Table:
    """Apply the fill rules to arrays, matching the arithmetic order of :func:`_fill_expressions`."""
    coords = rows.numbers(x)
    filled = {name: rows.table[name] for name in [*columns, POSITION]}
    for name in {*rules.forward, *rules.both_ways, *rules.interpolated}.intersection(
        columns
    ):
        not_null = rows.is_known(name)
        prev_idx = rows.last_known(not_null)
        if name in rules.interpolated:
            y = rows.numbers(name).astype(float)
            next_idx = rows.next_known(not_null)
            start = y[prev_idx]
            span = coords[next_idx] - coords[prev_idx]
            with np.errstate(all="ignore"):
                interpolated = (
                    start + (y[next_idx] - start) * (coords - coords[prev_idx]) / span
                )
            values = np.where(not_null[next_idx] & (span != 0), interpolated, start)
            filled[name] = pa.array(values, mask=~not_null[prev_idx])
        elif name in rules.both_ways:
            source_idx = np.where(
                not_null[prev_idx], prev_idx, rows.next_known(not_null)
            )
            filled[name] = filled[name].take(source_idx)
        else:
            filled[name] = filled[name].take(prev_idx)
    return pa.table(filled) if rows.own.all() else pa.table(filled).filter(rows.own)


def fill_forward(
    df: DataFrame,
    columns: Sequence[str] = STATES,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Forward-fill with the last non-null value, leaving leading nulls unfilled."""
    return fill_gaps(df, FillRules(forward=columns), keys, order)


def fill_both_ways(
    df: DataFrame,
    columns: Sequence[str] = IDENTITIES,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Forward-fill, then backfill leading nulls with the first non-null value."""
    return fill_gaps(df, FillRules(both_ways=columns), keys, order)


def interpolate_linear(
    df: DataFrame,
    columns: Sequence[str] = MEASURED,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Interpolate by row position, as if reports were evenly spaced."""
    return fill_gaps(df, FillRules(interpolated=columns), keys, order)


def interpolate_by_time(
    reports: DataFrame,
    columns: Sequence[str] = MEASURED,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Interpolate by elapsed time.

    Reports without a timestamp are neither filled nor used to fill other reports.
    """
    rules = FillRules(interpolated=columns)
    return fill_gaps(
        with_event_time(reports), rules, keys, axis=F.unix_micros("event_time")
    )


def strip_alarm_registers(df: DataFrame) -> DataFrame:
    """Strip the padding from every string column whose name starts with ``alarm_``."""
    registers = columns_by_rule(df, prefix=ALARM_PREFIX, dtype="string")
    return df.withColumns({register: strip_text(register) for register in registers})


def clean_telemetry(
    reports: DataFrame,
    fill: bool = True,
    rules: FillRules = DEFAULT_RULES,
    order: Sequence[str] = TIME_ORDER,
    *,
    sizes: DataFrame | None = None,
    vectorized: bool = False,
) -> DataFrame:
    """Convert NaN to null, strip the alarm registers and, if ``fill`` is set, fill gaps per series.

    If record ids are not unique, as in ingested dumps, add tie-breaker columns to ``order``.
    For ``sizes`` and ``vectorized``, see :func:`fill_gaps`.
    """
    stripped = strip_alarm_registers(nan_to_null(reports))
    if not fill:
        return stripped
    return fill_gaps(stripped, rules, order=order, sizes=sizes, vectorized=vectorized)
