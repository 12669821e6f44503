"""Backtest the accuracy of each gap-fill rule against observed values."""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import DAY, HOUR, MICROS_PER_SECOND
from thermofleet.operators.distributions import signal_summary
from thermofleet.operators.filters import drop_missing_series_keys
from thermofleet.operators.ordering import timeline
from thermofleet.plans.ordered import earlier, later
from thermofleet.plans.sorted_rows import POSITION, SortedRows
from thermofleet.schema import MEASURED, SERIES_KEYS

_ROUNDING_TOLERANCE = 1e-9

_GAP_SPANS = ("hour", "day", "longer")
_FILL_RULES = ("carry", "position", "time")


def gap_fill_backtest(
    reports: DataFrame, signals: Sequence[str] = MEASURED
) -> DataFrame:
    """Summarize the leave-one-out errors of estimating each reading from its two neighbours.

    Returns one row per signal, ``fill_rule`` and ``gap_span``, which buckets the time between the
    neighbours as ``hour``, ``day`` or ``longer``. Readings with the same timestamp as a neighbour
    are excluded.
    """
    errors_df = timeline(
        drop_missing_series_keys(reports), SERIES_KEYS, *signals
    ).map_arrays(
        partial(_compute_fill_errors, signals=signals),
        ["event_time", *signals],
        [make_lookup(signal) for signal in signals for make_lookup in (earlier, later)],
        "cell int, error double",
    )
    cells = list(product(signals, _GAP_SPANS, _FILL_RULES))
    label_columns = (
        F.lit([cell[index] for cell in cells])[F.col("cell")].alias(name)
        for index, name in enumerate(["signal_name", "gap_span", "fill_rule"])
    )
    metric_aliases = {"n": "trials", "mean": "mean_error", "median": "median_error"}
    summary_df = signal_summary(errors_df, "error", ["cell"])
    return summary_df.select(*label_columns, *metric_aliases).withColumnsRenamed(
        metric_aliases
    )


def _compute_fill_errors(rows: SortedRows, signals: Sequence[str]) -> pa.Table:
    """Compute the absolute ``error`` per rule and trial. ``cell`` encodes signal, span and rule."""
    time = rows.table["event_time"].cast(pa.int64()).to_numpy()
    position = rows.numbers(POSITION)
    cells, errors = [], []
    for signal_index, signal in enumerate(signals):
        observed, values = np.flatnonzero(rows.is_known(signal)), rows.numbers(
            signal
        ).astype(float)
        is_valid_pair = (np.diff(rows.group[observed]) == 0) & (
            np.diff(time[observed]) > 0
        )
        trials = np.flatnonzero(
            is_valid_pair[:-1] & is_valid_pair[1:] & rows.own[observed[1:-1]]
        )
        before, held_out, after = (
            observed[trials],
            observed[trials + 1],
            observed[trials + 2],
        )

        row_offset, row_span = (
            position[end] - position[before] for end in (held_out, after)
        )
        elapsed, time_span = (
            (time[end] - time[before]) / MICROS_PER_SECOND for end in (held_out, after)
        )
        first_cell = (
            signal_index * len(_GAP_SPANS) + np.searchsorted([HOUR, DAY], time_span)
        ) * len(_FILL_RULES)
        with np.errstate(all="ignore"):
            start, delta = values[before], values[after] - values[before]
            estimates = (
                start,
                start + delta * row_offset / row_span,
                start + delta * elapsed / time_span,
            )
            errors += [np.abs(estimate - values[held_out]) for estimate in estimates]
        cells += [first_cell + rule_index for rule_index in range(len(_FILL_RULES))]
    cell = np.concatenate(cells).astype(np.int32)
    error = np.concatenate(errors)
    return pa.table(
        {"cell": cell, "error": np.where(error < _ROUNDING_TOLERANCE, 0.0, error)}
    )
