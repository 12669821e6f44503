"""Gap-filled device history over a date range.

Reports are filtered before gap filling, so no values propagate from outside the range.
If ``mac`` is omitted, each function processes the whole fleet in one job. Reports may have
``timestamp_text``, or only ``event_time`` as ingested dumps do.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from thermofleet.functions.times import trailing_range
from thermofleet.operators.columns import (
    columns_by_rule,
    drop_envelope,
    select_signals,
    with_event_time,
)
from thermofleet.operators.distributions import signal_density, signal_value_counts
from thermofleet.operators.filters import (
    filter_date_range,
    filter_device,
    filter_transaction,
    drop_missing_series_keys,
)
from thermofleet.operators.gapfill import fill_gaps, strip_alarm_registers
from thermofleet.operators.ordering import limit_history
from thermofleet.operators.reshape import unpivot_readings, unpivot_signal_groups
from thermofleet.schema import (
    CONTROLS,
    MAIN_BASE_ADDRESS,
    MODULE_KEYS,
    PANELS,
    TIME_ORDER,
)

# Ingested dumps contain duplicate record IDs, so file position is the sort tiebreaker.
_DUMP_POSITION_COLUMNS = ("file_name", "doc_index")

Day = date | str


def select_history(
    reports: DataFrame,
    start: Day,
    end: Day,
    mac: str | None = None,
    base: int = MAIN_BASE_ADDRESS,
) -> DataFrame:
    """Return the raw reports for one base address from ``start`` up to ``end``."""
    unit_reports = filter_device(drop_missing_series_keys(reports), mac, base)
    return filter_transaction(filter_date_range(unit_reports, start, end))


def device_history(
    reports: DataFrame,
    start: Day,
    end: Day,
    mac: str | None = None,
    base: int = MAIN_BASE_ADDRESS,
    where: Column | str | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Return each module's cleaned reports in the range, numbered by ``seq``.

    Envelope columns are dropped. ``where`` is an additional filter and ``cap`` limits each module
    to its earliest reports; both apply before gap filling.
    """
    selected = select_history(reports, start, end, mac, base)
    if where is not None:
        selected = selected.filter(where)
    if cap is not None:
        selected = limit_history(selected, cap).select(*reports.columns)
    return drop_envelope(_fill_history_gaps(strip_alarm_registers(selected)))


def get_filled_signals(
    reports: DataFrame,
    signals: Sequence[str],
    start: Day,
    end: Day,
    mac: str | None = None,
) -> DataFrame:
    """Return the gap-filled history of ``signals``, with ``point_columns`` and ``event_time``."""
    key_columns = columns_by_rule(
        reports, [*MODULE_KEYS, *TIME_ORDER, "timestamp_text", *_DUMP_POSITION_COLUMNS]
    )
    selected = select_signals(
        select_history(reports, start, end, mac), key_columns, signals
    )
    return _fill_history_gaps(with_event_time(selected)).drop("record_id")


def point_columns(reports: DataFrame) -> list[str]:
    """List a chart point's key columns: the module keys, ``seq`` and the available time column."""
    time_column = (
        "timestamp_text" if "timestamp_text" in reports.columns else "event_time"
    )
    return [*MODULE_KEYS, "seq", time_column]


def _fill_history_gaps(reports: DataFrame) -> DataFrame:
    sort_columns = [
        *TIME_ORDER,
        *(column for column in _DUMP_POSITION_COLUMNS if column in reports.columns),
    ]
    return fill_gaps(reports, keys=MODULE_KEYS, order=sort_columns, number_as="seq")


def signal_series(
    reports: DataFrame, signal: str, start: Day, end: Day, mac: str | None = None
) -> DataFrame:
    """Return the gap-filled time series for one signal's line chart."""
    filled = get_filled_signals(reports, [signal], start, end, mac)
    return select_signals(filled, point_columns(reports), [signal])


def device_panels(
    reports: DataFrame,
    start: Day,
    end: Day,
    mac: str | None = None,
    groups: Mapping[str, Sequence[str]] = PANELS,
) -> DataFrame:
    """Return long-format time series for the temperature, operations and configuration panels."""
    signals = [signal for group_signals in groups.values() for signal in group_signals]
    filled = get_filled_signals(reports, signals, start, end, mac)
    return unpivot_signal_groups(filled, point_columns(reports), groups)


def trailing_panels(
    reports: DataFrame, as_of: Day, mac: str | None = None
) -> DataFrame:
    """Return the panel time series over the default trailing range ending on ``as_of``."""
    return device_panels(reports, *trailing_range(as_of), mac)


def compute_distribution(history: DataFrame, signal: str) -> DataFrame:
    """Compute a density curve per module if the signal is continuous, otherwise value counts."""
    is_continuous = dict(history.dtypes)[signal] in ("float", "double")
    return (signal_density if is_continuous else signal_value_counts)(
        history, signal, MODULE_KEYS
    )


def signal_distribution(
    reports: DataFrame, signal: str, start: Day, end: Day, mac: str | None = None
) -> DataFrame:
    """Compute the distribution of a signal's gap-filled values, weighting each report equally."""
    return compute_distribution(
        get_filled_signals(reports, [signal], start, end, mac), signal
    )


def control_value_counts(
    reports: DataFrame,
    start: Day,
    end: Day,
    mac: str | None = None,
    controls: Sequence[str] = CONTROLS,
) -> DataFrame:
    """Count gap-filled reports per module, control and value."""
    readings = unpivot_readings(
        get_filled_signals(reports, controls, start, end, mac), MODULE_KEYS, controls
    )
    return signal_value_counts(readings, "signal_value", [*MODULE_KEYS, "signal_name"])
