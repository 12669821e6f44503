"""Unpivoting wide reports to long format, with one row per register, counter or signal."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.names import quoted
from thermofleet.schema import COUNTERS, PANELS, ALARM_REGISTERS


def unpivot_alarms(
    reports: DataFrame,
    id_cols: Sequence[str] = (),
    registers: Sequence[str] = ALARM_REGISTERS,
) -> DataFrame:
    """Unpivot alarm registers into ``alarm_register`` and ``alarm_text``, keeping nulls."""
    return reports.unpivot(
        list(id_cols), list(registers), "alarm_register", "alarm_text"
    )


def unpivot_accumulators(
    df: DataFrame, id_cols: Sequence[str] = (), counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Unpivot hour counters into ``counter_name`` and ``hours``, keeping nulls."""
    return df.unpivot(list(id_cols), list(counters), "counter_name", "hours")


def unpivot_readings(
    df: DataFrame, id_cols: Sequence[str], signals: Sequence[str]
) -> DataFrame:
    """Unpivot signals into ``signal_name`` and ``signal_value``, dropping nulls."""
    readings = df.unpivot(list(id_cols), list(signals), "signal_name", "signal_value")
    return readings.filter(F.col("signal_value").isNotNull())


def unpivot_fields(
    df: DataFrame, id_cols: Sequence[str], signals: Sequence[str], /, **fields: str
) -> DataFrame:
    """Unpivot signals into ``signal_name`` and one value column per field.

    Each field is a SQL expression template in which ``{0}`` is replaced by the signal name, such as
    ``rise="{0} - {0}_before"``.
    """
    values = ", ".join(
        ", ".join(
            [f"'{signal}'", *(template.format(signal) for template in fields.values())]
        )
        for signal in signals
    )
    names = ", ".join(map(quoted, ["signal_name", *fields]))
    return df.selectExpr(
        *map(quoted, id_cols), f"stack({len(signals)}, {values}) AS ({names})"
    )


def unpivot_signal_groups(
    df: DataFrame, id_cols: Sequence[str], groups: Mapping[str, Sequence[str]] = PANELS
) -> DataFrame:
    """Unpivot to one row per signal in each display group, keeping nulls.

    Adds ``signal_group``, ``signal_name`` and the numeric ``signal_value``. If any signals are
    strings, their values go in an additional ``value_text`` column.
    """
    dtypes = dict(df.dtypes)
    group_signals = [
        (group, signal) for group, signals in groups.items() for signal in signals
    ]
    stack_args = []
    for group, signal in group_signals:
        number, text = F.col(signal), F.lit(None)
        if dtypes.get(signal) == "string":
            number, text = text, number
        stack_args += [
            F.lit(group),
            F.lit(signal),
            number.cast("double"),
            text.cast("string"),
        ]
    stacked = F.stack(F.lit(len(group_signals)), *stack_args)
    long_df = df.select(
        *id_cols,
        stacked.alias("signal_group", "signal_name", "signal_value", "value_text"),
    )
    has_text = any(dtypes.get(signal) == "string" for _, signal in group_signals)
    return long_df if has_text else long_df.drop("value_text")
