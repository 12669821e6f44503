"""Column expressions for the alarm registers.

A register is null if it was not reported, blank if no alarm is active, and otherwise holds an
alarm text, usually ``<code> <description>``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermofleet.functions.text import strip_text
from thermofleet.schema import ALARM_REGISTERS


def alarm_code(text: Column | str) -> Column:
    """Extract the alarm code: the text before the first space, or all of it if there is none."""
    return F.substring_index(text, " ", 1)


def split_alarm(text: Column | str) -> tuple[Column, Column]:
    """Split an alarm text into code and description; without a space the description is null."""
    return alarm_code(text), F.get(F.split(text, " ", 2), 1)


def has_alarm_registers(registers: Sequence[str] = ALARM_REGISTERS) -> Column:
    """Check whether a report has any non-null alarm register, even a blank one."""
    return F.coalesce(*registers).isNotNull()


def has_alarm(registers: Sequence[str] = ALARM_REGISTERS) -> Column:
    """Check whether any register of a report holds an alarm."""
    return strip_text(F.concat_ws("", *registers)) != ""


def alarm_texts(registers: Sequence[str] = ALARM_REGISTERS) -> Column:
    """Return a report's distinct alarm texts as a sorted array."""
    return _distinct_non_blank(strip_text(register) for register in registers)


def alarm_codes(registers: Sequence[str] = ALARM_REGISTERS) -> Column:
    """Return a report's distinct alarm codes as a sorted array."""
    return _distinct_non_blank(
        alarm_code(strip_text(register)) for register in registers
    )


def _distinct_non_blank(texts: Iterable[Column]) -> Column:
    values = F.array(*(F.coalesce(text, F.lit("")) for text in texts))
    return F.sort_array(F.array_distinct(F.array_remove(values, "")))
