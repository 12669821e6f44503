"""Alarm events: episodes, onsets, and the telemetry preceding each onset.

Alarm state is derived only from *observations*: timestamped reports that include at least one
alarm register.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.alarms import alarm_codes, alarm_texts, has_alarm_registers
from thermofleet.functions.times import HOUR, MICROS_PER_SECOND, period_number
from thermofleet.operators.filters import main_units, timed
from thermofleet.operators.ordering import timeline
from thermofleet.operators.runs import summarize_runs
from thermofleet.plans.ordered import (
    OrderedGroups,
    earlier,
    build_ordered_groups,
    later,
    running_aggregate,
)
from thermofleet.plans.workspace import materialize
from thermofleet.schema import MODULE_KEYS


def alarm_episodes(reports: DataFrame) -> DataFrame:
    """Return one row per run of consecutive observations of an alarm text on a main unit."""
    observations = _build_alarm_timeline(reports, alarm_texts())

    def is_absent_from(alarms_col: str) -> Column:
        return ~F.coalesce(
            F.array_contains(alarms_col, F.col("alarm_text")), F.lit(False)
        )

    with_boundaries = (
        observations.with_neighbours(
            {
                "previous": earlier("alarms"),
                "next": later("struct(alarms, event_time)"),
            },
            counts={"position": "1"},
        )
        .withColumn("alarm_text", F.explode("alarms"))
        .withColumns(
            {
                "starts": is_absent_from("previous"),
                "ends": is_absent_from("next.alarms"),
            }
        )
        .withColumn("cleared_at", F.col("next.event_time"))
        .drop("alarms", "previous", "next")
    )
    return summarize_runs(observations, with_boundaries, "alarm_text").select(
        "mac_address",
        "alarm_text",
        "first_record_id",
        "started_at",
        F.col("event_time").alias("last_seen_at"),
        F.col("run_length").alias("observations"),
        "cleared_at",
    )


def alarm_onsets(reports: DataFrame) -> DataFrame:
    """Return one row per observation and ``alarm_code`` absent from the previous observation."""
    observations = _build_alarm_timeline(reports, alarm_codes())
    with_previous = observations.with_neighbours({"previous": earlier("alarms")})
    new_codes = F.coalesce(F.array_except("alarms", "previous"), "alarms")
    return with_previous.select(
        "record_id",
        "mac_address",
        F.explode(new_codes).alias("alarm_code"),
        F.col("event_time").alias("onset_at"),
    )


def alarm_onset_context(reports: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Return each onset with aggregates of the unit's reports in the preceding lookback window.

    Time is bucketed into blocks of ``window_seconds``, so each window is the head of the onset's
    block plus the tail of the previous block. Both parts are running aggregates over the union of
    onsets and reports, read at the onset rows. This avoids a range join between reports and
    onsets, however many of each a block contains.
    """
    onsets = materialize(alarm_onsets(reports))
    readings = timed(main_units(reports)).select(
        "mac_address", "record_id", "event_time", "disctemp", "powrwatt", "comp_rly"
    )
    # The tie-breakers exclude reports at the onset time and include those at the window start.
    onset_rows = _expand_to_head_and_tail(
        onsets, "onset_at", window_seconds, tail_shift=0, head_tie=-1, tail_tie=1
    )
    reading_rows = _expand_to_head_and_tail(
        readings, "event_time", window_seconds, tail_shift=1, head_tie=0, tail_tie=0
    )
    matched_readings = reading_rows.join(
        onset_rows, ["mac_address", "block"], "left_semi"
    )
    combined = materialize(
        onset_rows.unionByName(matched_readings, allowMissingColumns=True)
    )

    relay_expr = "IF(isnull(comp_rly), NULL, struct(event_time, record_id, comp_rly))"
    running_totals = build_ordered_groups(
        combined,
        ["mac_address", "block", "is_head"],
        ["step", "tie", "alarm_code", "record_id"],
    ).with_totals(
        {
            "reports": running_aggregate("sum", "int(tie = 0)"),
            "hottest": running_aggregate("max", "disctemp"),
            "watts": running_aggregate("sum", "powrwatt"),
            "metered": running_aggregate("sum", "int(isnotnull(powrwatt))"),
            "relay": running_aggregate("max", relay_expr),
        }
    )
    return (
        running_totals.filter("tie != 0")
        .groupBy(*onsets.columns)
        .agg(
            F.sum("reports").alias("context_reports"),
            F.max("hottest").alias("max_disctemp"),
            F.try_divide(F.sum("watts"), F.sum("metered")).alias("mean_powrwatt"),
            F.max("relay")["comp_rly"].alias("last_comp_rly"),
        )
    )


def _expand_to_head_and_tail(
    df: DataFrame,
    time_col: str,
    block_seconds: int,
    tail_shift: int,
    head_tie: int,
    tail_tie: int,
) -> DataFrame:
    """Emit each row twice, with keys for a block's forward (head) and reverse (tail) scans."""
    block = period_number(time_col, block_seconds)
    offset_micros = F.pmod(
        F.unix_micros(time_col), F.lit(block_seconds * MICROS_PER_SECOND)
    )
    head = (F.lit(True), block, offset_micros, F.lit(head_tie))
    tail = (F.lit(False), block + tail_shift, -offset_micros, F.lit(tail_tie))
    return df.select(
        "*", F.stack(F.lit(2), *head, *tail).alias("is_head", "block", "step", "tie")
    )


def _build_alarm_timeline(reports: DataFrame, alarms: Column) -> OrderedGroups:
    return timeline(
        main_units(reports).filter(has_alarm_registers()),
        MODULE_KEYS,
        alarms.alias("alarms"),
    )
