"""Alarm occurrence counts. An alarm is counted once per report and register it appears in."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.alarms import alarm_code, split_alarm
from thermofleet.functions.text import strip_text
from thermofleet.operators.distributions import with_share
from thermofleet.operators.filters import (
    drop_missing,
    filter_device,
    filter_positive_counts,
    filter_selection,
    main_units,
)
from thermofleet.operators.ordering import rank_counts, top_per_group
from thermofleet.operators.reshape import unpivot_alarms
from thermofleet.plans.workspace import materialize
from thermofleet.schema import MODULE_KEYS, ALARM_REGISTERS


def explode_alarm_registers(
    reports: DataFrame,
    ids: Sequence[str] = (),
    registers: Sequence[str] = ALARM_REGISTERS,
) -> DataFrame:
    """Return one row per register that contains an alarm, with its stripped ``alarm_text``."""
    unpivoted = unpivot_alarms(reports, ids, registers)
    return drop_missing(
        unpivoted.withColumn("alarm_text", strip_text("alarm_text")), "alarm_text"
    )


def alarm_counts_by_text(
    reports: DataFrame,
    by: Sequence[str] = (),
    registers: Sequence[str] = ALARM_REGISTERS,
) -> DataFrame:
    """Return the ``alarm_count`` of each full ``alarm_text`` per group."""
    alarms = explode_alarm_registers(reports, by, registers)
    return alarms.groupBy(*by, "alarm_text").agg(F.count("*").alias("alarm_count"))


def alarm_counts_by_code(
    reports: DataFrame,
    by: Sequence[str] = (),
    registers: Sequence[str] = ALARM_REGISTERS,
) -> DataFrame:
    """Return the ``alarm_count`` per group and ``alarm_code``, for alarms with a description.

    Registers are not stripped, so in uncleaned reports a leading space gives an empty code.
    """
    code, description = split_alarm("alarm_text")
    alarms = drop_missing(unpivot_alarms(reports, by, registers), "alarm_text")
    counts = alarms.groupBy(*by, code.alias("alarm_code")).agg(
        F.count(description).alias("alarm_count")
    )
    return filter_positive_counts(counts, "alarm_count")


def with_alarm_share(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each alarm's ``share`` of its group's total count, as shown in a pie chart."""
    return with_share(counts, "alarm_count", by)


def sort_alarm_counts(counts: DataFrame, by_count: bool = True) -> DataFrame:
    """Sort counts by text or code; with ``by_count``, sort by descending count first."""
    key_col = "alarm_code" if "alarm_code" in counts.columns else "alarm_text"
    return (
        counts.orderBy(F.desc("alarm_count"), key_col)
        if by_count
        else counts.orderBy(key_col)
    )


def fleet_alarm_breakdown(
    reports: DataFrame, selection: Collection[str] | DataFrame | None = None
) -> DataFrame:
    """Return alarm counts and shares at the main base address, for the fleet or a selection."""
    return with_alarm_share(
        alarm_counts_by_text(filter_selection(filter_device(reports), selection))
    )


def rank_alarm_codes(
    reports: DataFrame,
    by: Sequence[str] = (),
    registers: Sequence[str] = ALARM_REGISTERS,
) -> DataFrame:
    """Return :func:`alarm_counts_by_code` with each code's ``count_rank`` within its group."""
    counts = alarm_counts_by_code(reports, by, registers)
    return rank_counts(counts, "alarm_count", "alarm_code", by)


def device_alarm_totals(
    history: DataFrame, registers: Sequence[str] = ALARM_REGISTERS
) -> DataFrame:
    """Rank the alarm codes of each module. Accepts raw or cleaned history."""
    stripped = history.withColumns(
        {register: strip_text(register) for register in registers}
    )
    return rank_alarm_codes(stripped, MODULE_KEYS, registers)


def top_devices_per_alarm(
    reports: DataFrame, devices: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` main units by count for each code, with their share and owner email."""
    counts = materialize(
        explode_alarm_registers(main_units(reports), MODULE_KEYS)
        .groupBy(alarm_code("alarm_text").alias("alarm_code"), "mac_address")
        .agg(F.count("*").alias("alarm_count"))
    )
    sort_order = [F.desc("alarm_count"), "mac_address"]
    totals = counts.groupBy("alarm_code").agg(F.sum("alarm_count").alias("total"))
    owners = devices.groupBy("mac_address").agg(F.min("user_email").alias("user_email"))
    return (
        top_per_group(counts, ["alarm_code"], sort_order, n, "count_rank")
        .join(totals, "alarm_code")
        .join(owners, "mac_address", "left")
        .withColumn("share", F.col("alarm_count") / F.col("total"))
        .select(
            "alarm_code",
            "count_rank",
            "mac_address",
            "alarm_count",
            "share",
            "user_email",
        )
    )


def frequent_alarms(reports: DataFrame, error: float = 0.001) -> DataFrame:
    """Estimate the most frequent (module, alarm) pairs using a fixed-size sketch.

    As fractions of all alarm occurrences, counts are accurate to within ``error``, every pair with
    at least ``2 * error`` is returned, and none below ``error`` is. Pairs are hashed into one
    bucket per core, and each bucket's sketches are merged by a separate task.
    """
    # A frequent-items sketch that tracks this many items is off by less than half the error.
    top_k = round(1 / error)
    max_items_tracked = round(10 / error)
    pairs = explode_alarm_registers(main_units(reports), MODULE_KEYS).select(
        F.to_json(F.array("mac_address", "alarm_text")).alias("pair")
    )
    bucket = F.pmod(
        F.xxhash64("pair"), F.lit(reports.sparkSession.sparkContext.defaultParallelism)
    )
    top_per_bucket = materialize(
        pairs.groupBy(bucket.alias("lane")).agg(
            F.expr(f"approx_top_k(pair, {top_k}, {max_items_tracked})").alias("top"),
            F.count("*").alias("cells"),
        )
    )
    total_count = top_per_bucket.agg(F.sum("cells")).scalar().alias("total_cells")
    pair = F.from_json("item", "array<string>")
    return (
        top_per_bucket.select(F.inline("top"), total_count)
        .filter(F.col("count") >= 1.5 * error * F.col("total_cells"))
        .select(
            pair[0].alias("mac_address"),
            pair[1].alias("alarm_text"),
            F.col("count").alias("estimated_count"),
            "total_cells",
        )
    )
