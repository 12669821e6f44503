"""Mine the symptom combinations that precede each alarm, and find other units that match them.

A *symptom* is a signal that stayed above or below the fleet's normal range on a unit for a day,
conditioned on compressor state. A *signature* is a set of two or more symptoms that is followed by
an alarm on the next day significantly more often than the base rate.

Symptom sets are encoded as bitmasks. These tables are so small on disk that Spark would broadcast
them regardless of row count, so the joins here use explicit strategy hints.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.alarms.events import alarm_onsets
from thermofleet.functions.times import utc_day
from thermofleet.models.features import is_compressor_running
from thermofleet.operators.filters import main_units
from thermofleet.operators.ordering import timeline
from thermofleet.plans.broadcasts import is_broadcastable
from thermofleet.plans.joins import null_safe_join
from thermofleet.plans.ordered import carried
from thermofleet.plans.workspace import materialize
from thermofleet.schema import MODULE_KEYS, TEMPERATURES

# All signals that reflect heater health; meters and counters only reflect its age.
MONITORED_SIGNALS = (
    *TEMPERATURES,
    "exactual",
    "anodea2d",
    "anodests",
    "powrwatt",
    "i_rmsval",
    "hotwater",
    "heatctrl",
    "fan_ctrl",
)

_NORMAL_QUANTILE_RANGE = (0.2, 0.8)


def discover_fault_signatures(
    reports: DataFrame,
    signals: Sequence[str] = MONITORED_SIGNALS,
    significance: float = 0.005,
    min_modules: int = 3,
) -> DataFrame:
    """Find each alarm code's signatures, and the units that match them but never had the alarm.

    All observed symptom sets are tested, and those with a ``p_value`` of at most ``significance``
    are returned. To account for multiple testing, ``q_value`` estimates the false discovery rate
    among the signatures that are at least as significant (Benjamini and Hochberg, 1995).

    Each signature also has its ``signature_rank``, the number of ``onsets`` that followed it, the
    number of ``modules`` affected, and its ``lift`` over the alarm's base rate. There is one row
    per at-risk unit, with ``mac_address``, ``matching_days`` and ``last_matched_day``; these are
    null if no unit is at risk.
    """
    names = [
        f"{signal} {direction}" for signal in signals for direction in ("high", "low")
    ]
    unit_days = materialize(
        daily_symptoms(reports, signals).withColumn(
            "symptoms", _encode_symptom_bits(names)
        )
    )
    day_before_onset = F.date_sub(utc_day("onset_at"), 1).alias("event_day")
    pre_alarm_days = materialize(
        alarm_onsets(reports)
        .select("mac_address", "alarm_code", day_before_onset)
        .distinct()
    )
    signatures = materialize(
        _find_significant_signatures(
            unit_days, pre_alarm_days, names, significance, min_modules
        )
    )

    matches = _match_units_to_signatures(
        unit_days, pre_alarm_days, signatures
    ).withColumnRenamed("subset", "shown")
    at_risk = (
        "subset = shown AND NOT coalesce(array_contains(alarms_had, alarm_code), false)"
    )
    joined = signatures.join(matches.hint("merge"), F.expr(at_risk), "left")
    return joined.drop("subset", "shown", "alarms_had")


def daily_symptoms(
    reports: DataFrame, signals: Sequence[str] = MONITORED_SIGNALS
) -> DataFrame:
    """Return each main unit's daily ``symptoms``, such as ``disctemp high``, in ``signals`` order.

    Each reading is compared with those that have the same last known compressor state: running,
    off, or not yet reported.
    """
    unit_timeline = timeline(
        main_units(reports),
        MODULE_KEYS,
        *signals,
        is_compressor_running().alias("sign"),
    )
    readings = materialize(
        unit_timeline.with_neighbours({"runs": carried("sign")}).drop(
            "sign", "record_id"
        )
    )
    normal_ranges = readings.groupBy("runs").agg(
        *(
            F.percentile_approx(s, list(_NORMAL_QUANTILE_RANGE)).alias(f"{s}_usual")
            for s in signals
        )
    )

    def detect_symptom(signal: str) -> Column:
        # Average a vote per reading (1 high, -1 low, 0 normal) so one spike cannot cause a symptom.
        vote = F.expr(
            f"avg(int({signal} > {signal}_usual[1]) - int({signal} < {signal}_usual[0]))"
        )
        return F.when(vote > 0.5, f"{signal} high").when(vote < -0.5, f"{signal} low")

    return (
        null_safe_join(readings, F.broadcast(normal_ranges), ["runs"])
        .groupBy("mac_address", utc_day("event_time").alias("event_day"))
        .agg(F.array_compact(F.array(*map(detect_symptom, signals))).alias("symptoms"))
    )


def _encode_symptom_bits(names: list[str]) -> Column:
    """Encode each of the ``symptoms`` as a single-bit mask, based on its index in ``names``."""
    if len(names) > 64:
        raise ValueError("At most 32 signals can be watched together")

    def to_bitmask(symptom: Column) -> Column:
        index = F.array_position(F.lit(names), symptom).cast("int") - 1
        return F.call_function("shiftleft", F.lit(1).cast("long"), index)

    return F.transform("symptoms", to_bitmask)


def _decode_symptom_bits(names: list[str]) -> Column:
    """Decode the ``subset`` bitmask into a string of symptom names."""
    symptoms = (
        F.when(F.bit_get("subset", F.lit(i)) == 1, name) for i, name in enumerate(names)
    )
    return F.concat_ws(" + ", *symptoms)


def _explode_subsets(rows: DataFrame, partition_key: str) -> DataFrame:
    """Explode each row into one row per ``subset`` of two or more of its symptoms.

    Repartitions to a fixed partition count first, as the input size understates the explode's cost.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = rows.filter("size(symptoms) >= 2").repartition(
        n_partitions, partition_key
    )
    extend_subsets = (
        "(sets, symptom) -> concat(sets, transform(sets, others -> others | symptom))"
    )
    subset = F.expr(f"explode(aggregate(symptoms, array(0L), {extend_subsets}))")
    return (
        partitioned.withColumn("subset", subset)
        .filter("bit_count(subset) >= 2")
        .drop("symptoms")
    )


def _match_units_to_signatures(
    unit_days: DataFrame, pre_alarm_days: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Summarize matching days per unit and ``subset``, with the unit's alarm history.

    The history only includes alarm codes that have a signature.
    """
    unit_subsets = _explode_subsets(unit_days, "mac_address")
    signature_subsets = materialize(signatures.select("subset").distinct())
    if is_broadcastable(signature_subsets):
        unit_subsets = unit_subsets.join(
            F.broadcast(signature_subsets), "subset", "left_semi"
        )
    alarm_codes = signatures.select("alarm_code").distinct()
    alarm_history = (
        pre_alarm_days.join(alarm_codes.hint("shuffle_hash"), "alarm_code", "left_semi")
        .groupBy("mac_address")
        .agg(F.collect_set("alarm_code").alias("alarms_had"))
    )
    return (
        unit_subsets.groupBy("mac_address", "subset")
        .agg(
            F.count("*").alias("matching_days"),
            F.max("event_day").alias("last_matched_day"),
        )
        .join(alarm_history.hint("shuffle_hash"), "mac_address", "left")
    )


def _find_significant_signatures(
    unit_days: DataFrame,
    pre_alarm_days: DataFrame,
    names: list[str],
    significance: float,
    min_modules: int,
) -> DataFrame:
    # There are at most 3 ** len(signals) distinct symptom sets, regardless of fleet size.
    subsets = _explode_subsets(
        unit_days.groupBy("symptoms").agg(F.count("*").alias("days")), "symptoms"
    )
    support = subsets.groupBy("subset").agg(F.sum("days").alias("days"))
    candidates = materialize(support.filter(F.col("days") >= min_modules))
    n_tests = candidates.count()
    pre_alarm_symptoms = materialize(
        unit_days.join(pre_alarm_days.hint("merge"), ["mac_address", "event_day"])
    )
    base_rate = F.count("*") / max(unit_days.count(), 1)
    base_rates = pre_alarm_symptoms.groupBy("alarm_code").agg(
        base_rate.alias("base_rate")
    )
    significant = (
        _explode_subsets(pre_alarm_symptoms, "mac_address")
        .groupBy("alarm_code", "subset")
        .agg(
            F.count("*").alias("onsets"),
            F.count_distinct("mac_address").alias("modules"),
        )
        .filter(F.col("modules") >= min_modules)
        .join(candidates.hint("merge"), "subset")
        .join(base_rates, "alarm_code")
        .withColumn("lift", F.col("onsets") / F.col("days") / F.col("base_rate"))
        .filter("lift > 1")
        .withColumn(
            "p_value", _p_value(F.col("onsets"), F.col("days"), F.col("base_rate"))
        )
        .filter(F.col("p_value") <= significance)
        .withColumn("signature", _decode_symptom_bits(names))
    )
    alarm_window = Window.partitionBy("alarm_code")
    rank = (
        F.row_number()
        .over(alarm_window.orderBy("p_value", "signature"))
        .alias("signature_rank")
    )
    fdr_estimate = F.least(
        F.col("p_value") * n_tests / F.col("signature_rank"), F.lit(1.0)
    )
    q_value = F.min(fdr_estimate).over(alarm_window.orderBy(F.desc("signature_rank")))
    ranked = significant.select(
        "subset",
        "alarm_code",
        "signature",
        rank,
        "onsets",
        "modules",
        "lift",
        "p_value",
    )
    return ranked.withColumn("q_value", q_value)


def _p_value(hits: Column, trials: Column, rate: Column) -> Column:
    """Approximate the binomial tail ``P(X >= hits)`` with a one-sided likelihood-ratio test."""

    def llr_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    log_ratio = llr_term(hits, trials * rate) + llr_term(
        trials - hits, trials * (1 - rate)
    )
    z = F.sqrt(F.greatest(2 * log_ratio, F.lit(0.0)))
    # A tight upper bound on the normal distribution's tail (Abramowitz and Stegun, 7.1.13).
    return (
        math.sqrt(2 / math.pi) * F.exp(-z * z / 2) / (z + F.sqrt(z * z + 8 / math.pi))
    )
