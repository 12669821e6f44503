"""Signal-level checks: missing values, spikes, and stuck or swapped sensors."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.operators.columns import with_event_time
from thermofleet.operators.filters import (
    drop_missing_series_keys,
    main_units,
    filter_any_not_null,
)
from thermofleet.operators.gapfill import DEFAULT_RULES, FillRules
from thermofleet.operators.ordering import timeline
from thermofleet.operators.reshape import unpivot_fields
from thermofleet.operators.runs import summarize_runs
from thermofleet.plans.ordered import carried, earlier, build_ordered_groups, later
from thermofleet.schema import SERIES_KEYS, TEMPERATURES, TIME_ORDER


def signal_fill_coverage(
    reports: DataFrame, rules: FillRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows per series and signal that are observed, would be filled or would stay null."""
    signals = [*rules.forward, *rules.both_ways, *rules.interpolated]
    # Shuffle only a presence flag for each signal instead of its value.
    presence_df = with_event_time(drop_missing_series_keys(reports)).selectExpr(
        *SERIES_KEYS,
        *TIME_ORDER,
        *(f"IF(isnull({s}), NULL, true) AS {s}" for s in signals),
    )
    last_seen_df = build_ordered_groups(
        presence_df, SERIES_KEYS, TIME_ORDER
    ).with_neighbours(
        {f"{s}_seen": carried("position", known=s) for s in signals},
        counts={"position": "1"},
    )
    metric_exprs = (
        f"struct(count({s}) AS known, count({s}_seen) AS from_first,"
        f" max(position - coalesce({s}_seen, 0)) AS longest_gap) AS {s}"
        for s in signals
    )
    per_series_df = last_seen_df.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("rows"), *map(F.expr, metric_exprs)
    )
    per_signal_df = per_series_df.unpivot(
        [*SERIES_KEYS, "rows"], signals, "signal_name", "measured"
    )

    total_rows = F.col("rows")
    known_rows = F.col("measured.known")
    is_backfilled = F.col("signal_name").isin(list(rules.both_ways)) & (known_rows > 0)
    covered_rows = F.when(is_backfilled, total_rows).otherwise(
        F.col("measured.from_first")
    )
    return per_signal_df.select(
        *SERIES_KEYS,
        "signal_name",
        known_rows.alias("known_rows"),
        (covered_rows - known_rows).alias("filled_rows"),
        (total_rows - covered_rows).alias("missing_rows"),
        "measured.longest_gap",
    )


def stuck_sensor_runs(
    reports: DataFrame, signals: Sequence[str] = TEMPERATURES, min_readings: int = 10
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive identical readings from a sensor."""
    readings = timeline(
        filter_any_not_null(drop_missing_series_keys(reports), signals),
        SERIES_KEYS,
        *signals,
    )
    neighbours_df = readings.with_neighbours(
        {f"{s}_before": earlier(s) for s in signals}
        | {f"{s}_after": later(s) for s in signals},
        counts={f"{s}_count": s for s in signals},
    )
    flagged_df = unpivot_fields(
        neighbours_df,
        [*SERIES_KEYS, *TIME_ORDER],
        signals,
        signal_value="{0}",
        position="{0}_count",
        starts="NOT {0} <=> {0}_before",
        ends="NOT {0} <=> {0}_after",
    ).filter("signal_value IS NOT NULL")
    if min_readings > 1:
        flagged_df = flagged_df.filter("NOT (starts AND ends)")
    runs_df = summarize_runs(readings, flagged_df, "signal_name").filter(
        F.col("run_length") >= min_readings
    )
    return runs_df.select(
        *SERIES_KEYS,
        "signal_name",
        "first_record_id",
        "started_at",
        F.col("event_time").alias("ended_at"),
        F.col("run_length").alias("readings"),
        "signal_value",
    )


def temperature_spikes(
    reports: DataFrame,
    signals: Sequence[str] = TEMPERATURES,
    window_size: int = 11,
    threshold: float = 90.0,
) -> DataFrame:
    """Find readings over ``threshold`` degrees from the rolling median of the preceding readings."""
    lags = range(1, window_size + 1)
    readings = timeline(
        filter_any_not_null(drop_missing_series_keys(reports), signals),
        SERIES_KEYS,
        *signals,
    )
    lagged_df = readings.with_neighbours(
        {f"{s}_{lag}": earlier(s, steps=lag) for s in signals for lag in lags}
    )
    lag_columns = ", ".join(f"{{0}}_{lag}" for lag in lags)
    # Sort only for the few readings that differ from some lagged value by more than the threshold.
    is_candidate = f"{{0}} - least({lag_columns}) > {threshold} OR greatest({lag_columns}) - {{0}} > {threshold}"
    has_baseline = f"isnotnull({{0}}_{window_size})"
    candidates_df = unpivot_fields(
        lagged_df,
        ["record_id", *SERIES_KEYS, "event_time"],
        signals,
        signal_value="{0}",
        recent=f"IF({has_baseline} AND ({is_candidate}), sort_array(array({lag_columns})), NULL)",
    )
    median_low, median_high = (
        F.col("recent")[(window_size - shift) // 2] for shift in (1, 0)
    )
    return (
        candidates_df.withColumn("baseline", (median_low + median_high) / 2)
        .filter(F.abs(F.col("signal_value") - F.col("baseline")) > threshold)
        .drop("recent")
    )


def signal_correlations(
    reports: DataFrame, signals: Sequence[str] = TEMPERATURES
) -> DataFrame:
    """Compute each signal pair's Pearson correlation per main unit, using reports that have both."""
    pairs = [list(pair) for pair in combinations(sorted(signals), 2)]
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    correlations_df = (
        filter_any_not_null(main_units(reports), signals)
        .selectExpr("mac_address", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna(subset=["a", "b"])
        .groupBy("mac_address", "pair")
        .agg(
            F.count("*").alias("n"), F.when(both_vary, correlation).alias("correlation")
        )
    )
    pair_names = F.lit(pairs)[F.col("pair")]
    return correlations_df.select(
        "mac_address",
        pair_names[0].alias("signal_a"),
        pair_names[1].alias("signal_b"),
        "n",
        "correlation",
    )
