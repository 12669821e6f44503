"""Tables whose rows depend on earlier reports and must be revised when late data arrives.

Alongside ``table``, each job maintains ``weeks``, with one row per series and week: the last values
reported that week and the opening values carried in from earlier weeks. Each week can then be
computed independently, so a micro-batch recomputes only those weeks of its own series that have new
reports or changed opening values. Within those weeks, it writes only new or changed rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermofleet.functions.alarms import alarm_codes, has_alarm_registers
from thermofleet.functions.readings import last_reading
from thermofleet.functions.times import WEEK, period_number
from thermofleet.operators.columns import with_event_time
from thermofleet.operators.filters import main_units, timed
from thermofleet.plans.ordered import earlier, build_ordered_groups
from thermofleet.plans.skew import SIZE_COLUMN
from thermofleet.schema import MODULE_KEYS, SERIES_KEYS, STATES, TIME_ORDER
from thermofleet.sources.stored_table import StoredTable
from thermofleet.streaming.runner import for_each_batch


def state_fill(
    reports: DataFrame, output: str, states: Sequence[str] = STATES
) -> DataStreamWriter:
    """Store each report in ``table`` as sent, with its forward-filled states in ``filled``."""
    states_df = with_event_time(reports).select(
        "record_id", *SERIES_KEYS, "event_time", *states
    )
    has_null_key = " OR ".join(f"isnull({key})" for key in SERIES_KEYS)
    fill_sql = ", ".join(
        f"IF({has_null_key}, {s}, coalesce({s}, {s}_before)) AS {s}" for s in states
    )
    return _build_revision_writer(
        states_df,
        output,
        SERIES_KEYS,
        states,
        {"filled": F.expr(f"struct({fill_sql})")},
    )


def get_filled_states(stored_df: DataFrame) -> DataFrame:
    """Return the forward-filled reports from the table written by :func:`state_fill`."""
    return stored_df.select("record_id", *SERIES_KEYS, "event_time", "filled.*")


def alarm_transitions(reports: DataFrame, output: str) -> DataStreamWriter:
    """Store each observation in ``table`` with the alarm codes it ``raised`` and ``cleared``."""
    observations_df = timed(main_units(reports).filter(has_alarm_registers())).select(
        "record_id", "mac_address", "event_time", alarm_codes().alias("codes")
    )
    previous_codes = F.coalesce("codes_before", F.array())
    transition_exprs = {
        "raised": F.array_except("codes", previous_codes),
        "cleared": F.array_except(previous_codes, "codes"),
    }
    return _build_revision_writer(
        observations_df, output, MODULE_KEYS, ["codes"], transition_exprs
    )


def get_transition_log(stored_df: DataFrame) -> DataFrame:
    """Return one row per transition from the table written by :func:`alarm_transitions`."""
    id_cols = ["record_id", "mac_address", "event_time"]
    unpivoted_df = stored_df.unpivot(
        id_cols, ["raised", "cleared"], "transition", "changed"
    )
    return unpivoted_df.select(
        *id_cols, F.explode("changed").alias("alarm_code"), "transition"
    )


def _build_revision_writer(
    stream_df: DataFrame,
    output: str,
    keys: Sequence[str],
    columns: Sequence[str],
    derived_cols: Mapping[str, Column],
) -> DataStreamWriter:
    """Store all rows with ``derived_cols``, which can read previous values as ``<name>_before``."""

    def process_batch(batch_df: DataFrame, step: int) -> None:
        group_keys = [*keys, "week"]
        table = StoredTable(
            batch_df.sparkSession,
            f"{output}/table",
            [*group_keys, "record_id"],
            F.col("week"),
        )
        if table.has_step(step):
            return
        # Reports with a null event time get a null week, which likewise sorts first.
        incoming_df = batch_df.withColumn("week", period_number("event_time", WEEK))
        weeks_table = StoredTable(
            batch_df.sparkSession, f"{output}/weeks", group_keys, F.col(keys[0])
        )
        if not weeks_table.has_step(step):
            _update_weekly_summaries(weeks_table, incoming_df, keys, columns, step)
        # No later step has replaced these rows yet, so they are all in the newest layer.
        revised_weeks_df = weeks_table.read(first_layer=-1).filter(
            F.col("revised_in") == step
        )

        # The opening-values row has a null time and ID, so it sorts before every report in its week.
        combined_df = incoming_df.unionByName(
            revised_weeks_df.select(*group_keys, "opening.*"), allowMissingColumns=True
        )
        needs_upsert = F.col("record_id").isNotNull()
        if table.exists():
            existing_df = table.matching(revised_weeks_df, group_keys)
            existing_df = existing_df.select(
                *incoming_df.columns, F.struct(*derived_cols).alias("was")
            )
            combined_df = combined_df.unionByName(existing_df, allowMissingColumns=True)
            needs_upsert &= ~F.col("was").eqNullSafe(F.struct(*derived_cols))
        group_sizes_df = revised_weeks_df.select(F.col("reports").alias(SIZE_COLUMN))
        with_previous_df = build_ordered_groups(
            combined_df, group_keys, TIME_ORDER, group_sizes_df
        ).with_neighbours({f"{column}_before": earlier(column) for column in columns})
        table.put(
            with_previous_df.withColumns(derived_cols)
            .filter(needs_upsert)
            .select(*incoming_df.columns, *derived_cols),
            step,
        )

    return for_each_batch(stream_df, output, process_batch)


def _update_weekly_summaries(
    weeks_table: StoredTable,
    incoming_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    step: int,
) -> None:
    """Merge a batch into the weekly summaries, setting ``revised_in`` to ``step`` on affected weeks.

    The marker is persisted, so a job that fails before recomputing those weeks finds them on restart.
    """
    summaries_df = (
        incoming_df.groupBy(*keys, "week")
        .agg(F.count("*").alias("reports"), *map(last_reading, columns))
        .withColumn("is_new", F.lit(True))
    )
    if weeks_table.exists():
        existing_df = weeks_table.matching(incoming_df, keys).withColumn(
            "is_new", F.lit(False)
        )
        summaries_df = summaries_df.unionByName(
            existing_df.select(*summaries_df.columns)
        )
    weeks_table.put(
        _find_affected_weeks(summaries_df, keys, columns).withColumn(
            "revised_in", F.lit(step)
        ),
        step,
    )


def _find_affected_weeks(
    summaries_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge stored and new summaries and return weeks with new reports or changed opening values."""
    merged_df = summaries_df.groupBy(*keys, "week").agg(
        F.sum("reports").alias("reports"),
        F.max("is_new").alias("has_new"),
        *(F.expr(f"max({c}) AS {c}") for c in columns),
        *(F.expr(f"max(IF(is_new, NULL, {c}.value)) AS {c}_was") for c in columns),
    )
    prior_weeks_window = (
        Window.partitionBy(*keys)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_opening_values(suffix: str) -> Column:
        return F.struct(
            *(
                F.last(c + suffix, True).over(prior_weeks_window).alias(c)
                for c in columns
            )
        )

    return (
        merged_df.withColumns(
            {
                "opening": get_opening_values(".value"),
                "old_opening": get_opening_values("_was"),
            }
        )
        .filter("has_new OR opening != old_opening")
        .select(*keys, "week", "reports", *columns, "opening")
    )
