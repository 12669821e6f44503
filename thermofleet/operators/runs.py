"""Summarizing runs of consecutive rows (gaps and islands), for runs and groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.plans.ordered import OrderedGroups, carried


def summarize_runs(
    groups: OrderedGroups,
    flagged_df: DataFrame,
    *run_keys: str,
    from_start: Sequence[str] = (),
) -> DataFrame:
    """Return each run's last row, adding ``first_record_id``, ``started_at`` and ``run_length``.

    ``flagged_df`` must be derived from the time-ordered ``groups``. Its ``starts`` and ``ends``
    columns flag each run's first and last row, and ``position`` numbers the rows that make up the
    runs. Runs with different ``run_keys`` may overlap. The ``from_start`` columns take their values
    from the run's first row. Only the boundary rows are processed further.
    """
    boundaries = groups.narrowed(flagged_df.filter("starts OR ends"), *run_keys)
    fields = ", ".join(["record_id", "event_time", "position", *from_start])
    run_start = carried(f"struct({fields})", known="nullif(starts, false)")
    last_rows = boundaries.with_neighbours({"_start": run_start}).filter("ends")
    return last_rows.withColumns(
        {
            "first_record_id": F.col("_start.record_id"),
            "started_at": F.col("_start.event_time"),
            "run_length": F.col("position") - F.col("_start.position") + 1,
            **{name: F.col("_start")[name] for name in from_start},
        }
    ).drop("_start", "starts", "ends", "position")
