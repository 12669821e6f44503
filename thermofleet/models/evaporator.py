"""Regression-based imputation of the evaporator temperature from a report's other signals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.times import start_of_day
from thermofleet.models.features import (
    as_feature,
    is_compressor_running,
    null_if_implausible,
)
from thermofleet.models.linear import LinearModel, fit_linear
from thermofleet.operators.filters import main_units, timed, filter_any_not_null
from thermofleet.plans.workspace import materialize
from thermofleet.sources.outputs import publish

# Maximum plausible evaporator offset from ambient, in °F; labels are clipped to it.
_MAX_OFFSET = 30.0


def learned_gap_fill(
    reports: DataFrame, hold_out_from: date | str, output: str
) -> DataFrame:
    """Train on reports before ``hold_out_from`` and return an ``estimate`` for each later report.

    The evaporator tracks ambient temperature while the compressor is off and is colder while it
    runs, so the model predicts the offset from ambient. Publishes the ``model`` and its ``quality``
    metrics on the holdout set.
    """
    spark = reports.sparkSession
    features = _feature_columns()
    examples = materialize(
        timed(filter_any_not_null(main_units(reports), ["ambientt"])).select(
            "record_id",
            "mac_address",
            "evaptemp",
            (F.col("event_time") >= start_of_day(hold_out_from)).alias("held_out"),
            F.coalesce(
                null_if_implausible("ambientt"),
                null_if_implausible("suctiont"),
                "ambientt",
            ).alias("room"),
            *(as_feature(value).alias(name) for name, value in features.items()),
        )
    )
    offset = F.col("evaptemp") - F.col("room")
    limit = F.lit(_MAX_OFFSET)
    training = examples.filter("NOT held_out AND evaptemp IS NOT NULL").withColumn(
        "offset", F.greatest(F.least(offset, limit), -limit)
    )
    fit_linear(training, list(features), "offset").save(spark, f"{output}/model")

    estimate = F.col("room") + LinearModel.load(spark, f"{output}/model").value()
    scored = examples.filter("held_out").select(
        "record_id", "mac_address", "evaptemp", estimate.alias("estimate")
    )
    abs_error = F.abs(F.col("estimate") - F.col("evaptemp"))
    metrics = scored.agg(
        F.count(abs_error).alias("examples"),
        F.avg(abs_error).alias("mean_absolute_error"),
    )
    publish(metrics, f"{output}/quality", format="json")
    return scored


def _feature_columns() -> dict[str, Column]:
    """Build features that indicate compressor activity.

    Weaker indicators get their own weights and apply only where stronger ones are null.
    """
    is_running = is_compressor_running()
    suction_delta = null_if_implausible("suctiont") - null_if_implausible("ambientt")
    discharge_delta = null_if_implausible("disctemp") - F.coalesce(
        null_if_implausible("uphtrtmp"), null_if_implausible("lohtrtmp")
    )
    use_suction = is_running.isNull() & suction_delta.isNotNull()
    use_discharge = (
        is_running.isNull() & suction_delta.isNull() & discharge_delta.isNotNull()
    )
    return {
        "runs": is_running,
        "judged_by_chill": use_suction,
        "chill": F.when(use_suction, suction_delta),
        "judged_by_lift": use_discharge,
        "lift": F.when(use_discharge, discharge_delta),
        "no_sign": is_running.isNull()
        & suction_delta.isNull()
        & discharge_delta.isNull(),
    }
