"""Next-day alarm prediction for each unit."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.alarms import has_alarm, has_alarm_registers
from thermofleet.functions.readings import last_reading
from thermofleet.functions.times import utc_day
from thermofleet.models.features import (
    as_feature,
    is_compressor_running,
    null_if_implausible,
)
from thermofleet.models.linear import DECIMALS, LinearModel, fit_logistic
from thermofleet.operators.distributions import with_cumulative_counts
from thermofleet.operators.filters import main_units, timed
from thermofleet.plans.workspace import materialize
from thermofleet.sources.outputs import publish

_EXAMPLE_COLUMNS = ["mac_address", "event_day", "alarm_next_day"]
_RECENT_DAYS = 3


def predict_next_day_alarm(
    reports: DataFrame, hold_out_from: date | str, output: str
) -> DataFrame:
    """Train on reports before ``hold_out_from`` and predict each unit's ``risk`` from that day on.

    Publishes the ``model`` and its ``quality`` metrics on the holdout set.
    """
    spark = reports.sparkSession
    split_date = F.lit(str(hold_out_from)).cast("date")
    examples = materialize(
        build_daily_features(reports).filter("alarm_next_day IS NOT NULL")
    )
    # Labels come from the next day, which must also precede the split to avoid leakage.
    training = examples.filter(F.date_add("event_day", 1) < split_date)
    feature_cols = examples.drop(*_EXAMPLE_COLUMNS).columns
    fit_logistic(training, feature_cols, "alarm_next_day").save(
        spark, f"{output}/model"
    )

    risk = F.round(LinearModel.load(spark, f"{output}/model").probability(), DECIMALS)
    holdout = examples.filter(F.col("event_day") >= split_date)
    scored = holdout.select(*_EXAMPLE_COLUMNS, risk.alias("risk"))
    publish(evaluate_risk_scores(scored), f"{output}/quality", format="json")
    return scored


def build_daily_features(reports: DataFrame) -> DataFrame:
    """Build one row per main unit and day, with features available by the end of that day.

    The ``alarm_next_day`` label is null if the unit has no reports on the next day.
    """
    # A hot discharge line, relative to the tank that it heats, is a sign of a strained compressor.
    strain = null_if_implausible("disctemp") - null_if_implausible("uphtrtmp")
    daily_stats = (
        timed(main_units(reports))
        .withColumn("in_alarm", F.when(has_alarm_registers(), has_alarm()))
        .groupBy("mac_address", utc_day("event_time").alias("event_day"))
        .agg(
            F.count("in_alarm").alias("observations"),
            (F.count_if("in_alarm") > 0).alias("alarmed"),
            last_reading("in_alarm"),
            F.avg(F.when(is_compressor_running(), strain)).alias("running_strain"),
            F.avg(F.when(~is_compressor_running(), strain)).alias("resting_strain"),
        )
    )
    unit_window = Window.partitionBy("mac_address").orderBy("event_day")
    rolling_window = unit_window.rowsBetween(1 - _RECENT_DAYS, Window.currentRow)
    alarm_days = F.count_if("alarmed").over(unit_window)
    alarm_free_days = F.count_if(~F.col("alarmed")).over(unit_window)
    features: dict[str, Column] = {
        "alarmed_today": F.col("alarmed"),
        "ends_in_alarm": F.col("in_alarm.value"),
        "alarmed_recently": F.avg(F.col("alarmed").cast("int")).over(rolling_window),
        "alarm_log_odds": F.log((alarm_days + 0.5) / (alarm_free_days + 2.5)),
        "log_observations": F.log1p(F.avg("observations").over(unit_window)),
    }
    for name in ("running_strain", "resting_strain"):
        latest = F.coalesce(
            F.avg(name).over(rolling_window), F.last(name, True).over(unit_window)
        )
        features |= {name: latest, f"{name}_unknown": latest.isNull()}

    has_next_day = F.lead("event_day").over(unit_window) == F.date_add("event_day", 1)
    return daily_stats.select(
        "mac_address",
        "event_day",
        F.when(has_next_day, F.lead("alarmed").over(unit_window)).alias(
            "alarm_next_day"
        ),
        *(as_feature(value).alias(name) for name, value in features.items()),
    )


def evaluate_risk_scores(scored: DataFrame) -> DataFrame:
    """Return one row with the example count, alarm count and exact ROC AUC."""
    label = F.col("alarm_next_day")
    counts_by_risk = scored.groupBy(F.col("risk").alias("signal_value")).agg(
        F.count_if(~label).alias("n"), F.count_if(label).alias("alarms")
    )
    neg_share_below = F.try_divide(F.col("n_so_far") - F.col("n") / 2, "n_total")
    return with_cumulative_counts(counts_by_risk, []).agg(
        F.sum(F.col("n") + F.col("alarms")).alias("examples"),
        F.sum("alarms").alias("alarms"),
        F.try_divide(F.sum(F.col("alarms") * neg_share_below), F.sum("alarms")).alias(
            "roc_auc"
        ),
    )
