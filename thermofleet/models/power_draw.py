"""Estimate the power draw of each heater model's compressor and heating elements."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.operators.filters import main_units
from thermofleet.plans.joins import salted_join
from thermofleet.plans.workspace import materialize

_INPUT_COLUMNS = ("powrwatt", "comp_rly", "heatctrl", "ambientt")
_FIT_COLUMNS = (
    "intercept",
    "compressor_watts",
    "element_watts",
    "ambient_slope",
    "rmse",
)
_SCATTER_PAIRS = {
    "room_scatter": ("ambientt", "ambientt"),
    "joint_scatter": ("ambientt", "powrwatt"),
    "power_scatter": ("powrwatt", "powrwatt"),
}


def power_draw_model(reports: DataFrame) -> DataFrame:
    """Regress power on compressor state, element state and ambient temperature per heater model.

    One pass aggregates the reports to moments per unit and on/off state, which are pooled per model
    and state. Each least-squares fit is solved from those four rows, and is null if it has no
    unique solution.
    """
    state_moments = _pooled_moments(materialize(_unit_moments(reports)))
    schema = ", ".join(
        ["model string", "n long", *(f"{name} double" for name in _FIT_COLUMNS)]
    )
    return state_moments.groupBy("model").applyInPandas(_fit_model, schema)


def _unit_moments(reports: DataFrame) -> DataFrame:
    has_all_inputs = F.expr(
        " AND ".join(f"isnotnull({column})" for column in _INPUT_COLUMNS)
    )
    state = (F.col("comp_rly") != 0).cast("int") + 2 * (F.col("heatctrl") != 0).cast(
        "int"
    )
    return (
        main_units(reports)
        .where(has_all_inputs | F.col("prodmodn").isNotNull())
        .groupBy("mac_address", F.when(has_all_inputs, state).alias("state"))
        .agg(
            F.max("prodmodn").alias("model"),
            F.count("*").alias("n"),
            F.min("ambientt").alias("coldest"),
            F.max("ambientt").alias("warmest"),
            *(F.avg(signal).alias(signal) for signal in ("ambientt", "powrwatt")),
            *(F.covar_pop(a, b).alias(name) for name, (a, b) in _SCATTER_PAIRS.items()),
        )
        .withColumn("model", F.max("model").over(Window.partitionBy("mac_address")))
        .dropna(subset=["model", "state"])
    )


def _pooled_moments(unit_moments: DataFrame) -> DataFrame:
    keys, n = ["model", "state"], F.col("n")
    means = unit_moments.groupBy(*keys).agg(
        *(
            (F.sum(n * F.col(s)) / F.sum(n)).alias(f"mean_{s}")
            for s in ("ambientt", "powrwatt")
        )
    )
    scatter_aggs = (
        F.expr(f"sum(n * ({name} + ({a} - mean_{a}) * ({b} - mean_{b})))").alias(name)
        for name, (a, b) in _SCATTER_PAIRS.items()
    )
    return (
        salted_join(unit_moments, means, keys)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            F.max("mean_ambientt").alias("room"),
            F.max("mean_powrwatt").alias("power"),
            (F.min("coldest") < F.max("warmest")).alias("room_varies"),
            *scatter_aggs,
        )
    )


def _fit_model(states: pd.DataFrame) -> pd.DataFrame:
    fit = dict(
        zip(
            _FIT_COLUMNS,
            _solve_least_squares(states) or [None] * len(_FIT_COLUMNS),
            strict=True,
        )
    )
    return pd.DataFrame([{"model": states.model.iloc[0], "n": states.n.sum(), **fit}])


def _solve_least_squares(states: pd.DataFrame) -> list[float] | None:
    """Solve weighted least squares with a row per state mean and one for the within-state slope."""
    varying_states = states[states.room_varies]
    ambient_norm = np.sqrt(varying_states.room_scatter.sum())
    power_projection = (
        varying_states.joint_scatter.sum() / ambient_norm if ambient_norm else 0.0
    )

    weights = np.sqrt(states.n.to_numpy())
    means = [np.ones(len(states)), states.state % 2, states.state // 2, states.room]
    design = np.vstack(
        [np.column_stack(means) * weights[:, None], [0, 0, 0, ambient_norm]]
    )
    target = np.append(states.power * weights, power_projection)
    if not (np.isfinite(design).all() and np.isfinite(target).all()):
        return None
    coefficients, _, rank, _ = np.linalg.lstsq(design, target, rcond=1e-12)
    if rank < len(coefficients):
        return None

    rss_between = np.sum((design @ coefficients - target) ** 2)
    rss_within = max(states.power_scatter.sum() - power_projection**2, 0.0)
    return [*coefficients, np.sqrt((rss_between + rss_within) / states.n.sum())]
