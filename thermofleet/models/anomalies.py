"""Multivariate anomaly scoring of each report's temperatures."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from thermofleet.operators.filters import main_units
from thermofleet.schema import TEMPERATURES

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_MIN_EIGENVALUE = 1e-12


def report_anomaly_scores(
    reports: DataFrame, signals: Sequence[str] = TEMPERATURES
) -> DataFrame:
    """Score complete reports by squared Mahalanobis distance from the fleet, per compressor state.

    One aggregation computes the statistics of both states; scoring is then a per-row expression.
    """
    examples = (
        main_units(reports)
        .dropna(subset=["comp_rly", *signals])
        .withColumn("compressor_on", F.col("comp_rly") != 0)
    )
    signal_pairs = combinations_with_replacement(signals, 2)
    stats_by_state = examples.groupBy("compressor_on").agg(
        F.count("*").alias("n"),
        F.array(*(F.min(s) < F.max(s) for s in signals)).alias("varies"),
        F.array(*map(F.avg, signals)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a, b in signal_pairs)).alias("covariances"),
    )
    score = F.lit(None).cast("double")
    for stats in stats_by_state.collect():
        if distance_expr := _distance_sql(stats, signals):
            in_state = F.col("compressor_on") == stats.compressor_on
            score = F.when(in_state, F.expr(distance_expr)).otherwise(score)
    return examples.select(
        "record_id", "mac_address", "compressor_on", score.alias("score")
    )


def _distance_sql(stats: Row, signals: Sequence[str]) -> str | None:
    """Return SQL for the sum of squared whitened signals, or None if the covariance is singular."""
    n_signals = len(signals)
    if (
        stats.n <= n_signals
        or not all(stats.varies)
        or not np.isfinite(stats.covariances).all()
    ):
        return None
    covariance = np.zeros((n_signals, n_signals))
    covariance[np.triu_indices(n_signals)] = (
        np.array(stats.covariances) * stats.n / (stats.n - 1)
    )
    stddevs = np.sqrt(covariance.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddevs, stddevs), UPLO="U"
    )
    if eigenvalues.min() < _MIN_EIGENVALUE:
        return None

    centred = [
        f"({s} - {mean!r}D)" for s, mean in zip(signals, stats.means, strict=True)
    ]
    whitening_matrix = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    whitened = (
        " + ".join(
            f"{weight!r}D * {value}" for weight, value in zip(row, centred, strict=True)
        )
        for row in whitening_matrix.tolist()
    )
    return " + ".join(f"pow({component}, 2)" for component in whitened)
