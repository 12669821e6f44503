"""Tests for the models, checked against reference fits and evaluated on holdout days."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import at, frame, series, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql
from thermofleet.catalogue import with_shared_ctes
from thermofleet.field_test import HOLD_OUT_FROM
from thermofleet.functions.times import start_of_day
from thermofleet.models import queries
from thermofleet.models.alarm_risk import predict_next_day_alarm
from thermofleet.models.anomalies import report_anomaly_scores
from thermofleet.models.evaporator import learned_gap_fill
from thermofleet.models.power_draw import power_draw_model
from thermofleet.models.signatures import MONITORED_SIGNALS, discover_fault_signatures
from thermofleet.operators import kmeans
from thermofleet.operators.columns import with_event_time
from thermofleet.schema import TEMPERATURES
from thermofleet.sources.outputs import read_output
from thermofleet.sources.tables import read_reports

MINUTES_PER_DAY = 24 * 60


def select(sql, data_dir):
    return run_sql(with_shared_ctes(sql), data_dir)


def test_alarm_risk_meets_holdout_auc_without_temporal_leakage(
    spark, samples, tmp_path
):
    reports = with_event_time(read_reports(spark, samples / "sf0.01"))
    scored = predict_next_day_alarm(reports, HOLD_OUT_FROM, tmp_path / "all")
    rows = scored.toPandas()
    positives, negatives = (
        rows.risk[rows.alarm_next_day == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc > 0.6 and rows.risk.between(0, 1).all()
    assert read_output(
        spark, tmp_path / "all/quality"
    ).first().roc_auc == pytest.approx(auc)

    truncated = reports.where(
        F.col("event_time") < start_of_day("2024-02-15")
    ).repartition(3)
    truncated_scored = predict_next_day_alarm(
        truncated, HOLD_OUT_FROM, tmp_path / "earlier"
    )
    assert_same_rows(truncated_scored, scored.where("event_day < '2024-02-14'"))


def test_alarm_examples_require_next_day_reports(spark, awkward_dir):
    expected_sql = """
        WITH days AS (
            SELECT mac_address, event_day, bool_or(len(alarm_texts) > 0) AS alarm_next_day
            FROM main_units GROUP BY ALL
        )
        SELECT mac_address, today.event_day, tomorrow.alarm_next_day
        FROM days today JOIN days tomorrow USING (mac_address)
        WHERE tomorrow.event_day = today.event_day + 1 AND today.event_day >= '2024-02-10'
    """
    scored = queries.predict_next_day_alarm(spark, awkward_dir).where(
        "risk BETWEEN 0 AND 1"
    )
    assert_same_rows(scored.drop("risk"), select(expected_sql, awkward_dir))


def test_models_handle_empty_training_set(spark, tmp_path):
    reports = frame(
        spark, series(timestamp_text=[at(0), at(MINUTES_PER_DAY)], ambientt=[60, 61])
    )
    assert (
        predict_next_day_alarm(reports, "2024-01-01", tmp_path / "risk").first().risk
        == 0.5
    )
    assert (
        learned_gap_fill(reports, "2024-01-01", tmp_path / "fill").first().estimate
        is None
    )


def test_evaporator_estimates_halve_baseline_mae_without_target_leakage(
    spark, samples, tmp_path
):
    reports = with_event_time(read_reports(spark, samples / "sf0.01"))
    scored = learned_gap_fill(reports, HOLD_OUT_FROM, tmp_path / "open")
    labelled = scored.toPandas().dropna(subset="evaptemp")
    mae = (labelled.estimate - labelled.evaptemp).abs().mean()
    assert mae < (labelled.evaptemp - labelled.evaptemp.median()).abs().mean() / 2
    metrics = read_output(spark, tmp_path / "open/quality").first()
    assert metrics == (len(labelled), pytest.approx(mae))

    masked_target = F.when(
        F.col("event_time") < start_of_day(HOLD_OUT_FROM), F.col("evaptemp")
    )
    masked_reports = reports.withColumn("evaptemp", masked_target)
    masked_scored = learned_gap_fill(masked_reports, HOLD_OUT_FROM, tmp_path / "blind")
    assert_same_rows(masked_scored.drop("evaptemp"), scored.drop("evaptemp"))


def test_power_draw_model_matches_numpy_least_squares(spark, awkward_dir):
    examples = select(
        """
        SELECT max(prodmodn) OVER (PARTITION BY mac_address) AS model, 1 AS one,
            (comp_rly != 0)::INT AS c, (heatctrl != 0)::INT AS e, ambientt, powrwatt
        FROM main_units
        """,
        awkward_dir,
    )
    fits = {
        row.model: row[1:]
        for row in queries.power_draw_model(spark, awkward_dir).collect()
    }
    for model, rows in examples.to_pandas().dropna().groupby("model"):
        features = rows[["one", "c", "e", "ambientt"]].to_numpy(float)
        weights, rss, rank, _ = np.linalg.lstsq(features, rows.powrwatt)
        expected_fit = (
            [*weights, np.sqrt(rss.sum() / len(rows))] if rank == 4 else [None] * 5
        )
        assert fits.pop(model) == pytest.approx((len(rows), *expected_fit), abs=1e-6)
    assert not fits


@pytest.mark.parametrize(
    ("heatctrl", "ambientt", "is_unique"),
    [
        ([0, 0, 1, 1], [60.1, 61.1, 62.1, 70.1], True),
        ([0, 0, 1, 1], [60.1, 61.1, 62.1, 63.1], False),
        ([0, 0, 1, 1], [60.1, 60.1, 60.1, 60.1], False),
        ([0, 2, 0, 1], [60.1, 61.1, 62.1, 70.1], False),
    ],
)
def test_power_draw_fit_is_null_when_rank_deficient(
    spark, heatctrl, ambientt, is_unique
):
    relay = [0, 1, 0, 1]
    watts = 4 + np.dot([400, 4500, 2], [relay, heatctrl, ambientt])
    rows = series(comp_rly=relay, heatctrl=heatctrl, ambientt=ambientt, powrwatt=watts)
    fit = power_draw_model(frame(spark, rows * 3 + series(prodmodn=["H1"]))).first()
    expected = (4, 400, 4500, 2, 0) if is_unique else (None,) * 5
    assert fit[1:] == pytest.approx((12, *expected), abs=1e-6)


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, awkward_dir):
    columns = ", ".join(["record_id", "comp_rly != 0 AS compressor_on", *TEMPERATURES])
    examples = (
        select(f"SELECT {columns} FROM main_units", awkward_dir).to_pandas().dropna()
    )
    expected = {}
    for _, group in examples.groupby("compressor_on"):
        centred = (
            group[list(TEMPERATURES)] - group[list(TEMPERATURES)].mean()
        ).to_numpy()
        distances = [None] * len(group)
        if np.linalg.matrix_rank(centred) == len(TEMPERATURES):
            distances = (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(
                axis=1
            )
        expected |= dict(zip(group.record_id, distances, strict=True))
    scores = queries.report_anomaly_scores(spark, awkward_dir).select(
        "record_id", "score"
    )
    assert any(expected.values()) and dict(
        collect_sorted_rows(scores)
    ) == pytest.approx(expected)


def test_anomaly_score_is_null_for_insufficient_or_collinear_data(spark):
    readings = dict(
        zip(TEMPERATURES, np.random.default_rng(2).normal(60, 9, (6, 26)), strict=True)
    )
    readings["disctemp"] = 2 * readings["ambientt"] - readings["evaptemp"]
    reports = frame(spark, series(comp_rly=[0] * 20 + [1] * 6, **readings))
    assert (
        collect_sorted_rows(report_anomaly_scores(reports).select("score"))
        == [(None,)] * 26
    )


def test_usage_clusters_converge_and_are_numbered_by_min_mac_address(spark, samples):
    clustered = queries.usage_profile_clusters(spark, samples / "sf0.01")
    units = clustered.orderBy("mac_address").toPandas()
    profiles = np.stack(units.profile)
    labels = units.cluster_id.to_numpy()
    expected_sql = """
        SELECT list(watts ORDER BY block) AS profile FROM (
            SELECT mac_address, hour(event_time) // 3 AS block, avg(powrwatt) AS watts
            FROM main_units WHERE event_time IS NOT NULL GROUP BY ALL
        )
        GROUP BY mac_address HAVING count(watts) = 8 ORDER BY mac_address
    """
    assert profiles == pytest.approx(
        np.array(select(expected_sql, samples / "sf0.01")[0].to_pylist())
    )
    centroids = np.stack(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert units.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert list(units.cluster_id.unique()) == [0, 1, 2, 3]


@pytest.mark.parametrize("partitions", [1, 5])
def test_kmeans_cluster_count_does_not_exceed_distinct_points(spark, partitions):
    points = [
        ("a", [9.0, 9.0]),
        ("b", [0.0, 1.0]),
        ("c", [9.0, 9.0]),
        ("d", [0.0, 1.001]),
    ]
    df = spark.createDataFrame(points, "key string, point array<double>").repartition(
        partitions
    )
    clustered = kmeans.with_kmeans_cluster(df, "key", "point", k=4).drop("point")
    assert collect_sorted_rows(clustered) == [
        ("a", 0, 0),
        ("b", 1, 0),
        ("c", 0, 0),
        ("d", 2, 0),
    ]


def test_kmeans_reseeds_empty_cluster(spark, monkeypatch):
    original_seeded = kmeans._seeded
    bad_centres = [[0.0], [1e9]]
    monkeypatch.setattr(
        kmeans,
        "_seeded",
        lambda df, key, vector, centres, k: original_seeded(
            df, key, vector, centres or bad_centres, k
        ),
    )
    points = [("a", [0.0]), ("b", [2.0]), ("c", [100.0]), ("d", [102.0])]
    df = spark.createDataFrame(points, "key string, point array<double>")
    clustered = kmeans.with_kmeans_cluster(df, "key", "point", k=2).drop("point")
    assert collect_sorted_rows(clustered) == [
        ("a", 0, 1),
        ("b", 0, 1),
        ("c", 1, 1),
        ("d", 1, 1),
    ]


def test_energy_rates_match_reference_sql(spark, awkward_dir):
    expected_sql = """
        WITH rates AS (
            SELECT mac_address, is_past, sum(greatest(change, 0)) AS kwh,
                (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 86400e6 AS days
            FROM (
                SELECT *, event_time < '2024-02-20' AS is_past, totalkwh
                    - lag(totalkwh) OVER (PARTITION BY mac_address, is_past ORDER BY tick) AS change
                FROM main_units
                WHERE totalkwh IS NOT NULL AND event_day BETWEEN '2024-01-01' AND '2024-02-29'
            )
            GROUP BY ALL HAVING days >= 3
        )
        SELECT mac_address, max(kwh / days) FILTER (is_past) AS past_kwh_per_day,
            max(kwh / days) FILTER (NOT is_past) AS actual_kwh_per_day
        FROM rates GROUP BY ALL HAVING bool_or(is_past)
    """
    forecasts = queries.forecast_energy_use(spark, awkward_dir).where(
        "forecast_kwh_per_day >= 0"
    )
    assert_same_rows(
        forecasts.drop("forecast_kwh_per_day"), select(expected_sql, awkward_dir)
    )


def test_energy_forecasts_outperform_fleet_mean_baseline(spark, samples):
    units = queries.forecast_energy_use(spark, samples / "sf0.1").toPandas()
    mae = (units.actual_kwh_per_day - units.forecast_kwh_per_day).abs().mean()
    assert (
        mae
        < 0.8 * (units.actual_kwh_per_day - units.past_kwh_per_day.mean()).abs().mean()
    )


def test_discovers_injected_signature_and_at_risk_unit(spark):
    def build_unit_reports(mac, anomaly_day, fails):
        anomaly_flags = [day == anomaly_day for day in range(12)]
        return series(
            mac,
            timestamp_text=[at(day * MINUTES_PER_DAY) for day in range(12)],
            comp_rly=[1] * 12,
            disctemp=[220 if is_anomalous else 170 for is_anomalous in anomaly_flags],
            suctiont=[20 if is_anomalous else 50 for is_anomalous in anomaly_flags],
            alarm_01=[
                "",
                *(
                    "T1 Hot" if fails and was_anomalous else ""
                    for was_anomalous in anomaly_flags[:-1]
                ),
            ],
        )

    rows = [
        row
        for day in range(5)
        for row in build_unit_reports(f"failed{day}", day, fails=True)
    ]
    rows += build_unit_reports("at risk", 11, fails=False) + build_unit_reports(
        "healthy", None, fails=False
    )
    rows += series(None, disctemp=[300], comp_rly=[1]) + series(
        "untimed", timestamp_text=["junk"]
    )
    (result,) = discover_fault_signatures(frame(spark, rows)).collect()
    assert (result.alarm_code, result.signature) == (
        "T1",
        "suctiont low + disctemp high",
    )
    assert (result.onsets, result.mac_address, result.matching_days) == (
        5,
        "at risk",
        1,
    )
    assert result.lift == pytest.approx((5 / 6) / (5 / 84))


def test_discovers_all_injected_signatures_regardless_of_size(spark):
    injected_signatures = [
        ("lohtrtmp", "uphtrtmp"),
        ("ambientt", "evaptemp"),
        ("exactual", "anodea2d"),
        ("anodests", "hotwater"),
        ("suctiont", "disctemp", "powrwatt", "i_rmsval"),
    ]

    def build_unit_reports(mac, high_signals, fails):
        readings = {
            s: [90 if s in high_signals and day == 5 else 50 for day in range(12)]
            for s in MONITORED_SIGNALS
        }
        return series(
            mac,
            timestamp_text=[at(day * MINUTES_PER_DAY) for day in range(12)],
            alarm_01=["T1 Hot" if fails and day == 6 else "" for day in range(12)],
            **readings,
        )

    rows = [
        row
        for signature_id, signals in enumerate(injected_signatures)
        for unit_id in range(6)
        for row in build_unit_reports(
            f"{signature_id}-{unit_id}", signals, fails=unit_id > 0
        )
    ]
    mac_by_signature = dict(
        collect_sorted_rows(
            discover_fault_signatures(frame(spark, rows)).select(
                "signature", "mac_address"
            )
        )
    )
    for signature_id, signals in enumerate(injected_signatures):
        assert (
            mac_by_signature[" + ".join(f"{signal} high" for signal in signals)]
            == f"{signature_id}-0"
        )
    assert len(mac_by_signature) == 4 + 11


def test_signature_tables_are_not_auto_broadcast_based_on_disk_size(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("thermofleet.plans.broadcasts.BROADCAST_ROWS", 10)
    readings = {
        signal: [90 if day == 5 else 50 for day in range(12)]
        for signal in MONITORED_SIGNALS[:8]
    }
    rows = [
        row
        for unit_id in range(6)
        for row in series(
            f"M{unit_id}",
            timestamp_text=[at(day * MINUTES_PER_DAY) for day in range(12)],
            alarm_01=["T1 Hot" if unit_id and day == 6 else "" for day in range(12)],
            alarm_02=["T2 Dry" if day == 6 else "" for day in range(12)],
            **readings,
        )
    ]
    signatures = discover_fault_signatures(frame(spark, rows))
    units = sorted((row.alarm_code, row.mac_address) for row in signatures.collect())
    num_itemsets = 2**8 - 8 - 1
    assert units == [("T1", "M0")] * num_itemsets + [("T2", None)] * num_itemsets
    signatures.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_alarm_risk_meets_higher_auc_on_larger_fleet(spark, samples, tmp_path):
    scored = predict_next_day_alarm(
        read_reports(spark, samples / "sf0.1"), HOLD_OUT_FROM, tmp_path
    )
    assert (
        min(
            count
            for _, count in collect_sorted_rows(
                scored.groupBy("alarm_next_day").count()
            )
        )
        >= 500
    )
    assert read_output(spark, tmp_path / "quality").first().roc_auc >= 0.68
