"""Tests comparing statistical fits with brute-force references, and ML models with baselines on held-out data."""

import math
from datetime import date, timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loamflow.models import (
    calibration,
    coherence,
    drift,
    faults,
    forecast,
    graph,
    peers,
    regimes,
    vapor,
)
from loamflow.operators import joins
from loamflow.plans import models
from loamflow.plans.common_sql import DAILY_SHALLOW_VWC
from loamflow.plans.deployment import Deployment
from loamflow.plans.weather_sql import SITE_DISTANCES, STATION_HOURLY_GRID
from tests.support import (
    assert_rows,
    assert_same_rows,
    read_csv_rows,
    day,
    run_sql,
    table,
)

DAY_VALUE_SCHEMA = "site_id bigint, sensor string, date date, vwc double"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def find_connected_components(edges) -> dict:
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*[components.get(node, ()) for node in edge])
        components.update(dict.fromkeys(merged, merged))
    return components


def test_peer_effects_match_least_squares_fit(spark, any_dir):
    result = to_pandas(models.peer_effects_fill(spark, any_dir)).set_index(
        ["sensor", "date"]
    )
    expected_count = 0
    for _, site in run_sql(DAILY_SHALLOW_VWC, any_dir).to_pandas().groupby("site_id"):
        design = pd.concat(
            [pd.get_dummies(site["sensor"]), pd.get_dummies(site["date"])], axis=1
        )
        effects = dict(
            zip(
                design.columns,
                np.linalg.lstsq(design.to_numpy(float), site["vwc"])[0],
                strict=True,
            )
        )
        observed = site.set_index(["sensor", "date"])["vwc"].to_dict()
        components = find_connected_components(observed)
        keys = [
            (sensor, dt) for sensor in set(site["sensor"]) for dt in set(site["date"])
        ]
        fitted = [
            effects[sensor] + effects[dt] if dt in components[sensor] else math.nan
            for sensor, dt in keys
        ]
        np.testing.assert_allclose(result.loc[keys, "fitted"], fitted, atol=1e-8)
        np.testing.assert_allclose(
            result.loc[keys, "observed"], [observed.get(key, math.nan) for key in keys]
        )
        expected_count += len(keys)
    assert len(result) == expected_count


def test_peer_effects_propagate_only_within_connected_components(spark):
    start = day("03-01")
    chain = [
        (1, f"WS-{n:02}", start + timedelta(days=n + step), 10.0 + step)
        for n in range(40)
        for step in (0, 1)
    ]
    isolated = [(1, "WS-apart", day("06-01"), 7.0)]
    result = peers.fit_peer_effects(
        spark.createDataFrame(chain + isolated, DAY_VALUE_SCHEMA)
    )
    last_days = result.where(
        (F.col("date") >= day("04-10")) & F.col("sensor").isin("WS-00", "WS-apart")
    )
    assert_rows(
        last_days.drop("date"),
        [
            ("WS-00", None, None),
            ("WS-00", None, 50),
            ("WS-apart", None, None),
            ("WS-apart", 7, 7),
        ],
    )


@pytest.mark.parametrize(("scale", "sensors_per_tile"), [("sf0.1", 512), ("sf0.01", 2)])
def test_coherent_groups_match_all_pairs_comparison(
    spark, data_root, scale, sensors_per_tile
):
    data_dir = str(data_root / scale)
    daily_vwc = run_sql(DAILY_SHALLOW_VWC, data_dir).to_pandas()
    site_by_sensor = dict(zip(daily_vwc["sensor"], daily_vwc["site_id"], strict=True))
    nearby_sites = run_sql(
        f"FROM ({SITE_DISTANCES}) WHERE metres <= 15000", data_dir
    ).to_pylist()
    nearby_pairs = {(row["site_id"], row["other_site_id"]) for row in nearby_sites}
    correlation = daily_vwc.pivot(index="date", columns="sensor", values="vwc").corr(
        min_periods=14
    )
    edges = [
        (a, b)
        for a, b in combinations(site_by_sensor, 2)
        if (
            site_by_sensor[a] == site_by_sensor[b]
            or (site_by_sensor[a], site_by_sensor[b]) in nearby_pairs
        )
        and correlation.at[a, b] >= 0.95
    ]
    groups = find_connected_components(
        [*edges, *[(sensor,) for sensor in site_by_sensor]]
    )
    expected = [
        (sensor, min(group), len(group), len(set(map(site_by_sensor.get, group))))
        for sensor, group in groups.items()
    ]

    tables = Deployment(spark, data_dir)
    assert_rows(
        coherence.find_coherent_groups(
            tables.day_values, tables.sites, sensors_per_tile
        ),
        sorted(expected),
    )


def test_coherence_edges_require_proximity_overlap_and_variance(spark):
    positions = {
        1: (0, 179.95),
        2: (0, -179.95),
        3: (0, -179.85),
        4: (0, -179.6),
        5: (None, 0),
    }
    sites = table(
        spark,
        "sites",
        [
            {"site_id": site, "lat": lat, "lon": lon}
            for site, (lat, lon) in positions.items()
        ],
    )
    sensors = [
        ("a", 1, 14, 1),
        ("b", 2, 20, 2),
        ("c", 3, 20, 1),
        ("far", 4, 20, 1),
        ("short", 1, 13, 1),
    ]
    sensors += [
        ("flat", 1, 20, 0),
        ("flat too", 1, 20, 0),
        ("x", 5, 20, 1),
        ("y", 5, 20, 3),
        ("z", 6, 20, 1),
    ]
    rows = [
        (site, sensor, day("03-01") + timedelta(days=n), 20.1 + gain * math.sin(n))
        for sensor, site, n_days, gain in sensors
        for n in range(n_days)
    ]
    groups = coherence.find_coherent_groups(
        spark.createDataFrame(rows, DAY_VALUE_SCHEMA), sites
    )
    expected = [
        ("a", "a", 3, 3),
        ("b", "a", 3, 3),
        ("c", "a", 3, 3),
        ("x", "x", 2, 1),
        ("y", "x", 2, 1),
    ]
    assert_rows(groups.where("group_size > 1"), expected)
    assert groups.count() == len(sensors)


@pytest.mark.parametrize("rows_per_task", [10**6, 20], ids=["plain", "salted"])
def test_connected_components_handles_path_and_star_graphs(
    spark, rows_per_task, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    nodes = list(range(400))
    Random(4).shuffle(nodes)
    edges = [
        *pairwise(nodes[:250]),
        *[(nodes[250], leaf) for leaf in nodes[251:398]],
        tuple(nodes[398:]),
    ]
    labels = graph.connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    components = to_pandas(labels).groupby("component")["node"].apply(sorted)
    assert sorted(components) == sorted(
        sorted(members) for members in (nodes[:250], nodes[250:398], nodes[398:])
    )


def assert_huber_optimum(x, y, intercept, slope):
    clipped_residuals = np.clip(y - intercept - slope * x, -0.5, 0.5)
    assert [clipped_residuals.mean(), (clipped_residuals * x).mean()] == pytest.approx(
        [0, 0], abs=1e-7
    )


@pytest.mark.parametrize("noise", [0, 0.1, 5, 5000])
@pytest.mark.parametrize("size", [24, 3000])
def test_huber_fit_is_optimal_for_any_outlier_fraction(noise, size):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        x = rng.normal(-8, rng.choice([0.1, 6]), size)
        y = 19 - 3 * x + noise * rng.standard_t(2, size)
        assert_huber_optimum(x, y, *calibration.fit_huber_line(x, y, 0.5))


def test_station_calibration_is_optimal_for_sites_with_enough_pairs(spark, any_dir):
    pairs = run_sql(
        f"""
        WITH grid AS ({STATION_HOURLY_GRID})
        SELECT site_id, f.temp_secondary - 20 AS x, p.temp_primary AS y
        FROM sites JOIN grid p ON p.station_id = preferred_station
        JOIN grid f ON f.station_id = fallback_station AND f.bin_start = p.bin_start WHERE x + y IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY site_id) >= 24 AND stddev_pop(x) OVER (PARTITION BY site_id) >= 0.1
        """,
        any_dir,
    )
    fits = (
        models.robust_station_calibration(spark, any_dir).orderBy("site_id").collect()
    )
    for fit, (site_id, site_pairs) in zip(
        fits, pairs.to_pandas().groupby("site_id"), strict=True
    ):
        assert (fit.site_id, fit.n_pairs) == (site_id, len(site_pairs))
        assert_huber_optimum(site_pairs["x"], site_pairs["y"], fit.level, fit.slope)


def test_sensors_are_assigned_to_nearest_centroid(spark, any_dir):
    result = models.moisture_regime_clusters(spark, any_dir)
    profiles_sql = """
    SELECT sensor, avg(v1) AS mean1, stddev_pop(v1) AS sd1, avg(v2) AS mean2, stddev_pop(v2) AS sd2 FROM (
        SELECT sensor, ts::DATE, avg(vwc1) FILTER (vwc1 > 0 AND vwc1 <= 100) AS v1,
            avg(vwc2) FILTER (vwc2 > 0 AND vwc2 <= 100) AS v2
        FROM sensor_readings WHERE sensor IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
    GROUP BY sensor HAVING count(v1) >= 7 AND count(v2) >= 7
    """
    assert_same_rows(result.drop("cluster"), run_sql(profiles_sql, any_dir))
    sensors = to_pandas(result)
    features = sensors[list(regimes.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(sensors["cluster"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids["mean1"].is_monotonic_increasing
    nearest = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(nearest) == list(sensors["cluster"])


@pytest.mark.parametrize("levels", [[5.0], [9.0, 5.0], [5.0, 5.001, 5.002, 90.0]])
def test_cluster_count_is_reduced_only_with_too_few_distinct_profiles(spark, levels):
    rows = [
        (f"WS-{level}-{replica}", level, 0.1, 30.0, 0.1)
        for level in levels
        for replica in range(3)
    ]
    clustered = regimes.cluster_profiles(
        spark.createDataFrame(rows, ["sensor", *regimes.FEATURES])
    )
    assert_rows(
        clustered.select("cluster", "mean1").distinct(), list(enumerate(sorted(levels)))
    )


def rmse(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def test_vapor_pressure_model_beats_station_mean_baseline(spark, sample_dir, tmp_path):
    result = models.learned_vapor_pressure_fill(spark, sample_dir, str(tmp_path))
    expected_sql = f"""
    SELECT station_id, bin_start,
        CASE WHEN vp IS NULL THEN 'gap' WHEN day(bin_start) % 5 = 0 THEN 'test' ELSE 'train' END AS split, vp
    FROM ({STATION_HOURLY_GRID}) WHERE coalesce(temp_primary, temp_secondary) IS NOT NULL
    """
    assert_same_rows(result.drop("predicted"), run_sql(expected_sql, sample_dir))
    predictions = to_pandas(result)
    assert predictions["predicted"].between(0, 10).all()
    test_set = predictions[predictions["split"] == "test"]
    baseline = test_set["station_id"].map(
        predictions[predictions["split"] == "train"].groupby("station_id")["vp"].mean()
    )
    errors = [
        rmse(test_set["predicted"] - test_set["vp"]),
        rmse(baseline - test_set["vp"]),
    ]
    assert errors[0] < 0.6 * errors[1]
    (report,) = read_csv_rows(tmp_path / "vapor_pressure_error")
    assert [float(report["rmse"]), float(report["baseline_rmse"])] == pytest.approx(
        errors
    )
    assert PipelineModel.load(str(tmp_path / "vapor_pressure_model")).stages


def test_vapor_pressure_model_ignores_test_labels_humidity_and_pressure(
    spark, awkward_dir, tmp_path
):
    grid = Deployment(spark, awkward_dir).hourly_grid
    perturbed_vp = F.col("vp") + (F.dayofmonth("bin_start") % 5 == 0).cast("int")
    original, perturbed = (
        vapor.fill_vapor_pressure(hourly_df, str(tmp_path / "model")).drop("vp")
        for hourly_df in (
            grid,
            grid.withColumn("vp", perturbed_vp).drop("rh", "pressure"),
        )
    )
    assert_same_rows(perturbed, original, tolerance=1e-6)


def test_forecast_beats_persistence_baseline(spark, sample_dir, tmp_path):
    result = models.moisture_forecast(spark, sample_dir, str(tmp_path))
    expected_sql = f"""
    WITH days AS ({DAILY_SHALLOW_VWC})
    SELECT a.sensor, a.date, if(a.date < DATE '2025-04-12', 'train', 'test') AS split,
        b.vwc AS previous, a.vwc AS actual
    FROM days a JOIN days b ON a.sensor = b.sensor AND a.date = b.date + 1
    """
    assert_same_rows(result.drop("predicted"), run_sql(expected_sql, sample_dir))
    predictions = to_pandas(result)
    assert predictions["predicted"].between(0, 100).all()
    test_set = predictions[predictions["split"] == "test"]
    errors = [
        rmse(test_set[column] - test_set["actual"])
        for column in ("predicted", "previous")
    ]
    assert errors[0] < 0.8 * errors[1]
    (report,) = read_csv_rows(tmp_path / "moisture_error")
    assert [float(report["rmse"]), float(report["baseline_rmse"])] == pytest.approx(
        errors
    )


def test_forecast_does_not_leak_same_day_or_future_moisture(
    spark, awkward_dir, tmp_path
):
    tables = Deployment(spark, awkward_dir)
    cutoff = day("04-13")
    perturbed_input = tables.day_values.withColumn(
        "vwc", F.when(F.col("date") >= cutoff, 1.0).otherwise(F.col("vwc"))
    )
    original, perturbed = (
        forecast.forecast_moisture(
            daily_df, tables.clean_weather, day("04-12"), str(tmp_path / "model")
        )
        .where(F.col("date") <= cutoff)
        .drop("actual")
        for daily_df in (tables.day_values, perturbed_input)
    )
    assert_same_rows(perturbed, original, tolerance=1e-6)


@pytest.mark.parametrize("test_from", [date(2025, 1, 1), date(2025, 3, 3)])
def test_forecast_equals_persistence_with_at_most_one_training_row(
    spark, tmp_path, test_from
):
    daily_df = spark.createDataFrame(
        [(1, "WS-a", day(f"03-0{n}"), 20.0) for n in (1, 2, 3)], DAY_VALUE_SCHEMA
    )
    weather = spark.createDataFrame(
        [], "site_id bigint, date date, rain double, vpd double"
    )
    predicted = forecast.forecast_moisture(
        daily_df, weather, test_from, str(tmp_path / "model")
    ).select("predicted")
    assert_rows(predicted, [(20,), (20,)])


def test_fault_classifier_beats_missing_rate_baseline(spark, sample_dir, tmp_path):
    result = models.probe_fault_classifier(spark, sample_dir, str(tmp_path))
    expected = run_sql(
        """
        SELECT sensor, date,
            CASE WHEN label IS NULL THEN 'unlabelled' WHEN day(date) % 3 = 0 THEN 'test' ELSE 'train' END AS split,
            label, baseline
        FROM (
            SELECT sensor, ts::DATE AS date, avg(coalesce(isnan(vwc1 + vwc2) OR vwc1 * vwc2 = 0, true)::INT) AS baseline
            FROM sensor_readings WHERE sensor IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
        LEFT JOIN (SELECT sensor, check_date AS date, bool_or(faulty) AS label FROM field_checks GROUP BY ALL)
            USING (sensor, date)
        """,
        sample_dir,
    )
    assert_same_rows(result.drop("score"), expected.drop_columns("baseline"))
    scored = to_pandas(result).merge(
        expected.to_pandas()[["sensor", "date", "baseline"]]
    )
    assert scored["score"].between(0, 1).all()

    def compute_auc(column: str) -> float:
        faulty, healthy = (
            scored[(scored["split"] == "test") & (scored["label"] == label)][column]
            for label in (True, False)
        )
        return (
            np.sign(np.subtract.outer(faulty.to_numpy(), healthy.to_numpy())).mean() + 1
        ) / 2

    assert compute_auc("score") > max(0.9, compute_auc("baseline"))
    (report,) = read_csv_rows(tmp_path / "fault_accuracy")
    reported = [float(report["auc"]), float(report["baseline_auc"])]
    assert reported == pytest.approx(
        [compute_auc("score"), compute_auc("baseline")], abs=1e-3
    )


def test_fault_classifier_does_not_train_on_test_labels(spark, awkward_dir, tmp_path):
    tables = Deployment(spark, awkward_dir)
    held_out = tables.field_checks.where(F.dayofmonth("check_date") % 3 == 0)
    scored = faults.score_faults(
        tables.sensor_readings, held_out, str(tmp_path / "model")
    )
    assert scored.where("split = 'test'").count() > 0
    assert scored.where("NOT score <=> silent_share").count() == 0


def test_corrects_injected_drift_and_shifts_without_changing_healthy_probes(spark):
    rng = np.random.default_rng(5)
    days = np.arange(120)
    site_signal = (
        20
        + np.convolve(
            rng.exponential(6, 120) * (rng.random(120) < 0.15), 0.85 ** np.arange(30)
        )[:120]
    )
    injected_errors = {
        "WS-0": 0.06 * (days - 40).clip(min=0),
        "WS-1": -4.0 * (days >= 70),
    }
    rows = []
    for sensor_index in range(8):
        sensor = f"WS-{sensor_index}"
        true_vwc = (
            rng.uniform(-4, 4)
            + rng.uniform(0.85, 1.15) * site_signal
            + rng.normal(0, 0.2, 120)
        )
        measured = true_vwc + injected_errors.get(sensor, 0)
        observed_days = days[rng.random(120) < 0.9]
        site_id = 2 if sensor_index == 7 else 1
        for n in observed_days.tolist():
            rows.append(
                (
                    site_id,
                    sensor,
                    1,
                    day("03-01") + timedelta(n),
                    float(measured[n]),
                    True,
                    float(true_vwc[n]),
                )
            )
    schema = "site_id bigint, sensor string, depth int, date date, vwc double, comparable boolean, true_vwc double"
    probe_days = spark.createDataFrame(rows, schema)

    result = to_pandas(drift.correct_drift(probe_days)).merge(to_pandas(probe_days))
    assert len(result) == len(rows)
    detected = result.groupby("sensor")[["drift", "shift"]].any()
    assert (
        list(detected.index[detected["drift"]]),
        list(detected.index[detected["shift"]]),
    ) == (["WS-0"], ["WS-1"])
    assert (result["corrected"] - result["true_vwc"]).abs().max() < 0.4


def test_drift_correction_preserves_every_probe_day(spark, any_dir):
    result = to_pandas(models.probe_drift_correction(spark, any_dir))
    assert not result.duplicated(["sensor", "depth", "date"]).any()
    assert (result["depth"] == 1).sum() == run_sql(DAILY_SHALLOW_VWC, any_dir).num_rows
    shallow = result[result["depth"] == 1].merge(
        run_sql(DAILY_SHALLOW_VWC, any_dir).to_pandas(), on=["sensor", "date"]
    )
    np.testing.assert_allclose(
        shallow["corrected"] + shallow["drift"] + shallow["shift"], shallow["vwc_y"]
    )


def test_drift_correction_reduces_error_against_soil_cores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    cores_sql = "SELECT sensor, depth, sample_date AS date, vwc AS core FROM soil_samples WHERE vwc > 0 AND vwc <= 100"
    matched = to_pandas(models.probe_drift_correction(spark, data_dir)).merge(
        run_sql(cores_sql, data_dir).to_pandas()
    )
    changed = matched[matched["corrected"] != matched["vwc"]]
    mae_before, mae_after = (
        (changed[column] - changed["core"]).abs().mean()
        for column in ("vwc", "corrected")
    )
    assert len(changed) > 20
    assert mae_after < 0.5 * mae_before
