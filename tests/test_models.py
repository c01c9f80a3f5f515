import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from airstrata.functions.clock import timestamp_literal
from airstrata.models import (
    anomalies,
    calibration,
    faults,
    forecasts,
    profiles,
    queries,
    weather,
)
from airstrata.registry import load_expected_sql
from airstrata.schemas import CITY_KEY, MART_KEY
from airstrata.sources.snapshot import Snapshot
from tests.building import (
    NAN,
    at,
    collect_dicts,
    mart,
    make_mart_row,
    raw,
    make_reading,
    tuples,
    write_snapshot,
)
from tests.comparing import assert_same_rows, run_sql

CUTOFF = "2026-07-01T00:00Z"


@pytest.fixture(scope="module")
def cyclic(spark, tmp_path_factory):
    """Build a five-day snapshot with a noisy daily cycle.

    It includes gaps, multiple readings per window, zeros, null and empty city names, a single-sensor city,
    an indoor sensor and a new sensor.
    """
    rng = np.random.default_rng(3)
    overrides = {
        1: {"city": None},
        2: {"city": ""},
        3: {"city": "Lone"},
        4: {"location_type": 1},
    }
    rows = []
    for sensor in range(1, 11):
        for window in range(238 if sensor == 10 else 0, 240):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 3])):
                level = (0.7 + sensor / 15) * np.exp(
                    3 + np.sin(window * np.pi / 24) + rng.normal(0, 0.05)
                )
                values = {
                    "pm2_5": level * (rng.random() > 0.002),
                    "pressure": rng.normal(1000, 5),
                }
                values |= {
                    "humidity": int(rng.integers(101)),
                    "temperature": int(rng.integers(-76, 177)),
                }
                rows.append(
                    make_reading(
                        len(rows) + 1,
                        at(30 * window),
                        sensor_index=sensor,
                        **values,
                        **overrides.get(sensor, {}),
                    )
                )
    return Snapshot(spark, write_snapshot(tmp_path_factory.mktemp("cyclic"), rows))


@pytest.fixture(params=["cyclic", "snapshot"])
def any_snapshot(request):
    return request.getfixturevalue(request.param)


def load_scored_windows(snapshot) -> pd.DataFrame:
    return run_sql(load_expected_sql("scored_windows"), snapshot.folder).to_pandas()


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    predictions = predictions.dropna(subset="label")
    positives = (predictions["label"] == 1).sum()
    negatives = (predictions["label"] == 0).sum()
    return (
        predictions["probability"].rank()[predictions["label"] == 1].mean()
        - (positives + 1) / 2
    ) / negatives


def test_weather_regression_matches_numpy_least_squares(spark, any_snapshot):
    windows = load_scored_windows(any_snapshot)
    design_matrix = np.column_stack(
        [
            np.ones(len(windows)),
            windows[["humidity_avg", "temperature_avg", "pressure_avg"]],
        ]
    )
    coefficients, (residual_ss,), _, _ = np.linalg.lstsq(design_matrix, windows["aqi"])
    expected = (
        len(windows),
        *coefficients,
        np.sqrt(residual_ss / len(windows)),
        1 - residual_ss / len(windows) / windows["aqi"].var(ddof=0),
    )
    assert tuples(queries.fit_aqi_weather_model(spark, any_snapshot.folder)) == [
        pytest.approx(expected, rel=1e-8)
    ]


def test_weather_regression_returns_null_when_undefined(spark):
    def fit(feature_rows):
        feature_cols = ("humidity_avg", "temperature_avg", "pressure_avg")
        return tuples(
            weather.fit_weather_regression(
                mart(
                    spark,
                    [
                        make_mart_row(1, n, aqi=7, **dict(zip(feature_cols, row)))
                        for n, row in enumerate(feature_rows)
                    ],
                )
            )
        )

    assert fit([]) == [(0, *[None] * 6)]
    assert fit([(n, n * n, 1000 + 0.1 * n - 0.3 * n * n) for n in range(9)]) == [
        (9, *[None] * 6)
    ]
    assert fit([(n, n * n, n**3) for n in range(9)]) == [
        (9, 7.0, 0.0, 0.0, 0.0, 0.0, None)
    ]


def test_channel_regression_handles_constant_channels(spark):
    channel_fns = {
        1: lambda n: (n, 2 * n + 1),
        2: lambda n: (0.1, n),
        3: lambda n: (n, 4),
    }
    rows = [
        make_reading(
            sensor_index=sensor, pm2_5_a=channel_fn(n)[0], pm2_5_b=channel_fn(n)[1]
        )
        for sensor, channel_fn in channel_fns.items()
        for n in range(10)
    ]
    assert tuples(
        calibration.fit_channel_regressions(
            raw(spark, [*rows, make_reading(pm2_5_a=NAN), make_reading(sensor_index=4)])
        )
    ) == [
        pytest.approx((1, 10, 2, 1, 1)),
        (2, 10, None, None, None),
        (3, 10, 0, 4, None),
    ]


def test_sensor_bias_matches_pandas_reference(spark, any_snapshot):
    windows = load_scored_windows(any_snapshot).query("location_type == 0")
    windows = windows.assign(cell=windows.groupby([*CITY_KEY, "window_no"]).ngroup())
    windows = windows[windows.duplicated("cell", keep=False)]
    y, bias = np.log1p(windows["pm2_5_avg"]), 0
    for _ in range(10):
        level = (y - bias).groupby(windows["cell"]).transform("mean")
        bias = (y - level).groupby(windows["sensor_index"]).transform("mean")
    expected = (
        np.exp(bias)
        .groupby(windows["sensor_index"])
        .agg(["size", "first"])
        .reset_index()
    )
    np.testing.assert_allclose(
        tuples(queries.sensor_bias(spark, any_snapshot.folder)), expected, rtol=1e-10
    )


def test_forecast_beats_persistence_baseline(large_snapshot, tmp_path):
    result = forecasts.forecast_concentration(
        large_snapshot.mart(), CUTOFF, str(tmp_path / "model")
    )
    predictions = result.rows.toArrow().to_pandas()
    windows = load_scored_windows(large_snapshot)
    targets = windows.assign(
        window_start=windows["window_start"] - pd.Timedelta(hours=2)
    )
    assert len(predictions) == (windows["window_start"] >= CUTOFF).sum()
    np.testing.assert_allclose(
        predictions["actual_pm2_5"],
        predictions.merge(targets, "left", list(MART_KEY))["pm2_5_avg"],
    )
    assert predictions["forecast_pm2_5"].between(0, 500).all()
    model_mae, baseline_mae = (
        (predictions[column] - predictions["actual_pm2_5"]).abs().mean()
        for column in ("forecast_pm2_5", "current_pm2_5")
    )
    assert result.metrics == pytest.approx(
        {"model_error": model_mae, "baseline_error": baseline_mae}
    )
    assert model_mae < baseline_mae


def test_forecast_learns_daily_cycle_and_scores_new_sensor(spark, cyclic):
    predictions = (
        queries.forecast_pm25(spark, cyclic.folder, cutoff=at(30 * 192))
        .toArrow()
        .to_pandas()
    )
    mae = (
        predictions[["forecast_pm2_5", "current_pm2_5"]]
        .sub(predictions["actual_pm2_5"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast_pm2_5"] < 0.5 * mae["current_pm2_5"]
    assert (
        10 in set(predictions["sensor_index"])
        and predictions["forecast_pm2_5"].between(0, 500).all()
    )


def test_predicts_exceedances_in_daily_cycle(spark, cyclic):
    assert (
        compute_roc_auc(
            queries.predict_exceedance(spark, cyclic.folder, cutoff=at(30 * 192))
            .toArrow()
            .to_pandas()
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "model",
    [
        queries.forecast_pm25,
        queries.predict_exceedance,
        queries.classify_channel_faults,
    ],
)
def test_empty_training_set_raises_unless_scoring_set_is_empty(
    spark, cyclic, tmp_path, model
):
    with pytest.raises(ValueError, match="no rows to train on"):
        model(spark, cyclic.folder, cutoff=at(0))
    assert model(spark, write_snapshot(tmp_path, [])).collect() == []


def test_detects_drift_in_either_channel(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = []
    for i, (level, flags) in enumerate(
        zip(rng.uniform(5, 100, 600), rng.choice([0, 0, 0, 1, 2], 600).tolist()), 1
    ):
        a, b = (
            level
            * rng.normal(1, 0.03)
            * (rng.choice([0.0, 2.0]) if flags == channel else 1)
            for channel in (1, 2)
        )
        rows.append(
            make_reading(
                i,
                at(i),
                channel_flags=flags,
                pm2_5_a=a,
                pm2_5_b=b,
                humidity=[40, None, 255][i % 3],
            )
        )
    rows += [
        make_reading(601, at(601), channel_flags=4),
        make_reading(602, at(602), pm2_5_b=NAN),
    ]
    snapshot_dir = write_snapshot(tmp_path, rows)
    predictions = (
        queries.classify_channel_faults(spark, snapshot_dir, cutoff=at(401))
        .toArrow()
        .to_pandas()
    )
    assert sorted(predictions["record_id"]) == list(range(401, 601))
    assert compute_roc_auc(predictions) > 0.99


def test_forecast_does_not_leak_future_windows(snapshot, tmp_path):
    is_up_to_cutoff = col("window_start") <= timestamp_literal(CUTOFF)
    full_df, truncated_df = (
        forecasts.forecast_concentration(mart_df, CUTOFF, str(tmp_path / name))
        .rows.where(is_up_to_cutoff)
        .drop("actual_pm2_5")
        for name, mart_df in {
            "whole": snapshot.mart(),
            "cut": snapshot.mart().where(is_up_to_cutoff),
        }.items()
    )
    assert not truncated_df.isEmpty()
    assert_same_rows(full_df, truncated_df)


def test_predicts_exceedances_on_held_out_windows(large_snapshot, tmp_path):
    result = forecasts.forecast_exceedance(
        large_snapshot.mart(), CUTOFF, str(tmp_path / "model")
    )
    predictions = result.rows.toArrow().to_pandas()
    labels_sql = f"""
        WITH mart AS ({load_expected_sql("scored_windows")})
        SELECT m.sensor_index, m.window_start, (max(n.exceed_35_cnt) > 0)::INTEGER AS label
        FROM mart m LEFT JOIN mart n ON n.sensor_index = m.sensor_index AND n.window_no - m.window_no BETWEEN 1 AND 4
        WHERE m.utc_date >= '2026-07-01' GROUP BY ALL
    """
    assert_same_rows(
        result.rows.drop("probability"), run_sql(labels_sql, large_snapshot.folder)
    )
    assert predictions["probability"].between(0, 1).all()
    assert compute_roc_auc(predictions) >= 0.8
    assert result.metrics["area_under_roc"] == pytest.approx(
        compute_roc_auc(predictions), abs=0.01
    )


def test_detects_channel_faults_on_held_out_readings(large_snapshot, tmp_path):
    result = faults.detect_faults(
        large_snapshot.raw(), "2026-07-02T00:00Z", str(tmp_path / "model")
    )
    predictions = result.rows.toArrow().to_pandas()
    assert predictions["probability"].between(0, 1).all()
    assert compute_roc_auc(predictions) >= 0.9
    assert list((tmp_path / "model" / "metrics").glob("*.json"))


def test_fault_detection_handles_invalid_weather_and_single_class(spark, tmp_path):
    rows = [
        make_reading(1),
        make_reading(2, pm2_5_a=0.0),
        make_reading(3, at(30), humidity=None, temperature=2**31 - 1, pressure=NAN),
    ]
    result = faults.detect_faults(raw(spark, rows), at(30), str(tmp_path / "model"))
    assert tuples(result.rows) == [(3, 0, 0.0)]
    assert result.metrics == {"area_under_roc": None}


def test_daily_profile_clusters_are_compact_and_deterministic(large_snapshot):
    windows = load_scored_windows(large_snapshot)
    log_pm2_5 = np.log1p(windows["pm2_5_avg"])
    daily_profiles = (
        log_pm2_5.groupby([windows["sensor_index"], windows["solar_hour"]])
        .mean()
        .unstack()
        .dropna()
    )
    daily_profiles = daily_profiles.sub(daily_profiles.mean(axis=1), axis=0)
    clusters = profiles.cluster_profiles(large_snapshot.mart())
    members = (
        clusters.members.toArrow().to_pandas().set_index("sensor_index").sort_index()
    )
    centroids = daily_profiles.groupby(members["cluster_id"]).mean()
    distances = np.linalg.norm(
        daily_profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(members.index) == list(daily_profiles.index) and list(
        centroids.index
    ) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        [row[-1] for row in tuples(clusters.means)], centroids, atol=1e-9
    )
    np.testing.assert_allclose(
        members["distance"], distances[np.arange(len(members)), members["cluster_id"]]
    )
    assert (distances.argmin(axis=1) == members["cluster_id"]).mean() >= 0.98
    assert (members["distance"] ** 2).sum() <= 0.75 * (
        (daily_profiles - daily_profiles.mean()) ** 2
    ).to_numpy().sum()
    assert_same_rows(
        profiles.cluster_profiles(large_snapshot.mart().repartition(5)).members,
        clusters.members,
    )


@pytest.mark.parametrize("shapes", [0, 1, 4])
def test_cluster_count_is_limited_by_distinct_profiles(spark, shapes):
    peak_hours = [*range(shapes), *[0] * 10 * shapes]
    rows = [
        make_mart_row(sensor, 2 * hour, pm2_5_avg=9.0 * (hour == peak_hour))
        for sensor, peak_hour in enumerate(peak_hours)
        for hour in range(24)
    ]
    members = collect_dicts(
        profiles.cluster_profiles(mart(spark, [*rows, make_mart_row(99, 0)])).members
    )
    assert len(members) == len(peak_hours)
    assert {member["cluster_id"] for member in members} == set(range(shapes))


def test_unsupervised_queries_cover_snapshot(spark, cyclic):
    members = tuples(
        queries.cluster_daily_profiles(spark, cyclic.folder),
        "sensor_index",
        "cluster_id",
    )
    assert [sensor for sensor, _ in members] == list(range(1, 10))
    assert {cluster for _, cluster in members} == {0, 1, 2, 3}
    sensor_days = tuples(
        queries.score_sensor_anomalies(spark, cyclic.folder),
        "anomaly_rank",
        "anomaly_score",
        "readings",
    )
    _, scores, reading_counts = zip(*sensor_days)
    assert (
        list(scores) == sorted(scores, reverse=True)
        and sum(reading_counts) == cyclic.raw().count()
    )


def test_injected_anomalies_rank_first_with_correct_top_feature(spark):
    rng = np.random.default_rng(1)
    injected_anomalies = {7: {"pm2_5_b": 300.0}, 8: {"temperature": 170}}
    rows = []
    for sensor in range(1, 101):
        for minute in range(12):
            level = rng.uniform(5, 15)
            baseline = {
                "pm2_5": level,
                "pm2_5_a": level,
                "pm2_5_b": level + rng.random(),
                "temperature": int(rng.integers(60, 80)),
            }
            rows.append(
                make_reading(
                    1,
                    at(minute),
                    sensor_index=sensor,
                    **{**baseline, **injected_anomalies.get(sensor, {})},
                )
            )
    rows += [
        make_reading(sensor_index=9, pressure=float("inf"), pm10_0=float("inf")),
        make_reading(sensor_index=None),
    ]
    ranked = tuples(
        anomalies.rank_anomalous_days(raw(spark, rows)),
        "anomaly_rank",
        "sensor_index",
        "main_trait",
        "anomaly_score",
    )
    assert [row[0] for row in ranked] == list(range(1, 101))
    assert {row[1:3] for row in ranked[:2]} == {
        (7, "channel_gap"),
        (8, "temperature_level"),
    }
    assert np.isfinite([row[3] for row in ranked]).all()
