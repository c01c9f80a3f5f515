import numpy as np
import pytest

from airstrata import schemas
from airstrata.analytics import dashboards, queries, regions, sketches, timelines
from airstrata.functions.aqi import EPA_2024
from airstrata.operators.mart import scored_windows
from airstrata.registry import load_expected_sql
from tests.building import (
    at,
    collect_dicts,
    make_df,
    mart,
    make_mart_row,
    make_reading,
    store,
    tuples,
    write_snapshot,
)
from tests.comparing import run_sql


def test_empty_mart_returns_one_row_for_global_aggregates(spark):
    assert tuples(dashboards.network_totals(mart(spark, []))) == [(None, 0, 0)]
    assert tuples(dashboards.humidity_correlation(mart(spark, []))) == [(0, None)]
    assert tuples(regions.rollup_regions(mart(spark, [])), "geo_level", "sensors") == [
        ("network", 0)
    ]
    assert dashboards.rank_cities(mart(spark, []), worst_first=True).isEmpty()
    assert dashboards.sensors_per_category(mart(spark, [])).isEmpty()


def test_correlation_is_null_for_constant_or_infinite_column(spark):
    rows = [
        make_mart_row(
            1,
            0,
            aqi=1,
            humidity_avg=0.1 + 0.2,
            temperature_avg=5.0,
            pressure_avg=float("inf"),
        ),
        make_mart_row(1, 1, aqi=2, humidity_avg=0.3, temperature_avg=3.0),
    ]
    assert tuples(regions.weather_correlations(mart(spark, rows)))[0][-3:] == (
        None,
        -1.0,
        None,
    )


def test_city_rankings_break_ties_by_code_point(spark):
    mart_df = mart(
        spark,
        [
            make_mart_row(n, 0, city=city, aqi=aqi)
            for n, (city, aqi) in enumerate({"a": 5, "Z": 5, "": 5, "m": 9}.items())
        ],
    )
    assert tuples(dashboards.rank_cities(mart_df, True, k=3), "city_rank", "city") == [
        (1, "m"),
        (2, ""),
        (3, "Z"),
    ]
    assert tuples(dashboards.rank_cities(mart_df, False, k=3), "city_rank", "city") == [
        (1, ""),
        (2, "Z"),
        (3, "a"),
    ]


def test_daily_change_is_null_when_previous_day_is_missing(spark):
    mart_df = mart(
        spark,
        [
            make_mart_row(1, 48 * day, aqi=aqi)
            for day, aqi in ((0, 10), (1, 15), (3, 40))
        ],
    )
    assert tuples(regions.daily_country_trend(mart_df), "aqi_avg", "aqi_change") == [
        (10, None),
        (15, 5),
        (40, None),
    ]


def test_indoor_ratio_uses_paired_windows_and_handles_zero_denominator(spark):
    mart_df = mart(
        spark,
        [
            make_mart_row(1, 0, pm2_5_avg=0.0),
            make_mart_row(2, 0, pm2_5_avg=4.0),
            make_mart_row(1, 1, pm2_5_avg=99.0),
        ],
    )
    sensors_df = make_df(spark, schemas.SENSORS, [(1, "out", 0), (2, "in", 1)])
    assert tuples(regions.compare_indoor_outdoor(mart_df, sensors_df))[0][3:] == (
        1,
        4.0,
        0.0,
        None,
    )


def test_trailing_day_uses_time_range_and_weights_by_reading_count(spark):
    rows = [
        make_reading(1, at(0), pm2_5=30.0),
        make_reading(2, at(1), pm2_5=30.0),
        make_reading(3, at(47 * 30), pm2_5=0.0),
        make_reading(4, at(48 * 30), pm2_5=6.0),
    ]
    trailing_df = timelines.trailing_day(
        scored_windows(store(spark, rows)), min_windows=2
    )
    assert [row[2:] for row in tuples(trailing_df)] == [
        (1, 2, None, None),
        (2, 3, 20.0, 68),
        (2, 2, 3.0, 12),
    ]


def test_nowcast_weights_recent_hours_and_requires_two_of_last_three(spark):
    pm25_by_window = {1: 10.0, 3: 40.0, 9: 0.0}
    nowcast_df = timelines.compute_nowcast(
        mart(
            spark,
            [
                make_mart_row(1, window, pm2_5_avg=pm25)
                for window, pm25 in pm25_by_window.items()
            ],
        )
    )
    assert [row[2:] for row in tuples(nowcast_df)] == [
        (1, None, None),
        (2, 30.0, 89),
        (3, None, None),
    ]


def test_rescore_caps_aqi_above_highest_band(spark):
    windows_df = scored_windows(
        store(
            spark,
            [make_reading(1, at(0), pm2_5=10.0), make_reading(2, at(30), pm2_5=400.0)],
        )
    )
    assert [row[2:] for row in tuples(timelines.rescore(windows_df, EPA_2024))] == [
        (42, 53, True),
        (434, 500, False),
    ]


def test_episode_ends_when_window_is_missing_or_does_not_exceed_threshold(spark):
    aqi_by_window = {0: 150, 1: 180, 2: 180, 4: 101, 5: 100, 6: 101, 7: 101}
    episodes_df = timelines.detect_episodes(
        mart(
            spark,
            [
                make_mart_row(1, window, aqi=aqi)
                for window, aqi in aqi_by_window.items()
            ],
        )
    )
    assert tuples(episodes_df) == [
        (1, at(0), at(90), 3, 180, at(30), 3),
        (1, at(180), at(240), 2, 101, at(180), 2),
    ]


def test_interpolates_only_gaps_of_up_to_four_windows(spark):
    pm25_by_window = {0: 0.0, 5: 10.0, 11: 1.0, 10_000: 2.0}
    resampled_rows = tuples(
        timelines.resample_and_interpolate(
            mart(
                spark,
                [
                    make_mart_row(1, window, pm2_5_avg=pm25)
                    for window, pm25 in pm25_by_window.items()
                ],
            )
        )
    )
    assert [row[1] for row in resampled_rows] == [
        at(30 * window) for window in range(10_001)
    ]
    assert [row[2] for row in resampled_rows[:12]] == [
        0,
        2,
        4,
        6,
        8,
        10,
        *[None] * 5,
        1,
    ]
    assert [row[3] for row in resampled_rows[4:7]] == [
        "interpolated",
        "measured",
        "missing",
    ]


def test_active_sensor_estimates_are_within_five_percent(spark):
    records = [(n, n % 9000, at(30 * (n // 6000))) for n in range(12_000)]
    locations = [
        {"sensor_index": sensor, "country_code": "XA" if sensor % 3 else None}
        for sensor in range(9000)
    ]
    sketches_df = sketches.activity_sketches(
        make_df(spark, schemas.RECORDS, records),
        make_df(spark, schemas.LOCATIONS, locations),
    )
    estimates = tuples(sketches.merge_activity_sketches(sketches_df))
    assert len(estimates) == 9
    for country, day, record_count, active_sensors in estimates:
        sensors = [
            sensor
            for _, sensor, timestamp in records
            if country in (None, "XA" if sensor % 3 else "")
            and day in (None, timestamp.date())
        ]
        assert (record_count, active_sensors) == (
            len(sensors),
            pytest.approx(len(set(sensors)), rel=0.05),
        )


def test_stored_sketches_estimate_network_total(spark, snapshot):
    sql = """
        SELECT count(*) AS records, count(DISTINCT sensor_index) AS sensors
        FROM dds_records SEMI JOIN dds_locations USING (sensor_index)
    """
    [exact_counts] = run_sql(sql, snapshot.folder).to_pylist()
    grand_total = tuples(queries.approx_active_sensors(spark, snapshot.folder))[0]
    assert grand_total == (
        None,
        None,
        exact_counts["records"],
        pytest.approx(exact_counts["sensors"], rel=0.05),
    )


@pytest.fixture(params=["built", "recorded"])
def cities_folder(request, large_snapshot, tmp_path):
    """Return the folder of the recorded snapshot or a synthetic one.

    The synthetic snapshot has three cities: one long-tailed, one with a null name and a single reading, and one constant.
    """
    if request.param == "recorded":
        return large_snapshot.folder
    pm25_by_city = {
        "Tail": np.minimum(np.random.default_rng(1).lognormal(2, 1, 9000), 500),
        None: [7.0],
        "Flat": [0.0] * 50,
    }
    measurements = [
        (sensor, city, pm25)
        for sensor, city in enumerate(pm25_by_city, 1)
        for pm25 in pm25_by_city[city]
    ]
    rows = [
        make_reading(n, sensor_index=sensor, city=city, pm2_5=pm25)
        for n, (sensor, city, pm25) in enumerate(measurements, 1)
    ]
    return write_snapshot(tmp_path, rows)


def test_approx_percentiles_are_within_rank_error_bound(spark, cities_folder):
    records_by_city = (
        run_sql(load_expected_sql("joined_records"), cities_folder)
        .to_pandas()
        .groupby(list(schemas.CITY_KEY))
    )
    estimates = collect_dicts(queries.approx_pm25_percentiles(spark, cities_folder))
    assert len(estimates) == records_by_city.ngroups
    for row in estimates:
        values = np.sort(
            records_by_city.get_group(
                tuple(row[column] for column in schemas.CITY_KEY)
            )["pm2_5"]
        )
        assert row["measurements"] == len(values)
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1
            )


def test_stratified_sample_is_representative_of_each_category(spark, snapshot):
    strata = (
        run_sql(load_expected_sql("scored_windows"), snapshot.folder)
        .to_pandas()
        .groupby("aqi_category")
    )
    sample = queries.sample_humidity_aqi(spark, snapshot.folder).toArrow().to_pandas()
    assert not sample.duplicated(list(schemas.MART_KEY)).any()
    for category, stratum in strata:
        stratum_sample = sample[sample["aqi_category"] == category]
        assert len(stratum_sample) == min(500, len(stratum))
        assert stratum_sample["sample_weight"].sum() == pytest.approx(len(stratum))
        for column in ("humidity_avg", "aqi"):
            assert (
                abs(stratum_sample[column].mean() - stratum[column].mean())
                <= stratum[column].std(ddof=0) / 4 + 1e-9
            )


def test_stratified_sample_is_independent_of_row_order(spark):
    rows = [
        make_mart_row(sensor, window, aqi=60 * sensor)
        for sensor in range(3)
        for window in range(40)
    ]
    samples = [
        tuples(sketches.stratified_sample(mart(spark, ordered_rows), per_category=5))
        for ordered_rows in (rows, rows[::-1])
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 15
