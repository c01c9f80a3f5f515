"""Query tests on a small sensor network with hand-calculated expected values.

PM2.5 values of 6, 12, 35.4, 35.5 and 55.4 map to AQI 25, 50, 100, 101 and 150. One degree of latitude is 111.195 km.
"""

from datetime import date

import pytest

from airstrata.registry import discover_queries
from tests.building import at, payload, make_reading, tuples, write_snapshot

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
ALPHA = ("XA", "North", "Alpha")
BETA = ("XA", "North", "Beta")
BETA_SENSOR_FIELDS = {"sensor_index": 2, "city": "Beta", "latitude": 10.3}
READINGS = [
    make_reading(1, at(0), pm2_5=6.0, pm2_5_a=8.0, pm2_5_b=4.0),
    make_reading(2, at(10), pm2_5=18.0, pm2_5_a=17.0, pm2_5_b=19.0),
    make_reading(3, at(30), pm2_5=55.4, pm2_5_a=50.0, pm2_5_b=54.0),
    make_reading(4, at(60), pm2_5=35.4),
    make_reading(5, at(0), pm2_5=35.5, **BETA_SENSOR_FIELDS),
    make_reading(6, at(30), pm2_5=6.0, **BETA_SENSOR_FIELDS),
]
PLACES = [
    (1, 10.1, 20.0, "Alpha", "North", "XA"),
    (2, 50.0, 20.0, "Gamma", "South", "XB"),
]

EXPECTED_ROWS = {
    "sensor_map": [
        (1, "Alpha", "North", "XA", 10.0, 20.0, at(60), 35.4, 100, "Moderate"),
        (2, "Beta", "North", "XA", 10.3, 20.0, at(30), 6.0, 25, "Good"),
    ],
    # Sensor 1's first window has channel means of 12.5 and 11.5, although the per-reading differences are 4 and 2.
    "channel_divergence": [(1, 3, 2.0, 4.0), (2, 2, 1.0, 1.0)],
    "exceedances_by_city": [(*ALPHA, 2, 4, 0.5), (*BETA, 1, 2, 0.5)],
    "city_aqi_trend": [
        (*ALPHA, at(-30), 50.0, 1, 1),
        (*ALPHA, at(30), 125.0, 2, 1),
        (*BETA, at(-30), 101.0, 1, 1),
        (*BETA, at(30), 25.0, 1, 1),
    ],
    "city_rank_changes": [
        (*ALPHA, JANUARY, 50.0, 2, None, None),
        (*ALPHA, FEBRUARY, 125.0, 1, 2, 1),
        (*BETA, JANUARY, 101.0, 1, None, None),
        (*BETA, FEBRUARY, 25.0, 2, 1, -1),
    ],
    # At 20 degrees east, the local solar hour is UTC+1.
    "city_hourly_profile": [
        (*ALPHA, 0, 1, 50.0, 50.0),
        (*ALPHA, 1, 2, 125.0, 125.0),
        (*BETA, 0, 1, 101.0, 101.0),
        (*BETA, 1, 1, 25.0, 25.0),
    ],
    "aqi_map_cells": [
        (15, 40, 80, JANUARY, 1, 1, 50.0, 50),
        (15, 40, 80, FEBRUARY, 1, 2, 125.0, 150),
        (15, 41, 80, JANUARY, 1, 1, 101.0, 101),
        (15, 41, 80, FEBRUARY, 1, 1, 25.0, 25),
        (60, 10, 20, JANUARY, 2, 2, 75.5, 101),
        (60, 10, 20, FEBRUARY, 2, 3, 275 / 3, 150),
        (240, 2, 5, JANUARY, 2, 2, 75.5, 101),
        (240, 2, 5, FEBRUARY, 2, 3, 275 / 3, 150),
    ],
    # Sensor 1 is half as far from the place as sensor 2, so its inverse-square distance weight is four times as large.
    "estimate_place_aqi": [
        (1, JANUARY, 2, 11.1195, (4 * 50 + 101) / 5),
        (1, FEBRUARY, 2, 11.1195, (4 * 125 + 25) / 5),
    ],
    "dominant_sensors": [(1, 4, 6), (2, 2, 6)],
}


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, readings=READINGS, *columns, options=(), **tables):
        snapshot_dir = write_snapshot(
            tmp_path, readings, **{"places": PLACES, **tables}
        )
        return tuples(discover_queries()[name](spark, snapshot_dir, *options), *columns)

    return run_query


def about(rows):
    return [
        tuple(
            pytest.approx(value, rel=1e-5) if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows_for_two_sensors(result, name):
    assert result(name) == about(EXPECTED_ROWS[name])


def test_new_sensor_uses_first_confidence_and_last_position_in_first_window(result):
    response_values = [(0, 5, 1, 70, 30.0), (0, 5, 2, 80, 50.0), (10, 35, 1, 90, 10.0)]
    responses = [
        (
            response_id,
            at(poll_minute),
            requested_sensor,
            200,
            None,
            payload(
                at(reading_minute), {"confidence": confidence, "latitude": latitude}
            ),
        )
        for response_id, (
            poll_minute,
            reading_minute,
            requested_sensor,
            confidence,
            latitude,
        ) in enumerate(reversed(response_values))
    ]
    columns = ("window_start", "measurements", "confidence_avg", "latitude", "city")
    rows = result(
        "poll_to_mart", [], *columns, api_responses=responses, poll_list=[(1,), (2,)]
    )
    assert rows == [(at(0), 2, 70.0, 50.0, "Gamma"), (at(30), 1, 70.0, 50.0, "Gamma")]


def test_moved_sensors_uses_latest_valid_reading(result):
    jittered_reading = make_reading(9, sensor_index=2, latitude=10.305)
    new_readings = [
        make_reading(7, at(70), latitude=49.0),
        make_reading(8, at(80), confidence=0),
        jittered_reading,
    ]
    assert result("moved_sensors", raw_readings=new_readings) == about(
        [(1, 49.0, 20.0, 39 * 111.195, "Alpha", 2, "Gamma")]
    )


def test_health_scorecard_and_reject_rates_for_single_day(result):
    rows = [
        make_reading(1, at(0), data_time_stamp=at(-10)),
        make_reading(
            2, at(1), data_time_stamp=at(-10), confidence=30, channel_flags=None
        ),
        make_reading(3, at(10), confidence=101, channel_flags=2),
        make_reading(4, at(10), sensor_index=0, confidence=None),
    ]
    assert result("sensor_health_scorecard", rows) == [
        (1, JANUARY, 3, 1, 2 / 144, 1, 1, 60.0)
    ]
    assert result("reject_rates_by_rule", rows) == [
        (JANUARY, "channel_flags", 1, 1, 0, 1, 0.25),
        (JANUARY, "confidence", 3, 1, 1, 1, 0.75),
        (JANUARY, "sensor_index", 1, 0, 0, 0, 0.25),
    ]


def test_reconciliation_assigns_first_matching_outcome_to_each_raw_row(result):
    stored_rows = [make_reading(record_id) for record_id in (1, 2, 3, 4)]
    overrides = {2: {"humidity": 41}, 3: {"confidence": 0}, 6: {"confidence": 0}}
    raw_rows = [
        make_reading(record_id, **overrides.get(record_id, {}))
        for record_id in range(1, 7)
    ]
    outcomes = (
        "differs",
        "incomplete",
        "matches",
        "pending",
        "rejected",
        "stored_but_invalid",
    )
    rows = result(
        "reconcile_raw_and_store",
        stored_rows,
        raw_readings=raw_rows,
        dds_weather=stored_rows[:3],
    )
    assert rows == [(at(0), outcome, 1) for outcome in outcomes]


def test_each_screening_stage_filters_output_of_previous_stage(result):
    flatline_readings = [
        make_reading(10 + step, at(30 + 12 * step)) for step in range(6)
    ]
    levels = [6.0, 72.0, 18.0]
    varying_readings = [
        make_reading(20 + step, at(200 + 10 * step), pm2_5=level, pm2_5_a=level)
        for step, level in enumerate(levels)
    ]
    rows = [
        *flatline_readings,
        *varying_readings,
        make_reading(1, at(45), confidence=0, pm2_5_a=1.0),
        {**varying_readings[0], "record_id": 30},
    ]
    assert result("publish_screened_readings", rows) == [
        (1, FEBRUARY, 1, 1, 6, 1, 2, 12.0, 50, 0)
    ]


def test_raw_scan_is_start_inclusive_and_end_exclusive(result):
    assert result(
        "scan_raw_by_time", READINGS, "record_id", options=(at(10), at(60))
    ) == [(2,), (3,), (6,)]


def test_humidity_correction_matches_formula(result):
    rows = result(
        "humidity_corrected_aqi", [make_reading()], "corrected_pm2_5", "corrected_aqi"
    )
    assert rows == about([(0.524 * 10 - 0.0862 * 40 + 5.75, 31)])


def test_city_limit_days_requires_75_percent_window_coverage(result):
    days = [(36, 36.0), (36, 35.0), (35, 400.0)]
    rows = [
        make_reading(
            100 * day + window + 1, at(30 + 1440 * day + 30 * window), pm2_5=level
        )
        for day, (window_count, level) in enumerate(days)
        for window in range(window_count)
    ]
    assert result("city_limit_days", rows) == [(*ALPHA, 2, 1, 36.0)]


def test_document_funnel_counts_each_document_once(result):
    payloads = [
        payload(),
        payload(),
        payload(fields={"confidence": 0}),
        payload(sensor=None),
    ]
    documents = [(str(doc_id), text, at(1)) for doc_id, text in enumerate(payloads)]
    columns = ("documents", "malformed", "rejected", "valid")
    assert result("document_funnel", [], *columns, sensor_docs=documents) == [
        (4, 1, 1, 2)
    ]


def test_outdated_place_labels_returns_only_gazetteer_mismatches(result):
    assert result(
        "outdated_place_labels", READINGS, "sensor_index", "stored_city", "city"
    ) == [(2, "Beta", "Alpha")]
