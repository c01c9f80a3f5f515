import random

from airstrata import schemas
from airstrata.quality import feed, loads, sensors, spikes
from tests.building import (
    NAN,
    at,
    documents,
    make_df,
    payload,
    raw,
    make_reading,
    store,
    tuples,
)


def test_spike_detection_matches_brute_force(spark):
    rng = random.Random(1)
    offsets = [0, 299, 300, 301, 900, 1799, 1800, 1801]
    rows = []
    for centre in range(0, 500_000, 3001):
        context_offsets = [
            rng.choice([-1, 1]) * rng.choice(offsets) for _ in range(rng.randrange(6))
        ]
        for offset, pm2_5 in [
            (0, rng.choice([35.0, 36.0, 160.0])),
            *(
                (offset, rng.choice([0.0, 9.0, 9.1, 40.0]))
                for offset in context_offsets
            ),
        ]:
            rows.append(
                (len(rows) + 1, 1 + (rng.random() < 0.1), centre + offset, pm2_5)
            )
    expected = []
    for record_id, sensor, second, pm2_5 in rows:
        context = [
            (other_second - second, value)
            for _, other_sensor, other_second, value in rows
            if other_sensor == sensor and 300 <= abs(other_second - second) <= 1800
        ]
        if pm2_5 > 35 and context and min(context)[0] < 0 < max(context)[0]:
            context_max = max(value for _, value in context)
            expected += (
                [(record_id, context_max, len(context))]
                if pm2_5 >= 4 * context_max
                else []
            )
    spikes_df = spikes.find_spikes(
        raw(
            spark,
            [
                make_reading(n, at(0, second), sensor_index=sensor, pm2_5=pm2_5)
                for n, sensor, second, pm2_5 in rows
            ],
        )
    )
    assert len(expected) > 10
    assert tuples(spikes_df, "record_id", "context_max", "context_rows") == expected


def test_outage_requires_gap_longer_than_threshold(spark):
    rows = [
        make_reading(n, at(0, second), confidence=0)
        for n, second in enumerate([0, 0, 1800, 3601, 3602], 1)
    ]
    rows += [
        make_reading(6, at(0, 3603), sensor_index=2),
        make_reading(7, at(0, 5403), sensor_index=None),
    ]
    assert tuples(sensors.find_outages(raw(spark, rows))) == [
        (1, at(0, 1800), at(0, 3601), 1801),
        (1, at(0, 3602), None, 1801),
    ]


def test_stuck_run_requires_six_readings_and_one_hour(spark):
    minutes_by_sensor = {
        1: [0, 0, 10, 20, 30, 60],
        2: [0, 10, 20, 30, 40, 59],
        3: [0, 30, 60, 90, 120],
    }
    rows = [
        make_reading(10 * sensor + n, at(minute), sensor_index=sensor)
        for sensor, minutes in minutes_by_sensor.items()
        for n, minute in enumerate(minutes)
    ]
    assert tuples(sensors.report_stuck_runs(raw(spark, rows))) == [
        (1, at(0), at(60), 6, 10.5, 9.5)
    ]


def test_reverting_to_earlier_name_creates_new_version(spark):
    rows = [
        make_reading(1, at(0), name="a"),
        make_reading(2, at(0), name="A"),
        make_reading(4, at(5), name="a"),
        make_reading(3, at(9), name="a"),
    ]
    history_df = sensors.build_attribute_history(raw(spark, rows))
    assert tuples(
        history_df, "version_no", "name", "valid_from", "valid_to", "readings"
    ) == [
        (1, "a", at(0), at(0), 1),
        (2, "A", at(0), at(5), 1),
        (3, "a", at(5), None, 2),
    ]


def test_deduplication_is_null_safe_and_nan_safe(spark):
    null_and_nan_fields = {"name": None, "pm2_5": NAN}
    rows = [
        make_reading(2, **null_and_nan_fields, load_ts=at(1)),
        make_reading(1, **null_and_nan_fields, load_ts=at(2)),
        make_reading(3, **null_and_nan_fields, load_ts=at(3)),
        make_reading(4, **null_and_nan_fields, humidity=0),
    ]
    deduplicated_rows = tuples(
        loads.distinct_readings(raw(spark, rows)),
        "record_id",
        "load_ts",
        "copies",
        "last_load_ts",
    )
    assert deduplicated_rows == [(1, at(2), 3, at(3)), (4, at(0), 1, at(0))]


def test_key_audit_reports_each_violation_once_per_key(spark):
    valid_store = store(spark, [make_reading(1)])
    orphan_store = store(spark, [make_reading(2, sensor_index=8)])
    invalid_store = valid_store._replace(
        records=valid_store.records.union(orphan_store.records).union(
            orphan_store.records
        ),
        particles=valid_store.particles.union(
            store(spark, [make_reading(3)]).particles
        ),
        locations=valid_store.locations.union(valid_store.locations).union(
            orphan_store.locations
        ),
    )
    assert tuples(loads.find_key_violations(invalid_store)) == [
        ("dds_locations", "no_sensor", 8),
        ("dds_locations", "repeated_key", 1),
        ("dds_particles", "no_record", 3),
        *(
            ("dds_records", violation, 2)
            for violation in ("no_particles", "no_sensor", "no_weather", "repeated_key")
        ),
    ]


def test_load_log_includes_empty_and_fully_rejected_windows(spark):
    log_df = loads.summarize_window_loads(
        raw(spark, [make_reading(1, at(29)), make_reading(2, at(60), confidence=0)])
    )
    assert [row[2:] for row in tuples(log_df)] == [
        (1, 1, 0, "success"),
        (0, 0, 0, "no_data"),
        (1, 0, 1, "no_data"),
    ]
    assert loads.summarize_window_loads(raw(spark, [])).isEmpty()


def test_document_is_late_when_fetched_at_or_after_window_end(spark):
    documents_df = documents(
        spark, {"late": payload(at(29)), "ahead": payload(at(45))}, fetched_at=at(30)
    )
    assert tuples(feed.summarize_late_documents(documents_df)) == [
        (at(0), 1, 1, 1, 60),
        (at(30), 1, 0, 0, -900),
    ]


def test_sensor_is_classified_gone_when_most_requests_return_404_and_none_succeed(
    spark,
):
    statuses_by_sensor = {
        1: [404, 404, 500],
        2: [404, None],
        3: [404, 404, 200],
        5: [200],
    }
    responses = [
        (0, at(0), sensor, status, None, "{}")
        for sensor, statuses in statuses_by_sensor.items()
        for status in statuses
    ]
    poll_list_df = make_df(spark, schemas.POLL_LIST, [(1,), (1,), (2,), (3,), (4,)])
    classified_df = feed.classify_poll_list(
        poll_list_df, make_df(spark, schemas.RESPONSES, responses)
    )
    assert tuples(classified_df, "sensor_index", "requests", "verdict") == [
        (1, 3, "gone"),
        (2, 2, "failing"),
        (3, 3, "alive"),
        (4, 0, "never_polled"),
        (5, 1, "unlisted"),
    ]
