"""Test streaming jobs on hand-built micro-batches with late, future-dated, duplicate and retried data."""

import random
from functools import partial
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from airstrata import schemas
from airstrata.plans.landing import land_documents
from airstrata.registry import load_expected_sql
from airstrata.session import session_settings
from airstrata.sources.replay import split_into_batches, replay
from airstrata.streaming import alerts, ingest, layers, monitors, queries, sessions
from tests.building import (
    at,
    documents,
    make_df,
    make_gazetteer,
    payload,
    raw,
    make_reading,
    store,
    tuples,
)
from tests.comparing import assert_same_rows, run_sql

FAR_FUTURE_TIMESTAMP = at(10**7)


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def twice(job, warehouse, **options):
    """Wrap a job so each micro-batch runs twice, simulating a crash between its writes and its checkpoint commit."""

    def start_query(*streams):
        job(warehouse, *streams, **options).awaitTermination()
        commits = Path(warehouse.root.path).glob("checkpoints/*/commits/[0-9]*")
        max(commits, key=lambda commit: int(commit.name)).unlink()
        return job(warehouse, *streams, **options)

    return start_query


def test_split_into_batches_yields_each_row_once_in_arrival_order(spark):
    raw_df = raw(spark, [make_reading(n, load_ts=at(n // 4)) for n in range(30)])
    batches = [
        tuples(batch_df, "record_id")
        for batch_df in split_into_batches(raw_df, "load_ts")
    ]
    assert len(batches) == 3 and sum(batches, []) == [(n,) for n in range(30)]


def test_poll_outcome_is_aggregated_across_batches(spark, warehouse):
    first_batch = [
        (1, at(0), 1, 200, None, "{}"),
        (2, at(0), 1, 429, None, None),
        (3, at(10), 1, 200, None, "{}"),
    ]
    second_batch = [(4, at(0), 2, 403, None, None), (5, at(10), 1, 200, None, "{}")]
    alerted_polls = []
    replay(
        twice(ingest.land_responses, warehouse, on_alert=alerted_polls.append),
        [
            make_df(spark, schemas.RESPONSES, rows)
            for rows in (first_batch, second_batch)
        ],
    )
    assert tuples(warehouse.table(ingest.POLL_OUTCOMES).read()) == [
        (at(0), 3, 1, 2, True, "forbidden"),
        (at(10), 2, 2, 0, False, None),
    ]
    assert {(poll.failed, poll.requests) for poll in alerted_polls} == {(2, 3)}


def test_each_document_is_routed_exactly_once_when_batch_is_retried(spark, warehouse):
    payloads = {
        "a": payload(),
        "b": payload(),
        "c": payload(fields={"humidity": 101, "name": ...}),
        "d": "[]",
    }
    replay(twice(ingest.route_documents, warehouse), [documents(spark, payloads)])
    assert tuples(ingest.read_document_routes(warehouse)) == [
        ("a", "valid", None, 1, at(0)),
        ("b", "valid", None, 1, at(0)),
        ("c", "rejected", "humidity,name", 1, at(0)),
        ("d", "malformed", "not_json_object", None, None),
    ]


def test_duplicate_document_is_dropped_years_later(spark, warehouse):
    first_df = documents(spark, {"a": payload(), "b": payload()})
    later_df = documents(
        spark, {"c": payload(), "d": payload() + " "}, fetched_at=FAR_FUTURE_TIMESTAMP
    )
    replay(partial(ingest.drop_repeated_documents, warehouse), [first_df, later_df])
    assert tuples(warehouse.table(ingest.DISTINCT_DOCUMENTS).read(), "doc_id") == [
        ("a",),
        ("d",),
    ]


def test_late_document_updates_its_window_and_redelivered_document_is_ignored(
    spark, warehouse
):
    first_batch = {"a": payload(at(0), {"pm2.5": 10}), "b": payload(at(30))}
    later_batch = {
        "a": first_batch["a"],
        "c": payload(at(1), {"pm2.5": 30, "latitude": 50, "confidence": 60}),
    }
    replay(
        partial(layers.follow_documents, warehouse, gazetteer=make_gazetteer(spark)),
        [
            documents(spark, first_batch),
            documents(spark, later_batch, FAR_FUTURE_TIMESTAMP),
        ],
    )
    assert tuples(
        warehouse.mart.read(),
        "window_start",
        "measurements",
        "pm2_5_avg",
        "city",
        "confidence_avg",
    ) == [
        (at(0), 2, 20.0, "Alpha", 90.0),
        (at(30), 1, 10.0, "Alpha", 90.0),
    ]


def test_stream_started_on_empty_landing_table_picks_up_new_documents(spark, warehouse):
    query = ingest.route_documents(
        warehouse, warehouse.landing.stream(), every="1 second"
    )
    try:
        query.processAllAvailable()
        land_documents(warehouse, documents(spark, {"a": payload()}))
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(ingest.read_document_routes(warehouse), "doc_id", "route") == [
        ("a", "valid")
    ]


def test_incremental_mart_matches_batch_mart(spark, snapshot):
    streamed_df = queries.incremental_refresh(spark, snapshot.folder)
    batch_df = spark.createDataFrame(
        run_sql(load_expected_sql("mart_of_documents"), snapshot.folder)
    )
    first_seen_columns = ["confidence_avg", *schemas.PLACE_LABELS, *schemas.POSITION]
    assert_same_rows(
        streamed_df.drop(*first_seen_columns), batch_df.drop(*first_seen_columns)
    )
    known_sensors_df = snapshot.table("dds_sensors").join(
        snapshot.table("dds_locations"), "sensor_index"
    )
    assert_same_rows(
        *(
            df.join(known_sensors_df, "sensor_index", "left_semi")
            for df in (streamed_df, batch_df)
        )
    )
    sensor_attributes_df = streamed_df.select(
        "sensor_index", *first_seen_columns
    ).distinct()
    assert (
        sensor_attributes_df.groupBy("sensor_index")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )


def test_duplicate_readings_are_upserted_once(spark, warehouse):
    warehouse.import_tables(**store(spark, [make_reading(1, humidity=1)])._asdict())
    rows = [
        make_reading(1, at(5), humidity=2),
        make_reading(2),
        make_reading(2),
        make_reading(3, confidence=0),
        make_reading(3, confidence=0),
    ]
    replay(
        twice(layers.follow_readings, warehouse, clock=lambda: at(99)),
        [raw(spark, rows)],
    )
    assert tuples(warehouse.weather.read(), "record_id", "humidity", "load_ts") == [
        (1, 2, at(0)),
        (2, 40, at(99)),
    ]
    assert tuples(warehouse.records.read(), "record_id", "time_stamp") == [
        (1, at(0)),
        (2, at(0)),
    ]
    assert tuples(warehouse.rejects.read(), "record_id") == [(3,)]


def test_facts_are_joined_when_one_stream_lags_by_hours(spark, warehouse):
    def make_batches(schema, *batches):
        return [
            make_df(
                spark,
                schema,
                [make_reading(n, load_ts=time) for n, time in batch.items()],
            )
            for batch in batches
        ]

    records = make_batches(
        schemas.RECORDS, {1: at(0), 2: at(0), 3: at(0)}, {4: at(500)}, {5: at(500)}
    )
    weather = make_batches(
        schemas.WEATHER,
        {1: at(-10), 2: at(0), 3: at(0), 4: at(500), 5: at(500), 6: at(900)},
    )
    particles = make_batches(
        schemas.PARTICLES,
        {},
        {7: at(10)},
        {1: at(10), 2: at(10, 1), 4: at(500)},
        {5: at(500)},
    )
    replay(partial(layers.reassemble_readings, warehouse), records, weather, particles)
    assert tuples(warehouse.table(layers.WHOLE_READINGS).read(), "record_id") == [
        (1,),
        (4,),
        (5,),
    ]


def test_pending_facts_are_buffered_outside_state_store_and_not_duplicated_on_retry(
    spark, warehouse
):
    def make_batches(schema, *batches):
        return [
            make_df(
                spark, schema, [make_reading(n, load_ts=at(100 * n)) for n in batch]
            )
            for batch in batches
        ]

    def start_query(*streams):
        query = twice(layers.reassemble_readings, warehouse)(*streams)
        query.awaitTermination()
        assert (
            sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 0
        )
        return query

    on_time_inputs = [
        make_batches(schema, [1, 2], [3])
        for schema in (schemas.RECORDS, schemas.WEATHER)
    ]
    replay(start_query, *on_time_inputs, make_batches(schemas.PARTICLES, [1], [2, 3]))
    assert tuples(warehouse.table(layers.WHOLE_READINGS).read(), "record_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert (
        tuples(warehouse.table(layers.PENDING_PARTS).read(), "record_id") == [(3,)] * 3
    )


def test_far_future_timestamp_does_not_close_open_windows(spark, warehouse):
    detail_store = store(spark, [make_reading()])
    batches = [
        documents(
            spark, {"a": payload(at(0)), "ahead": payload(FAR_FUTURE_TIMESTAMP)}, at(1)
        ),
        documents(spark, {"unknown": payload(at(1), {"sensor_index": 2})}, at(2)),
        documents(spark, {"b": payload(at(2))}, at(30, -1)).union(
            documents(spark, {"late": payload(at(3))}, at(30))
        ),
    ]
    replay(
        partial(
            monitors.aggregate_documents,
            warehouse,
            sensors=detail_store.sensors,
            locations=detail_store.locations,
        ),
        batches,
    )
    assert [
        count
        for _, count in tuples(warehouse.mart.read(), "window_start", "measurements")
    ] == [2, 1]


def test_city_windows_accept_late_readings_for_two_hours_then_expire(spark, warehouse):
    batches = [
        [
            make_reading(1, at(0), pm2_5=40.0),
            make_reading(2, FAR_FUTURE_TIMESTAMP, load_ts=at(0)),
        ],
        [make_reading(3, at(120, -1), sensor_index=2)],
        [
            make_reading(4, at(0), load_ts=at(120, -1), pm2_5=0.0),
            make_reading(5, at(0), load_ts=at(120)),
        ],
        [make_reading(6, at(1000), sensor_index=2)],
        [make_reading(7, at(1001), sensor_index=2)],
    ]
    started_queries = []

    def start_query(stream):
        started_queries.append(
            monitors.monitor_cities(
                warehouse, stream, store(spark, [make_reading()]).locations
            )
        )
        return started_queries[-1]

    replay(start_query, [raw(spark, rows) for rows in batches])
    windows = tuples(
        warehouse.table(monitors.CITY_WINDOWS).read(),
        "window_start",
        "measurements",
        "exceed_35_cnt",
        "aqi",
    )
    assert windows[:-6] == [(at(minute), 2, 1, 68) for minute in range(-50, 10, 10)]
    assert started_queries[-1].lastProgress.stateOperators[0].numRowsTotal == 6


def test_late_reading_is_counted_but_does_not_replace_latest(spark, warehouse):
    batches = [
        [make_reading(1, at(9), pm2_5=1.0), make_reading(2, at(9), pm2_5=20.0)],
        [make_reading(3, at(0)), make_reading(4, at(10), humidity=-1)],
    ]
    replay(
        twice(monitors.track_latest_readings, warehouse),
        [raw(spark, rows) for rows in batches],
    )
    assert tuples(
        warehouse.table(monitors.LATEST_READINGS).read(), "record_id", "aqi", "readings"
    ) == [(2, 68, 3)]


def test_late_reading_merges_two_sessions(spark, warehouse):
    batches = [
        [
            make_reading(1, at(0)),
            make_reading(2, at(60)),
            make_reading(3, FAR_FUTURE_TIMESTAMP, load_ts=at(60), sensor_index=2),
        ],
        [make_reading(4, at(90, 1))],
        [
            make_reading(5, at(30), load_ts=at(149), pm2_5=40.0),
            make_reading(6, at(600)),
        ],
        [make_reading(7, at(601))],
    ]
    replay(
        twice(sessions.track_sessions, warehouse),
        [raw(spark, rows) for rows in batches],
    )
    assert sessions.publish_open_sessions(warehouse) == 2
    assert tuples(sessions.read_all_sessions(warehouse)) == [
        (1, at(0), at(60), 3, 20.0),
        (1, at(90, 1), at(90, 1), 1, 10.0),
        (1, at(600), at(601), 2, 10.0),
        (2, FAR_FUTURE_TIMESTAMP, FAR_FUTURE_TIMESTAMP, 1, 10.0),
    ]


def reference_alerts(rows):
    accepted_rows = [
        row
        for row in rows
        if (row["load_ts"] - row["time_stamp"]).total_seconds() < 7200
    ]
    accepted_rows.sort(
        key=lambda row: (row["sensor_index"], row["time_stamp"], row["record_id"])
    )
    for sensor, sensor_rows in groupby(
        accepted_rows, key=lambda row: row["sensor_index"]
    ):
        alert_rows = []
        for row in [*sensor_rows, {"pm2_5": 0, "time_stamp": None}]:
            if row["pm2_5"] > (25 if alert_rows else 35):
                alert_rows.append(row)
            elif alert_rows:
                peak = max(alert_row["pm2_5"] for alert_row in alert_rows)
                yield sensor, alert_rows[0]["record_id"], alert_rows[0][
                    "time_stamp"
                ], row["time_stamp"], len(alert_rows), peak
                alert_rows = []


def test_alerts_follow_event_time_across_restarts_and_retries(spark, warehouse):
    rng = random.Random(2)
    rows = [make_reading(999, FAR_FUTURE_TIMESTAMP, load_ts=at(0), pm2_5=50.0)]
    for record_id in range(1, 400):
        sensor = rng.choice([1, 1, 1, 2, 3])
        minute = 10 * rng.randrange(90)
        pm2_5 = rng.choice(
            [25.0, 25.1, 35.0, 35.1, 80.0] if sensor < 3 else [30.0, 36.0 + record_id]
        )
        load_ts = at(minute + rng.choice([0, 0, 60, 110, 120]))
        rows.append(
            make_reading(
                record_id, at(minute), sensor_index=sensor, pm2_5=pm2_5, load_ts=load_ts
            )
        )
    first_batch, *remaining_batches = split_into_batches(raw(spark, rows), "load_ts")
    replay(
        twice(alerts.raise_alerts, warehouse),
        [first_batch, raw(spark, [make_reading(confidence=0)]), *remaining_batches],
    )
    assert tuples(alerts.read_all_alerts(warehouse)) == sorted(reference_alerts(rows))
    assert not warehouse.table(alerts.FINALIZED_ALERTS).read().isEmpty()
