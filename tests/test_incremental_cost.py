"""Test that batch cost depends on the affected data, not on history size, and that failures and reruns are safe."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from airstrata import schemas
from airstrata.analytics import regions, timelines
from airstrata.functions.aqi import EPA_2024
from airstrata.operators.mart import scored_windows
from airstrata.plans.detail_store import load_facts
from airstrata.plans.landing import land_documents
from airstrata.plans.mart_table import (
    load_mart,
    get_records_in_windows,
    get_affected_windows,
)
from airstrata.plans.publishing import publish_dashboards
from airstrata.plans.runs import backfill, run_documents
from airstrata.sources.layout import IdBuckets, Layout
from airstrata.sources.replay import replay
from airstrata.sources.table import Table
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming import alerts, ingest, layers, monitors
from tests.building import (
    RUN_TIME,
    at,
    list_data_files,
    documents,
    make_df,
    make_gazetteer,
    mart,
    make_mart_row,
    payload,
    raw,
    make_reading,
    store,
    tuples,
)
from tests.comparing import assert_same_rows

MINUTES_PER_DAY = 24 * 60


def test_late_and_current_documents_update_only_affected_windows(spark, warehouse):
    warehouse.import_tables(
        **store(
            spark,
            [make_reading(day + 1, at(day * MINUTES_PER_DAY)) for day in range(31)],
        )._asdict()
    )
    load_mart(warehouse.mart, warehouse.store())
    warehouse.mart.partition_by("half_hour")
    reopened = Warehouse(spark, warehouse.root.path)
    files_before = list_data_files(warehouse.mart)
    times = [at(2 * MINUTES_PER_DAY), at(30 * MINUTES_PER_DAY + 30)]
    land_documents(
        reopened, documents(spark, {str(time): payload(time) for time in times})
    )
    layers.follow_documents(
        reopened, reopened.landing.stream(), make_gazetteer(spark)
    ).awaitTermination()

    assert [
        pq.read_metadata(file).num_rows
        for file in list_data_files(reopened.mart) - files_before
    ] == [1, 1]
    assert len(files_before & list_data_files(reopened.mart)) == 30
    expected = {at(day * MINUTES_PER_DAY): 1 for day in range(31)} | dict(
        zip(times, (2, 1))
    )
    assert (
        dict(tuples(reopened.mart.read(), "window_start", "measurements")) == expected
    )
    pruned_store = reopened.store_around(
        make_df(spark, {"window_start": "timestamp"}, [(time,) for time in times])
    )
    assert [tuples(fact_df, "record_id") for fact_df in pruned_store[2:]] == [
        [(3,), (32,), (33,)]
    ] * 3


def test_skewed_sensor_records_are_spread_across_partitions(spark, many_partitions):
    records_df = spark.range(9000).select(
        col("id").alias("record_id"), lit(1).alias("sensor_index")
    )
    records_df = records_df.withColumn(
        "time_stamp", timestamp_seconds(col("record_id") % 60)
    )
    partition_sizes = tuples(
        get_records_in_windows(records_df, get_affected_windows(records_df))
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(size for (size,) in partition_sizes) == 9000 and max(partition_sizes) < (
        2500,
    )


@pytest.mark.parametrize("stored", [200, 2000])
def test_single_row_upsert_rewrites_one_bucket_regardless_of_table_size(
    spark, tmp_path, stored
):
    Warehouse(spark, str(tmp_path), IdBuckets(bits=7, count=1000))
    weather = Warehouse(spark, str(tmp_path)).weather
    weather.append(raw(spark, [make_reading(record_id) for record_id in range(stored)]))
    files_before = list_data_files(weather)
    weather.upsert(raw(spark, [make_reading(5, humidity=1)]))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(weather) - files_before
        )
        == 128
    )
    with pytest.raises(ValueError, match="already has"):
        Warehouse(spark, str(tmp_path), IdBuckets())


def test_load_facts_scans_raw_rows_once(spark, warehouse):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    raw_df = raw(spark, [make_reading(1), make_reading(2, confidence=0)])
    for _ in range(2):
        load_facts(warehouse, raw_df.mapInArrow(count_rows, raw_df.schema), RUN_TIME)
    assert rows_scanned.value == 2 * 2


@pytest.mark.parametrize("by_stream", [False, True])
def test_externally_assigned_ids_are_not_reused(spark, warehouse, by_stream):
    def load_document(sensor, pm2_5):
        documents_df = documents(
            spark,
            {str(sensor): payload(fields={"sensor_index": sensor, "pm2.5": pm2_5})},
        )
        run_documents(warehouse, documents_df, make_gazetteer(spark), RUN_TIME)

    detail_store = store(
        spark, [make_reading(sensor_index=sensor) for sensor in (1, 7, 9)]
    )
    warehouse.import_tables(
        sensors=detail_store.sensors, locations=detail_store.locations
    )
    external_df = raw(spark, [make_reading(2, sensor_index=7, pm2_5=5.0)])
    load_document(1, 10.0)
    if by_stream:
        replay(lambda stream: layers.follow_readings(warehouse, stream), [external_df])
    else:
        backfill(warehouse, external_df, make_gazetteer(spark), None, RUN_TIME)
    load_document(9, 400.0)
    load_mart(warehouse.mart, warehouse.store())
    assert tuples(warehouse.mart.read(), "sensor_index", "pm2_5_avg") == [
        (1, 10.0),
        (7, 5.0),
        (9, 400.0),
    ]


def test_mart_reads_are_complete_after_interrupted_partition_swap(
    spark, warehouse, monkeypatch
):
    def delete_partition_and_interrupt(table, staged):
        for file in Path(table.folder.path, "month_key=202402").iterdir():
            file.unlink()
        raise KeyboardInterrupt

    warehouse.mart.append(
        mart(spark, [make_mart_row(sensor, sensor) for sensor in range(3)])
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_publish", delete_partition_and_interrupt)
        warehouse.mart.compact([202402])
    assert tuples(warehouse.mart.read(), "sensor_index") == [(0,), (1,), (2,)]
    assert (
        dict(tuples(publish_dashboards(warehouse), "dataset", "row_count"))[
            "sensor_map"
        ]
        == 3
    )


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    table = warehouse.table(Layout("dashboards/numbers", {"id": "bigint"}))
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(spark.range(3).selectExpr("1 div id AS id"))
    assert tuples(table.read()) == [(0,), (1,)]
    assert table.overwrite(spark.range(0)) == 0 and table.read().isEmpty()


def test_backlog_is_processed_in_batches_and_stream_source_rejects_compaction(
    spark, warehouse
):
    detail_store = store(spark, [make_reading()])

    def run_aggregation():
        query = monitors.aggregate_documents(
            warehouse,
            warehouse.landing.stream(1),
            detail_store.sensors,
            detail_store.locations,
        )
        query.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    for doc_id in "ab":
        land_documents(warehouse, documents(spark, {doc_id: payload()}))
    assert run_aggregation() == 2
    with pytest.raises(ValueError, match="feeds a stream"):
        warehouse.landing.compact()
    assert run_aggregation() == 0
    assert tuples(warehouse.mart.read(), "measurements") == [(2,)]


def test_landing_responses_does_not_read_old_files(spark, warehouse):
    land_documents(
        warehouse, documents(spark, {"old": payload(at(-9 * MINUTES_PER_DAY))})
    )
    for file in list_data_files(warehouse.landing):
        file.write_bytes(b"corrupted for the test, so that opening it fails")
    responses_df = make_df(spark, schemas.RESPONSES, [(1, at(0), 1, 200, None, "{}")])
    replay(lambda stream: ingest.land_responses(warehouse, stream), [responses_df])
    assert tuples(warehouse.table(ingest.POLL_OUTCOMES).read(), "landed") == [(1,)]


def test_alerts_write_each_pending_reading_once(spark, warehouse):
    pending_table = warehouse.table(alerts.ALERT_READINGS)
    files_at_start = []

    def start_query(stream):
        files_at_start.append(list_data_files(pending_table))
        return alerts.raise_alerts(warehouse, stream)

    replay(
        start_query,
        [
            raw(spark, [make_reading(1, at(0), pm2_5=50.0)]),
            raw(spark, [make_reading(2, at(10))]),
        ],
    )
    assert (
        len(files_at_start[1]) == 1
        and files_at_start[1] < list_data_files(pending_table)
        and pending_table.read().count() == 2
    )
    assert tuples(alerts.read_all_alerts(warehouse), "opened_at", "cleared_at") == [
        (at(0), at(10))
    ]


def test_historical_analyses_do_not_require_fact_tables(snapshot, warehouse):
    detail_store = snapshot.store()
    load_mart(warehouse.mart, detail_store)
    for analyse in (
        timelines.trailing_day,
        lambda windows_df: timelines.rescore(windows_df, EPA_2024),
        lambda windows_df: regions.days_over_limit(windows_df, detail_store.sensors),
    ):
        assert_same_rows(
            analyse(warehouse.mart.scored()), analyse(scored_windows(detail_store))
        )
