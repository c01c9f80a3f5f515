from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from airstrata import schemas
from airstrata.functions.clock import Interval
from airstrata.operators.documents import flatten, parse_documents
from airstrata.operators.mart import mart_rows
from airstrata.plans.detail_store import load_detail
from airstrata.plans.mart_table import (
    load_mart,
    filter_loaded_before,
    refresh_mart_since,
)
from airstrata.plans.publishing import publish_dashboards
from airstrata.plans.queries import load_raw_layer
from airstrata.plans.raw_layer import load_raw
from airstrata.plans.reports import StageFailed
from airstrata.plans.runs import backfill, run_documents, run_interval
from airstrata.quality.loads import find_key_violations
from airstrata.sources.warehouse import Warehouse
from tests.building import (
    LATER_RUN_TIME,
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

# Small enough to verify by hand. Columns: sensor, time, latitude, confidence, PM2.5.
SCENARIO_READINGS = [
    (1, at(0), 10.0, 90, 10.0),
    (1, at(10), 10.25, 70, 35.0),
    (1, at(30, -1), 11.0, 80, 36.0),
    (1, at(30), 50.0, 100, 12.1),
    (2, at(40), 10.0, 59, 1.0),
    (2, at(50), 50.0, 60, 500.0),
]
MART_COLUMNS = (
    "window_start",
    "sensor_index",
    "city",
    "admin_area",
    "measurements",
    "pm2_5_avg",
    "exceed_35_cnt",
    "confidence_avg",
    "aqi",
)
EXPECTED_MART_ROWS = [
    (at(0), 1, "Beta", "", 3, 27.0, 1, 90.0, 82),
    (at(30), 1, "Beta", "", 1, 12.1, 0, 90.0, 51),
    (at(30), 2, "Gamma", "", 1, 500.0, 1, 60.0, 500),
]


@pytest.fixture
def story_raw(spark):
    fields = ("sensor_index", "time_stamp", "latitude", "confidence", "pm2_5")
    return raw(
        spark,
        [
            make_reading(record_id, **dict(zip(fields, row)))
            for record_id, row in enumerate(SCENARIO_READINGS, 1)
        ],
    )


@pytest.fixture
def story_documents(spark):
    keys = ("sensor_index", "latitude", "confidence", "pm2.5")
    payloads = {
        f"doc{9 - n}": payload(time, dict(zip(keys, (sensor, *rest))))
        for n, (sensor, time, *rest) in enumerate(SCENARIO_READINGS)
    }
    return documents(spark, {**payloads, "cut-off": "{"})


def list_data_files_by_table(warehouse):
    return {name: list_data_files(table) for name, table in warehouse.tables().items()}


def summarize_reports(reports):
    return [(report.stage, report.status, report.rows) for report in reports]


def fail(*args, **kwargs):
    raise OSError("disk gone")


def test_run_loads_documents_into_mart_and_is_idempotent(
    spark, warehouse, story_documents
):
    reports = run_interval(
        warehouse, story_documents, make_gazetteer(spark), None, RUN_TIME
    )
    assert summarize_reports(reports) == [
        ("raw", "success", 6),
        ("detail", "success", 5),
        ("mart", "success", 3),
    ]
    assert tuples(warehouse.mart.read(), *MART_COLUMNS) == EXPECTED_MART_ROWS
    assert warehouse.mart.partition_values() == ["202401", "202402"]
    assert tuples(warehouse.rejects.read(), "record_id", "failed_fields") == [
        (5, "confidence")
    ]
    assert tuples(warehouse.quarantine.read(), "doc_id") == [("cut-off",)]
    assert find_key_violations(warehouse.store()).isEmpty()

    files_before = list_data_files_by_table(warehouse)
    run_interval(
        warehouse, story_documents, make_gazetteer(spark), None, LATER_RUN_TIME
    )
    assert {
        name
        for name, files in list_data_files_by_table(warehouse).items()
        if files != files_before[name]
    } <= {"mart", "mart_sums"}
    assert tuples(warehouse.mart.read(), *MART_COLUMNS) == EXPECTED_MART_ROWS


def test_run_recovers_from_loss_of_cached_and_shuffle_data(
    spark, warehouse, story_documents, monkeypatch
):
    original_write = DataFrameWriter.parquet
    evicted_rdd_ids = []

    def write_after_data_loss(writer, path):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        original_write(writer, path)

    monkeypatch.setattr(
        "airstrata.session.ThreadPoolExecutor",
        lambda max_workers: ThreadPoolExecutor(1),
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_data_loss)
    run_interval(
        warehouse, story_documents.repartition(3), make_gazetteer(spark), None, RUN_TIME
    )
    assert evicted_rdd_ids
    assert tuples(warehouse.raw.read(), "record_id") == [
        (record_id,) for record_id in range(1, 7)
    ]
    assert tuples(warehouse.mart.read(), *MART_COLUMNS) == EXPECTED_MART_ROWS


def test_single_backfill_matches_sequential_half_hour_backfills(
    spark, warehouse, story_raw, tmp_path
):
    incremental_warehouse = Warehouse(spark, str(tmp_path / "stepwise"))
    for start in (0, 30):
        backfill(
            incremental_warehouse,
            story_raw,
            make_gazetteer(spark),
            Interval.between(at(start), at(start + 30)),
            RUN_TIME,
        )
    backfill(
        warehouse,
        story_raw,
        make_gazetteer(spark),
        Interval.between(at(0), at(90)),
        RUN_TIME,
    )
    assert list(map(tuples, warehouse.store())) == list(
        map(tuples, incremental_warehouse.store())
    )
    assert (
        tuples(warehouse.mart.read(), *MART_COLUMNS)
        == tuples(incremental_warehouse.mart.read(), *MART_COLUMNS)
        == EXPECTED_MART_ROWS
    )


def test_empty_interval_succeeds_and_writes_nothing(spark, warehouse, story_documents):
    reports = run_interval(
        warehouse,
        story_documents,
        make_gazetteer(spark),
        Interval.between(at(60), at(90)),
        RUN_TIME,
    )
    assert summarize_reports(reports) == [
        (stage, "no_data", 0) for stage in ("raw", "detail", "mart")
    ]
    assert not any(list_data_files_by_table(warehouse).values())


def test_run_rejects_interval_not_aligned_to_window_boundaries(
    spark, warehouse, story_documents
):
    with pytest.raises(ValueError, match="half hour"):
        run_interval(
            warehouse,
            story_documents,
            make_gazetteer(spark),
            Interval.between(at(0), at(20)),
            RUN_TIME,
        )


def test_failed_stage_is_reported_and_skips_downstream_stages(
    spark, warehouse, story_documents, monkeypatch
):
    monkeypatch.setattr(warehouse.raw, "append", fail)
    with pytest.raises(StageFailed) as exc_info:
        run_interval(warehouse, story_documents, make_gazetteer(spark), None, RUN_TIME)
    assert (exc_info.value.stage, type(exc_info.value.__cause__)) == ("raw", OSError)
    assert not list_data_files(warehouse.records) | list_data_files(warehouse.mart)


def test_failed_detail_load_exposes_no_records_and_completes_on_restart(
    spark, warehouse, story_raw, monkeypatch
):
    monkeypatch.setattr(warehouse.particles, "upsert", fail)
    with pytest.raises(StageFailed, match="detail"):
        load_detail(warehouse, story_raw, make_gazetteer(spark), RUN_TIME)
    assert list_data_files(warehouse.weather) and not list_data_files(warehouse.records)

    restarted_warehouse = Warehouse(spark, warehouse.root.path)
    load_detail(restarted_warehouse, story_raw, make_gazetteer(spark), RUN_TIME)
    assert find_key_violations(restarted_warehouse.store()).isEmpty()
    assert (
        tuples(mart_rows(restarted_warehouse.store()), *MART_COLUMNS)
        == EXPECTED_MART_ROWS
    )


def test_batch_that_failed_after_raw_load_completes_on_retry(
    spark, warehouse, story_documents, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StageFailed, match="detail"):
        patch.setattr(warehouse.raw, "matching", fail)
        run_documents(warehouse, story_documents, make_gazetteer(spark), RUN_TIME)
    reports = run_documents(warehouse, story_documents, make_gazetteer(spark), RUN_TIME)
    assert summarize_reports(reports) == [
        ("raw", "no_data", 0),
        ("detail", "success", 5),
        ("mart", "success", 3),
    ]
    assert tuples(warehouse.mart.read(), *MART_COLUMNS) == EXPECTED_MART_ROWS


def test_upsert_matches_existing_record_by_id_regardless_of_timestamp(spark, warehouse):
    warehouse.import_tables(
        **store(spark, [make_reading(7, at(0), humidity=1)])._asdict()
    )
    load_detail(
        warehouse,
        raw(spark, [make_reading(7, at(10**5), humidity=2)]),
        make_gazetteer(spark),
        RUN_TIME,
    )
    assert tuples(warehouse.records.read()) == [(7, 1, at(0), at(0))]
    assert tuples(warehouse.weather.read(), "humidity", "load_ts") == [(2, at(0))]


def test_new_ids_continue_from_max_stored_id_in_event_time_order(spark, warehouse):
    warehouse.import_tables(
        raw=raw(spark, [make_reading(5)]),
        weather=make_df(spark, schemas.WEATHER, [make_reading(40)]),
    )
    first_batch = {"c": payload(at(1)), "b": payload(at(2)), "a": payload(at(2))}
    for payloads in (first_batch, {**first_batch, "late": payload(at(0))}):
        load_raw(warehouse, parse_documents(documents(spark, payloads)), RUN_TIME)
    assert tuples(warehouse.raw.read(), "record_id", "doc_id") == [
        (5, None),
        (41, "c"),
        (42, "a"),
        (43, "b"),
        (44, "late"),
    ]


def test_raw_load_appends_each_well_formed_document_once(spark, snapshot):
    appended_df = load_raw_layer(spark, snapshot.folder)
    assert_same_rows(
        appended_df.drop("record_id", "load_ts"), flatten(snapshot.documents())
    )
    max_stored_id = snapshot.raw().agg({"record_id": "max"}).first()[0]
    assert tuples(appended_df, "record_id") == [
        (max_stored_id + offset + 1,) for offset in range(appended_df.count())
    ]


def test_refresh_recomputes_only_rows_affected_by_new_records(spark, warehouse):
    old_readings = [
        make_reading(1, at(0)),
        make_reading(2, at(30)),
        make_reading(3, at(30), sensor_index=2),
    ]
    detail_store = store(
        spark,
        [
            *old_readings,
            make_reading(4, at(31), load_ts=at(90)),
            make_reading(5, at(90)),
        ],
    )
    load_mart(warehouse.mart, filter_loaded_before(detail_store, at(90)))
    january_files = {
        file for file in list_data_files(warehouse.mart) if "202401" in file.parent.name
    }
    assert tuples(refresh_mart_since(warehouse.mart, detail_store, at(90))) == [
        (1, at(30), "replaced"),
        (1, at(90), "added"),
    ]
    refresh_mart_since(warehouse.mart, detail_store, at(90))
    assert tuples(warehouse.mart.read()) == tuples(mart_rows(detail_store))
    assert january_files <= list_data_files(warehouse.mart)


def test_republishing_overwrites_datasets_even_when_result_is_empty(spark, warehouse):
    row_counts = []
    for exceedances in (1, 0):
        warehouse.mart.replace(
            mart(spark, [make_mart_row(1, 0, exceed_35_cnt=exceedances)])
        )
        row_counts.append(
            dict(tuples(publish_dashboards(warehouse), "dataset", "row_count"))
        )
    assert list(row_counts[0].values()) == [1] * 9
    assert row_counts[1] == {**row_counts[0], "exceedances_by_city": 0}
