import pytest

from airstrata import schemas
from airstrata.operators.mart import mart_rows
from airstrata.plans.landing import land_documents
from airstrata.plans.reports import StageFailed
from airstrata.plans.retention import (
    archive_raw,
    erase_unlisted,
    list_sensor_data_tables,
    count_rows_per_owner,
)
from airstrata.plans.runs import run_interval
from tests.building import (
    RUN_TIME,
    at,
    list_data_files,
    documents,
    make_df,
    make_gazetteer,
    make_readings_df,
    payload,
    tuples,
)
from tests.measuring import measure_shuffle_bytes


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse loaded with six documents.

    Sensor 1 has an old, an old invalid and a recent document; sensor 2 has a valid and a malformed one.
    The last document is not JSON and belongs to no sensor.
    """
    payloads = {
        "a": payload(at(0)),
        "b": payload(at(1), {"confidence": 0}),
        "c": payload(at(60)),
        "d": payload(at(61), {"sensor_index": 2}),
        "e": payload(at(62), {"sensor_index": 2}, data_time_stamp="pending"),
        "f": "no JSON",
    }
    land_documents(warehouse, documents(spark, payloads))
    run_interval(
        warehouse, warehouse.landing.read(), make_gazetteer(spark), None, RUN_TIME
    )
    return warehouse


def test_failed_archiving_completes_on_retry_and_archived_documents_are_not_reloaded(
    spark, loaded, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StageFailed):
        patch.setattr(loaded.raw, "overwrite", None)
        archive_raw(loaded, at(30))
    assert archive_raw(loaded, at(30)).rows == 0
    run_interval(loaded, loaded.landing.read(), make_gazetteer(spark), None, RUN_TIME)
    assert tuples(loaded.raw_archive.read(), "doc_id") == [("a",), ("b",)]
    assert tuples(loaded.raw.read(), "doc_id") == [("c",), ("d",)]


@pytest.mark.usefixtures("many_partitions")
def test_archiving_does_not_shuffle_newer_rows_or_their_facts(spark, warehouse):
    row_count = 30_000
    readings_df = make_readings_df(
        spark,
        row_count,
        time_stamp=f"timestamp_seconds({int(at(30).timestamp())} + least(id, 59))",
    )
    warehouse.import_tables(
        raw=readings_df, records=readings_df, weather=readings_df, particles=readings_df
    )
    assert (
        measure_shuffle_bytes(spark, lambda: archive_raw(warehouse, at(30, 3)))
        < row_count
    )
    assert tuples(warehouse.raw_archive.read(), "record_id") == [(1,), (2,)]
    assert tuples(warehouse.raw.read(), "record_id") == [
        (n,) for n in range(3, row_count + 1)
    ]


def test_failed_erasure_completes_on_retry_and_rerun_is_noop(
    spark, loaded, monkeypatch
):
    poll_list_df = make_df(spark, schemas.POLL_LIST, [(1,), (1,), (None,)])
    with monkeypatch.context() as patch, pytest.raises(StageFailed):
        patch.setattr(loaded.raw, "overwrite", None)
        erase_unlisted(loaded, poll_list_df)
    assert erase_unlisted(loaded, poll_list_df).rows == 1
    assert set(
        tuples(count_rows_per_owner(loaded, list_sensor_data_tables(loaded)), "owner")
    ) == {(None,), (1,)}
    assert tuples(loaded.landing.read(), "doc_id") == [("a",), ("b",), ("c",), ("f",)]
    assert tuples(loaded.mart.read()) == tuples(mart_rows(loaded.store())) != []

    files_before = [list_data_files(table) for table in loaded.tables().values()]
    assert erase_unlisted(loaded, poll_list_df).status == "no_data"
    assert [
        list_data_files(table) for table in loaded.tables().values()
    ] == files_before


def test_erasure_does_not_shuffle_raw_rows_of_other_sensors(spark, warehouse):
    row_count = 30_000
    readings_df = make_readings_df(spark, row_count, sensor_index="if(id < 3, 2, 1)")
    warehouse.import_tables(
        raw=readings_df,
        records=make_readings_df(spark, 1),
        weather=readings_df.filter("record_id < 4"),
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: erase_unlisted(
                warehouse, make_df(spark, schemas.POLL_LIST, [(1,)])
            ),
        )
        < row_count
    )
    assert tuples(warehouse.weather.read(), "record_id") == [(1,), (3,)]
    assert tuples(warehouse.raw.read(), "record_id") == [
        (n,) for n in range(3, row_count + 1)
    ]
