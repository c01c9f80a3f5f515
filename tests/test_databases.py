"""Database tests. The relational database is Derby, which ships with Spark and runs in memory in the test JVM."""

from dataclasses import replace
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from airstrata import schemas
from airstrata.functions.clock import Interval
from airstrata.plans.reports import StageFailed
from airstrata.plans.sync import DETAIL_LAYOUTS, RAW, Databases, sync_databases
from airstrata.sources.collection import land_in_collection, read_collection
from airstrata.sources.databases import ConnectorDatabase, FolderDatabase, JdbcDatabase
from airstrata.sources.mart import MART
from airstrata.sources.warehouse import QUARANTINE, SENSORS
from tests.building import (
    LATER_RUN_TIME,
    RUN_TIME,
    at,
    documents,
    make_df,
    make_gazetteer,
    make_readings_df,
    payload,
    raw,
    make_reading,
    store,
    tuples,
)
from tests.measuring import measure_shuffle_bytes


@pytest.fixture
def relational(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    sql_types = {"string": "VARCHAR(1000)", "timestamp": "TIMESTAMP"}
    return JdbcDatabase(
        spark,
        f"jdbc:derby:memory:{uuid4().hex};create=true",
        connections=2,
        sql_types=sql_types,
    )


def create_connector_database(spark, base_dir, file_format, **options):
    return ConnectorDatabase(
        spark, file_format, "path", f"{base_dir}/{file_format}/{{table}}", **options
    )


def sensors(spark, *rows, loaded=at(0)):
    return make_df(
        spark,
        schemas.SENSORS,
        [(sensor, name, 0, 0, None, loaded) for sensor, name in rows],
    )


def test_insert_and_upsert_resolve_conflicts_with_foreign_key(spark, relational):
    relational.insert_missing(SENSORS, sensors(spark, (1, "it's"), (2, "old")))
    relational._execute(
        'CREATE TABLE child (id BIGINT REFERENCES "detail_sensors")',
        "INSERT INTO child VALUES 2",
    )
    relational.insert_missing(SENSORS, sensors(spark, (1, "ignored")))
    updates_df = sensors(
        spark,
        (2, "屋上"),
        (2**40, "staged twice"),
        (2**40, "staged twice"),
        loaded=at(5),
    )
    relational.upsert(SENSORS, updates_df, keep=["load_ts"])
    expected = [(1, "it's", at(0)), (2, "屋上", at(0)), (2**40, "staged twice", at(5))]
    assert (
        tuples(relational.read(SENSORS), "sensor_index", "name", "load_ts") == expected
    )


def test_failed_upsert_is_rolled_back(spark, relational):
    relational.upsert(SENSORS, sensors(spark, (1, "kept")))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        relational.upsert(
            SENSORS, sensors(spark, (1, "changed"), (2, "one"), (2, "other"))
        )
    assert tuples(relational.read(SENSORS), "name") == [("kept",)]


def test_connector_upsert_appends_only_new_or_changed_rows(spark, tmp_path):
    append_only_db = create_connector_database(spark, tmp_path, "orc")
    for names in (["a"], ["a", "b"]):
        append_only_db.upsert(SENSORS, sensors(spark, *enumerate(names)))
    updates_df = sensors(spark, (0, "a"), (1, "c"))
    with pytest.raises(ValueError, match="both versions"):
        append_only_db.upsert(SENSORS, updates_df)
    replace(append_only_db, keeps_last_row=True).upsert(SENSORS, updates_df)
    assert tuples(append_only_db.read(SENSORS), "name") == [("a",), ("b",), ("c",)]


def test_sync_extends_existing_data_and_is_idempotent(spark, relational, tmp_path):
    collection = create_connector_database(spark, tmp_path, "json")
    columnar = create_connector_database(spark, tmp_path, "orc", takes_partitions=True)
    detail_store = store(
        spark, [make_reading(7, at(0)), make_reading(9, at(-30), name="as first seen")]
    )
    for layout, df in zip(DETAIL_LAYOUTS, detail_store):
        relational.insert_missing(layout, df)
    relational.insert_missing(
        RAW,
        raw(spark, [make_reading(7, at(0), pm2_5=30.0)]).selectExpr(
            "*", "'old' AS doc_id"
        ),
    )
    payload_specs = [
        (at(1), {}, {}),
        (at(30), {"humidity": "damp"}, {}),
        (at(31), {}, {"data_time_stamp": "pending"}),
        (at(60), {}, {}),
    ]
    lines = [
        payload(time, fields, _id=f"{int(time.timestamp()):x}{0:016}", **top_level)
        for time, fields, top_level in payload_specs
    ]
    (tmp_path / "json").mkdir()
    (tmp_path / "json" / "landing_documents").write_text("\n".join(lines))

    def run_sync(run_time):
        databases = Databases(collection, relational, columnar)
        interval = Interval.between(at(0), at(60))
        reports = sync_databases(databases, make_gazetteer(spark), interval, run_time)
        tables = [
            *map(relational.read, (RAW, QUARANTINE, *DETAIL_LAYOUTS)),
            columnar.read(MART),
        ]
        return [report.rows for report in reports], list(map(tuples, tables))

    row_counts, tables = run_sync(RUN_TIME)
    assert row_counts == [2, 2, 1]
    assert tuples(relational.read(RAW), "record_id") == [(7,), (10,), (11,)]
    particles = tuples(
        relational.read(DETAIL_LAYOUTS.particles), "record_id", "pm2_5", "load_ts"
    )
    assert particles == [(7, 30.0, at(0)), (9, 10.0, at(-30)), (10, 10.0, RUN_TIME)]
    assert tuples(relational.read(SENSORS), "name") == [("as first seen",)]
    assert tuples(relational.read(QUARANTINE), "payload") == [(lines[2],)]
    assert tuples(columnar.read(MART), "window_start", "measurements", "pm2_5_avg") == [
        (at(0), 2, 20.0)
    ]
    assert (tmp_path / "orc" / "mart_window_stats" / "month_key=202401").is_dir()
    assert run_sync(LATER_RUN_TIME) == ([0, 2, 0], tables)


def test_failed_detail_load_publishes_nothing_and_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    databases = Databases(
        *(FolderDatabase(spark, str(tmp_path / role)) for role in Databases._fields)
    )
    documents_df = documents(spark, {"a": payload() + " ", "b": "no JSON", "c": None})
    for _ in range(2):
        land_in_collection(databases.documents, documents_df)
    assert tuples(read_collection(databases.documents)) == tuples(documents_df)
    with monkeypatch.context() as patch, pytest.raises(StageFailed, match="detail"):
        patch.setattr(databases.relational, "upsert", None)
        sync_databases(databases, make_gazetteer(spark), None, RUN_TIME)
    assert databases.columnar.read(MART).isEmpty()
    sync_databases(databases, make_gazetteer(spark), None, RUN_TIME)
    assert tuples(databases.columnar.read(MART), "measurements") == [(1,)]


@pytest.mark.parametrize(
    ("record_id", "is_shuffled"), [("id", False), ("id + shiftleft(id % 8, 24)", True)]
)
def test_initial_load_shuffles_only_to_avoid_small_files(
    spark, tmp_path, record_id, is_shuffled
):
    row_count = 20_000
    database = FolderDatabase(spark, str(tmp_path / "database"))
    make_readings_df(spark, row_count, record_id=record_id).write.parquet(
        str(tmp_path / "export")
    )
    df = spark.read.parquet(str(tmp_path / "export")).select(*schemas.WEATHER)
    assert (
        measure_shuffle_bytes(
            spark, lambda: database.insert_missing(DETAIL_LAYOUTS.weather, df)
        )
        > row_count
    ) == is_shuffled
    assert tuples(database.read(DETAIL_LAYOUTS.weather)) == tuples(df)
