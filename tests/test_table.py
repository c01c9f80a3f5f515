from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from airstrata.functions.clock import Interval
from airstrata.operators.keyed import join_dimension, skew_join
from airstrata.plans.mart_table import compact_mart
from airstrata.sources.layout import Layout, by_id
from airstrata.sources.scratch import scratch_tables, get_scratch_root
from airstrata.sources.table import Table
from airstrata.sources.warehouse import Warehouse
from tests.building import (
    at,
    list_data_files,
    make_df,
    make_readings_df,
    mart,
    make_mart_row,
    raw,
    make_reading,
    tuples,
)
from tests.measuring import measure_shuffle_bytes

NOTES_LAYOUT = Layout(
    "test/notes",
    {"id": "bigint", "note": "string", "load_ts": "timestamp"},
    ("id",),
    (by_id("id"),),
)
BATCH_SCHEMA = {**NOTES_LAYOUT.schema, "position": "int"}
LARGE_ID = 2**30


@pytest.fixture
def notes(spark, warehouse):
    table = warehouse.table(NOTES_LAYOUT)
    table.append(
        make_df(
            spark,
            NOTES_LAYOUT.schema,
            [(1, "a", at(0)), (2, "b", at(0)), (LARGE_ID, "far", at(0))],
        )
    )
    return table


@pytest.fixture
def batch(spark):
    return make_df(
        spark,
        BATCH_SCHEMA,
        [(3, "z", at(1), 3), (2, None, at(1), 1), (3, "y", at(1), 2)],
    )


def test_insert_missing_preserves_existing_rows_and_inserts_first_row_per_new_key(
    notes, batch
):
    assert [notes.insert_missing(batch, order=["position"]) for _ in range(2)] == [1, 0]
    assert tuples(notes.read())[:3] == [
        (1, "a", at(0)),
        (2, "b", at(0)),
        (3, "y", at(1)),
    ]


def test_upsert_applies_latest_values_including_nulls_and_preserves_load_ts(
    notes, batch
):
    assert notes.upsert(batch, keep=["load_ts"], order=["position"]) == 2
    assert tuples(notes.read()) == [
        (1, "a", at(0)),
        (2, None, at(0)),
        (3, "z", at(1)),
        (LARGE_ID, "far", at(0)),
    ]


def test_upsert_rewrites_only_partitions_with_changed_rows(spark, notes):
    files_before = list_data_files(notes)
    notes.upsert(
        make_df(
            spark,
            NOTES_LAYOUT.schema,
            [(1, "a", at(0)), (5, "new", at(0)), (LARGE_ID, "changed", at(0))],
        )
    )
    assert {file.parent.name for file in files_before - list_data_files(notes)} == {
        "id_bucket=64"
    }
    assert tuples(notes.read(), "note") == [("a",), ("b",), ("changed",), ("new",)]


@pytest.mark.usefixtures("many_partitions")
def test_missing_skips_join_for_ids_above_stored_max(spark, warehouse):
    row_count, new_ids = 30_000, []
    warehouse.weather.append(raw(spark, [make_reading(1), make_reading(3)]))
    batch_df = make_readings_df(spark, row_count)
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: new_ids.extend(
                tuples(warehouse.weather.missing(batch_df), "record_id")
            ),
        )
        < row_count
    )
    assert new_ids == [(2,), *((n,) for n in range(4, row_count + 1))]


def test_replayed_and_empty_batches_leave_files_unchanged(spark, notes):
    files_before = list_data_files(notes)
    empty_df = make_df(spark, NOTES_LAYOUT.schema, [])
    assert (
        notes.upsert(
            make_df(spark, NOTES_LAYOUT.schema, [(1, "a", at(9))]), keep=["load_ts"]
        )
        == 0
    )
    assert [
        write(empty_df)
        for write in (notes.upsert, notes.insert_missing, notes.replace, notes.append)
    ] == [0] * 4
    assert list_data_files(notes) == files_before


def test_next_run_recovers_interrupted_partition_swap(
    spark, warehouse, notes, monkeypatch
):
    def delete_partition_and_interrupt(table, staged):
        for file in Path(table.folder.path, "id_bucket=0").iterdir():
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_publish", delete_partition_and_interrupt)
        notes.upsert(make_df(spark, NOTES_LAYOUT.schema, [(2, "first", at(0))]))
    reopened_table = warehouse.table(NOTES_LAYOUT)
    reopened_table.upsert(make_df(spark, NOTES_LAYOUT.schema, [(1, "second", at(0))]))
    reopened_table.create()
    assert tuples(reopened_table.read(), "id", "note") == [
        (1, "second"),
        (2, "first"),
        (LARGE_ID, "far"),
    ]


def test_task_output_from_killed_job_is_not_committed(spark, notes):
    stale_task_dir = Path(
        notes.folder.path, "_temporary/0/task_202401010000_0001_m_000000/id_bucket=0"
    )
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-leftover.parquet").write_bytes(
        min(list_data_files(notes)).read_bytes()
    )
    notes.insert_missing(make_df(spark, NOTES_LAYOUT.schema, [(3, "c", at(0))]))
    assert tuples(notes.read(), "id") == [(1,), (2,), (3,), (LARGE_ID,)]


def test_replace_preserves_other_windows_in_month_partition(spark, warehouse):
    warehouse.mart.append(
        mart(
            spark,
            [
                make_mart_row(1, 0),
                make_mart_row(1, 1),
                make_mart_row(2, 1),
                make_mart_row(1, 2),
            ],
        )
    )
    assert (
        warehouse.mart.replace(
            mart(spark, [make_mart_row(1, 1, aqi=7)]), on=["window_start"]
        )
        == 1
    )
    assert tuples(warehouse.mart.read(), "window_start", "aqi") == [
        (at(0), 1),
        (at(30), 7),
        (at(60), 1),
    ]
    assert tuples(
        warehouse.mart.scan(Interval.between(at(0), at(30))), "window_start"
    ) == [(at(0),)]


def test_daily_partitioned_mart_rewrites_only_affected_day(spark, warehouse):
    warehouse.mart.partition_by("day")
    daily_mart = Warehouse(spark, warehouse.root.path).mart
    daily_mart.append(mart(spark, [make_mart_row(1, 1), make_mart_row(1, 49)]))
    files_before = list_data_files(daily_mart)
    daily_mart.replace(mart(spark, [make_mart_row(1, 49, aqi=7)]))
    assert {
        file.parent.name for file in files_before - list_data_files(daily_mart)
    } == {"event_date=2024-02-02"}
    assert tuples(daily_mart.read(), "aqi") == [(1,), (7,)]


def test_multi_year_scan_returns_all_rows_in_range(spark, warehouse):
    warehouse.import_tables(
        raw=raw(
            spark,
            [
                make_reading(1, at(-1)),
                make_reading(2, at(0)),
                make_reading(3, at(10**7)),
            ],
        )
    )
    assert tuples(
        warehouse.raw.scan(Interval.between(at(0), at(10**7 + 1))), "record_id"
    ) == [(2,), (3,)]


def test_compaction_rewrites_and_sorts_only_requested_month(spark, warehouse):
    for sensor_index, city in enumerate(["b", "c", "a"]):
        warehouse.mart.append(
            mart(
                spark,
                [
                    make_mart_row(sensor_index, window, city=city)
                    for window in (2, 0, 1)
                ],
            )
        )
    rows_before = tuples(warehouse.mart.read())
    files_before = list_data_files(warehouse.mart)
    compact_mart(warehouse.mart, [202402])
    [compacted_file] = list_data_files(warehouse.mart) - files_before
    assert list_data_files(warehouse.mart) - {compacted_file} == {
        file for file in files_before if file.parent.name == "month_key=202401"
    }
    arrow_table = pq.ParquetFile(compacted_file).read()
    assert arrow_table.schema.names == list(warehouse.mart.layout.schema)
    expected_order = [(city, at(minutes)) for city in "abc" for minutes in (30, 60)]
    assert [
        (row["city"], row["window_start"]) for row in arrow_table.to_pylist()
    ] == expected_order
    assert tuples(warehouse.mart.read()) == rows_before


def test_compaction_merges_appended_dimension_files_into_one(spark, warehouse):
    for sensor_index in (1, 2, 3):
        warehouse.sensors.append(raw(spark, [make_reading(sensor_index=sensor_index)]))
    warehouse.sensors.compact()
    assert len(list_data_files(warehouse.sensors)) == 1
    assert tuples(warehouse.sensors.read(), "sensor_index") == [(1,), (2,), (3,)]


def test_registered_tables_are_queryable_with_sql(spark, warehouse):
    warehouse.register_tables("air_")
    warehouse.import_tables(raw=raw(spark, [make_reading(1), make_reading(2, at(30))]))
    assert "air_mart.window_stats" in warehouse.register_tables("air_")
    assert tuples(
        spark.sql(
            "SELECT record_id FROM air_raw.readings WHERE event_date = '2024-02-01'"
        )
    ) == [(2,)]
    with pytest.raises(ValueError, match="already has rows"):
        warehouse.import_tables(raw=raw(spark, [make_reading(3)]))


@pytest.mark.parametrize("row_limit", [0, 10])
def test_salted_and_broadcast_dimension_joins_return_same_rows(
    spark, monkeypatch, row_limit
):
    monkeypatch.setattr("airstrata.operators.keyed.BROADCAST_ROW_LIMIT", row_limit)
    fact_df = make_df(
        spark,
        {"id": "int", "key": "int"},
        [(row_id, min(row_id, 2)) for row_id in range(200)],
    )
    dimension_df = make_df(
        spark,
        {"key": "int", "label": "string"},
        [(1, "rare"), (2, "hot"), (3, "unused")],
    )
    joined_df = join_dimension(fact_df, dimension_df, "key", "id", "left")
    assert tuples(joined_df, "id", "label") == [
        (0, None),
        (1, "rare"),
        *((row_id, "hot") for row_id in range(2, 200)),
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("how", "known"), [("inner", 7), ("left_anti", 8)])
def test_salted_join_distributes_hot_key_across_partitions(spark, how, known):
    fact_df = spark.range(5000, numPartitions=1).withColumn(
        "key", expr("7 + id div 5000")
    )
    joined_df = join_dimension(
        fact_df, make_df(spark, {"key": "int"}, [(known,)]), "key", "id", how
    )
    partition_sizes = [
        row_count
        for _, row_count in tuples(
            joined_df.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert sum(partition_sizes) == 5000 and max(partition_sizes) < 1000


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    fact_df = spark.range(4000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN id WHEN id < 3000 THEN -1 - id % 2 END AS key"
    )
    label_rows = [(-1, "hot"), (-1, "twice"), (5, "rare"), (None, "null")]
    labels_df = make_df(spark, {"key": "bigint", "label": "string"}, label_rows)
    assert tuples(skew_join(fact_df, labels_df, ["key"], ["id"], how)) == tuples(
        fact_df.join(labels_df, "key", how)
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    with scratch_tables(spark) as save:
        assert all(
            str(checkpoint_dir) in file for file in save(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
