import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from airstrata import schemas
from airstrata.operators.ordered import Measure, find_runs, assign_row_numbers
from airstrata.quality.sensors import report_stuck_runs
from airstrata.session import session_settings
from airstrata.sources.scratch import materialize
from tests.building import at, make_df, make_readings_df, tuples
from tests.measuring import measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("many_partitions")

READINGS_SCHEMA = {**schemas.RECORD_FIELDS, "state": "int"}


def generate_skewed_readings(seed):
    """Generate readings skewed to one sensor and one timestamp, with value and null runs longer than a partition."""
    rng = random.Random(seed)
    states = [
        state
        for _ in range(90)
        for state in [rng.choice([None, 0, 1])] * rng.choice([1, 1, 2, 3, 45])
    ]
    record_ids = rng.sample(range(10**6), len(states))
    keys = sorted(
        (
            rng.choice([1, 1, 1, 1, 2, 3, 4]),
            rng.choice([100, rng.randrange(300)]),
            record_id,
        )
        for record_id in record_ids
    )
    return [
        (record_id, sensor, at(0, second), state)
        for (sensor, second, record_id), state in zip(keys, states)
    ]


def reference_runs(rows):
    for sensor, sensor_rows in groupby(rows, key=lambda row: row[1]):
        runs = []
        for row in sensor_rows:
            if row[3] is not None and (not runs or row[3] != runs[-1][0][3]):
                runs.append([])
            if runs:
                runs[-1].append(row)
        for run_no, run in enumerate(runs, 1):
            next_time = runs[run_no][0][2] if run_no < len(runs) else None
            first_id, _, first_time, state = run[0]
            last_time = run[-1][2]
            id_sum = sum(row[0] for row in run)
            yield sensor, run_no, state, first_id, first_time, last_time, next_time, id_sum, len(
                run
            )


@pytest.mark.parametrize(("seed", "min_rows"), [(1, 1), (2, 1), (3, 4)])
def test_runs_across_chunks_match_single_pass_reference(spark, seed, min_rows):
    rows = generate_skewed_readings(seed)
    unordered_df = make_df(
        spark, READINGS_SCHEMA, random.Random(seed).sample(rows, len(rows))
    )
    runs_df = find_runs(
        unordered_df,
        col("state"),
        {"id_sum": Measure(F.sum, col("record_id"))},
        min_rows,
    )
    columns = (
        "sensor_index",
        "run_no",
        "value",
        "first_id",
        "first_time",
        "last_time",
        "next_time",
        "id_sum",
        "rows",
    )
    assert tuples(runs_df, *columns) == [
        run for run in reference_runs(rows) if run[-1] >= min_rows
    ]


def test_chunk_size_is_bounded_with_single_shuffle_partition(spark, monkeypatch):
    def materialize_and_capture(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    monkeypatch.setattr("airstrata.operators.ordered.ROWS_PER_CHUNK", 100)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        runs_df = find_runs(
            make_readings_df(spark, 1200), col("pm2_5"), save=materialize_and_capture
        )
    rows_per_task = tuples(
        materialized_dfs[0].groupBy(input_file_name()).agg(F.sum("rows").alias("rows")),
        "rows",
    )
    assert max(rows_per_task) <= (150,) and tuples(runs_df, "rows") == [(1200,)]


def test_row_numbers_are_consecutive_and_follow_sort_order(spark):
    rows = generate_skewed_readings(4)
    numbered = assign_row_numbers(
        make_df(spark, READINGS_SCHEMA, rows),
        ["time_stamp", "record_id"],
        "number",
        first=2**40,
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    assert numbered.count == len(rows)
    assert tuples(numbered.rows, "number", "record_id") == [
        (row_number, row[0]) for row_number, row in enumerate(sorted_rows, 2**40)
    ]


def test_empty_input_yields_no_row_numbers_or_runs(spark):
    empty_df = make_df(spark, READINGS_SCHEMA, [])
    assert assign_row_numbers(empty_df, ["record_id"], "number").count == 0
    assert find_runs(empty_df, col("state")).isEmpty()


def test_stuck_runs_are_merged_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr("airstrata.operators.ordered.ROWS_PER_CHUNK", 10)
    timestamp_expr = f"timestamp_seconds({int(at(0).timestamp())} + 60 * id)"
    runs_df = report_stuck_runs(
        make_readings_df(spark, 150, time_stamp=timestamp_expr, pm2_5_a="id div 70")
    )
    assert tuples(runs_df, "run_start", "run_end", "readings") == [
        (at(1), at(69), 69),
        (at(70), at(139), 70),
    ]


@pytest.mark.parametrize(
    "sensor", ["1", "1 + (id - 1) div 6"], ids=["one sensor", "a sensor per run"]
)
def test_merge_shuffle_size_does_not_scale_with_run_count(spark, sensor):
    def measure_merge_shuffle(run_count):
        timestamp_expr = f"timestamp_seconds({int(at(0).timestamp())} + 900 * id)"
        value_expr = "(id - 1) div 6 % 2"
        readings_df = make_readings_df(
            spark,
            6 * run_count,
            sensor_index=sensor,
            time_stamp=timestamp_expr,
            pm2_5_a=value_expr,
        )
        runs_df = report_stuck_runs(readings_df)
        actual = []
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: actual.extend(tuples(runs_df, "run_start", "readings"))
        )
        assert actual == [(at(15 + 90 * run), 6) for run in range(run_count)]
        return shuffle_bytes

    assert measure_merge_shuffle(20_000) < 2 * measure_merge_shuffle(200)


def test_run_numbering_is_consistent_for_single_and_multi_chunk_sensors(spark):
    rng = random.Random(5)
    sensors = [
        sensor
        for sensor in range(1, 200)
        for _ in range(rng.choice([1, 2, 3, 5, 8, 8, 150]))
    ]
    rows = [
        (i, sensor, at(i), rng.choice([None, 0, 1])) for i, sensor in enumerate(sensors)
    ]
    null_sensor_rows = [(-i, None, at(i), i % 2) for i in range(1, 6)]
    readings_df = make_df(spark, READINGS_SCHEMA, rows + null_sensor_rows)
    runs_df = find_runs(
        readings_df, col("state"), {"id_sum": Measure(F.sum, col("record_id"))}
    )
    columns = (
        "sensor_index",
        "run_no",
        "value",
        "first_id",
        "first_time",
        "last_time",
        "next_time",
        "id_sum",
        "rows",
    )
    assert tuples(runs_df, *columns) == list(reference_runs(rows))
