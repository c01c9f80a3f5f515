import json
from pathlib import Path

import pytest

from airstrata.cli import main
from airstrata.plans.landing import land_documents
from airstrata.sources.collection import land_in_collection
from airstrata.sources.databases import FolderDatabase
from tests.building import at, documents, payload, make_reading, tuples, write_snapshot


@pytest.fixture
def exports(tmp_path):
    tables = {
        "sensor_docs": [("a", payload(at(30)), at(31)), ("b", payload(at(60)), at(61))],
        "raw_readings": [make_reading(1, at(0))],
        "places": [(1, 10.0, 20.0, "Alpha")],
        "poll_list": [(1,)],
    }
    return Path(write_snapshot(tmp_path / "exports", [], **tables))


def test_adopt_backfill_run_follow_and_compact_end_to_end(spark, warehouse, exports):
    def run_and_get_window_counts(command, *args):
        assert main([command, "--warehouse", warehouse.root.path, *args], spark) == 0
        return dict(tuples(warehouse.mart.read(), "window_start", "measurements"))

    places_args = ("--places", str(exports / "places.parquet"))
    assert run_and_get_window_counts("adopt", "--snapshot", str(exports)) == {}
    assert run_and_get_window_counts(
        "backfill", *places_args, "--start", "2024-01-31", "--end", "2024-02-01"
    ) == {at(0): 1}
    assert run_and_get_window_counts(
        "run", *places_args, "--start", "2024-02-01", "--end", "2024-02-01T00:30"
    ) == {at(0): 1, at(30): 1}
    land_documents(
        warehouse, documents(spark, {"late": payload(at(1))}, fetched_at=at(9000))
    )
    assert (
        run_and_get_window_counts("follow", *places_args)
        == run_and_get_window_counts("compact")
        == {at(0): 2, at(30): 1, at(60): 1}
    )


def test_sync_loads_external_databases(spark, exports, tmp_path):
    land_in_collection(
        FolderDatabase(spark, str(tmp_path / "documents")),
        documents(spark, {"a": payload()}),
    )
    connector_config = {
        "format": "orc",
        "table_option": "path",
        "table_template": f"{tmp_path}/{{table}}",
    }
    (tmp_path / "columnar.json").write_text(json.dumps(connector_config))
    args = [
        f"--{Path(name).stem}={tmp_path / name}"
        for name in ("documents", "relational", "columnar.json")
    ]
    args += [
        f"--places={exports}/places.parquet",
        "--start=2024-01-31",
        "--end=2024-02-01",
    ]
    assert main(["sync", *args], spark) == 0
    assert tuples(
        spark.read.orc(str(tmp_path / "mart_window_stats")), "city", "aqi"
    ) == [("Alpha", 42)]


def test_query_writes_result_to_output_path(spark, exports, tmp_path):
    args = [
        "--name",
        "score_aqi",
        "--snapshot",
        str(exports),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["query", *args], spark) == 0
    assert tuples(spark.read.parquet(str(tmp_path / "out"))) == [(1, 10.0, 42, "Good")]


def test_poll_fails_before_any_request_when_api_key_is_missing(
    spark, warehouse, exports, caplog
):
    args = [
        "--poll-list",
        str(exports / "poll_list.parquet"),
        "--url",
        "https://sensors.invalid/{sensor_index}",
    ]
    args += ["--warehouse", warehouse.root.path, "--key-variable", "NO_SUCH_VARIABLE"]
    assert main(["poll", *args], spark) == 1
    assert "stage landing failed" in caplog.text
