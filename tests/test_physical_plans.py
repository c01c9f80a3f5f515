"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from airstrata.functions.clock import Interval
from airstrata.operators.mart import mart_rows
from airstrata.registry import discover_queries
from tests.building import at, make_reading, store

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "BroadcastExchange",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        *(
            "flatten_documents",
            "geocode_sensors",
            "sensor_map",
            "rolling_24h_aqi",
            "city_rank_changes",
        ),
        *(
            "fill_window_gaps",
            "pm25_spikes",
            "reject_rates_by_rule",
            "key_integrity_audit",
            "window_load_log",
        ),
    ],
)
def test_plans_avoid_cross_joins_python_udfs_broadcasts_and_single_partitions(
    spark, snapshot, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, snapshot.folder))
    assert [
        operator
        for operator in (*UNSCALABLE_OPERATORS, "SinglePartition")
        if operator in plan
    ] == []


def test_validation_filters_are_pushed_down(snapshot, plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(confidence,60\)",
        plan_of(snapshot.valid()),
    )


def test_dashboard_query_prunes_unused_columns(spark, snapshot, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(discover_queries()["network_overview"](spark, snapshot.folder)),
    )
    columns = {
        column.split(":")[0] for schema in read_schemas for column in schema.split(",")
    }
    assert columns == {"record_id", "sensor_index", "time_stamp", "pm2_5"}


def test_payload_is_parsed_once(spark, snapshot, plan_of):
    assert (
        plan_of(discover_queries()["flatten_documents"](spark, snapshot.folder)).count(
            "parseJson"
        )
        == 1
    )


def test_interval_read_prunes_partitions_in_all_fact_tables(spark, warehouse, plan_of):
    warehouse.import_tables(
        **store(spark, [make_reading(1, at(0)), make_reading(2**30, at(30))])._asdict()
    )
    mart_df = mart_rows(warehouse.store(Interval.between(at(30), at(60))))
    assert {
        file.split("/detail/")[1].rsplit("/", 1)[0] for file in mart_df.inputFiles()
    } == {
        "sensors",
        "locations",
        "records/id_bucket=64/event_date=2024-02-01",
        "weather/id_bucket=64",
        "particles/id_bucket=64",
    }
    plan = plan_of(mart_df)
    assert (
        "GreaterThanOrEqual(time_stamp" in plan
        and f"GreaterThanOrEqual(record_id,{2**30})" in plan
    )
