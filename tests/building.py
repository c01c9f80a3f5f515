"""Builders for small test inputs. All names, places and values are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from airstrata import schemas
from airstrata.operators.detail import DetailStore, Gazetteer
from airstrata.sources.snapshot import SNAPSHOT_TABLES
from airstrata.sources.table import Table

START = datetime(2024, 1, 31, 23, 30, tzinfo=UTC)
RUN_TIME = datetime(2024, 3, 1, tzinfo=UTC)
LATER_RUN_TIME = datetime(2024, 3, 2, tzinfo=UTC)
NAN = float("nan")

SENSOR = {
    "sensor_index": 1,
    "name": "sensor-1",
    "location_type": 0,
    "latitude": 10.0,
    "longitude": 20.0,
    "channel_flags": 0,
    "confidence": 90,
    "humidity": 40,
    "temperature": 68,
    "pressure": 1000.5,
    "pm1.0": 5.0,
    "pm2.5": 10.0,
    "pm2.5_a": 10.5,
    "pm2.5_b": 9.5,
    "pm2.5_alt": 8.0,
    "pm10.0": 20.0,
}
LABELS = {"city": "Alpha", "admin_area": "North", "country_code": "XA"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return a timestamp offset from ``START``, the beginning of January's last half-hour window."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def make_arrow_table(schema: schemas.Schema, rows: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    values = [
        tuple(row.values())
        for row in collect_dicts(rows.select(*columns or rows.columns))
    ]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def make_reading(
    record_id: int = 1, time: datetime = START, **overrides: object
) -> dict:
    """Build a valid raw reading whose load time equals its event time."""
    fields = {key.replace(".", "_"): value for key, value in SENSOR.items()}
    timestamps = dict.fromkeys(("time_stamp", "data_time_stamp", "load_ts"), time)
    return {
        "record_id": record_id,
        "api_version": "V1",
        **timestamps,
        **fields,
        **overrides,
    }


def raw(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.RAW_READINGS, readings)


def make_readings_df(spark: SparkSession, num_rows: int, **overrides: str) -> DataFrame:
    """Generate valid raw readings numbered from 1. ``overrides`` are SQL expressions over that row number, ``id``."""
    fields = {name: lit(value) for name, value in make_reading().items()}
    fields |= {
        name: expr(sql) for name, sql in {"record_id": "id", **overrides}.items()
    }
    columns = (
        fields[name].cast(dtype).alias(name)
        for name, dtype in schemas.RAW_READINGS.items()
    )
    return spark.range(1, num_rows + 1, numPartitions=1).select(*columns)


def payload(
    time: datetime = START, fields: dict | None = None, **overrides: object
) -> str:
    """Build a valid JSON payload. ``fields`` overrides sensor keys, kwargs top-level keys; ``...`` removes a key."""
    sensor = {
        key: value
        for key, value in {**SENSOR, **(fields or {})}.items()
        if value is not ...
    }
    timestamps = dict.fromkeys(("time_stamp", "data_time_stamp"), int(time.timestamp()))
    document = {"api_version": "V1", **timestamps, "sensor": sensor, **overrides}
    return json.dumps(
        {key: value for key, value in document.items() if value is not ...}
    )


def documents(
    spark: SparkSession, payloads: dict[str, str], fetched_at: datetime = START
) -> DataFrame:
    return make_df(
        spark,
        schemas.DOCUMENTS,
        [(doc_id, text, fetched_at) for doc_id, text in payloads.items()],
    )


def make_gazetteer(spark: SparkSession) -> Gazetteer:
    places = [
        (1, 10.0, 20.0, "Alpha", "North", "XA"),
        (2, 11.0, 20.0, "Beta", None, "XA"),
        (3, 50.0, 20.0, "Gamma"),
    ]
    return Gazetteer(make_df(spark, schemas.PLACES, places))


def store(spark: SparkSession, readings: list[dict]) -> DetailStore:
    """Build a consistent detail store from the readings. Each sensor's dimension rows come from its last reading."""
    sensors = {row["sensor_index"]: {**LABELS, **row} for row in readings}.values()
    return DetailStore(
        *(
            make_df(spark, schema, sensors)
            for schema in (schemas.SENSORS, schemas.LOCATIONS)
        ),
        *(
            make_df(spark, schema, readings)
            for schema in (schemas.RECORDS, schemas.WEATHER, schemas.PARTICLES)
        ),
    )


def make_mart_row(sensor_index: int, window_index: int, **overrides: object) -> dict:
    """Build a mart row for the half-hour window at ``window_index``, counted from ``START``."""
    numeric_defaults = {
        name: 1
        for name, dtype in schemas.MART.items()
        if dtype in ("int", "bigint", "double")
    }
    bounds = {
        "window_start": at(30 * window_index),
        "window_end": at(30 * window_index + 30),
    }
    return {
        **numeric_defaults,
        **LABELS,
        **bounds,
        "sensor_index": sensor_index,
        **overrides,
    }


def mart(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.MART, rows)


def write_snapshot(folder: Path, readings: list[dict], **tables: list) -> str:
    """Write a snapshot with the readings in its raw table and detail store. Other tables are empty unless given."""
    sensors = {row["sensor_index"]: {**LABELS, **row} for row in readings}.values()
    rows_by_table = {
        **dict.fromkeys(
            ("raw_readings", "dds_records", "dds_weather", "dds_particles"), readings
        ),
        **dict.fromkeys(("dds_sensors", "dds_locations"), sensors),
        **tables,
    }
    folder.mkdir(exist_ok=True)
    for name, schema in SNAPSHOT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def list_data_files(table: Table) -> set[Path]:
    root = Path(table.folder.path)
    return {
        file
        for file in root.rglob("part-*.parquet")
        if not file.relative_to(root).parts[0].startswith("_")
    }
