"""Read-only access to a snapshot, a directory with each layer's tables exported as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from airstrata import schemas
from airstrata.operators.detail import DetailStore
from airstrata.operators.mart import mart_rows
from airstrata.operators.validation import valid_readings
from airstrata.session import repartition_small_scan

SNAPSHOT_TABLES = {
    "poll_list": schemas.POLL_LIST,
    "api_responses": schemas.RESPONSES,
    "sensor_docs": schemas.DOCUMENTS,
    "raw_readings": schemas.RAW_READINGS,
    "dds_sensors": schemas.SENSORS,
    "dds_locations": schemas.LOCATIONS,
    "dds_records": schemas.RECORDS,
    "dds_weather": schemas.WEATHER,
    "dds_particles": schemas.PARTICLES,
    "places": schemas.PLACES,
}

# Default load timestamp for new rows in snapshot jobs, fixed so that results are reproducible.
DEFAULT_RUN_TIME = "2026-07-04T00:00:00Z"


class Snapshot:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = str(path).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(schemas.to_ddl(SNAPSHOT_TABLES[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def responses(self) -> DataFrame:
        """Read the recorded API responses, repartitioned across cores because parsing costs more than the scan."""
        return repartition_small_scan(self.table("api_responses"))

    def documents(self) -> DataFrame:
        """Read the landed documents, repartitioned across cores for parsing."""
        return repartition_small_scan(self.table("sensor_docs"))

    def raw(self) -> DataFrame:
        return self.table("raw_readings")

    def valid(self) -> DataFrame:
        return valid_readings(self.raw())

    def places(self) -> DataFrame:
        return self.table("places")

    def detail(self, *names: str) -> dict[str, DataFrame]:
        """Read the named detail store tables, or all five if no names are given."""
        return {
            name: self.table(f"dds_{name}") for name in names or DetailStore._fields
        }

    def store(self) -> DetailStore:
        return DetailStore(**self.detail())

    def mart(self) -> DataFrame:
        """Build the mart lazily from the snapshot's detail store, so only the selected columns are computed."""
        return mart_rows(self.store())
