"""Table definitions for the four warehouse layers, stored under one root folder."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airstrata import schemas
from airstrata.functions.clock import Interval
from airstrata.operators.detail import DetailStore
from airstrata.operators.ranges import build_id_range_filter, find_covering_intervals
from airstrata.session import run_concurrently, configure
from airstrata.sources.folders import Folder
from airstrata.sources.layout import TableScope, IdBuckets, Layout, by_date, by_id
from airstrata.sources.mart import Mart
from airstrata.sources.scratch import new_scratch_folder
from airstrata.sources.table import Table

LANDING = Layout(
    "landing/documents",
    {**schemas.DOCUMENTS, "sensor_index": "bigint", "filed_at": "timestamp"},
    key=("doc_id",),
    partitions=(by_date("filed_at"),),
    order=("filed_at",),
)
FETCH_FAILURES = Layout(
    "landing/fetch_failures",
    schemas.FETCH_FAILURES,
    key=tuple(schemas.REQUEST),
    partitions=(by_date("polled_at"),),
)

RAW = Layout(
    "raw/readings",
    {"doc_id": "string", **schemas.RAW_READINGS},
    key=("doc_id",),
    partitions=(by_date("time_stamp"),),
    order=("time_stamp",),
)
RAW_ARCHIVE = replace(RAW, name="raw/archive", key=("record_id",))
RAW_LOADS = Layout(
    "raw/loads",
    {"first_record_id": "bigint", "last_record_id": "bigint", **schemas.LOAD_TIME},
)
QUARANTINE = Layout(
    "raw/quarantine",
    schemas.QUARANTINE,
    key=("doc_id",),
    partitions=(by_date("fetched_at"),),
)

# Weather and particles have no time column, so fact tables are partitioned by id, which increases with load time.
# Records are also partitioned by date, and serve as the lookup from a time range to its record ids.
_RECORD_ID_KEY = ("record_id",)
SENSORS = Layout("detail/sensors", schemas.SENSORS, key=("sensor_index",))
LOCATIONS = Layout("detail/locations", schemas.LOCATIONS, key=("sensor_index",))
RECORDS = Layout(
    "detail/records",
    schemas.RECORDS,
    _RECORD_ID_KEY,
    (by_id("record_id"), by_date("time_stamp")),
    _RECORD_ID_KEY,
)
WEATHER = Layout(
    "detail/weather",
    schemas.WEATHER,
    _RECORD_ID_KEY,
    (by_id("record_id"),),
    _RECORD_ID_KEY,
)
PARTICLES = Layout(
    "detail/particles",
    schemas.PARTICLES,
    _RECORD_ID_KEY,
    (by_id("record_id"),),
    _RECORD_ID_KEY,
)
REJECTS = Layout(
    "detail/rejects",
    schemas.REJECTS,
    _RECORD_ID_KEY,
    (by_id("record_id"),),
    _RECORD_ID_KEY,
)

_ID_BUCKETS_MARKER = "_id_buckets"


class Warehouse:
    """The warehouse tables under one root folder.

    ``id_buckets`` can only be set while the fact tables are empty. It is persisted and reused on later opens.
    """

    def __init__(
        self, spark: SparkSession, root: str, id_buckets: IdBuckets | None = None
    ) -> None:
        configure(spark)
        self.spark = spark
        self.root = Folder(spark, root)
        self.by_record_id = by_id("record_id", self._settle(id_buckets))
        self.landing = self.table(LANDING)
        self.fetch_failures = self.table(FETCH_FAILURES)
        self.raw = self.table(RAW)
        self.raw_archive = self.table(RAW_ARCHIVE)
        self.raw_loads = self.table(RAW_LOADS)
        self.quarantine = self.table(QUARANTINE)
        self.sensors = self.table(SENSORS)
        self.locations = self.table(LOCATIONS)
        self.records = self._facts(RECORDS)
        self.weather = self._facts(WEATHER)
        self.particles = self._facts(PARTICLES)
        self.rejects = self._facts(REJECTS)
        self.mart = Mart(self.root)
        self.mart_sums = self.mart.sums

    @classmethod
    def sandbox(cls, spark: SparkSession, **table_dfs: DataFrame) -> "Warehouse":
        """Create a warehouse in the shared checkpoint folder, for running jobs on copies of the given tables."""
        warehouse = cls(spark, new_scratch_folder(spark, "warehouse").path)
        warehouse.import_tables(**table_dfs)
        return warehouse

    def table(self, layout: Layout) -> Table:
        return Table(self.root, layout)

    def tables(self) -> dict[str, Table]:
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def create_tables(self) -> None:
        for table in self.tables().values():
            table.create()

    def import_tables(self, **table_dfs: DataFrame) -> None:
        """Load existing data into empty tables, identified by attribute name. Missing columns are filled with null.

        Must run before the first raw load, whose ids start above the imported ones.
        """
        tables = self.tables()
        for name in (*table_dfs, "raw_loads"):
            if tables[name].folder.has_data():
                raise ValueError(
                    f"cannot import: {tables[name].layout.name} already has rows"
                )
        run_concurrently(
            self.spark,
            *(
                partial(_import_rows, tables[name], df)
                for name, df in table_dfs.items()
            ),
        )

    def register_tables(self, prefix: str = "") -> list[str]:
        """Register every table in the session catalog as ``<prefix><layer>.<table>`` for SQL access.

        Calling it again picks up new partitions. Returns the qualified table names.
        """
        self.create_tables()
        qualified_names = []
        for table in self.tables().values():
            layer, name = table.layout.name.split("/")
            partition_schema = table.layout.partition_schema
            partition_clause = (
                f"PARTITIONED BY ({schemas.to_ddl(partition_schema)})"
                if partition_schema
                else ""
            )
            location = table.folder.path.replace("\\", "\\\\").replace("'", "\\'")
            qualified_names.append(f"{prefix}{layer}.{name}")
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)",
                {"name": prefix + layer},
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schemas.to_ddl(table.layout.schema)}) "
                f"USING parquet {partition_clause} LOCATION '{location}'",
                {"name": qualified_names[-1]},
            )
            if partition_schema:
                self.spark.catalog.recoverPartitions(qualified_names[-1])
            self.spark.catalog.refreshTable(qualified_names[-1])
        return qualified_names

    def store(self, interval: Interval | None = None) -> DetailStore:
        """Return the detail store, optionally pruned to the records in ``interval``."""
        if interval is None:
            return DetailStore(
                *(self.tables()[name].read() for name in DetailStore._fields)
            )
        records_df = self.records.scan(interval)
        return self._store_of(records_df, self.by_record_id.extent(records_df))

    def store_around(self, windows_df: DataFrame) -> DetailStore:
        """Return the detail store pruned to the half-hour windows in ``window_start``, skipping the gaps between them."""
        records_df = self.records.read(
            by_date("time_stamp").within(
                *find_covering_intervals(windows_df, "window_start")
            )
        )
        return self._store_of(records_df, self.ids_near(records_df))

    def ids_near(self, rows: DataFrame) -> TableScope:
        """Return the fact table partitions and id ranges that can contain the record ids in ``rows``."""
        id_scope = self.by_record_id.extent(rows)
        return id_scope._replace(
            where=id_scope.where & build_id_range_filter(rows, "record_id")
        )

    def _store_of(self, records_df: DataFrame, id_scope: TableScope) -> DetailStore:
        return DetailStore(
            self.sensors.read(),
            self.locations.read(),
            records_df,
            self.weather.read(id_scope),
            self.particles.read(id_scope),
        )

    def _facts(self, layout: Layout) -> Table:
        return self.table(
            replace(layout, partitions=(self.by_record_id, *layout.partitions[1:]))
        )

    def _settle(self, requested: IdBuckets | None) -> IdBuckets:
        markers = [
            name.split("-")[1:]
            for name in self.root.names()
            if name.startswith(_ID_BUCKETS_MARKER)
        ]
        stored = IdBuckets(*map(int, markers[0])) if markers else IdBuckets()
        if requested in (None, stored):
            return stored
        if markers or any(
            (self.root / layout.name).has_data()
            for layout in (RECORDS, WEATHER, PARTICLES, REJECTS)
        ):
            raise ValueError(f"the warehouse already has {stored}")
        self.root.mark(f"{_ID_BUCKETS_MARKER}-{requested.bits}-{requested.count}")
        return requested


def _import_rows(table: Table, rows: DataFrame) -> None:
    missing_cols = (
        lit(None).alias(name)
        for name in table.layout.schema
        if name not in rows.columns
    )
    table.append(rows.select("*", *missing_cols), may_stay=True)
