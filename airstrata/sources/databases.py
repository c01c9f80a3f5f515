"""External database backends: JDBC, Spark connectors, and Parquet tables in a directory."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from airstrata.operators.keyed import anti_join_null_safe, compute_upsert_changes
from airstrata.schemas import to_ddl
from airstrata.sources.folders import Folder
from airstrata.sources.layout import Layout
from airstrata.sources.scratch import save_with_metrics, scratch_tables
from airstrata.sources.table import Table

# Mapping from Spark types to standard SQL column types.
SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "string": "TEXT",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


class Database(Protocol):
    """Database interface. Writes are idempotent, expect unique keys, create missing tables and never delete rows."""

    spark: SparkSession

    def read(self, layout: Layout) -> DataFrame:
        """Read the layout's table, returning an empty DataFrame if it does not exist."""

    def insert_missing(self, layout: Layout, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table."""

    def upsert(self, layout: Layout, df: DataFrame, keep: Sequence[str] = ()) -> None:
        """Insert new rows and update existing ones in place, preserving their ``keep`` columns."""


def table_name(layout: Layout) -> str:
    return layout.name.replace("/", "_")


class FolderDatabase:
    """Parquet tables under a root directory, partitioned and sorted according to their layouts."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def read(self, layout: Layout) -> DataFrame:
        return Table(self.root, layout).read()

    def insert_missing(self, layout: Layout, df: DataFrame) -> None:
        table = Table(self.root, layout)
        table.insert_missing(df, may_stay=not table.folder.has_data())

    def upsert(self, layout: Layout, df: DataFrame, keep: Sequence[str] = ()) -> None:
        Table(self.root, layout).upsert(df, keep)


@dataclass(frozen=True)
class ConnectorDatabase:
    """A document or columnar database accessed through a Spark data source on the classpath.

    The table name is formatted with ``table_template`` and passed as the ``table_option`` option. Only new and
    changed rows are written, in the layout's sort order, and partitioned if ``takes_partitions`` is set.
    Connectors are append-only, so updates are rejected unless ``keeps_last_row`` indicates that the store
    deduplicates by key and retains the latest row, as a replacing table engine does.
    """

    spark: SparkSession
    format: str
    table_option: str
    table_template: str = "{table}"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    takes_partitions: bool = False
    keeps_last_row: bool = False

    def read(self, layout: Layout) -> DataFrame:
        reader = (
            self.spark.read.format(self.format)
            .schema(to_ddl(layout.schema))
            .options(**self._options(layout))
        )
        try:
            return reader.load().select(*layout.schema)
        except AnalysisException as error:
            if error.getCondition() not in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
            ):
                raise
            return layout.no_rows(self.spark).select(*layout.schema)

    def insert_missing(self, layout: Layout, df: DataFrame) -> None:
        self._append(
            layout,
            anti_join_null_safe(df, self.read(layout), layout.key).withColumn(
                "is_update", lit(False)
            ),
        )

    def upsert(self, layout: Layout, df: DataFrame, keep: Sequence[str] = ()) -> None:
        self._append(
            layout,
            compute_upsert_changes(
                layout.conform(df), self.read(layout), layout.key, keep
            ),
        )

    def _append(self, layout: Layout, changes_df: DataFrame) -> None:
        with scratch_tables(self.spark) as save:
            changes_df, metrics = save_with_metrics(
                changes_df, save, rows=count("*"), updates=count_if("is_update")
            )
            if metrics["updates"] and not self.keeps_last_row:
                raise ValueError(
                    f"{table_name(layout)} has rows to change, but its store would keep both versions"
                )
            if metrics["rows"]:
                partition_cols = (
                    list(layout.partition_schema) if self.takes_partitions else []
                )
                df = layout.distribute(layout.with_partitions(changes_df))
                df = df.sortWithinPartitions(
                    *partition_cols, *layout.order or layout.key
                ).select(*layout.schema, *partition_cols)
                df.write.save(
                    format=self.format,
                    mode="append",
                    partitionBy=partition_cols or None,
                    **self._options(layout),
                )

    def _options(self, layout: Layout) -> dict[str, str]:
        return {
            **self.options,
            self.table_option: self.table_template.format(table=table_name(layout)),
        }


@dataclass(frozen=True)
class JdbcDatabase:
    """A relational database that executors read and write over at most ``connections`` JDBC connections.

    ``properties`` are JDBC connection properties such as user and password. ``sql_types`` overrides the
    default column type mapping.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    sql_types: Mapping[str, str] = field(default_factory=dict)

    def read(self, layout: Layout) -> DataFrame:
        """Read the table, range-partitioned on the first key column if it is an integer. Filters are pushed down."""
        if not self._has_table(table_name(layout)):
            return layout.conform(layout.no_rows(self.spark))
        table = _quote_identifier(table_name(layout))
        key_col = layout.key[0]
        properties = dict(self.properties)
        if layout.schema[key_col] not in ("int", "bigint"):
            return layout.conform(
                self.spark.read.jdbc(self.url, table, properties=properties)
            )
        bounds_query = f"(SELECT MIN({_quote_identifier(key_col)}) AS low_key, MAX({_quote_identifier(key_col)}) AS high_key FROM {table}) extremes"
        lower, upper = self.spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = self.spark.read.jdbc(
            self.url,
            table,
            key_col,
            lower or 0,
            upper or 0,
            self.connections,
            properties=properties,
        )
        return layout.conform(df)

    def insert_missing(self, layout: Layout, df: DataFrame) -> None:
        self._merge(layout, df, updated=[])

    def upsert(self, layout: Layout, df: DataFrame, keep: Sequence[str] = ()) -> None:
        changes_df = compute_upsert_changes(
            layout.conform(df), self.read(layout), layout.key, keep
        )
        self._merge(
            layout,
            changes_df,
            updated=[
                name for name in layout.schema if name not in (*layout.key, *keep)
            ],
        )

    def _merge(self, layout: Layout, df: DataFrame, updated: Sequence[str]) -> None:
        """Load a staging table from the executors, then merge it into the target table in one transaction.

        A retried task may write its rows twice, so staged rows are deduplicated with DISTINCT.
        """
        target_name = table_name(layout)
        staging_name = f"staging_{uuid4().hex}"
        target = _quote_identifier(target_name)
        staging = _quote_identifier(staging_name)
        type_map = {**SQL_TYPES, **self.sql_types}
        column_defs = ", ".join(
            f"{_quote_identifier(column)} {type_map[sql_type]}"
            for column, sql_type in layout.schema.items()
        )
        columns, key_cols = (
            ", ".join(map(_quote_identifier, names))
            for names in (layout.schema, layout.key)
        )
        key_match = " AND ".join(
            f"{staging}.{column} = {target}.{column}"
            for column in map(_quote_identifier, layout.key)
        )
        set_clause = ", ".join(
            f"{column} = (SELECT DISTINCT {column} FROM {staging} WHERE {key_match})"
            for column in map(_quote_identifier, updated)
        )
        update_sql = f"UPDATE {target} SET {set_clause} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {key_match})"
        new_rows_sql = f"SELECT DISTINCT {columns} FROM {staging} WHERE NOT EXISTS (SELECT 1 FROM {target} WHERE {key_match})"
        if not self._has_table(target_name):
            self._execute(
                f"CREATE TABLE {target} ({column_defs}, PRIMARY KEY ({key_cols}))"
            )
        self._execute(f"CREATE TABLE {staging} ({column_defs})")
        try:
            staging_df = layout.conform(df).repartition(self.connections, *layout.key)
            staging_df.write.jdbc(self.url, staging, "append", dict(self.properties))
            self._execute(
                f"CREATE INDEX {_quote_identifier(staging_name + '_key')} ON {staging} ({key_cols})",
                *([update_sql] if updated else []),
                f"INSERT INTO {target} ({columns}) {new_rows_sql}",
            )
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _has_table(self, name: str) -> bool:
        with self._transaction() as connection:
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), name, None)
                .next()
            )

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
