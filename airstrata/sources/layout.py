"""Table storage layouts, partitioning schemes and partition pruning for batches."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache, cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from airstrata.functions.clock import (
    DAY,
    MINUTE,
    Interval,
    month_key,
    period_number,
    utc_date,
)
from airstrata.operators.ranges import any_of
from airstrata.schemas import Schema

MIN_ROWS_PER_FILE = 10_000

_EPOCH = date(1970, 1, 1)
_SLICE_SECONDS = MINUTE
_SLICE_BITS = 18


class IdBuckets(NamedTuple):
    """ID bucketing settings. ``2**bits`` consecutive IDs share a bucket, and an update rewrites the whole bucket.

    Bucket numbers wrap around at ``count``, so sparse IDs cannot create an unbounded number of partitions. Choose
    ``count << bits`` greater than the number of IDs that the table will ever hold.
    """

    bits: int = 24
    count: int = 4096


class TableScope(NamedTuple):
    """A subset of a table, defined by values of one partition column and a row filter within those partitions."""

    level: str
    partitions: list[str]
    where: Column
    batch_rows: int | None = None


@dataclass(frozen=True)
class Partition:
    """A partition column derived from the ``source`` column. Values are handled as strings, as in directory names.

    Time-based partitions define ``values_in``, which lists the partition values that overlap an interval.
    """

    name: str
    sql_type: str
    source: str
    derive: Callable[[Column], Column]
    values_in: Callable[[Interval], Iterable[object]] | None = None

    @property
    def is_time(self) -> bool:
        return self.values_in is not None

    @cached_property
    def value(self) -> Column:
        return self.derive(col(self.source))

    @cached_property
    def slice(self) -> Column:
        """A shuffle key over narrow ranges of the source column, so multiple tasks can write one partition."""
        return (
            period_number(self.source, _SLICE_SECONDS)
            if self.is_time
            else shiftright(self.source, _SLICE_BITS)
        )

    def values_of(self, condition: Column | None = None) -> Column:
        """Return an aggregate of the distinct partition values, optionally only for rows matching ``condition``."""
        return collect_set(
            self.value if condition is None else when(condition, self.value)
        ).cast("array<string>")

    def whole(self, values: Iterable[object]) -> TableScope:
        """Return a scope covering all rows in the given partitions."""
        partitions = [str(value) for value in values]
        literals = ", ".join(
            f"CAST('{value}' AS {self.sql_type})" for value in partitions
        )
        return TableScope(
            self.name,
            partitions,
            expr(f"{self.name} IN ({literals})" if partitions else "false"),
        )

    def within(self, *intervals: Interval) -> TableScope:
        """Return a scope covering the rows whose timestamp falls in any of the intervals."""
        partitions = sorted(
            {str(value) for interval in intervals for value in self.values_in(interval)}
        )
        return TableScope(
            self.name,
            partitions,
            any_of([interval.contains(col(self.source)) for interval in intervals]),
        )

    def extent(self, batch_df: DataFrame) -> TableScope:
        """Return a scope covering the existing rows that could match the batch."""
        return self.extent_from(batch_df.agg(self.extent_measure).first()[0])

    @cached_property
    def extent_measure(self) -> Column:
        """An aggregate of the row count, partition values and source column min/max for :meth:`extent_from`."""
        source_col = unix_micros(self.source) if self.is_time else col(self.source)
        return struct(
            F.count("*"), self.values_of(), F.min(source_col), F.max(source_col)
        )

    def extent_from(self, stats: tuple) -> TableScope:
        """Build a scope from batch statistics. The min/max filter enables Parquet row group skipping."""
        row_count, partitions, *bounds = stats
        lower, upper = (
            f"timestamp_micros({bound})" if self.is_time else bound for bound in bounds
        )
        in_range = expr(
            f"{self.source} BETWEEN {lower} AND {upper}" if row_count else "false"
        )
        return TableScope(
            self.name, partitions, self.whole(partitions).where & in_range, row_count
        )


@cache
def by_date(source: str) -> Partition:
    return Partition("event_date", "date", source, utc_date, _date_range)


@cache
def by_month(source: str) -> Partition:
    return Partition(
        "month_key",
        "int",
        source,
        month_key,
        lambda interval: (f"{day:%Y%m}" for day in _date_range(interval)),
    )


@cache
def by_period(source: str, name: str, seconds: int) -> Partition:
    """Partition by fixed-length periods since the epoch, for tables where batches only change recent periods."""
    derive = partial(period_number, seconds=seconds)
    values_in = partial(_period_range, seconds=seconds)
    return Partition(name, "bigint", source, derive, values_in)


@cache
def by_id(source: str, buckets: IdBuckets = IdBuckets()) -> Partition:
    def compute_bucket(id_col: Column) -> Column:
        return pmod(shiftright(id_col, buckets.bits), lit(buckets.count)).cast("int")

    return Partition("id_bucket", "int", source, compute_bucket)


@dataclass(frozen=True)
class Layout:
    """A table's schema, key, partitioning and sort order.

    The key must determine the first partition's source column, which is used for key lookups. Files are
    sorted by ``order``. If ``clustered`` is set, the files of each write also cover non-overlapping ranges of it.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    partitions: tuple[Partition, ...] = ()
    order: tuple[str, ...] = ()
    clustered: bool = False

    @property
    def partition_schema(self) -> Schema:
        return {partition.name: partition.sql_type for partition in self.partitions}

    @property
    def stored_schema(self) -> Schema:
        return {**self.schema, **self.partition_schema}

    def no_rows(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.stored_schema.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.schema.items()
            )
        )

    def with_partitions(self, df: DataFrame) -> DataFrame:
        return self.conform(df).withColumns(
            {partition.name: partition.value for partition in self.partitions}
        )

    def lie_together(self, df: DataFrame) -> bool:
        """Return whether a file-backed DataFrame can be written without a shuffle and still avoid small files."""
        if self.clustered or not df.inputFiles():
            return False
        task_partitions_df = (
            self.with_partitions(df)
            .select(*self.partition_schema)
            .withColumn("_task", spark_partition_id())
        )
        rows_per_file_df = task_partitions_df.groupBy(
            *task_partitions_df.columns
        ).count()
        return (rows_per_file_df.agg(avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition rows across write tasks to avoid small or oversized output files."""
        if self.clustered:
            return df.repartitionByRange(*self.partition_schema, *self.order)
        if not self.partitions:
            return df.hint("rebalance")
        return (
            df.withColumn("_slice", self.partitions[0].slice)
            .hint("rebalance", "_slice")
            .drop("_slice")
        )


def _period_range(interval: Interval, seconds: int) -> range:
    return range(interval.start // seconds, (interval.end - 1) // seconds + 1)


def _date_range(interval: Interval) -> Iterable[date]:
    return (_EPOCH + timedelta(days=day) for day in _period_range(interval, DAY))
