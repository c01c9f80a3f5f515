"""Keyed writes to partitioned Parquet folders: append, insert if absent, upsert and replace.

A table is an ordinary Hive-style folder that any Parquet reader can open. New keys are appended. Only
partitions in which a stored row changes are rewritten, and a batch is only compared with the partitions
and row groups that can contain its keys. Every write except ``append`` is idempotent. A table supports
one writer at a time.
"""

import secrets
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, lit

from airstrata.functions.clock import Interval
from airstrata.operators.keyed import (
    SortOrder,
    anti_join_null_safe,
    first_per_key,
    last_per_key,
    split_by_max_stored_id,
    compute_upsert_changes,
)
from airstrata.schemas import to_ddl
from airstrata.session import run_concurrently, configure
from airstrata.sources.folders import SUCCESS_MARKER, Folder, OwnedFolder
from airstrata.sources.layout import TableScope, Layout
from airstrata.sources.scratch import save_with_metrics, scratch_tables

STREAM_BATCH_BYTES = 1 << 30

_COMPRESSION = "zstd"
_MAX_NAMED_PARTITIONS = 500
_REWRITES_DIR = "_rewrites"
_SOME_PARTITIONS = "rewrite"
_WHOLE_TABLE = "table"
_PUBLISHED_MARKER = "_PUBLISHED"
_STREAMED_MARKER = "_STREAMED"
_WRITE_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class Table:
    """A Parquet table that supports keyed writes.

    Write methods that take an ``extent`` use it for partition pruning, and compute it from the batch if omitted.

    Set ``may_stay`` for input that is cheap to read twice: rows are first counted per task and partition, and
    written without a shuffle if they are already clustered by partition.
    """

    def __init__(self, root: Folder, layout: Layout) -> None:
        self.spark = root.spark
        self.layout = layout
        self.folder = root / layout.name
        self._rewrites = root / _REWRITES_DIR / layout.name

    def create(self) -> None:
        """Create the table if it does not exist, and complete any interrupted rewrite."""
        self.folder.create()
        for staging_dir in self._unpublished():
            self._publish(staging_dir)
            staging_dir.mark(_PUBLISHED_MARKER)

    def read(self, extent: TableScope | None = None) -> DataFrame:
        """Return the currently stored rows, optionally limited to ``extent``. A missing table reads as empty.

        Partitions whose rewrite was interrupted are read from their complete staged copy.
        """
        layout = self.layout
        partition_cols = list(self.layout.partition_schema)
        paths = self._folders(extent)
        reader = self.spark.read.schema(to_ddl(layout.stored_schema)).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*paths) if paths else layout.no_rows(self.spark)
        for staging_dir in self._unpublished():
            staged_df = layout.with_partitions(self._read_staged(staging_dir))
            df = (
                staged_df
                if self._is_whole(staging_dir)
                else self._overlaid(df, staged_df)
            )
        return (df if extent is None else df.filter(extent.where)).drop(*partition_cols)

    def scan(self, interval: Interval | None) -> DataFrame:
        """Return the rows whose time column falls within ``interval``, or all rows if it is None."""
        if interval is None:
            return self.read()
        return self.read(
            next(spec for spec in self.layout.partitions if spec.is_time).within(
                interval
            )
        )

    def stream(self, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read an append-only table as a stream, in the order in which its files were written.

        A backlog is processed in micro-batches of about ``batch_bytes``. Once streamed, the table cannot be compacted.
        """
        self.create()
        self.folder.mark(_STREAMED_MARKER)
        reader = self.spark.readStream.schema(to_ddl(self.layout.stored_schema)).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(self.folder.path).drop(*self.layout.partition_schema)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``."""
        return self._near(df).join(df, list(self.layout.key), "left_semi")

    def missing(self, df: DataFrame, extent: TableScope | None = None) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.folder.has_data():
            return df
        stored_df = self._near(df, extent)
        candidates_df, new_df = self._split_off_new(df, stored_df)
        return anti_join_null_safe(
            candidates_df, stored_df, self.layout.key
        ).unionByName(new_df)

    def append(self, df: DataFrame, may_stay: bool = False) -> int:
        """Append rows without checking for duplicate keys. Returns the number of rows written."""
        self.create()
        return self._write(df, "append", may_stay)

    def overwrite(self, df: DataFrame, force: bool = False) -> int:
        """Overwrite the table with ``df``, keeping the old data on failure. Returns the number of rows written."""
        is_stream_source = self._check_streams(force)
        self.create()
        if self.folder.has_data():
            row_count = self._rewrite(self.layout.conform(df), _WHOLE_TABLE)
        else:
            row_count = self._write(df, "overwrite", partitionOverwriteMode="static")
        if is_stream_source:
            self.folder.mark(_STREAMED_MARKER)
        return row_count

    def insert_missing(
        self,
        df: DataFrame,
        order: SortOrder = (),
        extent: TableScope | None = None,
        may_stay: bool = False,
    ) -> int:
        """Insert the rows whose key is not in the table yet. Returns the number of rows inserted.

        Pass an ``order`` if the batch may contain duplicate keys; the first row per key is kept.
        """
        self.create()
        df = first_per_key(df, self.layout.key, order) if order else df
        return self._write(self.missing(df, extent), "append", may_stay)

    def upsert(
        self,
        df: DataFrame,
        keep: Sequence[str] = (),
        order: SortOrder = (),
        extent: TableScope | None = None,
    ) -> int:
        """Insert new keys and update existing ones, preserving their ``keep`` columns. Returns the changed row count.

        Pass an ``order`` if the batch may contain duplicate keys; the last row per key is kept.
        """
        self.create()
        key = self.layout.key
        partition_spec = self.layout.partitions[0]
        df = self.layout.conform(last_per_key(df, key, order) if order else df)
        if not self.folder.has_data():
            return self._write(df, "append")
        stored_df = self._near(df, extent)
        if stored_df.isEmpty():
            return self._write(df, "append")
        candidates_df, new_df = self._split_off_new(df, stored_df)
        with scratch_tables(self.spark) as save:
            changes_df, metrics = save_with_metrics(
                compute_upsert_changes(candidates_df, stored_df, key, keep).unionByName(
                    new_df.withColumn("is_update", lit(False))
                ),
                save,
                rows=count("*"),
                touched=partition_spec.values_of(),
                outdated=partition_spec.values_of(col("is_update")),
            )
            self._apply(
                changes_df,
                changes_df.select(*key),
                metrics["touched"],
                metrics["outdated"],
            )
        return metrics["rows"]

    def replace(
        self, df: DataFrame, on: Sequence[str] = (), extent: TableScope | None = None
    ) -> int:
        """Delete the stored rows that match ``df`` on the ``on`` columns (default: the key), and insert ``df``.

        ``df`` is materialized once, unless the caller has already done so and passes its ``extent``.
        Returns the number of rows in ``df``.
        """
        self.create()
        if not self.folder.has_data():
            return self._write(df, "append")
        partition_spec = self.layout.partitions[0]
        with scratch_tables(self.spark) as save:
            if extent is None:
                df, metrics = save_with_metrics(
                    df, save, extent=partition_spec.extent_measure
                )
                extent = partition_spec.extent_from(metrics["extent"])
            keys_df = df.select(*on).distinct() if on else df.select(*self.layout.key)
            stale_df = self.read(extent).join(keys_df, keys_df.columns, "left_semi")
            self._apply(
                df,
                keys_df,
                extent.partitions,
                stale_df.agg(partition_spec.values_of()).first()[0],
            )
        return extent.batch_rows

    def partition_values(self) -> list[str]:
        """Return the values of the top-level partition column."""
        prefix = f"{self.layout.partitions[0].name}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def compact(self, partitions: Sequence[object] | None = None) -> None:
        """Rewrite the given partitions, or the whole table, into well-sized files in the table's sort order.

        Partitions are compacted one at a time, so an interruption loses at most one partition's work and no data.
        """
        self._check_streams(allowed=False)
        self.create()
        if self.layout.partitions:
            for value in self.partition_values() if partitions is None else partitions:
                self._rewrite(self.read(self.layout.partitions[0].whole([value])))
        elif self.folder.has_data():
            self._rewrite(self.read())

    def _check_streams(self, allowed: bool) -> bool:
        is_stream_source = (self.folder / _STREAMED_MARKER).exists()
        if is_stream_source and not allowed:
            raise ValueError(
                f"{self.layout.name} feeds a stream, which would take rewritten files for new rows"
            )
        return is_stream_source

    def _folders(self, extent: TableScope | None) -> list[str]:
        """Return the paths to read, narrowed up front because Spark lists every file under them before pruning."""
        if extent is None or len(extent.partitions) > _MAX_NAMED_PARTITIONS:
            return [self.folder.path] if self.folder.has_data() else []
        parent_glob = "*=*/" * list(self.layout.partition_schema).index(extent.level)
        values_glob = "{" + ",".join(extent.partitions) + "}"
        return (
            self.folder.glob(f"{parent_glob}{extent.level}={values_glob}")
            if extent.partitions
            else []
        )

    def _near(self, df: DataFrame, extent: TableScope | None = None) -> DataFrame:
        """Return the stored rows that may share a key with ``df``, using partition pruning."""
        if not self.layout.partitions:
            return self.read()
        return self.read(extent or self.layout.partitions[0].extent(df))

    def _split_off_new(
        self, df: DataFrame, stored_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows to compare with ``stored_df`` and, if partitioned by id, rows above its maximum id."""
        partition_spec = next(iter(self.layout.partitions), None)
        if (
            partition_spec is None
            or partition_spec.is_time
            or partition_spec.source not in self.layout.key
        ):
            return df, df.limit(0)
        return split_by_max_stored_id(df, stored_df, partition_spec.source)

    def _apply(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        affected_partitions: list[str],
        stale_partitions: list[str],
    ) -> None:
        """Rewrite the partitions that contain rows matching ``keys_df``, and append to the other affected ones."""
        partition_spec = self.layout.partitions[0]
        df, writes = self.layout.with_partitions(df), []
        if stale_partitions:
            unchanged_df = self.read(partition_spec.whole(stale_partitions)).join(
                keys_df, keys_df.columns, "left_anti"
            )
            merged_df = self.layout.conform(
                df.filter(partition_spec.whole(stale_partitions).where)
            ).unionByName(unchanged_df)
            writes.append(partial(self._rewrite, merged_df))
        if append_partitions := set(affected_partitions) - set(stale_partitions):
            writes.append(
                partial(
                    self._write,
                    df.filter(partition_spec.whole(append_partitions).where),
                    "append",
                    may_stay=True,
                )
            )
        run_concurrently(self.spark, *writes)

    def _rewrite(self, df: DataFrame, scope: str = _SOME_PARTITIONS) -> int:
        """Overwrite partitions or the whole table via a complete staged copy, so an interrupted write is recoverable."""
        staging_dir = OwnedFolder(self._rewrites, scope)
        df.write.option(_WRITE_SUCCESS_MARKER_KEY, True).option(
            "compression", _COMPRESSION
        ).parquet(staging_dir.path)
        row_count = self._publish(staging_dir)
        staging_dir.remove()
        return row_count

    def _publish(self, staging_dir: Folder) -> int:
        mode = "static" if self._is_whole(staging_dir) else "dynamic"
        return self._write(
            self._read_staged(staging_dir),
            "overwrite",
            may_stay=True,
            partitionOverwriteMode=mode,
        )

    def _unpublished(self) -> list[Folder]:
        staging_dirs = (self._rewrites / name for name in self._rewrites.names())
        return [
            folder
            for folder in staging_dirs
            if (folder / SUCCESS_MARKER).exists()
            and not (folder / _PUBLISHED_MARKER).exists()
        ]

    def _is_whole(self, staging_dir: Folder) -> bool:
        return not self.layout.partitions or staging_dir.path.startswith(
            (self._rewrites / _WHOLE_TABLE).path
        )

    def _read_staged(self, staging_dir: Folder) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.layout.schema)).parquet(
            staging_dir.path
        )

    def _overlaid(self, stored_df: DataFrame, staged_df: DataFrame) -> DataFrame:
        partition_cols = list(self.layout.partition_schema)
        return staged_df.unionByName(
            anti_join_null_safe(
                stored_df,
                broadcast(staged_df.select(*partition_cols).distinct()),
                partition_cols,
            )
        )

    def _write(
        self, df: DataFrame, mode: str, may_stay: bool = False, **options: str
    ) -> int:
        configure(df.sparkSession)
        layout, observation = self.layout, Observation()
        partition_cols = list(layout.partition_schema)
        skip_shuffle = may_stay and layout.lie_together(df)
        df = layout.with_partitions(df)
        df = (df if skip_shuffle else layout.distribute(df)).observe(
            observation, count("*").alias("rows")
        )
        if layout.order:
            df = df.sortWithinPartitions(*partition_cols, *layout.order)
        # A unique attempt id prevents this job from committing task output left behind by a killed job.
        committer_options = {
            _ATTEMPT_ID_KEY: secrets.randbits(31),
            _WRITE_SUCCESS_MARKER_KEY: False,
        }
        writer = (
            df.write.mode(mode)
            .options(**committer_options, **options)
            .partitionBy(*partition_cols)
        )
        writer.option("compression", _COMPRESSION).parquet(self.folder.path)
        return observation.get["rows"]
