"""The mart table and a companion table of exact PM2.5 sums used to recompute and rescore means."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from airstrata import schemas
from airstrata.functions.clock import WINDOW_SECONDS, Interval
from airstrata.session import run_concurrently
from airstrata.sources.folders import Folder
from airstrata.sources.layout import Layout, by_date, by_month, by_period
from airstrata.sources.scratch import save_with_metrics, scratch_tables
from airstrata.sources.table import Table

# Updating a row rewrites its partition, so use months for bulk loads and half hours for frequent incremental updates.
MART_PARTITIONS = {
    "month": by_month("window_start"),
    "day": by_date("window_start"),
    "half_hour": by_period("window_start", "half_hour", WINDOW_SECONDS),
}

MART = Layout(
    "mart/window_stats",
    schemas.MART,
    key=schemas.MART_KEY,
    partitions=(MART_PARTITIONS["month"],),
    order=("country_code", "city", "sensor_index", "window_start"),
    clustered=True,
)
MART_SUMS = Layout(
    "mart/window_sums",
    {
        "sensor_index": "bigint",
        "window_start": "timestamp",
        "pm2_5_thousandths": "bigint",
    },
    key=schemas.MART_KEY,
    partitions=MART.partitions,
)


class _WindowTable(Table):
    """A table that infers which of the ``MART_PARTITIONS`` it uses from its directory listing."""

    def __init__(self, root: Folder, layout: Layout) -> None:
        super().__init__(root, layout)
        partition_names = {
            name.partition("=")[0].removeprefix("_by_") for name in self.folder.names()
        }
        detected_partitions = tuple(
            partition
            for partition in MART_PARTITIONS.values()
            if partition.name in partition_names
        )
        self.layout = replace(
            layout, partitions=detected_partitions or layout.partitions
        )

    def partition_by(self, granularity: str) -> None:
        """Change the partition granularity, rewriting any existing rows once."""
        partition = MART_PARTITIONS[granularity]
        if self.layout.partitions != (partition,):
            self.create()
            existing_df, self.layout = self.read(), replace(
                self.layout, partitions=(partition,)
            )
            if self.folder.names():
                self.overwrite(existing_df)
            self.folder.mark(f"_by_{partition.name}")


class Mart(_WindowTable):
    def __init__(self, root: Folder) -> None:
        super().__init__(root, MART)
        self.sums = _WindowTable(root, MART_SUMS)

    def partition_by(self, granularity: str) -> None:
        self.sums.partition_by(granularity)
        super().partition_by(granularity)

    def put(self, scored_df: DataFrame, on: Sequence[str] = ()) -> int:
        """Replace rows in the mart and sums tables. Not atomic across the two; rerun to repair a partial write."""
        tables = {"mart": self, "sums": self.sums}
        partitions = {
            name: table.layout.partitions[0] for name, table in tables.items()
        }
        with scratch_tables(self.spark) as save:
            saved_df, metrics = save_with_metrics(
                scored_df,
                save,
                **{
                    name: partition.extent_measure
                    for name, partition in partitions.items()
                },
            )
            writes = (
                partial(
                    tables[name].replace,
                    saved_df,
                    on,
                    partitions[name].extent_from(metrics[name]),
                )
                for name in tables
            )
            return run_concurrently(self.spark, *writes)[0]

    def scored(self, interval: Interval | None = None) -> DataFrame:
        """Return mart rows joined with ``pm2_5_thousandths``, for scoring exact means across multiple windows."""
        return self.scan(interval).join(
            self.sums.scan(interval), list(schemas.MART_KEY), "left"
        )
