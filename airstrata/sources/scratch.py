"""Store intermediate data in the cluster's shared checkpoint directory, where it survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from airstrata.session import configure
from airstrata.sources.folders import Folder, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Materializes a DataFrame once and returns the stored result with its lineage truncated.
SaveFn = Callable[[DataFrame], DataFrame]


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="airstrata-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if path is None:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        path = _get_local_temp_dir().name
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    return OwnedFolder(get_scratch_root(spark), prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_scratch_root(rows.sparkSession).path)
    return rows.checkpoint()


def materialize(rows: DataFrame, within: Folder | None = None) -> DataFrame:
    """Truncate the lineage by writing to Parquet, giving downstream plans accurate sizes and column pruning."""
    configure(rows.sparkSession)
    folder = OwnedFolder(within or get_scratch_root(rows.sparkSession), "rows")
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def save_with_metrics(
    rows: DataFrame, save: SaveFn, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Save ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    saved_df = save(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return saved_df, observation.get


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that materializes intermediate tables, which are deleted when the context exits."""
    folder = new_scratch_folder(spark, "scratch")
    try:
        yield lambda rows: materialize(rows, folder)
    finally:
        folder.remove()
