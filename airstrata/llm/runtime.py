"""Session setup for the corpus operators: shipping code to executors, Arrow batch limits and scratch table cleanup."""

import io
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import airstrata
from airstrata.session import session_settings
from airstrata.sources.scratch import SaveFn, new_scratch_folder, scratch_tables

# Tasks hold about 20 bytes of arrays per byte of text, so this limit bounds Python worker memory.
BATCH_BYTES = 4 << 20

_STEP_SPARK_CONF = {
    # Every step ends by writing a table, after which its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when AQE finds every partition of one side within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and, once per application, ship the package to the executors."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    package_dir = Path(airstrata.__file__).parent
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(
        new_scratch_folder(spark, "code").write(
            "airstrata-tasks.zip", zip_buffer.getvalue()
        )
    )
    _initialized_contexts.add(spark.sparkContext)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """Configure the session and yield a function that saves tables to shared scratch storage until the block exits."""
    prepare_session(spark)
    with session_settings(spark, _STEP_SPARK_CONF), scratch_tables(spark) as save:
        yield save


def sort_balanced(
    df: DataFrame, sort_cols: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Sort globally by ``sort_cols`` into evenly sized partitions. ``salt_cols`` split a hot key across partitions."""
    return df.repartitionByRange(*sort_cols, *salt_cols).sortWithinPartitions(
        *sort_cols
    )
