"""Replay recorded tables as streams to reprocess historical data or test a streaming job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from airstrata.session import (
    SHARED_CODEGEN_SETTINGS,
    run_concurrently,
    session_settings,
)
from airstrata.sources.folders import Folder
from airstrata.sources.scratch import new_scratch_folder

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# On a local disk, Spark's default checkpoint file manager spawns several processes per file, and Hadoop
# already writes checksums.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split a DataFrame into roughly equal batches ordered by the ``arrival_col`` timestamp, which must not be null."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.agg(percentile_approx(unix_micros(arrival_col), quantiles)).first()[0]
        if quantiles
        else None
    )
    batches, remaining_df = [], df
    for cutoff in sorted(set(cutoffs or ())):
        within_cutoff = col(arrival_col) <= timestamp_micros(lit(cutoff))
        batches.append(remaining_df.filter(within_cutoff))
        remaining_df = df.filter(~within_cutoff)
    return [*batches, remaining_df]


def replay(
    start_query: Callable[..., StreamingQuery], *sources: list[DataFrame]
) -> None:
    """Replay each source's batches in order, passing one file stream per source to ``start_query``.

    After each batch is written, the query resumes from its checkpoint, processes all available data and stops,
    like a scheduled job. It therefore never reads a partial batch, and every batch boundary is a real restart.
    """
    spark = sources[0][0].sparkSession
    scratch_dir = new_scratch_folder(spark, "replay")
    settings = _build_replay_settings(
        scratch_dir,
        splits=max(batches[0].rdd.getNumPartitions() for batches in sources),
    )
    input_dirs = [scratch_dir / f"feed{i}" for i in range(len(sources))]
    try:
        for input_dir in input_dirs:
            input_dir.create()
        streams = [
            spark.readStream.schema(batches[0].schema).parquet(input_dir.path)
            for batches, input_dir in zip(sources, input_dirs)
        ]
        for batch_index in range(max(map(len, sources))):
            pending = [
                (batches[batch_index], input_dir)
                for batches, input_dir in zip(sources, input_dirs)
                if batch_index < len(batches)
            ]
            run_concurrently(
                spark,
                *(
                    partial(batch_df.write.mode("append").parquet, input_dir.path)
                    for batch_df, input_dir in pending
                ),
            )
            with session_settings(spark, settings):
                query = start_query(*streams)
            query.awaitTermination()
    finally:
        scratch_dir.remove()


def _build_replay_settings(folder: Folder, splits: int) -> dict[str, str]:
    return {
        # State store partitions are not coalesced at runtime, so start with fewer for small inputs.
        _SHUFFLE_PARTITIONS: str(
            min(int(folder.spark.conf.get(_SHUFFLE_PARTITIONS)), 2 * max(splits, 1))
        ),
        # The next batch follows immediately and evicts expired state, so no-data micro-batches are unnecessary.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        **SHARED_CODEGEN_SETTINGS,
        **(_LOCAL_DISK_SETTINGS if folder.is_on_local_disk() else {}),
    }
