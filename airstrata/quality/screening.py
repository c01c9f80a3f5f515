"""Screen the raw feed for publication by removing invalid, duplicate, stuck and spike readings, in that order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from airstrata import schemas
from airstrata.functions.aqi import EXCEEDANCE_LIMIT, aqi_from_mean, thousandths
from airstrata.functions.clock import DAY, period_number, utc_date
from airstrata.operators.keyed import skew_join, union_all
from airstrata.operators.ordered import Measure
from airstrata.operators.validation import is_valid
from airstrata.quality.loads import distinct_readings
from airstrata.quality.sensors import find_stuck_runs
from airstrata.quality.spikes import find_spikes
from airstrata.session import run_concurrently
from airstrata.sources.layout import Layout, by_date
from airstrata.sources.scratch import SaveFn, scratch_tables
from airstrata.sources.warehouse import Warehouse

SCREENING_STAGES = ("invalid", "copy", "stuck", "spike")

SCREENED_READINGS = Layout(
    "screened/readings", schemas.RAW_READINGS, partitions=(by_date("time_stamp"),)
)
REMOVED_READINGS = Layout(
    "screened/removed",
    {**schemas.RAW_READINGS, "stage": "string"},
    partitions=SCREENED_READINGS.partitions,
)
DAILY_SUMMARY = Layout(
    "screened/sensor_days",
    {
        "sensor_index": "bigint",
        "utc_date": "date",
        **{f"{stage}_rows": "bigint" for stage in (*SCREENING_STAGES, "kept")},
        "pm2_5_avg": "double",
        "aqi": "int",
        "exceed_35_cnt": "bigint",
    },
)


def publish_screened(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the screened readings, the removed readings (tagged with ``stage``) and the daily sensor summary."""
    screened_table = warehouse.table(SCREENED_READINGS)
    removed_table = warehouse.table(REMOVED_READINGS)
    with scratch_tables(warehouse.spark) as save:
        detectors: dict[str, Callable[[DataFrame], DataFrame]] = {
            "copy": lambda df: df.join(distinct_readings(df), "record_id", "left_anti"),
            "stuck": lambda df: _find_stuck_readings(df, save),
            "spike": find_spikes,
        }
        screened, removed_dfs = raw.filter(is_valid()), [
            raw.filter(~is_valid()).withColumn("stage", lit("invalid"))
        ]
        for stage, detect in detectors.items():
            flagged_ids = save(detect(screened).select("record_id"))
            removed_dfs.append(
                screened.join(flagged_ids, "record_id", "left_semi").withColumn(
                    "stage", lit(stage)
                )
            )
            screened = screened.join(flagged_ids, "record_id", "left_anti")
        run_concurrently(
            warehouse.spark,
            lambda: screened_table.overwrite(screened),
            lambda: removed_table.overwrite(union_all(removed_dfs)),
        )
    tagged_readings = removed_table.read().unionByName(
        screened_table.read().withColumn("stage", lit("kept"))
    )
    warehouse.table(DAILY_SUMMARY).overwrite(_summarize_sensor_days(tagged_readings))


def _find_stuck_readings(valid: DataFrame, save: SaveFn) -> DataFrame:
    """Find readings in stuck runs. Joining on sensor and day limits fan-out, as each run lasts at least an hour."""
    run_days = sequence(
        period_number("first_time", DAY), period_number("last_time", DAY)
    )
    sort_key = struct("time_stamp", "record_id")
    runs = find_stuck_runs(
        valid, save=save, first=Measure(F.min, sort_key), last=Measure(F.max, sort_key)
    )
    runs = runs.select("sensor_index", explode(run_days).alias("day"), "first", "last")
    readings = valid.select(
        *schemas.RECORD_FIELDS, period_number("time_stamp", DAY).alias("day")
    )
    joined = skew_join(readings, runs, ["sensor_index", "day"], ["record_id"])
    return joined.filter(sort_key.between(col("first"), col("last")))


def _summarize_sensor_days(tagged_readings: DataFrame) -> DataFrame:
    kept_pm2_5 = when(col("stage") == "kept", col("pm2_5"))
    kept_count = col("kept_rows")
    grouped = tagged_readings.filter(col("sensor_index") > 0).groupBy(
        "sensor_index", utc_date("time_stamp").alias("utc_date")
    )
    daily_stats = grouped.agg(
        *(
            count_if(col("stage") == stage).alias(f"{stage}_rows")
            for stage in (*SCREENING_STAGES, "kept")
        ),
        avg(kept_pm2_5).alias("pm2_5_avg"),
        F.sum(thousandths(kept_pm2_5)).alias("thousandths"),
        count_if(kept_pm2_5 > EXCEEDANCE_LIMIT).alias("exceed_35_cnt"),
    )
    return daily_stats.withColumn(
        "aqi", when(kept_count > 0, aqi_from_mean(col("thousandths"), kept_count))
    )
