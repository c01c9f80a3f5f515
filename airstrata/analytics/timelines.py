"""Per-sensor time series analytics.

The window functions run over mart rows, so each sensor has at most 48 rows per day however often it reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from airstrata.functions.aqi import AqiScale, aqi_from_estimate, category
from airstrata.functions.clock import (
    DAY,
    HOUR,
    WINDOW_SECONDS,
    period_number,
    period_time,
)
from airstrata.operators.mart import mean_aqi
from airstrata.schemas import MART_KEY

WINDOWS_PER_DAY = DAY // WINDOW_SECONDS

# Linear correction for low-cost optical sensors, from Barkjohn, Gantt and Clements (Atmos. Meas. Tech., 2021).
_CHANNEL_GAIN = 0.524
_HUMIDITY_GAIN = -0.0862
_OFFSET = 5.75

# Long gaps are filled in blocks of this many windows to bound the size of each generated array.
_FILL_BLOCK_SIZE = 4096


def trailing_day(windows: DataFrame, min_windows: int = 36) -> DataFrame:
    """Compute the rolling PM2.5 mean and AQI over all readings in the 24 hours up to each scored window's end.

    Both are null unless at least ``min_windows`` half-hour windows in that period have readings.
    """
    last_24h = (
        Window.partitionBy("sensor_index")
        .orderBy(period_number("window_start"))
        .rangeBetween(1 - WINDOWS_PER_DAY, 0)
    )
    rolling_totals = windows.select(
        *MART_KEY,
        count("*").over(last_24h).alias("window_count"),
        F.sum(col("pm2_5_avg") * col("measurements")).over(last_24h).alias("pm2_5_sum"),
        F.sum("pm2_5_thousandths").over(last_24h).alias("pm2_5_thousandths"),
        F.sum("measurements").over(last_24h).alias("measurements"),
    )
    has_min_windows = col("window_count") >= min_windows
    return rolling_totals.select(
        *MART_KEY,
        "window_count",
        "measurements",
        when(has_min_windows, col("pm2_5_sum") / col("measurements")).alias(
            "pm2_5_24h"
        ),
        when(has_min_windows, mean_aqi()).alias("aqi_24h"),
    )


def compute_nowcast(mart: DataFrame) -> DataFrame:
    """Compute the EPA NowCast per sensor and UTC hour, a 12-hour mean that favours recent hours when PM2.5 varies.

    Weights decay exponentially with age. The decay factor is the ratio of the minimum to the maximum hourly
    mean, clamped to at least 0.5. The values are null unless two of the latest three hours have readings.
    """
    hourly_mean = F.sum(col("pm2_5_avg") * col("measurements")) / F.sum("measurements")
    hour = period_number("window_start", HOUR)
    sensor_hours = mart.groupBy("sensor_index", hour.alias("hour")).agg(
        hourly_mean.alias("level")
    )
    window_spec = Window.partitionBy("sensor_index").orderBy("hour")
    last_12h = window_spec.rangeBetween(-11, 0)
    min_max_ratio = try_divide(
        F.min("level").over(last_12h), F.max("level").over(last_12h)
    )
    lookback_rows = sensor_hours.select(
        "sensor_index",
        "hour",
        greatest(min_max_ratio, lit(0.5)).alias("decay"),
        (count("*").over(window_spec.rangeBetween(-2, 0)) >= 2).alias("is_current"),
        collect_list(struct("hour", "level")).over(last_12h).alias("span"),
    ).withColumn("earlier", explode("span"))
    weight = when(col("is_current"), F.pow("decay", col("hour") - col("earlier.hour")))
    weighted_means = lookback_rows.groupBy("sensor_index", "hour").agg(
        count("*").alias("hours_used"),
        (F.sum(weight * col("earlier.level")) / F.sum(weight)).alias("pm2_5_nowcast"),
    )
    return weighted_means.select(
        "sensor_index",
        period_time(col("hour"), HOUR).alias("hour_start"),
        "hours_used",
        "pm2_5_nowcast",
        aqi_from_estimate(col("pm2_5_nowcast")).alias("aqi_nowcast"),
    )


def correct_for_humidity(mart: DataFrame) -> DataFrame:
    """Correct each window's PM2.5 and AQI to approximate a regulatory monitor.

    Optical sensors overestimate PM2.5 at high humidity.
    """
    channel_mean = (col("pm2_5_a_avg") + col("pm2_5_b_avg")) / 2
    corrected_pm2_5 = greatest(
        _CHANNEL_GAIN * channel_mean + _HUMIDITY_GAIN * col("humidity_avg") + _OFFSET,
        lit(0.0),
    )
    corrected = mart.select(
        *MART_KEY, "pm2_5_avg", "aqi", corrected_pm2_5.alias("corrected_pm2_5")
    )
    return corrected.withColumn(
        "corrected_aqi", aqi_from_estimate(col("corrected_pm2_5"))
    )


def rescore(windows: DataFrame, scale: AqiScale) -> DataFrame:
    """Recompute each scored window's AQI from its exact mean using ``scale``, and flag category changes."""
    rescored = windows.select(*MART_KEY, "aqi", mean_aqi(scale).alias("revised_aqi"))
    return rescored.withColumn(
        "category_changed", category(col("aqi")) != category(col("revised_aqi"))
    )


def detect_episodes(
    mart: DataFrame, above_aqi: int = 100, min_windows: int = 2
) -> DataFrame:
    """Find each sensor's runs of consecutive windows with AQI above ``above_aqi``. A missing window ends a run."""
    window_spec = Window.partitionBy("sensor_index").orderBy("window_start")
    # Gaps and islands: both numbers increase by one across consecutive windows, so their difference identifies the run.
    run_id = period_number("window_start") - row_number().over(window_spec)
    episodes = (
        mart.filter(col("aqi") > above_aqi)
        .withColumn("spell", run_id)
        .groupBy("sensor_index", "spell")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            count("*").alias("window_count"),
            F.max("aqi").alias("peak_aqi"),
            min_by("window_start", struct(-col("aqi"), "window_start")).alias(
                "peak_window"
            ),
            F.sum("exceed_35_cnt").alias("exceedances"),
        )
    )
    return episodes.filter(col("window_count") >= min_windows).drop("spell")


def resample_and_interpolate(mart: DataFrame, max_gap: int = 4) -> DataFrame:
    """Resample each sensor's PM2.5 to a regular half-hour grid between its first and last window.

    Gaps of up to ``max_gap`` windows are interpolated linearly; longer ones stay null.
    """
    window_spec = Window.partitionBy("sensor_index").orderBy("window_start")
    window_index = period_number("window_start")
    pm2_5 = col("pm2_5_avg")
    segments = mart.select(
        "sensor_index",
        window_index.alias("first_window"),
        pm2_5,
        coalesce(lead(window_index).over(window_spec) - window_index, lit(1)).alias(
            "steps"
        ),
        (lead(pm2_5).over(window_spec) - pm2_5).alias("rise"),
    )
    num_steps = col("steps")
    block_start = col("block")
    step = col("step")
    grid = segments.withColumn(
        "block", explode(sequence(lit(0), num_steps - 1, lit(_FILL_BLOCK_SIZE)))
    ).withColumn(
        "step",
        explode(
            sequence(block_start, least(block_start + _FILL_BLOCK_SIZE, num_steps) - 1)
        ),
    )
    is_short_gap = num_steps - 1 <= max_gap
    return grid.select(
        "sensor_index",
        period_time(col("first_window") + step).alias("window_start"),
        when(step == 0, pm2_5)
        .when(is_short_gap, pm2_5 + col("rise") * step / num_steps)
        .alias("pm2_5"),
        when(step == 0, "measured")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
        .alias("fill_status"),
    )
