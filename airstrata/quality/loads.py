"""Data quality checks for the raw table, the detail store and the loads between them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    find_in_set,
    inline,
    lit,
    min_by,
    split,
    struct,
    timestamp_seconds,
    when,
)

from airstrata import schemas
from airstrata.functions.clock import (
    WINDOW_SECONDS,
    period_start,
    add_seconds,
    utc_date,
)
from airstrata.operators.detail import DetailStore
from airstrata.operators.keyed import join_dimension, split_by_max_stored_id, union_all
from airstrata.operators.mart import get_window_span
from airstrata.operators.validation import (
    READING_RULES,
    failed_fields,
    is_valid,
    build_validity_filter,
)
from airstrata.sources.layout import Layout, by_date

DISTINCT_READINGS = Layout(
    "raw/distinct_readings",
    {**schemas.RAW_READINGS, "copies": "bigint", "last_load_ts": "timestamp"},
    key=("record_id",),
    partitions=(by_date("time_stamp"),),
    order=("time_stamp",),
)

_ALL_ROWS = "*"


def summarize_window_loads(raw: DataFrame) -> DataFrame:
    """Return row counts and load status per 30-minute window from the first reading to the last, even if empty."""
    span = get_window_span(raw)
    schedule = raw.sparkSession.range(span.start, span.end, WINDOW_SECONDS)
    counts = raw.groupBy(period_start("time_stamp").alias("window_start")).agg(
        count("*").alias("raw_rows"), count_if(is_valid()).alias("valid_rows")
    )
    windows = schedule.select(timestamp_seconds("id").alias("window_start")).join(
        counts, "window_start", "left"
    )
    return windows.fillna(0).select(
        "window_start",
        add_seconds(col("window_start"), WINDOW_SECONDS).alias("window_end"),
        "raw_rows",
        "valid_rows",
        (col("raw_rows") - col("valid_rows")).alias("rejected_rows"),
        when(col("valid_rows") > 0, "success").otherwise("no_data").alias("status"),
    )


def compute_rule_failure_rates(raw: DataFrame) -> DataFrame:
    """Return the count and share of readings that fail validation, per UTC day and field.

    Readings are pre-aggregated by their combination of failed fields, which has low cardinality.
    """
    null_fields = failed_fields(
        {field_name: f"{field_name} IS NOT NULL" for field_name in READING_RULES}
    )
    failure_patterns = raw.groupBy(
        utc_date("time_stamp").alias("utc_date"),
        when(build_validity_filter("sensor_index"), col("sensor_index")).alias(
            "sensor_index"
        ),
        failed_fields().alias("failed"),
        null_fields.alias("nulls"),
    ).count()
    field_name = col("field_name")
    row_count = col("count")
    failed_names = array_remove(split("failed", ","), "")
    field_stats = (
        failure_patterns.withColumn(
            "field_name", explode(array_append(failed_names, _ALL_ROWS))
        )
        .groupBy("utc_date", "field_name")
        .agg(
            F.sum(row_count).alias("failed_rows"),
            F.sum(
                when(find_in_set(field_name, "nulls") > 0, row_count).otherwise(0)
            ).alias("null_rows"),
            F.sum(when(col("failed") == field_name, row_count).otherwise(0)).alias(
                "sole_cause_rows"
            ),
            count_distinct("sensor_index").alias("sensors"),
        )
    )
    day_total = F.max(when(field_name == _ALL_ROWS, col("failed_rows"))).over(
        Window.partitionBy("utc_date")
    )
    return field_stats.withColumn(
        "failed_share", col("failed_rows") / day_total
    ).filter(field_name != _ALL_ROWS)


def distinct_readings(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows on all 19 flat fields, keeping the lowest id and adding ``copies`` and ``last_load_ts``.

    Uses an aggregation so that duplicates, however many, are combined map-side before the shuffle.
    """
    return raw.groupBy(*schemas.FLAT_FIELDS).agg(
        F.min("record_id").alias("record_id"),
        min_by("load_ts", "record_id").alias("load_ts"),
        count("*").alias("copies"),
        F.max("load_ts").alias("last_load_ts"),
    )


def reconcile(
    raw: DataFrame, records: DataFrame, weather: DataFrame, particles: DataFrame
) -> DataFrame:
    """Reconcile raw rows with the three fact tables and count them per 30-minute window and outcome."""
    reconciled = with_reconciliation_outcome(raw, records, weather, particles)
    grouped = reconciled.groupBy(
        period_start("time_stamp").alias("window_start"), "outcome"
    )
    return grouped.agg(count("*").alias("row_count"))


def with_reconciliation_outcome(
    raw: DataFrame, records: DataFrame, weather: DataFrame, particles: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column with the result of reconciling each raw row with the three fact tables."""
    fact_tables = {
        "record": (records, ("sensor_index", "time_stamp")),
        "weather": (weather, schemas.WEATHER_VALUES),
        "particles": (particles, schemas.PARTICLE_VALUES),
    }
    joined = raw.withColumn("is_valid", is_valid())
    for name, (table, columns) in fact_tables.items():
        joined = joined.join(
            table.select("record_id", struct(*columns).alias(name)), "record_id", "left"
        )
    stored_count = sum(col(name).isNotNull().cast("int") for name in fact_tables)
    match_count = sum(
        (col(name) == struct(*columns)).cast("int")
        for name, (_, columns) in fact_tables.items()
    )
    outcome = (
        when(~col("is_valid") & (stored_count > 0), "stored_but_invalid")
        .when(~col("is_valid"), "rejected")
        .when(stored_count == 0, "pending")
        .when(stored_count < len(fact_tables), "incomplete")
        .when(match_count < len(fact_tables), "differs")
        .otherwise("matches")
    )
    return joined.select(*raw.columns, outcome.alias("outcome"))


def find_key_violations(store: DetailStore) -> DataFrame:
    """Find duplicate keys, orphaned foreign keys and incomplete records. A consistent store returns no rows.

    Tables that share a key are counted together in a single shuffle, which avoids one join per rule.
    """
    sensors, locations, records, weather, particles = map(col, DetailStore._fields)
    orphans = join_dimension(
        store.records,
        store.sensors,
        "sensor_index",
        spread_by="record_id",
        how="left_anti",
    )
    fact_counts = _count_keys(
        "record_id",
        records=store.records,
        weather=store.weather,
        particles=store.particles,
        unowned=orphans,
    )
    dim_counts = _count_keys(
        "sensor_index", sensors=store.sensors, locations=store.locations
    )
    fact_rules = {
        ("records", "repeated_key"): records > 1,
        ("records", "no_sensor"): col("unowned") > 0,
        ("records", "no_weather"): weather == 0,
        ("records", "no_particles"): particles == 0,
        ("weather", "repeated_key"): weather > 1,
        ("weather", "no_record"): records == 0,
        ("particles", "repeated_key"): particles > 1,
        ("particles", "no_record"): records == 0,
    }
    dim_rules = {
        ("sensors", "repeated_key"): sensors > 1,
        ("sensors", "no_location"): locations == 0,
        ("locations", "repeated_key"): locations > 1,
        ("locations", "no_sensor"): sensors == 0,
    }
    return _find_violations(fact_counts, fact_rules).unionByName(
        _find_violations(dim_counts, dim_rules)
    )


def summarize_store_changes(before: DetailStore, after: DetailStore) -> DataFrame:
    """Count the rows inserted and updated in each table between two versions of the detail store."""
    return union_all(
        [
            _count_table_changes(name, old, new)
            for name, old, new in zip(DetailStore._fields, before, after)
        ]
    )


def _count_table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    key, *value_columns = before.columns
    old, new = col("old"), col("new")
    row_struct = struct(*value_columns)
    maybe_existing, inserted = split_by_max_stored_id(
        after.select(key, row_struct.alias("new")), before, key
    )
    joined = before.select(key, row_struct.alias("old")).join(
        maybe_existing, key, "full"
    )
    return union_all([joined, inserted]).agg(
        _table_name_column(name),
        count(old).alias("rows_before"),
        count_if(old.isNull()).alias("rows_inserted"),
        count_if(old != new).alias("rows_updated"),
        count(new).alias("rows_after"),
    )


def _count_keys(key: str, **tables: DataFrame) -> DataFrame:
    tagged = [
        df.select(key, lit(tag).alias("tag")) for tag, df in enumerate(tables.values())
    ]
    counts = [
        count_if(col("tag") == tag).alias(name) for tag, name in enumerate(tables)
    ]
    return union_all(tagged).groupBy(col(key).alias("key_value")).agg(*counts)


def _find_violations(
    key_counts: DataFrame, rules: Mapping[tuple[str, str], Column]
) -> DataFrame:
    checks = (
        when(
            (col(table) > 0) & is_violated,
            struct(_table_name_column(table), lit(problem).alias("problem")),
        )
        for (table, problem), is_violated in rules.items()
    )
    results = key_counts.select(inline(array(*checks)), "key_value")
    return results.filter(col("problem").isNotNull())


def _table_name_column(name: str) -> Column:
    return lit(f"dds_{name}").alias("table_name")
