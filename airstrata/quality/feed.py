"""Data quality checks on the sensor service feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    try_element_at,
    try_variant_get,
    when,
)

from airstrata.functions.clock import period_start, seconds_between
from airstrata.functions.json_values import json_type
from airstrata.operators.documents import (
    event_or_arrival_time,
    is_late,
    parse_documents,
    filter_well_formed,
    with_parsed_json,
)
from airstrata.operators.responses import classify_responses
from airstrata.operators.validation import (
    DOCUMENT_RULES,
    is_valid,
    build_validity_filter,
)

_JSON_OBJECT_TYPE = "map<string, variant>"


def summarize_late_documents(documents: DataFrame) -> DataFrame:
    """Count, per half-hour window, the well-formed documents that arrived after it closed and missed its scheduled run."""
    return (
        filter_well_formed(parse_documents(documents))
        .groupBy(period_start("time_stamp").alias("window_start"))
        .agg(
            count("*").alias("document_count"),
            count_if(is_late()).alias("late_count"),
            count_distinct(when(is_late(), col("sensor_index"))).alias("late_sensors"),
            F.max(seconds_between("time_stamp", "fetched_at")).alias(
                "max_delay_seconds"
            ),
        )
    )


def summarize_document_validity(documents: DataFrame) -> DataFrame:
    """Count the malformed, rejected and valid documents handled by each half-hour window's run."""
    is_malformed = col("reason").isNotNull()
    passes_rules = is_valid(DOCUMENT_RULES)
    return (
        parse_documents(documents)
        .groupBy(period_start(event_or_arrival_time()).alias("window_start"))
        .agg(
            count("*").alias("documents"),
            count_if(is_malformed).alias("malformed"),
            count_if(~is_malformed & ~passes_rules).alias("rejected"),
            count_if(~is_malformed & passes_rules).alias("valid"),
        )
        .withColumn("valid_share", col("valid") / col("documents"))
    )


def profile_json_keys(documents: DataFrame) -> DataFrame:
    """Profile the keys and JSON types sent by each API version, at the top level and inside ``sensor``.

    Flattening silently drops unknown keys and nulls unexpected types, so this report exposes such schema drift.
    """
    parsed = with_parsed_json(documents, "payload", "top", _JSON_OBJECT_TYPE)
    version = try_element_at("top", lit("api_version"))
    sensor = try_variant_get(
        try_element_at("top", lit("sensor")), "$", _JSON_OBJECT_TYPE
    )
    objects = parsed.select(
        when(json_type(version) == "string", version.cast("string"))
        .otherwise("")
        .alias("api_version"),
        "fetched_at",
        create_map(lit("top"), col("top"), lit("sensor"), sensor).alias("levels"),
    ).select(
        "api_version", "fetched_at", explode("levels").alias("key_level", "entries")
    )
    keys = objects.select(
        "api_version",
        "fetched_at",
        "key_level",
        explode("entries").alias("key_name", "value"),
    )
    return keys.groupBy(
        "api_version",
        "key_level",
        "key_name",
        json_type(col("value")).alias("json_type"),
    ).agg(
        count("*").alias("document_count"),
        F.min("fetched_at").alias("first_fetched_at"),
    )


def classify_poll_list(poll_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each listed or requested sensor id as unlisted, never_polled, alive, gone or failing."""
    is_success = col("failure_class").isNull()
    entry_counts = poll_list.groupBy("sensor_index").agg(
        count("*").alias("list_entries")
    )
    request_stats = (
        classify_responses(responses)
        .groupBy("sensor_index")
        .agg(
            count("*").alias("requests"),
            count_if(is_success).alias("successes"),
            F.max(when(is_success, col("polled_at"))).alias("last_success_at"),
            count_if(col("status") == 404).alias("not_found"),
        )
    )
    return (
        entry_counts.join(request_stats, "sensor_index", "full")
        .fillna(0)
        .withColumn("verdict", _poll_status_column())
        .drop("not_found")
    )


def find_heavy_hitter_sensors(raw: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the sensors with at least ``min_percent`` of all rows, a sign of runaway polling.

    Partial aggregation shuffles only one count per sensor and task, so ``estimated_rows`` is an exact count.
    """
    valid_sensor_rows = raw.filter(build_validity_filter("sensor_index"))
    counts = valid_sensor_rows.groupBy("sensor_index").agg(
        count("*").alias("estimated_rows")
    )
    counts_with_total = counts.withColumn(
        "total_rows", valid_sensor_rows.agg(count("*")).scalar()
    )
    return counts_with_total.filter(
        col("estimated_rows") * 100 >= col("total_rows") * min_percent
    )


def _poll_status_column() -> Column:
    return (
        when(col("list_entries") == 0, "unlisted")
        .when(col("requests") == 0, "never_polled")
        .when(col("successes") > 0, "alive")
        .when(col("not_found") * 2 > col("requests"), "gone")
        .otherwise("failing")
    )
