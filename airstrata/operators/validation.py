"""Validation rules for readings. Every field is required, so a single null or NaN rejects the whole reading."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, size, split

from airstrata import schemas

Rules = Mapping[str, str]

# The valid range of each field, as a SQL predicate. Temperature is in Fahrenheit. Spark treats NaN as greater
# than any number, so rules without an upper bound must exclude it explicitly.
READING_RULES: Rules = {
    "record_id": "record_id > 0",
    "sensor_index": "sensor_index > 0",
    "name": "char_length(name) <= 64",
    "location_type": "location_type IN (0, 1)",
    "latitude": "latitude BETWEEN -90 AND 90",
    "longitude": "longitude BETWEEN -180 AND 180",
    "channel_flags": "channel_flags >= 0",
    "confidence": "confidence BETWEEN 60 AND 100",
    "humidity": "humidity BETWEEN 0 AND 100",
    "temperature": "temperature BETWEEN -76 AND 176",
    "pressure": "pressure > 0 AND NOT isnan(pressure)",
    "pm1_0": "pm1_0 >= 0 AND NOT isnan(pm1_0)",
    "pm2_5": "pm2_5 BETWEEN 0 AND 500",
    "pm2_5_a": "pm2_5_a BETWEEN 0 AND 500",
    "pm2_5_b": "pm2_5_b BETWEEN 0 AND 500",
    "pm2_5_alt": "pm2_5_alt BETWEEN 0 AND 500",
    "pm10_0": "pm10_0 >= 0 AND NOT isnan(pm10_0)",
    "time_stamp": "time_stamp IS NOT NULL",
}

# A flattened document has no record id until it is loaded.
DOCUMENT_RULES: Rules = {
    field: rule for field, rule in READING_RULES.items() if field != "record_id"
}


def build_validity_filter(*fields: str, rules: Rules = READING_RULES) -> Column:
    """Combine the rules for the given fields (default: all) into a pushdown predicate. Null fields can make it null."""
    return expr(" AND ".join(f"({rules[field]})" for field in fields or rules))


def is_valid(rules: Rules = READING_RULES) -> Column:
    """Return whether a row passes every rule; never null."""
    return coalesce(build_validity_filter(rules=rules), lit(False))


def failed_fields(rules: Rules = READING_RULES) -> Column:
    """Return the sorted, comma-separated names of the fields that fail validation; empty for a valid row."""
    return concat_ws(
        ",", *(expr(f"if({rules[field]}, NULL, '{field}')") for field in sorted(rules))
    )


def valid_readings(raw_df: DataFrame, rules: Rules = READING_RULES) -> DataFrame:
    """Return the 18 validated fields of the raw readings that pass every rule."""
    return raw_df.filter(build_validity_filter(rules=rules)).select(
        *schemas.VALID_READINGS
    )


def get_rejected_readings(raw_df: DataFrame, rules: Rules = READING_RULES) -> DataFrame:
    """Return the raw readings that fail validation, with the names and count of their failed fields."""
    rejected = raw_df.filter(~is_valid(rules)).select(
        *schemas.RECORD_FIELDS, failed_fields(rules).alias("failed_fields")
    )
    return rejected.withColumn("failed_count", size(split("failed_fields", ",")))
