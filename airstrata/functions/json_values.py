"""Strict JSON parsing using Spark's VARIANT type. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    schema_of_variant,
    substring_index,
    timestamp_seconds,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# The last second of the year 9999.
MAX_EPOCH_SECONDS = 253402300799

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Maps VARIANT type name prefixes to JSON types. All other VARIANT types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def parse_json_with_checksum(text: Column) -> Column:
    """Parse ``[text, checksum of text]`` into a VARIANT. Read the result with :func:`extract_verified_json`.

    Spark's parser stops after the first value and ignores trailing content. The checksum is parsed as
    the array's second element only if the text is exactly one JSON value.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def extract_verified_json(parsed: Column, text: Column, sql_type: str) -> Column:
    """Return the parsed value as ``sql_type``, or null unless ``text`` is one complete JSON value of that type."""
    checksum_matches = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)
    return when(checksum_matches, try_variant_get(parsed, "$[0]", sql_type))


def epoch_to_timestamp(value: Column) -> Column:
    """Convert a VARIANT holding unquoted integer epoch seconds to a timestamp. Return null for anything else."""
    seconds = try_variant_get(value, "$", "bigint")
    is_epoch = (schema_of_variant(value) == "BIGINT") & seconds.between(
        0, MAX_EPOCH_SECONDS
    )
    return timestamp_seconds(when(is_epoch, seconds))


def conform(text: Column, sql_type: str) -> Column:
    """Cast the text of a JSON value to ``sql_type``.

    Numeric types accept only decimal notation. Integers round half away from zero. Out-of-range values become null.
    """
    if sql_type == "string":
        return text
    double_value = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    if sql_type in ("int", "bigint"):
        # Check the magnitude first, because the exact decimal cast can be very slow for huge exponents.
        magnitude = F.abs(text.try_cast("double"))
        decimal_value = when(magnitude < 0.25, 0).when(
            magnitude < 1e19, text.try_cast("decimal(38,0)")
        )
        return when(text.rlike(_DECIMAL_PATTERN), decimal_value.try_cast(sql_type))
    return when(F.abs(text.try_cast("double")) < float("inf"), double_value)


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: object, array, string, boolean, null or number."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return coalesce(try_element_at(type_map, variant_type), lit("number"))
