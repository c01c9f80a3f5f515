"""Export valid readings as UTF-8 JSON Lines with ISO-8601 timestamps for external consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from airstrata import schemas
from airstrata.functions.clock import ISO_FORMAT, parse_iso


def write_readings(valid_df: DataFrame, path: str) -> None:
    """Write one JSON object per reading to a directory that must not already exist."""
    valid_df.select(*schemas.VALID_READINGS).write.options(
        timestampFormat=ISO_FORMAT, timeZone="UTC"
    ).json(path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, adding the original timestamp string (``time_stamp_text``) and ``epoch_seconds``."""
    json_schema = schemas.to_ddl({**schemas.VALID_READINGS, "time_stamp": "string"})
    raw_df = spark.read.schema(json_schema).option("mode", "FAILFAST").json(path)
    parsed_df = raw_df.withColumn("time_stamp_text", col("time_stamp")).withColumn(
        "time_stamp", parse_iso("time_stamp")
    )
    return parsed_df.withColumn("epoch_seconds", unix_seconds("time_stamp"))
