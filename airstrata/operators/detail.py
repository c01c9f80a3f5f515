"""Data model of the detail store: splits valid readings into five tables and joins them back together."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from airstrata import schemas
from airstrata.functions.clock import TimestampLike, timestamp_literal, period_number
from airstrata.functions.geo import PlanarDegrees
from airstrata.operators.keyed import first_per_key, join_dimension
from airstrata.operators.nearest import NearestNeighbourSearch
from airstrata.operators.ranges import build_id_range_filter


class DetailStore(NamedTuple):
    """Two dimension tables keyed by ``sensor_index`` and three fact tables keyed by ``record_id``."""

    sensors: DataFrame
    locations: DataFrame
    records: DataFrame
    weather: DataFrame
    particles: DataFrame

    def readings(self, how: str = "inner") -> DataFrame:
        """Join records to their weather and particle values. ``load_ts`` comes from the records table."""
        weather = self.weather.drop("load_ts")
        particles = self.particles.drop("load_ts")
        return self.records.join(weather, "record_id", how).join(
            particles, "record_id", how
        )

    def narrowed_to(self, condition: Column) -> "DetailStore":
        """Filter records by a condition and push their id ranges down to the scans of the other two fact tables."""
        records = self.records.filter(condition)
        id_filter = build_id_range_filter(records, "record_id")
        return self._replace(
            records=records,
            weather=self.weather.filter(id_filter),
            particles=self.particles.filter(id_filter),
        )


class Gazetteer:
    """Finds the nearest place by planar distance in degrees, with no distance limit. The lowest ``place_id`` breaks ties."""

    def __init__(self, places: DataFrame) -> None:
        self._search = NearestNeighbourSearch(
            places.select(*schemas.PLACES),
            "place_id",
            PlanarDegrees(),
            cell_capacity=512,
        )

    def locate(self, sensors: DataFrame) -> DataFrame:
        """Add the nearest ``place_id`` and its labels. Expects one row per sensor, each with a position."""
        return self._search.join(sensors, "sensor_index").select(
            *sensors.columns, "place_id", *schemas.PLACE_LABELS
        )


def with_load_time(df: DataFrame, run_time: TimestampLike) -> DataFrame:
    """Add ``load_ts``, set to the run time so that it matches across all tables the run writes."""
    return df.withColumn("load_ts", timestamp_literal(run_time))


def filter_new_sensors(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the readings of sensors that are not yet in the dimension table."""
    return join_dimension(
        readings,
        dimension.select("sensor_index"),
        "sensor_index",
        spread_by="record_id",
        how="left_anti",
    )


def get_first_seen_attributes(valid_df: DataFrame) -> DataFrame:
    """Return each sensor's attributes from the lowest ``record_id`` in its earliest half-hour window."""
    first_seen = first_per_key(
        valid_df.select(*schemas.RECORD_FIELDS, *schemas.SENSOR_ATTRIBUTES),
        ["sensor_index"],
        [period_number("time_stamp"), "record_id"],
    )
    return first_seen.select("sensor_index", *schemas.SENSOR_ATTRIBUTES)


def get_first_seen_positions(valid_df: DataFrame) -> DataFrame:
    """Return each sensor's position from the highest ``record_id`` in its earliest half-hour window.

    Only the earliest window is used, so a long backfill gives the same result as half-hourly incremental runs.
    """
    first_seen = first_per_key(
        valid_df.select(*schemas.RECORD_FIELDS, *schemas.POSITION),
        ["sensor_index"],
        [period_number("time_stamp"), -col("record_id")],
    )
    return first_seen.select("sensor_index", *schemas.POSITION)


def fill_missing_labels(locations: DataFrame) -> DataFrame:
    """Select the location columns used in reports, replacing null labels with empty strings."""
    labels = (coalesce(label, lit("")).alias(label) for label in schemas.PLACE_LABELS)
    return locations.select("sensor_index", *labels, *schemas.POSITION)


def denormalise(store: DetailStore) -> DataFrame:
    """Left join every record to the other four tables, leaving nulls where there is no match."""
    dimensions = store.sensors.drop("load_ts").join(
        store.locations.drop("load_ts"), "sensor_index", "full"
    )
    joined = join_dimension(
        store.readings("left"),
        dimensions,
        "sensor_index",
        spread_by="record_id",
        how="left",
    )
    return joined.select(
        "record_id", "time_stamp", *schemas.SENSOR_FIELDS, *schemas.PLACE_LABELS
    )
