"""The US EPA Air Quality Index (AQI) for PM2.5.

The index is defined on concentrations truncated to one decimal place. Truncating a binary float can give a
result one tenth too low, so concentrations are represented as integer tenths or thousandths of a µg/m³.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    isnan,
    least,
    lit,
    rint,
    when,
)

# A single PM2.5 reading strictly above this threshold, in µg/m³, is an exceedance.
EXCEEDANCE_LIMIT = 35


class Band(NamedTuple):
    low: float
    high: float
    low_index: int
    high_index: int


@dataclass(frozen=True)
class AqiScale:
    """Contiguous concentration bands in ascending order, and the AQI for concentrations above the last band."""

    bands: tuple[Band, ...]
    beyond: int | None = None


# The EPA's 2012 PM2.5 breakpoints: concentration range in µg/m³, then index range.
EPA_2012 = AqiScale(
    (
        Band(0.0, 12.0, 0, 50),
        Band(12.1, 35.4, 51, 100),
        Band(35.5, 55.4, 101, 150),
        Band(55.5, 150.4, 151, 200),
        Band(150.5, 250.4, 201, 300),
        Band(250.5, 350.4, 301, 400),
        Band(350.5, 500.4, 401, 500),
    )
)

# The breakpoints as revised in 2024.
EPA_2024 = AqiScale(
    (
        Band(0.0, 9.0, 0, 50),
        Band(9.1, 35.4, 51, 100),
        Band(35.5, 55.4, 101, 150),
        Band(55.5, 125.4, 151, 200),
        Band(125.5, 225.4, 201, 300),
        Band(225.5, 325.4, 301, 500),
    ),
    beyond=500,
)

# Maps each EPA category name to its minimum AQI.
CATEGORIES = {
    "Good": 0,
    "Moderate": 51,
    "Unhealthy for Sensitive Groups": 101,
    "Unhealthy": 151,
    "Very Unhealthy": 201,
    "Hazardous": 301,
}

_OUT_OF_RANGE_CONCENTRATION = 1e9


def tenths(concentration: Column) -> Column:
    """Truncate a concentration's decimal value to integer tenths. Return null for null, NaN or negative input."""
    capped = least(concentration, lit(_OUT_OF_RANGE_CONCENTRATION))
    rounded = floor(capped * 10 + 0.5)
    truncated = rounded - (rounded / 10 > capped).cast("int")
    return when((concentration >= 0) & ~isnan(concentration), truncated)


def thousandths(concentration: Column) -> Column:
    """Round a valid concentration's decimal value half up to integer thousandths, so that sums are exact."""
    floored = floor(concentration * 1000)
    return floored + (concentration >= (2 * floored + 1) / 2000).cast("int")


def aqi_from_tenths(concentration_tenths: Column, scale: AqiScale = EPA_2012) -> Column:
    """Interpolate the AQI within its band, rounding half to even. Return null for values the scale does not cover."""
    index = when(
        concentration_tenths.isNull()
        | (concentration_tenths < round(scale.bands[0].low * 10)),
        None,
    )
    for band in scale.bands:
        low = round(band.low * 10)
        high = round(band.high * 10)
        index_offset = (
            (concentration_tenths - low)
            * (band.high_index - band.low_index)
            / (high - low)
        )
        index = index.when(
            concentration_tenths <= high, rint(index_offset + band.low_index)
        )
    return index.otherwise(scale.beyond).cast("int")


def aqi(concentration: Column, scale: AqiScale = EPA_2012) -> Column:
    """Return the AQI of a single concentration, or 0 if the AQI is undefined."""
    return coalesce(aqi_from_tenths(tenths(concentration), scale), lit(0))


def aqi_from_mean(
    thousandths_sum: Column, count: Column, scale: AqiScale = EPA_2012
) -> Column:
    """Return the AQI of the exact mean of ``count`` readings, or 0 if the AQI is undefined."""
    return coalesce(
        aqi_from_tenths(call_function("div", thousandths_sum, count * 100), scale),
        lit(0),
    )


def aqi_from_estimate(concentration: Column, scale: AqiScale = EPA_2012) -> Column:
    """Return the AQI of a computed concentration, or null if the AQI is undefined.

    An epsilon is added before truncating because floating-point error can leave the value just below a tenth.
    """
    return aqi_from_tenths(floor(concentration * 10 + 1e-9), scale)


def category(index: Column) -> Column:
    """Return the EPA category name for an AQI value, or null if the value is null."""
    category_name = when(index.isNull(), None)
    for label, min_index in reversed(CATEGORIES.items()):
        category_name = category_name.when(index >= min_index, label)
    return category_name
