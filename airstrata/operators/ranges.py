"""Summarise a batch's ids or timestamps as a few covering ranges for predicate pushdown."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from airstrata.functions.clock import WINDOW_SECONDS, Interval, period_number

MAX_RANGES = 32
_NUM_BUCKETS = 4096


def find_covering_ranges(df: DataFrame, value: Column) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive ranges that cover every integer ``value`` and skip the widest gaps."""
    low, high, count = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if not count:
        return []
    if high - low < 2:
        return [(low, high)]
    bucket = shiftright(value, ((high - low) // _NUM_BUCKETS).bit_length())
    bucket_bounds = sorted(
        row[1:] for row in df.groupBy(bucket).agg(F.min(value), F.max(value)).collect()
    )
    gaps = [
        (left[1], right[0])
        for left, right in zip(bucket_bounds, bucket_bounds[1:])
        if right[0] - left[1] > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    return list(
        zip(
            [low, *(gap_end for _, gap_end in widest_gaps)],
            [*(gap_start for gap_start, _ in widest_gaps), high],
        )
    )


def build_id_range_filter(df: DataFrame, column: str) -> Column:
    """Build a range predicate that matches every id in ``df`` and excludes the widest gaps between them."""
    return any_of(
        [
            col(column).between(*bounds)
            for bounds in find_covering_ranges(df, col(column))
        ]
    )


def find_covering_intervals(df: DataFrame, time_column: str) -> list[Interval]:
    """Return a few intervals, aligned to half-hour windows, that cover every value of ``time_column``."""
    ranges = find_covering_ranges(df, period_number(time_column))
    return [
        Interval(first * WINDOW_SECONDS, (last + 1) * WINDOW_SECONDS)
        for first, last in ranges
    ]


def any_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions, lit(False))
