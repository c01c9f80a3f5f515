"""Operators on keyed rows: deduplication, upserts, anti joins and skew-aware joins."""

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

SortOrder = Sequence[Column | str]

BROADCAST_ROW_LIMIT = 500_000
LOOKUP_SALT_BUCKETS = 64
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 256


def first_per_key(rows: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key. Partial aggregation shuffles one row per key and task, regardless of skew."""
    return _deduplicate_by_key(rows, key, order, min_by)


def last_per_key(rows: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row per key."""
    return _deduplicate_by_key(rows, key, order, max_by)


def anti_join_null_safe(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``, using null-safe equality.

    Rows of ``other`` with an all-null key are dropped before the join, as they would all shuffle to one task.
    """
    with_key = other.filter(" OR ".join(f"{column} IS NOT NULL" for column in key))
    existing_keys = with_key.selectExpr(
        *(f"{column} AS _known_{column}" for column in key)
    )
    return rows.join(
        existing_keys,
        [col(column).eqNullSafe(col(f"_known_{column}")) for column in key],
        "left_anti",
    )


def anti_join_by_id_range(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Anti join using range partitioning on ``key``, so writing a table ordered by id needs no second shuffle."""
    drop_flag = temp_column_name()
    tombstones = ids.filter(col(key).isNotNull()).select(
        key, lit(True).alias(drop_flag)
    )
    combined = union_all(
        [rows.filter(col(key).isNotNull()), tombstones]
    ).repartitionByRange(key)
    flagged = combined.withColumn(
        drop_flag, F.max(drop_flag).over(Window.partitionBy(key))
    )
    return (
        flagged.filter(col(drop_flag).isNull())
        .drop(drop_flag)
        .unionByName(rows.filter(col(key).isNull()))
    )


def split_by_max_stored_id(
    rows: DataFrame, stored: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may be in ``stored`` and those above its maximum id, which are new and need no join."""
    max_id = stored.agg(F.max(key)).first()[0]
    is_above_max = coalesce(col(key) > lit(max_id), lit(False))
    return rows.filter(~is_above_max), rows.filter(is_above_max)


def compute_upsert_changes(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the new and changed rows an upsert must write, with an ``is_update`` flag.

    Batch values, including nulls, overwrite stored values except in the ``keep`` columns.
    """
    value_columns = [column for column in batch.columns if column not in (*key, *keep)]
    joined = batch.join(
        stored.select(*key, struct(*value_columns, *keep).alias("_stored")),
        list(key),
        "left",
    )
    stored_row = col("_stored")
    is_update = stored_row.isNotNull()
    is_unchanged = struct(*value_columns).eqNullSafe(
        struct(*(stored_row[column].alias(column) for column in value_columns))
    )
    preserved_columns = {
        column: when(is_update, stored_row[column]).otherwise(col(column))
        for column in keep
    }
    return (
        joined.filter(~(is_update & is_unchanged))
        .withColumns({**preserved_columns, "is_update": is_update})
        .drop("_stored")
    )


def is_broadcastable(rows: int) -> bool:
    return rows <= BROADCAST_ROW_LIMIT


def apply_join_hint(rows: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the upper bound ``max_rows`` is small enough, otherwise a sort-merge join."""
    return rows.hint("broadcast" if is_broadcastable(max_rows) else "merge")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join batch or streaming facts to a dimension (inner, left or anti) without sending a hot key to a single task.

    The dimension is counted and broadcast if small. Otherwise it is replicated across all salt buckets,
    and each fact is salted by the hash of its ``spread_by`` column.
    """
    if is_broadcastable(dimension.count()):
        return facts.join(broadcast(dimension), key, how)
    salted = facts.withColumn(
        "_salt", pmod(F.hash(spread_by), lit(LOOKUP_SALT_BUCKETS))
    )
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(LOOKUP_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def skew_join(
    facts: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join two large tables (inner, left, semi or anti), salting only the hot keys of ``facts``.

    ``facts`` is scanned first to find the hot keys, so it should be cheap to read twice.
    """
    return salted_join(facts, other, key, find_hot_keys(facts, key), spread_by, how)


def find_hot_keys(facts: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return keys with more than ``ROWS_PER_SALT`` rows and their bucket count ``_salts``, or None if there are none.

    Only the ``MAX_HOT_KEYS`` largest are returned, so a key cut by that limit has under ``1 / MAX_HOT_KEYS`` of the rows.
    """
    salt_counts = facts.groupBy(*key).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = (
        salt_counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        broadcast(facts.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    hot_keys: DataFrame | None,
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join after salting the facts of ``hot_keys`` by ``spread_by`` and replicating the matching rows of ``other``."""
    key = list(key)
    salt_column = temp_column_name()
    salt_count_column = temp_column_name()
    if hot_keys is None:
        return facts.join(other, key, how)
    hot_keys = hot_keys.toDF(*key, salt_count_column)
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(coalesce(salt_count_column, lit(1)), lit(num_partitions)).cast(
        "int"
    )
    salted = facts.join(hot_keys, key, "left").withColumn(
        salt_column, pmod(F.hash(*spread_by), num_salts)
    )
    replicated = other.join(hot_keys, key, "left").withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop(salt_count_column)
        .join(replicated.drop(salt_count_column), [*key, salt_column], how)
        .drop(salt_column)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: SortOrder, agg_fn
) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in key]
    deduplicated = rows.groupBy(*key).agg(
        agg_fn(struct(*value_columns), struct(*order)).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(*rows.columns)
