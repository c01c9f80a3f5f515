"""Document keys, and helpers for joining operator results back to the documents.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Ids may be null or duplicated, so rows
are keyed by ``id`` (null is treated as the largest id) and ``variant`` (a hash of the text). Other columns pass
through every operator, unless a result column of the same name overwrites them.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from airstrata.operators.keyed import find_hot_keys, temp_column_name, salted_join

KEY = ("id", "variant")
KEY_SCHEMA = "id long, variant long"
NULL_ID_SENTINEL = 2**63 - 1


def id_or_sentinel(column: str) -> Column:
    return coalesce(col(column).cast("long"), lit(NULL_ID_SENTINEL))


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def collect_document_spans(spans: DataFrame) -> DataFrame:
    """Collect distinct ``start``/``end`` spans into one array per document, bounded in size by its length."""
    return spans.groupBy(*KEY).agg(collect_set(struct("start", "end")).alias("spans"))


class Corpus:
    """Keyed documents with skew handling.

    A repeatedly ingested crawl, or rows with no id and no text, can put a large share of all rows under one key.
    These hot keys are detected once, up front. Where one representative row is enough, their rows are deduplicated
    before any shuffle. Otherwise they are salted by source partition id, since nothing else distinguishes them.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.spark = docs.sparkSession
        self._key = [temp_column_name() for _ in KEY]
        self._docs = docs.withColumns(
            dict(zip(self._key, [id_or_sentinel("doc_id"), xxhash64("text")]))
        )
        self._hot = find_hot_keys(self._docs, self._key)

    def texts(self, hot_copies: int = 1) -> DataFrame:
        """Return each row's key and ``text`` bytes, reducing every hot key to ``hot_copies`` rows."""
        return self._thinned(
            self._docs.select(*self._key, text_bytes().alias("text")), hot_copies
        ).toDF(*KEY, "text")

    def with_findings(
        self,
        findings: DataFrame,
        build_columns: Callable[[Column], Mapping[str, Column]],
        transform: Callable[[Column], Column] = lambda finding: finding,
    ) -> DataFrame:
        """Left join ``findings`` to the documents and add the columns returned by ``build_columns``.

        Each document's matching row (a struct, or null if unmatched) passes through ``transform`` and then to
        ``build_columns``. Use ``transform`` for computation shared by several result columns.
        """
        finding_col = temp_column_name()
        packed_df = findings.select(*KEY, struct(*findings.drop(*KEY).columns)).toDF(
            *self._key, finding_col
        )
        joined_df = salted_join(
            self._docs, packed_df, self._key, self._hot, [spark_partition_id()], "left"
        )
        transformed_df = joined_df.withColumn(finding_col, transform(col(finding_col)))
        return transformed_df.withColumns(dict(build_columns(col(finding_col)))).drop(
            *self._key, finding_col
        )

    def one_row_per_key(self, keys: DataFrame) -> DataFrame:
        """Return the documents matching ``keys``, deduplicated to one row per key."""
        row_num_col = temp_column_name()
        matched_df = self._thinned(self._docs).join(
            keys.select(*KEY).toDF(*self._key), self._key, "left_semi"
        )
        ranked_df = matched_df.withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(*self._key).orderBy(lit(0))),
        )
        return ranked_df.filter(col(row_num_col) == 1).drop(*self._key, row_num_col)

    def _thinned(self, df: DataFrame, num_copies: int = 1) -> DataFrame:
        if self._hot is None:
            return df
        copy_col = temp_column_name()
        deduped_df = df.join(self._hot, self._key, "left_semi").dropDuplicates(
            self._key
        )
        replicated_df = deduped_df.withColumn(
            copy_col, explode(sequence(lit(1), lit(num_copies)))
        ).drop(copy_col)
        return df.join(self._hot, self._key, "left_anti").union(replicated_df)
