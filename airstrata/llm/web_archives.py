"""Store web pages as WARC archives, deduplicating payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    create_map,
    format_string,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    spark_partition_id,
    substring,
    translate,
    when,
)

from airstrata.llm.corpus import id_or_sentinel, text_bytes
from airstrata.llm.runtime import workspace
from airstrata.llm.warc_source import read_warc, write_warc
from airstrata.operators.keyed import is_broadcastable, skew_join
from airstrata.sources.scratch import materialize, save_with_metrics

PAGE_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The base-32 alphabets of Spark's ``conv`` and of RFC 4648, respectively.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime, min_dedup_bytes: int = 0
) -> None:
    """Write one WARC record per row from ``page_id``, ``url`` and ``html``; other columns are ignored.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the smallest id is written
    as a response and the others as revisits. Null html is treated as empty, a null url becomes ``about:blank``
    and a null id sorts last. Rows with the same id and html produce duplicate records. Empty input creates a
    folder with no archives.
    """
    payloads = pages.select(
        "page_id",
        "url",
        text_bytes("html").alias("payload"),
        id_or_sentinel("page_id").alias("id"),
    )
    payloads = payloads.withColumn("sha1", sha1("payload"))
    with workspace(pages.sparkSession) as save:
        by_digest = payloads.filter(octet_length("payload") >= min_dedup_bytes).groupBy(
            "sha1"
        )
        by_digest = by_digest.agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
        duplicates = by_digest.filter(col("first_id") < col("last_id")).drop("last_id")
        duplicates, metrics = save_with_metrics(duplicates, save, rows=count("*"))
        if is_broadcastable(metrics["rows"]):
            payloads = payloads.join(broadcast(duplicates), "sha1", "left")
        else:
            payloads = skew_join(
                payloads, duplicates, ["sha1"], ["id", spark_partition_id()], "left"
            )
        is_revisit = col("id") > col("first_id")
        records = payloads.select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("id").alias("record_id"),
            lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            coalesce("url", lit("about:blank")).alias("target_uri"),
            concat(lit("sha1:"), _hex_to_base32("sha1")).alias("payload_digest"),
            when(is_revisit, _record_id("first_id")).alias("refers_to"),
            when(is_revisit, REVISIT_PROFILE).alias("profile"),
            lit("application/http; msgtype=response").alias("content_type"),
            create_map(lit(PAGE_HEADER), col("page_id").cast("string")).alias(
                "headers"
            ),
            format_string(_HTTP_HEADER_TEMPLATE, octet_length("payload"))
            .cast("binary")
            .alias("http_head"),
            when(is_revisit, None).otherwise(col("payload")).alias("payload"),
        )
        write_warc(records, folder)


def list_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    Size and digest (base-32 SHA-1) are computed from the stored payload. A revisit takes both from the original
    response, and ``refers_to`` holds that response's page id. All three are null if the response is not in the folder.
    """
    record_type = col("record_type")
    page_id = col("headers")[PAGE_HEADER.lower()].try_cast("long").alias("page_id")
    payload_stats = octet_length("payload").cast("long").alias("payload_bytes"), sha1(
        "payload"
    ).alias("sha1")
    responses = read_warc(spark, folder, record_type == "response")
    responses = materialize(
        responses.select(page_id, record_type, "record_id", *payload_stats)
    )
    revisits = read_warc(spark, folder, record_type == "revisit", payloads=False)
    revisits = materialize(
        revisits.select(page_id, record_type, col("refers_to").alias("record_id"))
    )

    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = skew_join(
        revisits, originals, ["record_id"], ["page_id", spark_partition_id()], "left"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select(
        "page_id",
        "payload_bytes",
        _hex_to_base32("sha1").alias("payload_digest"),
        record_type,
        "refers_to",
    )


def _record_id(id_col: str) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can derive its response's id without a lookup."""
    digest = md5(concat_ws(" ", id_col, "sha1"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a 40-digit hex digest to base 32, encoding each chunk of 10 hex digits as 8 base-32 digits."""
    chunks = (
        lpad(conv(substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(concat(*chunks), *_BASE32_ALPHABETS)
