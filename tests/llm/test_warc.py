import gzip
import random
import re
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api

from airstrata.llm.queries import warc_round_trip
from airstrata.llm.warc_records import serialize_record
from airstrata.llm.warc_source import WarcReader, WarcWriter, read_warc
from airstrata.llm.web_archives import archive_pages, list_archived_pages
from tests.llm.corpora import (
    to_sorted_tuples,
    get_sample_folder,
    read_sample_rows,
    with_conflicting_columns,
)

CAPTURE_TIME = datetime(2026, 7, 1, tzinfo=UTC)

# Synthetic records that mimic the output of third-party WARC writers.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: first\r\n  second\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 31\r\n\r\nHTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://b.example/\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def expected_listing(pages, revisit_from_bytes: int = 0) -> list:
    first_id_by_payload, rows = {}, []
    for page_id, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= revisit_from_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return to_sorted_tuples(rows)


def read_column_without_spark(path, column: str, *filters: api.Filter) -> list:
    reader = WarcReader(
        str(path),
        pa.schema({column: pa.binary() if column == "payload" else pa.string()}),
        1000,
        1,
    )
    assert reader.pushFilters(list(filters)) == []
    return [
        value
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for value in batch[column].to_pylist()
    ]


@pytest.mark.parametrize(("revisit_from_bytes", "broadcast_rows"), [(0, 0), (5, 100)])
def test_round_trips_edge_case_pages(
    spark, tmp_path, monkeypatch, revisit_from_bytes, broadcast_rows
):
    monkeypatch.setattr("airstrata.operators.keyed.BROADCAST_ROW_LIMIT", broadcast_rows)
    pages = [
        (9, None),
        (3, ""),
        (4, "é\r\n\r\nWARC/1.1\r\n"),
        (5, "x" * 5_000_000),
        (6, "twice"),
        (6, "twice"),
    ]
    pages += [
        (6, "other"),
        (None, "twice"),
        (None, "nameless"),
        *((page_id, "<p>hot</p>") for page_id in range(10, 700)),
    ]
    rows = [
        (page_id, ["http://a.example/\r\nX: y", None][i % 2], html)
        for i, (page_id, html) in enumerate(pages)
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        "payload",
        "sha1",
    )
    archive_pages(pages_df, str(tmp_path), CAPTURE_TIME, revisit_from_bytes)
    assert to_sorted_tuples(
        list_archived_pages(spark, str(tmp_path)).collect()
    ) == expected_listing(pages, revisit_from_bytes)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert decompressed.count(b"<p>hot</p>") == 1 and b"\r\nX: y" not in decompressed


def test_handles_empty_input(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], "page_id long, url string, html string"),
        str(tmp_path / "new"),
        CAPTURE_TIME,
    )
    assert list_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_reads_third_party_archives_with_filter_pushdown(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    filtered_df = read_warc(
        spark, str(tmp_path), "record_type != 'request' AND content_length > 0"
    )
    actual = [
        (row.record_type, row.headers, row.payload) for row in filtered_df.collect()
    ]
    expected = [
        ("warcinfo", {"x-note": "first second"}, b"info"),
        ("response", {}, b"WARC/1.0\r\n\r\n"),
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(3 * expected)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "BatchScan warc" in plan and not re.search(
        r"Filter .*(record_type|content_length)", plan
    )


def test_filter_does_not_leak_into_parent_dataframe(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    requests_df = records_df.filter("record_type = 'request'")
    assert [
        df.count() for df in (requests_df, records_df, requests_df.union(records_df))
    ] == [1, 3, 4]


def test_filters_follow_sql_null_semantics(tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    uri_column = ("target_uri",)
    cases = [
        (api.Not(api.StringStartsWith(uri_column, "http://a")), ["request"]),
        (
            api.Not(api.EqualNullSafe(uri_column, "http://a.example/")),
            ["warcinfo", "request"],
        ),
        (api.Not(api.In(uri_column, ("http://a.example/", None))), []),
        (api.IsNull(uri_column), ["warcinfo"]),
    ]
    for predicate, expected_types in cases:
        assert (
            read_column_without_spark(tmp_path, "record_type", predicate)
            == expected_types
        )


def test_filtered_or_pruned_payloads_are_not_decoded(tmp_path):
    # Corrupt the first record's payload so that any attempt to decode it raises an error.
    corrupt_record = bytearray(
        serialize_record(
            {"WARC-Type": "resource"}, random.Random(0).randbytes(50_000), 1
        )
    )
    corrupt_record[30_000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + serialize_record({"WARC-Type": "response"}, b"sound", 1)
    )
    assert read_column_without_spark(
        tmp_path, "payload", api.EqualTo(("record_type",), "response")
    ) == [b"sound"]
    assert read_column_without_spark(tmp_path, "record_type") == [
        "resource",
        "response",
    ]
    with pytest.raises(Exception, match="incorrect data check"):
        read_column_without_spark(tmp_path, "payload")


@pytest.mark.parametrize(
    "record",
    [THIRD_PARTY_RECORDS[1], serialize_record({}, b"payload", 1)],
    ids=["plain", "gzip"],
)
def test_truncated_archive_raises_error(tmp_path, record):
    (tmp_path / "cut.warc").write_bytes(record[:-10])
    with pytest.raises(ValueError, match="cut.warc"):
        read_column_without_spark(tmp_path, "record_type")


def test_files_roll_over_share_partitions_and_are_visible_only_after_commit(tmp_path):
    batch = pa.record_batch(
        {"record_type": ["resource"] * 40, "payload": [b"%d" % i for i in range(40)]}
    )
    writer = WarcWriter(str(tmp_path), file_bytes=300, level=1)
    uncommitted_attempt = writer.write(iter([batch]))
    retry_attempt = writer.write(iter([batch]))
    writer.commit([retry_attempt])
    assert sorted(read_column_without_spark(tmp_path, "payload")) == sorted(
        batch["payload"].to_pylist()
    )
    assert (
        1
        < len(WarcReader(str(tmp_path), batch.schema, 1000, 1).partitions())
        < len(uncommitted_attempt.names)
    )


def test_query_matches_reference_on_sample_data(spark):
    expected = expected_listing(read_sample_rows("pages", "page_id", "html"))
    assert (
        to_sorted_tuples(warc_round_trip(spark, get_sample_folder()).collect())
        == expected
    )
