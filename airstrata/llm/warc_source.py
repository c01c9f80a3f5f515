"""The ``warc`` Spark data source, which exposes a folder of WARC files as a table with one row per record.

Filters on header columns are pushed down to the reader, which parses a record's headers first and decodes its
payload only if the record matches and the schema includes ``payload``. Paths may be on any file system that
PyArrow supports.
"""

import io
import operator
import os
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata.llm.runtime import BATCH_BYTES, prepare_session
from airstrata.llm.warc_records import WarcRecord, serialize_record, iter_records

# Maps column names to WARC headers. Headers without a dedicated column go into the ``headers`` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
HEADER_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in ("path", *HEADER_COLUMNS)),
        "content_length long",
        "headers map<string, string>",
    ]
)
SCHEMA = f"{HEADER_SCHEMA}, http_head binary, payload binary"
TARGET_FILE_BYTES = 128 << 20

_PUSHDOWN_COLUMNS = {(name,) for name in ("path", "content_length", *HEADER_COLUMNS)}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_PUSHDOWN_BARRIER = "spark_partition_id() >= 0"
_ROW_BYTES = 1024


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session. Call ``load`` again for each filter, or use ``read_warc``."""
    prepare_session(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", payloads: bool = True
) -> DataFrame:
    """Read records matching ``where`` from one archive, or all ``.warc`` and ``.warc.gz`` files under a folder.

    Only ``where`` is pushed down. Spark 4.1 applies the filters last pushed into a Python source to every later
    use of the same DataFrame, so a nondeterministic predicate is added to block any further pushdown.
    """
    register_warc(spark)
    reader = spark.read.format("warc").option(
        "minPartitions", spark.sparkContext.defaultParallelism
    )
    return (
        reader.schema(SCHEMA if payloads else HEADER_SCHEMA)
        .load(path)
        .where(where)
        .where(_PUSHDOWN_BARRIER)
    )


def write_warc(
    records: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Append records to a folder, omitting null and missing columns. Files are committed once all tasks succeed."""
    register_warc(records.sparkSession)
    records.write.format("warc").option("fileBytes", file_bytes).mode("append").save(
        folder
    )


class WarcSource(api.DataSource):
    """WARC data source.

    Read options: ``partitionBytes``, ``minPartitions``. Write options: ``fileBytes``, ``compressionLevel``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        settings = int(self.options.get("partitionBytes", TARGET_FILE_BYTES)), int(
            self.options.get("minPartitions", 1)
        )
        return WarcReader(self.options["path"], to_arrow_schema(schema), *settings)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never replaced; append, or write to a new folder"
            )
        settings = int(self.options.get("fileBytes", TARGET_FILE_BYTES)), int(
            self.options.get("compressionLevel", 1)
        )
        return WarcWriter(self.options["path"], *settings)


@dataclass
class WarcReader(api.DataSourceReader):
    path: str
    schema: pa.Schema
    partition_bytes: int
    min_partitions: int
    filters: tuple[api.Filter, ...] = ()

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self.filters = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack whole files into partitions by size, since archives are not splittable."""
        filesystem, root = _resolve_filesystem(self.path)
        file_infos = [filesystem.get_file_info(root)]
        if not file_infos[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            file_infos = [
                info
                for info in listing
                if info.is_file and info.path.endswith((".warc", ".warc.gz"))
            ]
        target_bytes = min(
            self.partition_bytes,
            sum(info.size for info in file_infos) / self.min_partitions,
        )
        groups, group_bytes = [[]], 0
        for info in sorted(file_infos, key=lambda info: (-info.size, info.path)):
            if groups[-1] and group_bytes + info.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(info.path)
            group_bytes += info.size
        return [api.InputPartition(paths) for paths in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in partition.value:
            for row in self._read_file(path):
                rows.append(row)
                buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _read_file(self, path: str) -> Iterator[dict]:
        needs_block = not {"http_head", "payload"}.isdisjoint(self.schema.names)
        with io.BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(path), 1 << 18
        ) as file:
            try:
                for record in iter_records(file):
                    row = _build_header_row(record, path)
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        yield row | _split_block(record) if needs_block else row
            except Exception as error:
                error.add_note(f"while reading {path}")
                raise


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    """Stages output as ``.open`` files, which readers skip, so failed or retried tasks add no extra records."""

    path: str
    file_bytes: int
    level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        paths, remaining_bytes = [], 0
        with ExitStack() as stack:
            for row in (row for batch in batches for row in batch.to_pylist()):
                if remaining_bytes <= 0:
                    stack.close()
                    paths.append(f"{root}/{uuid4().hex}.warc.gz")
                    file = stack.enter_context(
                        filesystem.open_output_stream(
                            f"{paths[-1]}.open", None, 1 << 18
                        )
                    )
                    remaining_bytes = self.file_bytes
                headers = {
                    name: row.get(column) for column, name in HEADER_COLUMNS.items()
                }
                headers.update(row.get("headers") or ())
                block = (row.get("http_head") or b"") + (row.get("payload") or b"")
                non_null_headers = {
                    name: value for name, value in headers.items() if value is not None
                }
                remaining_bytes -= file.write(
                    serialize_record(non_null_headers, block, self.level)
                )
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for path in (path for message in messages for path in message.names):
            filesystem.move(f"{path}.open", path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path)
        if ":/" in path
        else (fs.LocalFileSystem(), os.path.abspath(path))
    )


def _build_header_row(record: WarcRecord, path: str) -> dict:
    headers = dict(record.headers)
    row = {
        column: headers.pop(name.lower(), None)
        for column, name in HEADER_COLUMNS.items()
    }
    return row | {
        "path": path,
        "content_length": int(headers.pop("content-length")),
        "headers": list(headers.items()),
    }


def _split_block(record: WarcRecord) -> dict:
    """Split an HTTP block into its raw head and body. Any other block is returned whole as the payload."""
    block = record.read_block()
    if not record.headers.get("content-type", "").startswith("application/http"):
        return {"payload": block}
    head, separator, body = block.partition(b"\r\n\r\n")
    return {"http_head": head + separator, "payload": body}


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (
        *_COMPARISONS,
        api.In,
        api.IsNull,
        api.IsNotNull,
        api.EqualNullSafe,
    )
    return is_supported and condition.attribute in _PUSHDOWN_COLUMNS


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL's three-valued logic."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, api.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
