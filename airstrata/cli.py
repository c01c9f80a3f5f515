"""Run warehouse jobs from a shell or scheduler. If a stage fails, log its name and exit with status 1."""

import argparse
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airstrata import schemas
from airstrata.functions.clock import Interval, as_utc, now
from airstrata.operators.detail import Gazetteer
from airstrata.operators.responses import to_landing_documents
from airstrata.plans import runs
from airstrata.plans.landing import land_answers, land_documents, polled
from airstrata.plans.publishing import publish_dashboards
from airstrata.plans.reports import StageFailed
from airstrata.plans.retention import archive_raw, erase_unlisted
from airstrata.plans.sync import Databases, sync_databases
from airstrata.registry import discover_queries
from airstrata.session import build_session
from airstrata.sources.collection import land_in_collection
from airstrata.sources.databases import (
    ConnectorDatabase,
    Database,
    FolderDatabase,
    JdbcDatabase,
)
from airstrata.sources.layout import IdBuckets
from airstrata.sources.mart import MART_PARTITIONS
from airstrata.sources.service import LiveService
from airstrata.sources.snapshot import Snapshot
from airstrata.sources.table import STREAM_BATCH_BYTES
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming.layers import follow_documents

_DATABASE_HELP = (
    "a folder, or a .json file with the settings of a JDBC or connector database"
)

OPTIONS = {
    "warehouse": {"required": True, "help": "the warehouse's root folder"},
    "snapshot": {"required": True, "help": "a folder of <table>.parquet exports"},
    "places": {"required": True, "help": "the gazetteer, as Parquet"},
    "start": {
        "required": True,
        "type": as_utc,
        "help": "the first half hour, in ISO-8601",
    },
    "end": {
        "required": True,
        "type": as_utc,
        "help": "the end of the last half hour, in ISO-8601",
    },
    "before": {
        "required": True,
        "type": as_utc,
        "help": "the time before which rows count as old, in ISO-8601",
    },
    "despite-streams": {
        "action": "store_true",
        "help": "rewrite the landing although streams will read it anew",
    },
    "poll-list": {"required": True, "help": "the sensors to ask for, as Parquet"},
    "url": {
        "required": True,
        "help": "the address of one sensor, with {sensor_index} in it",
    },
    "key-variable": {
        "required": True,
        "help": "the executors' environment variable that holds the API key",
    },
    "concurrency": {
        "type": int,
        "default": 8,
        "help": "the most requests under way at a time",
    },
    "every": {"help": 'keep running at this interval, such as "1 minute"'},
    "table": {
        "default": "mart",
        "help": "a table such as mart, raw, records or sensors",
    },
    "partition": {
        "action": "append",
        "help": "a partition, such as the mart's 202607; all if left out",
    },
    "prefix": {
        "default": "",
        "help": "put before each layer's name to give its database",
    },
    "mart-by": {
        "choices": list(MART_PARTITIONS),
        "help": "partition the mart by this unit, rewriting it if need be",
    },
    "id-buckets": {
        "nargs": 2,
        "type": int,
        "metavar": ("BITS", "COUNT"),
        "help": "the buckets of a new fact store",
    },
    "batch-bytes": {
        "type": int,
        "default": STREAM_BATCH_BYTES,
        "help": "how much of a backlog one batch takes",
    },
    "documents": {"required": True, "help": f"the document database: {_DATABASE_HELP}"},
    "relational": {
        "required": True,
        "help": f"the database of raw and detail tables: {_DATABASE_HELP}",
    },
    "columnar": {
        "required": True,
        "help": f"the database of the mart: {_DATABASE_HELP}",
    },
    "copy-to": {
        "help": f"a document database that also gets the answers: {_DATABASE_HELP}"
    },
    "name": {
        "required": True,
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "output": {
        "help": "a new folder for the result as Parquet; without it the first rows are shown"
    },
}


def init(spark: SparkSession, args: Namespace) -> None:
    """Create missing tables and register them in the catalog."""
    warehouse = Warehouse(
        spark, args.warehouse, args.id_buckets and IdBuckets(*args.id_buckets)
    )
    if args.mart_by:
        warehouse.mart.partition_by(args.mart_by)
    print(*warehouse.register_tables(args.prefix), sep="\n")


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Import a snapshot's documents, raw table and detail store into a new warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshot = Snapshot(spark, args.snapshot)
    warehouse.import_tables(raw=snapshot.raw(), **snapshot.detail())
    land_documents(warehouse, snapshot.documents())


def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the sensor API for every listed sensor and write the responses to the landing table."""
    key_env_var = args.key_variable
    service = LiveService(
        args.url, lambda: os.environ[key_env_var], now(), concurrency=args.concurrency
    )
    with polled(
        _read_parquet(spark, args.poll_list, schemas.POLL_LIST), service
    ) as responses_df:
        land_answers(Warehouse(spark, args.warehouse), responses_df)
        if args.copy_to:
            land_in_collection(
                _open_database(spark, args.copy_to), to_landing_documents(responses_df)
            )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from the landing table to the mart for a range of half-hour windows."""
    warehouse = Warehouse(spark, args.warehouse)
    interval = Interval.between(args.start, args.end)
    runs.run_interval(
        warehouse,
        warehouse.landing.scan(interval),
        _load_gazetteer(spark, args),
        interval,
        now(),
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the mart from the raw table for a range of half-hour windows."""
    warehouse = Warehouse(spark, args.warehouse)
    interval = Interval.between(args.start, args.end)
    runs.backfill(
        warehouse,
        warehouse.raw.scan(interval),
        _load_gazetteer(spark, args),
        interval,
        now(),
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Stream all documents landed since the last checkpoint into the mart, including late-arriving data."""
    warehouse = Warehouse(spark, args.warehouse)
    documents_df = warehouse.landing.stream(args.batch_bytes)
    follow_documents(
        warehouse, documents_df, _load_gazetteer(spark, args), args.every
    ).awaitTermination()


def sync(spark: SparkSession, args: Namespace) -> None:
    """Sync a range of half-hour windows from a document database through a relational one to a columnar one."""
    databases = Databases(
        *(_open_database(spark, getattr(args, role)) for role in Databases._fields)
    )
    sync_databases(
        databases,
        _load_gazetteer(spark, args),
        Interval.between(args.start, args.end),
        now(),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files into fewer, sorted files."""
    Warehouse(spark, args.warehouse).tables()[args.table].compact(args.partition)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move old raw rows already processed by the detail store to the archive table."""
    archive_raw(Warehouse(spark, args.warehouse), args.before)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete sensors that are not on the poll list from the landing table, raw tables, detail store and mart."""
    poll_list_df = _read_parquet(spark, args.poll_list, schemas.POLL_LIST)
    erase_unlisted(Warehouse(spark, args.warehouse), poll_list_df, args.despite_streams)


def dashboards(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard datasets from the mart."""
    publish_dashboards(Warehouse(spark, args.warehouse)).show(truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a snapshot."""
    result_df = discover_queries()[args.name](spark, args.snapshot)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    init: ("warehouse", "prefix", "mart-by", "id-buckets"),
    adopt: ("warehouse", "snapshot"),
    poll: ("warehouse", "poll-list", "url", "key-variable", "concurrency", "copy-to"),
    run: ("warehouse", "places", "start", "end"),
    backfill: ("warehouse", "places", "start", "end"),
    follow: ("warehouse", "places", "every", "batch-bytes"),
    sync: ("documents", "relational", "columnar", "places", "start", "end"),
    compact: ("warehouse", "table", "partition"),
    archive: ("warehouse", "before"),
    erase: ("warehouse", "poll-list", "despite-streams"),
    dashboards: ("warehouse",),
    query: ("name", "snapshot", "output"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="airstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airstrata").setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except StageFailed:
        logging.getLogger(__name__).exception("the run was stopped")
        return 1
    return 0


def _read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def _open_database(spark: SparkSession, path: str) -> Database:
    if not path.endswith(".json"):
        return FolderDatabase(spark, path)
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    return (JdbcDatabase if "url" in settings else ConnectorDatabase)(spark, **settings)


def _load_gazetteer(spark: SparkSession, args: Namespace) -> Gazetteer:
    return Gazetteer(_read_parquet(spark, args.places, schemas.PLACES))
