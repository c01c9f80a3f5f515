"""Sensor service clients that make live HTTP requests or replay recorded responses."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from airstrata import schemas
from airstrata.functions.clock import TimestampLike, timestamp_literal
from airstrata.operators.documents import SENSOR_KEYS
from airstrata.operators.keyed import first_per_key

# The 15 fields to request; the service includes the sensor index automatically.
REQUESTED_FIELDS = tuple(key for key in SENSOR_KEYS.values() if key != "sensor_index")
API_KEY_HEADER = "X-API-Key"

_NUM_REQUEST_BUCKETS = 256
_MAX_REDIRECTS = 5


class SensorService(Protocol):
    def ask(self, sensors: DataFrame) -> DataFrame:
        """Return one ``schemas.RESPONSES`` row per poll and distinct ``sensor_index``, including failed requests."""


@dataclass(frozen=True)
class RecordedService:
    """Replay responses from a request log. Each distinct ``polled_at`` in the log is one poll.

    The response with the lowest ``request_id`` is used for each sensor and poll. A missing response is
    reported as a connection failure.
    """

    log: DataFrame

    def ask(self, sensors: DataFrame) -> DataFrame:
        join_keys = ["polled_at", "sensor_index"]
        responses_df = first_per_key(self.log, join_keys, ["request_id"])
        error_kind = when(col("request_id").isNull(), "connect_failed").otherwise(
            col("error_kind")
        )
        joined_df = self._requests(sensors).join(responses_df, join_keys, "left")
        return joined_df.withColumn("error_kind", error_kind).select(*schemas.RESPONSES)

    def _requests(self, sensors: DataFrame) -> DataFrame:
        """Cross join sensors and polls using a salted join, so no task has to hold an entire side."""
        bucket = pmod(xxhash64("sensor_index"), lit(_NUM_REQUEST_BUCKETS)).cast("int")
        bucketed_sensors_df = (
            sensors.select("sensor_index").distinct().withColumn("lane", bucket)
        )
        polls_df = self.log.select("polled_at").distinct()
        replicated_polls_df = polls_df.withColumn(
            "lane", explode(sequence(lit(0), lit(_NUM_REQUEST_BUCKETS - 1)))
        )
        num_partitions = sensors.sparkSession.sparkContext.defaultParallelism
        return (
            bucketed_sensors_df.repartition(num_partitions, "lane")
            .join(replicated_polls_df, "lane")
            .drop("lane")
        )


@dataclass(frozen=True)
class LiveService:
    """Poll the service once over HTTP, with one GET per sensor, at most ``concurrency`` at a time and no retries.

    ``url_template`` must contain ``{sensor_index}``. ``api_key`` is called on the executors, so the secret never
    appears in a query plan, column or log. ``open_session`` may supply a ``requests`` session with proxies or
    certificates. Cross-origin redirects are not followed, because they would leak the API key.
    """

    url_template: str
    api_key: Callable[[], str] = field(repr=False)
    polled_at: TimestampLike
    timeout_seconds: float = 30.0
    concurrency: int = 8
    open_session: Callable[[], object] | None = None

    def ask(self, sensors: DataFrame) -> DataFrame:
        sensor_ids_df = (
            sensors.select("sensor_index")
            .distinct()
            .repartition(self.concurrency, "sensor_index")
        )
        responses_df = sensor_ids_df.mapInPandas(
            self._fetcher(),
            "sensor_index bigint, status int, error_kind string, body string",
        )
        request_cols = {
            "request_id": lit(None).cast("bigint"),
            "polled_at": timestamp_literal(self.polled_at),
        }
        return responses_df.withColumns(request_cols).select(*schemas.RESPONSES)

    def _fetcher(self) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Build the ``mapInPandas`` function. It captures only plain values, so executors do not need this package."""
        template = self.url_template
        timeout = self.timeout_seconds
        api_key = self.api_key
        open_session = self.open_session

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            import requests

            error_kinds = {
                requests.ConnectionError: "connect_failed",
                requests.Timeout: "timed_out",
                requests.TooManyRedirects: "too_many_redirects",
                requests.RequestException: "broken_stream",
            }

            def send_request(session: requests.Session, url: str) -> requests.Response:
                """Send a GET request, following only same-origin redirects to avoid leaking the API key."""
                origin = urlsplit(url)[:2]
                options = {"timeout": timeout, "allow_redirects": False}
                response = session.get(
                    url, params={"fields": ",".join(REQUESTED_FIELDS)}, **options
                )
                for _ in range(_MAX_REDIRECTS):
                    if (
                        not response.is_redirect
                        or urlsplit(response.next.url)[:2] != origin
                    ):
                        return response
                    response = session.get(response.next.url, **options)
                raise requests.TooManyRedirects

            def fetch_sensor(session: requests.Session, sensor_index: int) -> tuple:
                try:
                    response = send_request(
                        session, template.format(sensor_index=sensor_index)
                    )
                except requests.RequestException as error:
                    kind = next(
                        kind
                        for error_type, kind in error_kinds.items()
                        if isinstance(error, error_type)
                    )
                    return sensor_index, None, kind, None
                return (
                    sensor_index,
                    response.status_code,
                    None,
                    response.content.decode("utf-8", "replace"),
                )

            with (open_session or requests.Session)() as session:
                session.headers[API_KEY_HEADER] = api_key()
                for batch in batches:
                    rows = [
                        fetch_sensor(session, sensor_index)
                        for sensor_index in batch["sensor_index"].tolist()
                    ]
                    responses_pdf = pd.DataFrame(
                        rows, columns=["sensor_index", "status", "error_kind", "body"]
                    )
                    yield responses_pdf.astype({"status": "Int32"})

        return fetch_partition
