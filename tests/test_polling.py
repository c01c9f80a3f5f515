import io
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest
import requests

from airstrata import schemas
from airstrata.operators.responses import classify_responses
from airstrata.plans.landing import land_poll
from airstrata.plans.reports import StageFailed
from airstrata.sources.service import LiveService, RecordedService
from tests.building import at, make_df, payload, tuples

# Dummy value for tests; not a real credential.
API_KEY = "made-up-key"


def poll_list(spark, *sensors):
    return make_df(spark, schemas.POLL_LIST, [(sensor,) for sensor in sensors])


def fake_session_factory(log_dir: Path):
    """Return a factory for offline sessions in which the sensor index selects the HTTP status or a transport error."""
    redirects = {301: "/200", 302: "https://elsewhere.invalid/404", 307: "/307"}

    def open_session():
        class FakeAdapter(requests.adapters.BaseAdapter):
            def send(self, request, timeout, **kwargs):
                url = urlsplit(request.url)
                sensor = int(url.path.rsplit("/", 1)[1])
                fields = parse_qs(url.query)["fields"][0].split(",")
                with open(log_dir / str(sensor), "a") as log:
                    print(
                        request.headers["X-API-Key"],
                        timeout,
                        len(fields),
                        "pm2.5_alt" in fields,
                        file=log,
                    )
                errors = {
                    1: requests.ConnectionError,
                    2: requests.ReadTimeout,
                    3: requests.exceptions.ChunkedEncodingError,
                }
                if sensor in errors:
                    raise errors[sensor]()
                response = requests.Response()
                response.status_code, response.raw = sensor, io.BytesIO(
                    '{"name": "屋上"} '.encode()
                )
                if sensor in redirects:
                    response.request, response.url = request, request.url
                    response.headers["Location"] = f"{redirects[sensor]}?{url.query}"
                return response

            def close(self):
                pass

        session = requests.Session()
        session.mount("https://", FakeAdapter())
        return session

    return open_session


def test_failures_are_classified_by_first_matching_rule(spark):
    cases = [
        (404, "connect_failed", None, "connection"),
        (200, "timed_out", "{}", "timeout"),
        (403, "TIMED_OUT", None, "request_error"),
        (200, "", "{}", "request_error"),
        (429, None, "{}", "rate_limited"),
        (599, None, None, "http_error"),
        *((status, None, "{}", "request_error") for status in (None, 199, 600)),
        *((200, None, body, "request_error") for body in (None, "", "[]", "{} {}")),
        (200, None, "{}", None),
        (399, None, '{"error": 1}', None),
    ]
    responses_df = make_df(
        spark,
        schemas.RESPONSES,
        [(request_id, at(0), 1, *case[:3]) for request_id, case in enumerate(cases)],
    )
    failure_classes = tuples(
        classify_responses(responses_df), "request_id", "failure_class"
    )
    assert failure_classes == [
        (request_id, case[3]) for request_id, case in enumerate(cases)
    ]


def test_live_poll_requests_each_sensor_once_and_continues_after_failures(
    spark, warehouse, tmp_path
):
    (log_dir := tmp_path / "asked").mkdir()
    service = LiveService(
        "https://sensors.invalid/{sensor_index}",
        lambda: API_KEY,
        at(0),
        5.0,
        2,
        fake_session_factory(log_dir),
    )
    report = land_poll(
        warehouse, poll_list(spark, 1, 2, 3, 200, 200, 400, 403, 404, 429, 500), service
    )
    assert (report.status, report.rows) == ("success", 1)
    assert tuples(warehouse.landing.read(), "sensor_index", "payload") == [
        (200, '{"name": "屋上"} ')
    ]
    assert dict(
        tuples(warehouse.fetch_failures.read(), "sensor_index", "failure_class")
    ) == {
        1: "connection",
        2: "timeout",
        3: "request_error",
        400: "bad_request",
        403: "forbidden",
        404: "not_found",
        429: "rate_limited",
        500: "http_error",
    }
    assert [log.read_text() for log in log_dir.iterdir()] == [
        f"{API_KEY} 5.0 15 True\n"
    ] * 9


def test_follows_only_same_origin_redirects(spark, tmp_path):
    session_factory = fake_session_factory(tmp_path)
    service = LiveService(
        "https://sensors.invalid/{sensor_index}",
        lambda: API_KEY,
        at(0),
        open_session=session_factory,
    )
    responses = tuples(
        service.ask(poll_list(spark, 301, 302, 307)),
        "sensor_index",
        "status",
        "error_kind",
    )
    assert responses == [
        (301, 200, None),
        (302, 302, None),
        (307, None, "too_many_redirects"),
    ]


def test_recorded_polls_account_for_every_request_and_are_idempotent(spark, warehouse):
    recorded_responses = [
        (2, at(0), 1, 500, None, None),
        (1, at(0), 1, 200, None, payload()),
        (3, at(0), 2, 429, None, None),
        (4, at(0), 2, 200, None, payload()),
        (5, at(10), 9, 200, None, payload()),
    ]
    service = RecordedService(make_df(spark, schemas.RESPONSES, recorded_responses))
    assert [
        land_poll(warehouse, poll_list(spark, 1, 2, 2), service).rows for _ in range(2)
    ] == [1, 0]
    assert tuples(warehouse.landing.read(), "fetched_at", "sensor_index") == [
        (at(0), 1)
    ]
    assert tuples(
        warehouse.fetch_failures.read(), "polled_at", "sensor_index", "failure_class"
    ) == [
        (at(0), 2, "rate_limited"),
        (at(10), 1, "connection"),
        (at(10), 2, "connection"),
    ]


def test_poll_fails_on_write_error(spark, warehouse):
    Path(warehouse.root.path).write_text("a file where the folder should be")
    service = RecordedService(
        make_df(spark, schemas.RESPONSES, [(1, at(0), 1, 200, None, "{}")])
    )
    with pytest.raises(StageFailed, match="landing"):
        land_poll(warehouse, poll_list(spark, 1), service)
