"""Document parsing tests. The malformed payloads are synthetic."""

from airstrata import schemas
from airstrata.functions.clock import Interval
from airstrata.operators.documents import (
    filter_documents_by_interval,
    flatten,
    malformed,
    parse_documents,
)
from airstrata.quality.feed import profile_json_keys
from tests.building import at, collect_dicts, documents, payload, make_reading, tuples

VALID_PAYLOAD = payload()

MALFORMED_PAYLOADS = {
    "not_json_object": [
        *(
            "",
            " ",
            "[]",
            "7",
            "null",
            '"{}"',
            "<html>",
            "{'sensor': {}}",
            '{"sensor": NaN}',
            '{"sensor": {},}',
        ),
        *(
            VALID_PAYLOAD[:-1],
            f"[{VALID_PAYLOAD}]",
            f"{VALID_PAYLOAD} trailing",
            f"{VALID_PAYLOAD}{VALID_PAYLOAD}",
            f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
            f"{VALID_PAYLOAD},0] x",
        ),
    ],
    "bad_sensor": [
        "{}",
        *(payload(sensor=value) for value in (..., None, 7, "{}", [], [{}])),
    ],
    "bad_time_stamp": [
        payload(time_stamp=value)
        for value in (..., None, "17", -1, 253402300800, 1.5, True, 10**30)
    ],
    "bad_data_time_stamp": [
        payload(data_time_stamp=value) for value in (..., None, "pending", 10**17, {})
    ],
}

# Each case is (JSON key, input value, output column, expected value).
CONVERSION_CASES = [
    ("humidity", 44.5, "humidity", 45),
    ("humidity", "45.4", "humidity", 45),
    ("temperature", -2.5, "temperature", -3),
    ("temperature", 2**31, "temperature", None),
    ("temperature", 1e300, "temperature", None),
    ("confidence", "unknown", "confidence", None),
    ("location_type", True, "location_type", None),
    ("sensor_index", 2**63 - 1, "sensor_index", 2**63 - 1),
    ("sensor_index", 2**63, "sensor_index", None),
    ("pm2.5", "12.5", "pm2_5", 12.5),
    ("pm2.5", 7, "pm2_5", 7.0),
    ("pm2.5", 1e-7, "pm2_5", 1e-7),
    ("pm2.5", 0.1 + 0.2, "pm2_5", 0.1 + 0.2),
    *(
        ("pm2.5", value, "pm2_5", None)
        for value in (..., None, "", "NaN", "Infinity", "1d", "0x10", [1], {"a": 1})
    ),
    *(("pressure", value, "pressure", None) for value in ("1e999", "-1e999")),
    ("pressure", "1e0003", "pressure", 1000.0),
    ("humidity", "4e0001", "humidity", 40),
    ("humidity", "1e-999999999", "humidity", 0),
    ("humidity", "1e999999999", "humidity", None),
    ("pm2_5", 77.7, "pm2_5", 10.0),
    ("PM2.5", 77.7, "pm2_5", 10.0),
    ("name", ' "Крыша"\n🌫 ', "name", ' "Крыша"\n🌫 '),
    ("name", "null", "name", "null"),
    ("radio", {"name": "uplink"}, "name", "sensor-1"),
]


def test_valid_document_is_flattened_to_typed_row(spark):
    [row] = collect_dicts(
        flatten(
            documents(
                spark, {"a": f"\n {VALID_PAYLOAD.replace(', ', ',' + chr(10))}\t"}
            )
        )
    )
    assert row == {
        "doc_id": "a",
        **{field: make_reading()[field] for field in schemas.FLAT_FIELDS},
    }


def test_malformed_documents_are_quarantined_with_reason(spark):
    cases = {
        f"{reason}-{i}": (reason, text)
        for reason, payloads in MALFORMED_PAYLOADS.items()
        for i, text in enumerate(payloads)
    }
    documents_df = documents(
        spark, {doc_id: text for doc_id, (_, text) in cases.items()}
    )
    quarantined = collect_dicts(malformed(parse_documents(documents_df)))
    assert {
        row["doc_id"]: (row["reason"], row["payload"]) for row in quarantined
    } == cases
    assert flatten(documents_df).isEmpty()


def test_values_are_cast_to_column_types(spark):
    documents_df = documents(
        spark,
        {
            f"{i:02}": payload(fields={key: value})
            for i, (key, value, _, _) in enumerate(CONVERSION_CASES)
        },
    )
    rows = collect_dicts(flatten(documents_df).orderBy("doc_id"))
    assert [row[case[2]] for row, case in zip(rows, CONVERSION_CASES, strict=True)] == [
        case[3] for case in CONVERSION_CASES
    ]


def test_sparse_documents_and_duplicate_keys_are_valid(spark):
    payloads = {
        "bare": payload(
            sensor={}, api_version=..., data_time_stamp=0, time_stamp=253402300799
        ),
        "repeated": VALID_PAYLOAD.replace(
            '"humidity": 40', '"humidity": 1, "humidity": 2'
        ),
    }
    assert tuples(
        flatten(documents(spark, payloads)), "doc_id", "api_version", "humidity"
    ) == [
        ("bare", None, None),
        ("repeated", "V1", 2),
    ]


def test_interval_filter_uses_only_event_time(spark):
    payloads = {
        "before": payload(at(0, -1)),
        "first": payload(at(0), sensor=...),
        "last": payload(at(30, -1), data_time_stamp=0),
        "after": payload(at(30)),
        "quoted": payload(time_stamp=str(int(at(5).timestamp()))),
    }
    filtered_df = filter_documents_by_interval(
        documents(spark, payloads), Interval.between(at(0), at(30))
    )
    assert tuples(filtered_df) == [
        ("first", at(0), payloads["first"]),
        ("last", at(30, -1), payloads["last"]),
    ]


def test_key_profile_uses_last_value_of_duplicate_key(spark):
    payloads = {
        "a": '{"api_version": 3, "sensor": {"x": 1, "x": "1", "\\u00e9": [], "": {"deep": 1}}, "n": null}',
        "b": "[]",
    }
    assert tuples(
        profile_json_keys(documents(spark, payloads)),
        "api_version",
        "key_level",
        "key_name",
        "json_type",
    ) == [
        ("", "sensor", "", "object"),
        ("", "sensor", "x", "string"),
        ("", "sensor", "é", "array"),
        ("", "top", "api_version", "number"),
        ("", "top", "n", "null"),
        ("", "top", "sensor", "object"),
    ]
