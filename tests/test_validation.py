import math

from airstrata import schemas
from airstrata.operators.validation import get_rejected_readings, valid_readings
from airstrata.sources.json_lines import read_readings, write_readings
from tests.building import NAN, at, raw, make_reading, tuples

# Maps each field to (accepted values, rejected values).
BOUNDARY_VALUES = {
    "sensor_index": ([1, 2**40], [0, -1]),
    "name": (["", "x" * 64, "я" * 64, "🌫" * 64], ["x" * 65, " " + "x" * 64]),
    "location_type": ([0, 1], [-1, 2]),
    "latitude": ([-90, 90], [-90.01, 90.01, NAN]),
    "longitude": ([-180, 180], [-180.01, 180.01, NAN]),
    "channel_flags": ([0, 99], [-1]),
    "confidence": ([60, 100], [59, 101]),
    "humidity": ([0, 100], [-1, 101]),
    "temperature": ([-76, 176], [-77, 177]),
    "pressure": ([0.01, math.inf], [0, NAN]),
    **dict.fromkeys(["pm1_0", "pm10_0"], ([0, 1.234, 9999], [-0.01, NAN])),
    **dict.fromkeys(
        ["pm2_5", "pm2_5_a", "pm2_5_b", "pm2_5_alt"], ([0, 500], [-0.01, 500.01, NAN])
    ),
    "time_stamp": ([], []),
}


def test_validation_enforces_bounds_and_rejects_nulls_for_each_field(spark):
    cases = [
        (field, value, True)
        for field, (accepted, _) in BOUNDARY_VALUES.items()
        for value in accepted
    ]
    cases += [
        (field, value, False)
        for field, (_, rejected) in BOUNDARY_VALUES.items()
        for value in [*rejected, None]
    ]
    indexed_cases = list(enumerate(cases, 1))
    raw_df = raw(
        spark,
        [
            make_reading(record_id, **{field: value})
            for record_id, (field, value, _) in indexed_cases
        ],
    )
    assert tuples(valid_readings(raw_df), "record_id") == [
        (record_id,) for record_id, (_, _, is_valid) in indexed_cases if is_valid
    ]
    assert tuples(
        get_rejected_readings(raw_df), "record_id", "failed_fields", "failed_count"
    ) == [
        (record_id, field, 1)
        for record_id, (field, _, is_valid) in indexed_cases
        if not is_valid
    ]


def test_rejected_reading_lists_all_failed_fields_in_sorted_order(spark):
    raw_df = raw(
        spark,
        [
            make_reading(
                0, pm1_0=None, pm10_0=NAN, pm2_5_b=-1, pm2_5_alt=501, api_version=None
            )
        ],
    )
    assert tuples(get_rejected_readings(raw_df), "failed_fields", "failed_count") == [
        ("pm10_0,pm1_0,pm2_5_alt,pm2_5_b,record_id", 5)
    ]


def test_json_export_round_trip_is_lossless(spark, tmp_path):
    names = [
        "",
        "  padded ",
        'say "hi"\\',
        "two\nlines\r\t",
        "屋上 🌫",
        "null",
        "\u2028\x00",
    ]
    rows = [
        make_reading(n, at(0, n), name=name, pressure=0.1 + 0.2, pm1_0=5e-324)
        for n, name in enumerate(names, 1)
    ]
    valid_df = valid_readings(
        raw(spark, [*rows, make_reading(2**62 + 1, pm10_0=math.inf)])
    )
    write_readings(valid_df, str(tmp_path / "export"))
    exported_df = read_readings(spark, str(tmp_path / "export"))
    assert tuples(exported_df, *schemas.VALID_READINGS) == tuples(valid_df)
    assert tuples(exported_df, "epoch_seconds", "time_stamp_text")[1] == (
        1706743801,
        "2024-01-31T23:30:01+00:00",
    )
