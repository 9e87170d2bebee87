"""Tests for type conversion, time arithmetic and JSON decoding. Malformed inputs are synthetic."""

import json
from datetime import date

import pytest

from gaugeline.functions import cells, clock
from gaugeline.functions.clock import HOUR, WEEK
from gaugeline.operators import telemetry
from gaugeline.session import sql_settings
from tests.odd_tables import INVALID_NUMBERS, INVALID_TIMESTAMPS
from tests.support import assert_rows_equal, at

CONVERSION_CASES = {
    cells.integer: {
        **dict.fromkeys([*INVALID_NUMBERS, "1.0", "1e2", "2147483648", "\t1"]),
        " +007 ": 7,
        "-2147483648": -(2**31),
    },
    cells.decimal: {
        **dict.fromkeys([*INVALID_NUMBERS, ".", "e1", "9" * 400]),
        " -1.5e2 ": -150.0,
        "4.": 4.0,
        "+.5": 0.5,
    },
    cells.is_true: {
        "TRUE": True,
        "true": True,
        " true": False,
        "yes": False,
        None: False,
    },
    cells.iso_time: {
        **dict.fromkeys(
            [*INVALID_TIMESTAMPS, "2026-07-30T10:00", "2026-07-30T10:00:60"]
        ),
        "2024-02-29T23:59:59.999": at("2024-02-29T23:59:59.999"),
        "2026-09-27T03:00:00": at("2026-09-27T03:00"),
    },
    cells.iso_minute_time: {
        "2015-01-01T00:00": at("2015-01-01"),
        "2015-01-01T00:00Z": None,
    },
    cells.offset_time: {
        "2006-04-01 00:00:00.000 +0200": at("2006-03-31T22:00"),
        "2006-04-01 00:00:00.250 -0330": at("2006-04-01T03:30:00.250"),
        "2006-04-01 00:00:00.000 +0260": None,
        "2006-04-31 00:00:00.000 +0200": None,
    },
    cells.month_first_time: {
        "1/2/2012 0:00": at("2012-01-02"),
        "01/02/2012 09:05": at("2012-01-02T09:05"),
        "13/1/2012 0:00": None,
        "0/1/2012 0:00": None,
    },
}

VALID_MESSAGE = (
    '{"atd_device_id": "7", "read_date": "2026-08-01T10:00:00", "volume": 3}'
)
VALID_MESSAGES = [
    VALID_MESSAGE,
    f" \n{VALID_MESSAGE}\t",
    json.dumps(dict(reversed(json.loads(VALID_MESSAGE).items())), indent=2),
    VALID_MESSAGE.replace('"7"', r'"7"'),
    VALID_MESSAGE.replace(
        "}", ', "more": {"volume": "x", "list": [1, {}]}, "Volume": "y"}'
    ),
    VALID_MESSAGE.replace("}", ', "record_id": [1], "_seal": "x"}'),
    VALID_MESSAGE.replace("}", f', "note": "{"x" * 100_000}"}}'),
]
INVALID_MESSAGES = [
    *(
        VALID_MESSAGE.replace(": 3", f": {volume}")
        for volume in ('"3"', "3.0", "3e0", "03", 2**31, "null")
    ),
    *(
        VALID_MESSAGE.replace('"7"', sensor)
        for sensor in ("7", '""', "true", '{"id": "7"}')
    ),
    *(
        VALID_MESSAGE + suffix
        for suffix in (
            "x",
            "}",
            ",",
            "]",
            f",{VALID_MESSAGE}",
            VALID_MESSAGE,
            ',{"_seal": 0}]',
        )
    ),
    VALID_MESSAGE[:-1],
    f"[{VALID_MESSAGE}]",
    f'{{"inner": {VALID_MESSAGE}}}',
    VALID_MESSAGE.replace('"', "'"),
    VALID_MESSAGE.replace("volume", "VOLUME"),
    VALID_MESSAGE.replace("}", ",}"),
    VALID_MESSAGE.replace("}", ', "speed_average": NaN}'),
    "",
    None,
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "convert", CONVERSION_CASES, ids=lambda convert: convert.__name__
)
def test_conversions_accept_only_valid_input(spark, convert, ansi):
    input_df = spark.createDataFrame(
        [(text,) for text in CONVERSION_CASES[convert]], "cell string"
    )
    with sql_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(
            input_df.select("cell", convert("cell")), CONVERSION_CASES[convert].items()
        )


def test_windows_and_periods_use_utc_before_epoch(spark):
    input_df = spark.range(1).select(
        clock.timestamp_literal(at("1969-12-31T23:30")).alias("time")
    )
    expected_to_expr = {
        at("1969-12-31T23:00"): clock.window_start("time", HOUR),
        at("1969-12-25"): clock.window_start("time", WEEK),
        at("1970-01-01"): clock.window_end("time", "3600"),
        at("1969-12-01"): clock.period_start("time", "month"),
        date(1969, 12, 31): clock.utc_date("time"),
        23: clock.slot_of_day("time", HOUR),
    }
    assert_rows_equal(
        input_df.select(*expected_to_expr.values()), [tuple(expected_to_expr)]
    )


def test_rejects_zero_width_window():
    with pytest.raises(ValueError, match="wider than zero"):
        clock.window_start("time", 0 * HOUR)


@pytest.mark.parametrize("with_record_id", [False, True])
def test_decodes_only_well_formed_objects_matching_schema(spark, with_record_id):
    rows = list(enumerate(VALID_MESSAGES + INVALID_MESSAGES))
    messages_df = spark.createDataFrame(rows, "msg_id bigint, msg_value string")
    valid_df = telemetry.decode_valid_messages(messages_df, with_record_id)
    assert_rows_equal(
        valid_df.select("msg_id", *telemetry.COUNT_FIELDS),
        [
            (msg_id, "7", at("2026-08-01T10:00"), 3)
            for msg_id in range(len(VALID_MESSAGES))
        ],
    )
