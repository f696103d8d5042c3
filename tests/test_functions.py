"""Test edge cases of the column expressions. The malformed values are synthetic."""

import datetime
import math
from functools import partial

import pytest
from pyspark.sql.functions import col

from riskledger.functions import clock, codes, days, numeric, text
from riskledger.small_tables import create_small_dataframe

CASES = {
    "clean_id": (
        text.clean_id,
        "string",
        {
            "007": "007",
            " Ab c\t": "Ab c",
            "\N{NO-BREAK SPACE}x\N{IDEOGRAPHIC SPACE}": "x",
            "x\r\n": "x",
            "~x~": "~x~",
            "\N{LATIN SMALL LETTER A WITH GRAVE}": "\N{LATIN SMALL LETTER A WITH GRAVE}",
            "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
            " \t": None,
            "": None,
            None: None,
        },
    ),
    "decimal_number": (
        text.decimal_number,
        "string",
        {
            " 640 ": 640,
            "-.5": -0.5,
            "+2.5E3": 2500,
            "1,250.00": None,
            "NaN": None,
            "1e999": None,
            "5d": None,
            "": None,
        },
    ),
    "minute_of_day": (
        clock.minute_of_day,
        "string",
        {
            "09:30": 570,
            "09:30:59": 570,
            " 9 : 30 :any\nthing": 570,
            "0930": 570,
            "930": 930,
            "1200": 720,
            "25:00": 1500,
            "999999999": 999_999_999,
            "1234567890": None,
            "12345:00": None,
            "09:30x": None,
            " 930": None,
            "930\n": None,
            "\N{FULLWIDTH DIGIT NINE}": None,
            "a:b": None,
            "12:": None,
            None: None,
        },
    ),
    "time_bin": (clock.time_bin, "int", {0: 0, 4: 0, 5: 5, 1504: 1500, None: None}),
    "night_flag": (
        clock.night_flag,
        "int",
        {359: 1, 360: 0, 1319: 0, 1320: 1, 1500: 1, None: None},
    ),
    "peak_flag": (
        clock.peak_flag,
        "int",
        {539: 0, 540: 1, 719: 1, 720: 0, 840: 1, 1019: 1, 1020: 0, None: None},
    ),
    "self_transfer_code": (
        codes.self_transfer_code,
        "string",
        {"Y": 1, "N": 0, "UNK": -1, "y": -1, None: -1},
    ),
    "own_bank_flag": (
        codes.own_bank_flag,
        "string",
        {"01": 1, " 1.0 ": 1, "02": 0, "10": 0, "1f": 0, "x": 0, None: 0},
    ),
    "currency_bucket": (
        codes.currency_bucket,
        "string",
        {"TWD": "TWD", "uSd": "USD", "TWD ": "OTHER", "JPY": "OTHER", None: "OTHER"},
    ),
    "channel_or_unknown": (
        codes.channel_or_unknown,
        "string",
        {"01": "01", "unk": "unk", " ": " ", "": "UNK", None: "UNK"},
    ),
    "calendar_date": (
        days.calendar_date,
        "string",
        {
            "2024-02-29": datetime.date(2024, 2, 29),
            "20240229": datetime.date(2024, 2, 29),
            "2024-02-29T23:00:00-11:00": datetime.date(2024, 2, 29),
            "2024-02-29 whenever": datetime.date(2024, 2, 29),
            "2023-02-29": None,
            "0000-01-01": None,
            "2024-2-9": None,
            " 2024-02-29": None,
            "20240229 10:00": None,
        },
    ),
    "finite": (
        numeric.finite,
        "double",
        {-1.5: -1.5, math.nan: None, math.inf: None, -math.inf: None},
    ),
    "clamp": (
        partial(numeric.clamp, low=1.0, high=None),
        "double",
        {0.0: 1, 9.0: 9, None: None},
    ),
    "log_scale": (
        numeric.log_scale,
        "double",
        {-3.0: 0, 10.2: pytest.approx(2.415914), None: None},
    ),
    "signed_log_scale": (
        numeric.signed_log_scale,
        "double",
        {-350.0: pytest.approx(-5.860786), 0.0: 0, None: None},
    ),
}


@pytest.mark.parametrize(
    ("function", "input_type", "expected"), CASES.values(), ids=CASES
)
def test_expression_returns_expected_values(spark, function, input_type, expected):
    input_df = create_small_dataframe(spark, zip(expected), f"value {input_type}")
    results = [
        result for (result,) in input_df.select(function(col("value"))).collect()
    ]
    assert dict(zip(expected, results)) == expected
