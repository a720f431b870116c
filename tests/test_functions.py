from __future__ import annotations

import sys
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from bintally.config import CampaignConfig
from bintally.functions import numbers, tasks, text, times
from tests.support import records, create_df, utc


def evaluate(spark, expression, values, value_type="string") -> list:
    df = create_df(spark, f"position int, x {value_type}", enumerate(values))
    return [
        row["y"]
        for row in records(df.orderBy("position").select(expression.alias("y")))
    ]


def test_normalise_name_matches_unicode_casefold_for_all_characters(spark):
    characters = map(chr, range(sys.maxunicode))
    assigned_chars = "".join(
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    )
    chunks = [assigned_chars[i : i + 40] for i in range(0, len(assigned_chars), 40)]
    names = [*assigned_chars, *chunks, "ΟΔΟΣ", " Große\t", "Größe Ω"]
    normalised = evaluate(spark, text.normalise_name("x"), [*names, None])
    assert normalised == [*(name.strip().casefold() for name in names), ""]


def test_strip_whitespace_trims_only_leading_and_trailing_unicode_whitespace(spark):
    spaces = [c for c in map(chr, range(sys.maxunicode)) if c.isspace()]
    padded = [f"{space}a{space}b{space} " for space in spaces]
    assert evaluate(spark, text.strip_whitespace("x"), padded) == [
        name.strip() for name in padded
    ]


def test_parse_quantity_accepts_only_plain_decimals(spark):
    valid_inputs = {
        "7": "7",
        "007": "7",
        "\t-1.25 ": "-1.25",
        "9" * 15 + ".999": "9" * 15 + ".999",
    }
    invalid_inputs = [
        None,
        "",
        "-",
        "+1",
        "1.",
        ".5",
        "1.2345",
        "1e3",
        "1,200",
        "１２",
        "NaN",
    ]
    invalid_inputs.append("9" * 16)
    parsed = evaluate(
        spark, numbers.parse_quantity("x"), [*valid_inputs, *invalid_inputs]
    )
    assert parsed == [
        *map(Decimal, valid_inputs.values()),
        *[None] * len(invalid_inputs),
    ]


def test_truncate_to_count_rounds_toward_zero(spark):
    values = [Decimal("2.7"), Decimal("-2.7"), None]
    assert evaluate(spark, numbers.truncate_to_count("x"), values, "decimal(18,3)") == [
        2,
        -2,
        0,
    ]


def test_slot_count_defaults_null_dimension_to_one_and_preserves_zero(spark):
    assert evaluate(spark, numbers.slot_count("x", lit(2)), [None, 0, 4], "int") == [
        2,
        0,
        8,
    ]


def test_parse_instant_applies_offsets_and_defaults_to_utc(spark):
    expected = {
        "2024-03-10 02:30:00": utc("2024-03-10 02:30"),
        "2024-03-01T09:00:00+09:00": utc("2024-03-01"),
        "2024-03-01T00:00:00.5Z": utc("2024-03-01 00:00:00.500"),
        "2024-02-29 23:00:00.000001-01:30": utc("2024-03-01 00:30:00.000001"),
    }
    assert evaluate(spark, times.parse_instant(col("x")), expected) == list(
        expected.values()
    )


def test_parse_instant_returns_null_for_invalid_or_malformed_timestamps(spark):
    invalid_inputs = [
        *(
            "2024-02-30T10:00:00Z",
            "0000-00-00 00:00:00",
            "2024-01-01 24:00:00",
            "2024-03-01",
        ),
        *(
            "2024-3-1 00:00:00",
            " 2024-03-01 00:00:00",
            "2024-03-01 00:00:00\n",
            "now",
            "",
            None,
        ),
        *(
            "2024-03-01 00:00:00.1234567",
            "2024-03-01 00:00:00+0900",
            "2024-03-01 00:00:00 UTC",
        ),
    ]
    assert evaluate(spark, times.parse_instant(col("x")), invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_strict_parse_instant_raises_on_malformed_input_but_allows_null(spark):
    strict_expr = times.parse_instant(col("x"), strict=True)
    assert evaluate(spark, strict_expr, ["2024-03-01 00:00:00", None]) == [
        utc("2024-03-01"),
        None,
    ]
    with pytest.raises(Exception, match="unreadable time: soon"):
        evaluate(spark, strict_expr, ["soon"])


def test_parse_instant_supports_custom_pattern(spark):
    parse_expr = times.parse_instant(col("x"), pattern="yyyy/MM/dd HH:mm:ss")
    parsed = evaluate(spark, parse_expr, ["2024/01/02 03:04:05", "?"])
    assert parsed == [utc("2024-01-02 03:04:05"), None]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "+09:00"])
def test_local_date_rolls_over_at_midnight_in_site_timezone(spark, zone):
    instants = [utc("2024-01-10 14:59:59.999999"), utc("2024-01-10 15:00")]
    dates = evaluate(spark, times.to_local_date("x", zone), instants, "timestamp")
    assert dates == [date(2024, 1, 10), date(2024, 1, 11)]


def test_time_functions_ignore_session_timezone_dst(spark):
    instants = [
        utc("2023-11-05 05:30"),
        utc("2023-11-05 06:30"),
        utc("2024-03-09 17:30"),
    ]
    assert evaluate(
        spark, times.to_local_time("x", "Asia/Tokyo"), instants, "timestamp"
    ) == [
        datetime(2023, 11, 5, 14, 30),
        datetime(2023, 11, 5, 15, 30),
        datetime(2024, 3, 10, 2, 30),
    ]
    day = timedelta(hours=24)
    shifted = evaluate(spark, times.add_duration("x", day), instants, "timestamp")
    assert shifted == [instant + day for instant in instants]


def test_task_numbers_are_zero_padded_without_truncation(spark):
    names = evaluate(spark, tasks.task_name("20240701_090000", "x"), [1, 100], "int")
    assert names == ["Audit_20240701_090000_01", "Audit_20240701_090000_100"]


def test_run_stamp_uses_local_time_and_is_default_seed():
    config = CampaignConfig("site", "group", utc("2024-06-30 15:00"), zone="+09:00")
    assert config.stamp == config.draw_seed == "20240701_000000"


@pytest.mark.parametrize(
    "fault",
    [
        {"task_count": 0},
        {"bin_count": 0},
        {"zone": "Mars/Base"},
        {"start": datetime(2024, 1, 1)},
    ],
)
def test_invalid_config_raises_value_error(fault):
    with pytest.raises(ValueError):
        CampaignConfig("site", "group", utc("2024-07-01"), **fault)
