"""Unit tests for column expressions. The malformed JSON inputs are synthetic."""

import datetime as dt
import json
import re

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, to_date

from hardwood.functions import clock, dates, json_text, numbers, text
from hardwood.schemas import Schema
from tests.support import create_dataframe, parse_utc, values

TEXT_SCHEMA = Schema.of("given string")


@pytest.fixture
def check(spark):
    """Assert that an expression over the ``given`` column maps each input to its expected value."""

    def assert_expression_results(expression, expected: dict) -> None:
        df = create_dataframe(
            spark, TEXT_SCHEMA, [{"given": given} for given in expected]
        )
        assert dict(values(df.select("given", expression))) == expected

    return assert_expression_results


def test_integer_parsing_truncates_fractions_and_rejects_invalid_input(check):
    valid = {
        "7": 7,
        "7.0": 7,
        "-7.9": -7,
        " 7 ": 7,
        "4.100001062E9": 4100001062,
        "1e-9": 0,
    }
    boundaries = {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1e400": None}
    invalid = dict.fromkeys(["", "-", "n/a", "true", "0x10", "NaN", "٧", None])
    check(expr(numbers.integer_sql("given")), valid | boundaries | invalid)
    check(expr(numbers.whole_number_sql("given")), {"7.0": 7, "7.5": None, "x": None})


def test_double_parsing_rejects_java_specific_literals(check):
    invalid = dict.fromkeys(["7f", "7d", "NaN", "Infinity", "0x1p3", ""])
    check(
        expr(numbers.double_sql("given")),
        {"7": 7.0, ".5": 0.5, "-1.5e2": -150.0} | invalid,
    )


def test_timestamps_without_offset_default_to_utc(check):
    valid = {
        "2026-03-08T01:02:03.4Z": parse_utc("2026-03-08T01:02:03.4"),
        "2026-03-08T01:02:03": parse_utc("2026-03-08T01:02:03"),
        "2026-03-08T01:02:03-04:00": parse_utc("2026-03-08T05:02:03"),
        "2026-03-08T01:02+0100": parse_utc("2026-03-08T00:02"),
        "2026-03-08T01:02": parse_utc("2026-03-08T01:02"),
    }
    invalid = [
        "2026",
        "2026-03-08",
        "01:02:03",
        "2026-02-30T00:00:00Z",
        "now",
        "",
        None,
    ]
    check(dates.parse_timestamp("given"), valid | dict.fromkeys(invalid))


def test_local_dates_follow_daylight_saving(check):
    expected = {
        "2024-03-10T04:30:00Z": dt.date(2024, 3, 9),
        "2024-03-11T04:30:00Z": dt.date(2024, 3, 11),
        "1969-12-31T12:00:00Z": dt.date(1969, 12, 31),
    }
    check(dates.local_date(dates.parse_timestamp("given")), expected)


@pytest.mark.parametrize(
    "month, labels",
    [
        (
            7,
            {"2024-06-30": "2023-24", "2024-07-01": "2024-25", "1999-08-15": "1999-00"},
        ),
        (10, {"2024-09-30": "2023-24", "2024-10-01": "2024-25"}),
    ],
)
def test_season_label_rolls_over_on_first_day_of_start_month(check, month, labels):
    check(dates.season_label(to_date("given"), month), {**labels, None: None})
    assert {
        day: dates.season_label_for_date(dt.date.fromisoformat(day), month)
        for day in labels
    } == labels


def test_parse_clock_seconds(check):
    check(
        clock.parse_clock_seconds("given"),
        {"PT04M30.50S": 270.5, "xPT1M2Sx": 62, "PT45S": None},
    )
    check(
        clock.parse_clock_seconds("given", exact=True),
        {"PT1M2S": 62, "PT1M2S\n": None, None: None},
    )


def test_format_clock(check):
    expected = {
        "PT5M07.90S": "05:07",
        "PT11M5.0S": "11:5.",
        "PT123M00S": "123:00",
        "PT45S": "45",
    }
    check(
        clock.format_clock(col("given")),
        expected | {"3:10": "3:10", "": "", None: None},
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    padded = "\t\N{NO-BREAK SPACE} a b\N{IDEOGRAPHIC SPACE}\r\n"
    check(text.strip("given"), {padded: "a b", " \n": "", None: None})


def is_json(candidate: str) -> bool:
    try:
        json.loads(candidate, parse_constant=int)
    except ValueError:
        return False
    return True


def test_json_validation_matches_strict_parser(spark, check):
    valid_json = '{"a": [1.50, {"b": "x\\"y"}, null], "c": {"d": -2e3, "e": true}}'
    candidates = {valid_json[:i] for i in range(len(valid_json) + 1)}
    candidates |= {valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))}
    candidates |= {
        valid_json + suffix for suffix in ("}", "]", " ", ",", " x", valid_json, ", 1")
    }
    candidates |= {
        "7",
        "null",
        '""',
        "[]",
        "{'a': 1}",
        "[NaN]",
        "{1: 2}",
        "[007]",
        '["\t"]',
    }
    expected = {candidate: is_json(candidate) for candidate in candidates}
    check(json_text.is_well_formed("given"), expected | {None: False})
    check(json_text.is_well_formed(json_text.quote_numbers("given")), expected)
    check(
        json_text.is_well_formed(json_text.prefix_unquoted_values("given", "#")),
        expected,
    )

    df = create_dataframe(
        spark, TEXT_SCHEMA, [{"given": candidate} for candidate in candidates]
    )
    parsed_df = df.withColumn(
        "parsed", json_text.parse_json_strict("given", "struct<c struct<d int>>")
    )
    json_objects = {
        candidate
        for candidate in candidates
        if is_json(candidate) and candidate[0] == "{"
    }
    assert {
        given for (given,) in values(parsed_df.filter("parsed IS NOT NULL"), "given")
    } == json_objects


def test_quote_numbers_preserves_number_formatting_and_strings(check):
    long_text = '["' + '1, \\"' * 20_000 + '", '
    expected = {
        '{"a": 1.50, "b": "x\\": 2,"}': '{"a": "1.50", "b": "x\\": 2,"}',
        "[-0, 1E5]": '["-0", "1E5"]',
        long_text + "7]": long_text + '"7"]',
    }
    check(json_text.quote_numbers("given"), expected)


# Strings containing characters that could be mistaken for JSON syntax.
EDGE_CASE_TEXT = st.text(alphabet='a1"\\:,]} \n-é', max_size=8) | st.sampled_from(
    ['a": 1,', "null"]
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=3),
    max_leaves=8,
)


@hypothesis.settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
@hypothesis.given(
    st.lists(JSON_VALUES, min_size=20, max_size=20), st.sampled_from([None, 1])
)
def test_json_rewrites_change_only_targeted_literals(spark, items, indent):
    payloads = (json.dumps({"key": item}, indent=indent) for item in items)
    df = create_dataframe(
        spark, TEXT_SCHEMA, [{"given": payload} for payload in payloads]
    )
    rewrites = json_text.quote_numbers("given"), json_text.prefix_unquoted_values(
        "given", "#"
    )
    for original, quoted, prefixed in values(df.select("given", *rewrites)):
        assert json.loads(quoted) == json.loads(
            original, parse_int=str, parse_float=str
        )
        assert json.loads(re.sub('"#([^"]+)"', r"\1", prefixed)) == json.loads(original)
        assert isinstance(json.loads(prefixed)["key"], (str, bool, list, dict))
