"""Tests for column expressions, using Python's parsing and formatting as the reference. All malformed inputs are synthetic."""

import json
import math
import random
import struct
import sys
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import at, create_df, settings
from vanebook.functions.arrays import count_at_most
from vanebook.functions.parsing import (
    is_blank,
    iso_time,
    readable_integer,
    readable_time,
)
from vanebook.functions.strict_json import json_type, with_json
from vanebook.functions.text import format_iso_date, fill_template, whole_number_text
from vanebook.functions.times import (
    truncate_to_hour,
    timestamp_ntz_literal,
    is_on_dates,
    date_or_today,
    seconds_between,
)


def evaluate(spark, column_fn, data_type, values) -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_outputs_match(spark, column_fn, data_type, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_fn, data_type, cases), strict=True))
        == cases
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert_outputs_match(
        spark,
        is_blank,
        "STRING",
        {None: True, "": True, "   ": True, "\t": False, "\xa0": False, "0": False},
    )


def test_parses_integers_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        " 007 ": 7,
        "+5": 5,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 40 + "1": 1,
    }
    invalid_inputs = [
        None,
        "",
        "-",
        "1.0",
        "1e3",
        "0x1F",
        "1 2",
        "４２",
        "\t1",
        "1\n",
        str(2**63),
    ]
    assert_outputs_match(
        spark, readable_integer, "STRING", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_timestamps_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        text: at(text.strip())
        for text in (" 2024-02-29 ", "2024-06-01T23:59:59", "2024-06-01 00:00:01")
    }
    invalid_inputs = [
        "2024",
        "2023-02-29",
        "2024-6-1",
        "2024-06-01T24:00:00",
        "2024-06-01T10:00",
        "2024-06-01T10:00:00Z",
    ]
    assert_outputs_match(
        spark, readable_time, "STRING", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_feed_timestamps_require_strict_iso_format(spark):
    invalid_inputs = [
        "2024-06-01",
        "2024-06-01 10:00:00",
        " 2024-06-01T10:00:00",
        "2024-06-01T10:00:00.5",
    ]
    assert_outputs_match(
        spark,
        iso_time,
        "STRING",
        {"2024-06-01T10:00:00": at("2024-06-01T10:00")} | dict.fromkeys(invalid_inputs),
    )


def test_whole_number_formatting_matches_python_across_double_range(spark):
    rng = random.Random(0)
    numbers = [
        0.5,
        1.5,
        2.5,
        -0.4,
        -0.0,
        0.0,
        -999.9,
        1e23,
        sys.float_info.max,
        math.inf,
        -math.inf,
        math.nan,
    ]
    numbers += [
        math.nextafter(2.0**power, toward)
        for power in range(50, 1024, 7)
        for toward in (0, 2.0**power)
    ]
    numbers += [2.0**63, -(2.0**63), *struct.unpack("500d", rng.randbytes(4_000))]
    assert evaluate(spark, whole_number_text, "DOUBLE", [*numbers, None]) == [
        *(f"{x:.0f}" for x in numbers),
        None,
    ]


def test_fill_template_replaces_only_given_placeholders(spark):
    def build_url(station_id):
        return fill_template(
            "https://x.example/100%/{id}?again={id}&{other}", id=station_id
        )

    assert evaluate(spark, build_url, "BIGINT", [-5]) == [
        "https://x.example/100%/-5?again=-5&{other}"
    ]


def test_timestamp_functions_ignore_session_time_zone(spark):
    def apply_timestamp_functions(ts):
        return F.struct(
            truncate_to_hour(ts),
            format_iso_date(ts),
            seconds_between(timestamp_ntz_literal(date(2024, 3, 10)), ts).cast(
                "double"
            ),
        )

    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        (actual,) = evaluate(
            spark,
            apply_timestamp_functions,
            "TIMESTAMP_NTZ",
            [at("2024-03-10T02:30:00.5")],
        )
    assert tuple(actual) == (at("2024-03-10T02:00"), "2024-03-10", 9_000.5)


def test_is_on_dates_handles_extreme_dates_from_faulty_clocks(spark):
    dates = ["0001-01-01", "1582-10-10", "9999-12-31"]
    cases = dict.fromkeys(map(at, dates), True) | {at("2024-01-01"): False}
    assert_outputs_match(
        spark, lambda ts: is_on_dates(ts, dates), "TIMESTAMP_NTZ", cases
    )


def test_date_defaults_to_today_in_utc():
    before = datetime.now(UTC).date()
    assert before <= date_or_today(None) <= datetime.now(UTC).date()


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9])
def test_binary_search(spark, size):
    evens = lit(list(range(0, 2 * size, 2))).cast("array<int>")
    targets = range(-1, 2 * size + 1)
    expected = [
        sum(even <= target for even in range(0, 2 * size, 2)) for target in targets
    ]
    assert (
        evaluate(spark, lambda target: count_at_most(evens, target), "INT", targets)
        == expected
    )


def python_json_type(text: str) -> str | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def assert_parses_like_python(spark, texts: list[str]) -> None:
    parsed_df = with_json(
        create_df(spark, "text STRING", [(text,) for text in texts]),
        "json",
        col("text"),
        "VARIANT",
    )
    actual = parsed_df.select(
        "text", "json.is_json", json_type(col("json.value"))
    ).collect()
    assert list(map(tuple, actual)) == [
        (text, bool(python_json_type(text)), python_json_type(text)) for text in texts
    ]


def test_json_parsing_is_strict(spark):
    texts = [
        "",
        " ",
        "[1] x",
        "[1]]",
        "[1],2",
        "[1],0] x",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        "[1.]",
        "[+1]",
        "{a:1}",
    ]
    texts += [
        '"a\tb"',
        '"\\q"',
        '"\\u12"',
        "\N{BYTE ORDER MARK}[]",
        "[]\x0b",
        "[/**/]",
        "tru",
    ]
    texts += ['{"a":1,"a":2}', " \n[ ]\r\t", "1e999"]
    # Padding makes rejected inputs long enough to trigger the fallback parser.
    assert_parses_like_python(spark, texts + [text + " " * 1_000 for text in texts])


@st.composite
def nearly_json(draw) -> str:
    leaves = (
        st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=4)
    )
    keys = st.text(max_size=2)
    values = st.recursive(
        leaves,
        lambda children: st.lists(children) | st.dictionaries(keys, children),
        max_leaves=5,
    )
    text = json.dumps(draw(values), ensure_ascii=draw(st.booleans()))
    mutation_index = draw(st.integers(0, len(text)))
    return (
        text[:mutation_index]
        + draw(st.text('[]{},:"\\ 0e.-', max_size=2))
        + text[mutation_index + draw(st.integers(0, 1)) :]
    )


@given(st.lists(nearly_json(), min_size=20, max_size=60))
def test_mutated_json_parsing_matches_python(spark, texts):
    # Padding makes rejected inputs long enough to trigger the fallback parser.
    assert_parses_like_python(spark, texts + [text + " " * 1_000 for text in texts])
