from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import json_text, market, statistics, text, times
from tidemark.operators.frames import small_frame
from tidemark.schemas import build_schema


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def number(value):
    return F.lit(value).cast("double")


def apply_to_texts(spark, column_fn, texts):
    df = small_frame(spark, [(value,) for value in texts], build_schema(text="string"))
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


@pytest.mark.parametrize(
    ("formula", "arguments", "expected"),
    [
        (market.simple_return, (105, 100), 0.05),
        (market.simple_return, (95, 100), -0.05),
        (market.simple_return, (100, 0), None),
        (market.simple_return, (100, None), None),
        (market.simple_return, (0, 100), -1),
        (market.log_return, (105, 100), math.log(1.05)),
        (market.log_return, (100, 105), -math.log(1.05)),
        (market.log_return, (0, 100), None),
        (market.log_return, (-2, -1), None),
        (market.intraday_range, (110, 90, 100), 0.2),
        (market.intraday_range, (100, 100, 100), 0),
        (market.intraday_range, (90, 110, 100), -0.2),
        (market.intraday_range, (110, 90, 0), None),
        (market.drawdown, (100, 100), 0),
        (market.drawdown, (90, 100), -0.1),
        (market.drawdown, (50, 100), -0.5),
        (market.drawdown, (-1, 0), None),
        (market.finite_or_null, (math.nan,), None),
        (market.finite_or_null, (-math.inf,), None),
        (market.finite_or_null, (-3,), -3),
    ],
)
def test_market_formula(value_of, formula, arguments, expected):
    assert value_of(formula(*map(number, arguments))) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("volatility", "expected"),
    [
        (0.01, "LOW"),
        (math.nextafter(0.02, 0), "LOW"),
        (0.02, "NORMAL"),
        (0.03, "NORMAL"),
        (0.05, "HIGH"),
        (0.06, "HIGH"),
        (0.08, "EXTREME"),
        (0.10, "EXTREME"),
        (None, None),
    ],
)
def test_regime_lower_bounds_are_inclusive(value_of, volatility, expected):
    assert value_of(market.classify_regime(number(volatility))) == expected


def test_asset_key_strips_spaces_but_not_tabs(spark):
    assert apply_to_texts(spark, text.asset_key, ["  ÉCLAIR ", "\tAbc", " "]) == [
        "éclair",
        "\tabc",
        "",
    ]


def test_title_case_capitalizes_after_every_non_letter(spark):
    ids = ["ab-cd2e", "ÉCLAIR-é", "", "1a b_c", "o'neil"]
    assert apply_to_texts(spark, text.title_case, ids) == [
        value.title() for value in ids
    ]


def test_time_functions_ignore_session_timezone_during_dst_gap(value_of):
    dst_gap_time = datetime(2025, 3, 9, 2, 47, 1, 500_000)
    millis = int(dst_gap_time.replace(tzinfo=UTC).timestamp() * 1000)
    assert value_of(times.from_epoch_millis(F.lit(millis))) == dst_gap_time
    assert value_of(
        times.tumbling_window_start(times.timestamp_literal(dst_gap_time), 30)
    ) == datetime(2025, 3, 9, 2, 30)
    assert (
        value_of(
            times.seconds_between(
                times.timestamp_literal(datetime(2025, 3, 9)),
                times.timestamp_literal(dst_gap_time),
            )
        )
        == 10_021.5
    )


def test_timezone_aware_datetime_is_converted_to_utc(value_of):
    aware_time = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert value_of(times.timestamp_literal(aware_time)) == datetime(2024, 12, 31, 23)


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [(-1, date(1969, 12, 31)), (86_399, date(1970, 1, 1)), (2**62, None)],
)
def test_date_from_epoch_seconds_returns_utc_date_or_null(value_of, seconds, expected):
    assert value_of(times.date_from_epoch_seconds(F.lit(seconds))) == expected


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(50).select(
        F.col("id").cast("double").alias("x"), F.lit(0.1).alias("y")
    )
    x, y = F.col("x"), F.col("y")
    assert df.agg(
        statistics.correlation(x, y), statistics.correlation(x, -x)
    ).first() == (None, pytest.approx(-1))


def test_is_one_object_accepts_only_single_strict_json_object(spark):
    # Synthetic inputs; the second list is intentionally invalid.
    valid_inputs = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"a": "}{"}']
    invalid_inputs = [None, "", "{", "{}x", "{},{}", "{}]", "[{}]", "{'a': 1}"]
    invalid_inputs += [
        '{"a": NaN}',
        '{"a": 1,}',
        "{a: 1}",
        '{"a": 01}',
        '""',
        "null",
        "7",
    ]
    assert apply_to_texts(
        spark, json_text.is_one_object, valid_inputs + invalid_inputs
    ) == [True] * 3 + [False] * len(invalid_inputs)


_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=5,
)
_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.text(), _JSON_VALUES, max_size=5), min_size=1, max_size=8
    ),
    st.booleans(),
)
def test_json_members_match_python_keys_and_types(spark, documents, ensure_ascii):
    actual = apply_to_texts(
        spark,
        json_text.members,
        [json.dumps(value, ensure_ascii=ensure_ascii) for value in documents],
    )
    assert actual == [
        [
            (name, _JSON_TYPES.get(type(value), "number"))
            for name, value in document.items()
        ]
        for document in documents
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(_JSON_VALUES, min_size=1, max_size=20), st.booleans())
def test_string_or_null_extracts_only_json_strings(spark, values, ensure_ascii):
    def extract_label(document):
        return json_text.string_or_null(
            json_text.fields(json_text.parse(document, "label variant"))["label"]
        )

    actual = apply_to_texts(
        spark,
        extract_label,
        [json.dumps({"label": value}, ensure_ascii=ensure_ascii) for value in values],
    )
    assert actual == [value if isinstance(value, str) else None for value in values]
