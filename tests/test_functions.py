"""Edge case tests for column expressions."""

import math
from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests.building import EPOCH, HEADERS, make_df
from wakeline.functions import geodesy, times, values
from wakeline.operators.cleaning import DIGEST_COLUMNS, normalize_columns, with_digest


def evaluate(spark, schema, rows, expression):
    return (
        make_df(spark, rows, schema).select(expression).toArrow().column(0).to_pylist()
    )


def test_timestamp_parsing_matches_reference(spark):
    parts = product(
        ["0", "1", "01", "29", "31", "001"],
        ["0", "2", "03", "13"],
        ["0000", "0001", "1582", "1900", "2024", "9999", "24"],
        ["0:0:0", "02:30:00", "23:59:59", "24:00:00", "1:60:1", "1:1:60", "1:1"],
    )
    texts = [
        f"{day}/{month}/{year} {time_of_day}" for day, month, year, time_of_day in parts
    ]
    texts += [
        None,
        "",
        "1/1/2024 0:0:0\n",
        " 1/1/2024 0:0:0",
        "1/1/2024  0:0:0",
        "١/1/2024 0:0:0",
    ]
    texts += [
        "10/10/1582 0:0:0",
        "1/1/2024 0:0:0Z",
        "1/1/2024 0:0:0.5",
        "2024-01-01 00:00:00",
    ]
    expected = [brute_force.parse_time(text) for text in texts]
    seconds = times.epoch_seconds(times.parse_time("text"))
    rows = [(text,) for text in texts]
    assert evaluate(spark, "text string", rows, times.parse_time("text")) == expected
    assert evaluate(spark, "text string", rows, times.to_time(seconds)) == expected
    assert evaluate(spark, "text string", rows, seconds) == [
        timestamp and (timestamp - EPOCH).total_seconds() for timestamp in expected
    ]


def test_truncate_to_int_rounds_toward_zero_and_returns_null_on_overflow(spark):
    cases = [
        (1.9, 1),
        (-1.9, -1),
        (2147483647.9, 2147483647),
        (-2147483648.9, -2147483648),
    ]
    cases += [
        (2147483648.0, None),
        (-2147483649.0, None),
        (math.nan, None),
        (None, None),
    ]
    result = evaluate(spark, "number double", cases, values.truncate_to_int("number"))
    assert result == [expected for _, expected in cases]


def test_digest_distinguishes_null_positions_and_field_boundaries(spark):
    distinct_rows = [(None, 5.0), (5.0, None), (0.0, None), (0.0, None, "ab", "c")]
    distinct_rows += [
        (0.0, None, "a", "bc"),
        (0.0, None, "a", None),
        (0.0, None, None, "a"),
    ]
    df = make_df(
        spark, [*distinct_rows, (-0.0, None)], "a double, b double, c string, d string"
    )
    *digests, negative_zero_digest = (
        with_digest(df, df.columns).select(*DIGEST_COLUMNS).collect()
    )
    assert len(set(digests)) == len(distinct_rows)
    assert negative_zero_digest == digests[2]


def test_great_circle_distances(spark):
    rows = [
        (55.0, 12.0, 55.0, 12.0),
        (0.0, 179.5, 0.0, -179.5),
        (-87.5, 0.0, 87.5, 180.0),
    ]
    expected = [0, geodesy.METRES_PER_DEGREE, 180 * geodesy.METRES_PER_DEGREE]
    schema = "a double, b double, c double, d double"
    *result, null_result = evaluate(
        spark, schema, [*rows, (None, 0, 0, 0)], geodesy.distance_m(*"abcd")
    )
    assert result == pytest.approx(expected)
    assert null_result is None
    assert geodesy.array_distance_m(*np.array(rows).T) == pytest.approx(expected)


def test_normalizes_headers_to_column_names(spark):
    raw_df = spark.range(1).selectExpr(
        *(f"id AS `{h}`" for h in [*HEADERS.values(), "Channel"])
    )
    assert normalize_columns(raw_df).columns == [*HEADERS, "Channel"]
