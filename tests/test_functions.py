import ipaddress
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featureworks.functions.coding import equal_width_bin, map_codes, predicted_label
from featureworks.functions.columns import column, sql_number, sql_text
from featureworks.functions.dates import night_flag, weekend_flag
from featureworks.functions.draws import uniform_by_key
from featureworks.functions.geo import (
    CALIFORNIA_ALBERS,
    EARTH_RADIUS_METRES,
    Position,
    great_circle_metres,
)
from featureworks.functions.ip import ipv4_to_number
from featureworks.sources.tables import create_local_dataframe

ORIGIN = Position("lat1", "lng1")
TARGET = Position("lat2", "lng2")


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def compute_distances(spark, distance_fn, *rows):
    return evaluate(
        spark,
        distance_fn(ORIGIN, TARGET),
        "lat1 double, lng1 double, lat2 double, lng2 double",
        rows,
    )


def test_night_flag_hour_boundaries(spark):
    timestamps = [
        (datetime(2019, 4, 1, *hour_minute),)
        for hour_minute in [(5, 59), (6, 0), (20, 59), (21, 0)]
    ]
    assert evaluate(
        spark, night_flag("t"), "t timestamp_ntz", [*timestamps, (None,)]
    ) == [1, 0, 0, 1, 0]
    assert evaluate(
        spark, night_flag("t", last_day_hour=19), "t timestamp_ntz", timestamps
    ) == [1, 0, 1, 1]


def test_weekend_is_saturday_and_sunday(spark):
    friday_to_monday = [(datetime(2019, 4, day),) for day in range(5, 9)]
    assert evaluate(spark, weekend_flag("t"), "t timestamp_ntz", friday_to_monday) == [
        0,
        1,
        1,
        0,
    ]


@settings(max_examples=10, deadline=None)
@given(numbers=st.lists(st.integers(0, 2**32 - 1), min_size=20))
def test_ipv4_to_number_matches_standard_library(spark, numbers):
    rows = [(str(ipaddress.IPv4Address(number)),) for number in numbers]
    assert evaluate(spark, ipv4_to_number("a"), "a string", rows) == numbers


def test_ipv4_to_number_returns_null_for_invalid_addresses(spark):
    invalid_ips = [
        None,
        "",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.256",
        " 1.2.3.4",
        "1.2.3.4\n",
        "1.2.3.0004",
        "1.2.3.-4",
    ]
    assert set(
        evaluate(spark, ipv4_to_number("a"), "a string", [(ip,) for ip in invalid_ips])
    ) == {None}


def test_great_circle_distances(spark):
    rows = (
        (10, 20, 10, 20),
        (0, 0, 90, 0),
        (33.3, 10, -33.3, -170),
        (0, 179.5, 0, -179.5),
        (None, 0, 0, 0),
    )
    half_circumference = math.pi * EARTH_RADIUS_METRES
    expected = [
        0,
        half_circumference / 2,
        half_circumference,
        half_circumference / 180,
        None,
    ]
    assert compute_distances(spark, great_circle_metres, *rows) == pytest.approx(
        expected
    )


def test_albers_projection_preserves_distance_along_standard_parallel(spark):
    rows = (
        (34, -120, 34, -119.99),
        (34, -119.99, 34, -120),
        (37, 100, 37, 100),
        (37, None, 37, 100),
    )
    hundredth_degree_metres = 923.848
    expected = [hundredth_degree_metres, hundredth_degree_metres, 0, None]
    assert compute_distances(
        spark, CALIFORNIA_ALBERS.distance_metres, *rows
    ) == pytest.approx(expected)


def test_albers_projection_is_continuous_at_antimeridian(spark):
    assert compute_distances(
        spark, CALIFORNIA_ALBERS.distance_metres, (34, 180, 34, -180)
    ) == [0]


def test_max_value_falls_in_last_bin_unless_overflow_is_enabled(spark):
    values = [(0.0,), (2.5,), (9.9,), (10.0,), (None,)]
    assert evaluate(spark, equal_width_bin("x", 0.0, 10.0, 4), "x double", values) == [
        0,
        1,
        3,
        3,
        None,
    ]
    assert evaluate(
        spark, equal_width_bin("x", 0.0, 10.0, 4, overflow=True), "x double", values
    ) == [0, 1, 3, 4, None]
    assert evaluate(spark, equal_width_bin("x", 5.0, 5.0, 4), "x double", [(5.0,)]) == [
        0
    ]


def test_map_codes_requires_exact_match(spark):
    rows = [("S",), ("C",), ("s",), (None,)]
    assert evaluate(
        spark, map_codes("x", {"S": 0, "C": 1}, default=2), "x string", rows
    ) == [0, 1, 2, 2]


def test_predicted_label_threshold_is_exclusive(spark):
    assert evaluate(
        spark, predicted_label("p"), "p double", [(0.5,), (0.5001,), (None,)]
    ) == [0, 1, None]


def test_column_names_and_sql_literals_handle_special_characters(spark):
    name = "Avg. `odd` name"
    text = "it's a \\ \n\0 \\% 🙂 ${spark.app.name}"
    number = -1.2345678901234567e-300
    df = (
        spark.range(1)
        .select(F.expr(sql_text(text)), F.expr(sql_number(number)))
        .toDF(name, "number")
    )
    assert tuple(df.select(column(name), "number").first()) == (text, number)


def test_uniform_by_key_is_uniform_and_uncorrelated_across_salts(spark):
    first = uniform_by_key(["id"], 1, "one")
    second = uniform_by_key(["id"], 1, "other")
    mean, variance, correlation = (
        spark.range(40_000)
        .agg(F.avg(first), F.var_pop(first), F.corr(first, second))
        .first()
    )
    assert (mean, variance, correlation) == pytest.approx((1 / 2, 1 / 12, 0), abs=0.02)
