"""Edge case tests for the column functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, TimestampType

from pollmood.functions import calendars, dates, measures, statistics, text
from tests.support import assert_rows_equal, parse_utc, evaluate, table


def test_week_keys_at_year_boundaries(spark):
    expected = [
        # day, (year, week) key, shifted key, week start derived from the key, Monday of the week
        (date(2020, 12, 21), 2020, 52, 2021, 1, date(2020, 12, 23), date(2020, 12, 21)),
        (date(2020, 12, 28), 2020, 53, 2021, 2, date(2020, 12, 30), date(2020, 12, 28)),
        (date(2021, 1, 1), 2021, 53, 2022, 2, date(2021, 12, 31), date(2020, 12, 28)),
        (date(2021, 1, 4), 2021, 1, 2021, 2, date(2021, 1, 1), date(2021, 1, 4)),
        (date(2024, 12, 30), 2024, 1, 2024, 2, date(2024, 1, 1), date(2024, 12, 30)),
        (date(2025, 1, 12), 2025, 2, 2025, 3, date(2025, 1, 8), date(2025, 1, 6)),
    ]
    days = table(spark, "day date", [row[:1] for row in expected])
    key = calendars.year_week_key(days.day)
    shifted_key = calendars.shift_year_week(**key)
    week_start = calendars.week_start_from_key(**key)
    assert_rows_equal(
        days.select(
            "day",
            *key.values(),
            *shifted_key.values(),
            week_start,
            dates.monday_week(days.day)
        ),
        expected,
    )


def test_monday_week_offset_shifts_by_full_week(spark):
    shifted = evaluate(
        spark,
        lambda day: dates.monday_week(day, 1),
        "date",
        [date(2025, 1, 6), date(2025, 1, 12)],
    )
    assert shifted == [date(2025, 1, 13)] * 2


def test_dates_and_weekdays_use_utc(spark):
    timestamps = [
        parse_utc("2025-01-05 23:59:59"),
        parse_utc("2025-01-06"),
        parse_utc("1969-12-31 23:59:59"),
        None,
    ]
    expected_dates = [date(2025, 1, 5), date(2025, 1, 6), date(1969, 12, 31), None]
    assert evaluate(spark, dates.utc_date, "timestamp", timestamps) == expected_dates
    assert evaluate(spark, dates.day_of_week, "timestamp", timestamps) == [
        "Sun",
        "Mon",
        "Wed",
        None,
    ]


def test_run_stamp_round_trips_in_session_time_zone_dst_gap(spark):
    dst_gap_timestamp = parse_utc("2025-09-28 03:00")
    assert evaluate(spark, dates.run_stamp, "timestamp", [dst_gap_timestamp]) == [
        "20250928_030000"
    ]
    assert evaluate(
        spark, dates.parse_run_stamp, "string", ["20250928_030000", "20250231_030000"]
    ) == [dst_gap_timestamp, None]


def test_parse_mixed_dates(spark):
    valid_dates = [
        "12/1/2021",
        "12/01/2021",
        " 2021-12-01  ",
        "Dec 1, 2021",
        "DEC 01, 2021",
    ]
    invalid_dates = [
        "12/1/2/021",
        "12/1/21",
        "2/30/2021",
        "012/1/2021",
        "2021-12-1",
        "December 1, 2021",
        "1/1/0000",
    ]
    assert set(evaluate(spark, dates.parse_mixed_dates, "string", valid_dates)) == {
        date(2021, 12, 1)
    }
    assert set(
        evaluate(spark, dates.parse_mixed_dates, "string", [*invalid_dates, "", None])
    ) == {None}


def test_two_digit_years_are_parsed_with_explicit_format(spark):
    parsed = evaluate(
        spark,
        lambda value: dates.parse_mixed_dates(value, ["M/d/yy"]),
        "string",
        ["3/4/19"],
    )
    assert parsed == [date(2019, 3, 4)]


def test_to_event_date(spark):
    date_strings = [
        "2024-02-29",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00",
        "2023-02-29",
        "2024",
    ]
    assert (
        evaluate(spark, dates.to_event_date, "string", date_strings)
        == [date(2024, 2, 29)] * 3 + [None] * 2
    )


def test_period_start_clamps_to_last_day_of_shorter_month(spark):
    periods = [
        ("month", parse_utc("2025-03-31 15:00")),
        ("year", parse_utc("2024-02-29 23:30")),
        ("all", parse_utc("2024-01-01")),
    ]
    expected_starts = [
        parse_utc("2025-02-28 15:00"),
        parse_utc("2023-02-28 23:30"),
        None,
    ]
    assert (
        evaluate(spark, dates.period_start, "string, timestamp", periods)
        == expected_starts
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            IntegerType(),
            {"-7": -7, "007": 7},
            [" 7", "7.0", "1,000", "3000000000", "7\n"],
        ),
        (
            DoubleType(),
            {"0.5": 0.5, "5": 5.0, "1e-3": 0.001},
            ["NaN", "inf", "1e999", "1d", "0x1"],
        ),
        (BooleanType(), {"TRUE": True, "False": False}, ["yes", "1", "t"]),
        (
            TimestampType(),
            {"2024-01-02 03:04:05": parse_utc("2024-01-02 03:04:05")},
            ["2024-01-02", "2024-01-02 24:00:00"],
        ),
    ],
)
def test_typed_values_are_parsed_strictly(spark, data_type, fitting, unfit):
    parsed = evaluate(
        spark,
        lambda value: text.parse_value(value, data_type),
        "string",
        [*fitting, *unfit],
    )
    assert parsed == [*fitting.values(), *[None] * len(unfit)]


def test_sentiment_thresholds_are_inclusive(spark):
    categories = evaluate(
        spark, measures.classify_sentiment, "double", [0.05, 0.049, -0.05, None]
    )
    assert categories == ["positive", "neutral", "negative", "neutral"]


def test_weighted_sentiment_is_zero_when_weights_cancel_and_is_not_clipped(spark):
    input_rows = [(0.2, 10, -0.1, 30), (0.2, 5, 0.4, -5), (0.5, 10, -0.5, -9)]
    weighted = evaluate(
        spark, measures.weighted_sentiment, "double, double, double, double", input_rows
    )
    assert weighted == pytest.approx([-0.025, 0.0, 9.5])


def test_cutoff_date_belongs_to_next_era(spark):
    days = [
        date(2001, 1, 1),
        date(2017, 1, 19),
        date(2017, 1, 20),
        date(2025, 1, 20),
        None,
    ]
    assert evaluate(spark, measures.assign_era, "date", days) == [
        "era1",
        "era1",
        "era2",
        "era4",
        None,
    ]
    with pytest.raises(ValueError, match="labels"):
        measures.assign_era(F.col("day"), labels=["only"])


def test_encode_party_encodes_only_known_parties(spark):
    assert evaluate(spark, measures.encode_party, "string", ["D", "R", "d", None]) == [
        0,
        1,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 5), (None, 9), (4, 4), (7, None)], 0.5),
        ([(1, 2)], None),
        ([(3, 1), (3, 2), (9, None)], None),
        ([(0.1 + 0.2, 1), (0.3, 2)], None),
    ],
    ids=["gaps", "one pair", "constant where paired", "constant but for noise"],
)
def test_pearson(spark, pairs, expected):
    points = table(spark, "x double, y double", pairs)
    assert_rows_equal(points.agg(statistics.pearson(points.x, points.y)), [(expected,)])


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (2, 2), (3, 5), (9, None)], (4 / 3, 2 / 3, (4 / 3) ** 0.5, -1.0)),
        ([(2, 1), (2, 3)], (1.0, 1.0, 1.0, None)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    predictions = table(spark, "label double, prediction double", pairs)
    assert_rows_equal(
        predictions.agg(
            *statistics.error_metrics(predictions.label, predictions.prediction)
        ),
        [expected],
    )
