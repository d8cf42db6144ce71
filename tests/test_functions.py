from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from crestcast.errors import InputError
from crestcast.functions import calendar, parsing
from crestcast.functions.statistics import round_half_even


def apply_column_function(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parse_day_first_requires_valid_complete_dates(spark):
    expected = {"03.02.2025": date(2025, 2, 3), "3.2.2025": date(2025, 2, 3)}
    expected |= {"29.02.2024": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ("29.02.2025", "1.13.2025", "1.1.25", "1.1.2025 ", "1.1.2025\n", "")
    )
    assert (
        apply_column_function(spark, parsing.parse_day_first, expected, "string")
        == expected
    )


def test_parse_hour_requires_one_or_two_digits_in_range(spark):
    expected = {"0": 0, "07": 7, "23": 23} | dict.fromkeys(
        ("24", "+7", "007", "7.0", " 7", "")
    )
    assert (
        apply_column_function(spark, parsing.parse_hour, expected, "string") == expected
    )


def test_rounds_half_to_even(spark):
    expected = {10.5: 10, 11.5: 12, 0.5: 0, 11.0: 11, None: None}
    assert apply_column_function(spark, round_half_even, expected, "double") == expected


def test_calendar_parts_use_iso_weeks_and_monday_as_zero(spark):
    def build_parts_array(date_col):
        return array(*calendar.calendar_parts(date_col).values())

    expected = {date(2024, 12, 30): [0, 12, 30, 1], date(2021, 1, 1): [4, 1, 1, 53]}
    assert apply_column_function(spark, build_parts_array, expected, "date") == expected


def test_boundary_flags(spark):
    def build_flags_array(date_col):
        return array(*calendar.boundary_flags(date_col).values())

    expected = {
        date(2024, 1, 1): [1, 0, 1, 0, 1, 0],
        date(2024, 2, 28): [0, 0, 0, 0, 0, 0],
        date(2024, 2, 29): [0, 1, 0, 0, 0, 0],
        date(2024, 9, 30): [0, 1, 0, 1, 0, 0],
        date(2024, 12, 31): [0, 1, 0, 1, 0, 1],
    }
    assert apply_column_function(spark, build_flags_array, expected, "date") == expected


@pytest.mark.parametrize("month", [9, "9", "09", "September"])
def test_accepts_month_number_or_name(month):
    assert calendar.first_of_month(2025, month) == date(2025, 9, 1)


@pytest.mark.parametrize("month", [None, "", 0, 13, "september", "Sept", True, 9.5])
def test_rejects_invalid_month(month):
    with pytest.raises(InputError, match="month"):
        calendar.first_of_month(2025, month)


@given(st.dates(date(1900, 1, 1), date(2100, 1, 1)), st.integers(1, 30))
def test_lists_consecutive_month_starts_on_or_after_date(start_date, n_months):
    months = calendar.list_month_starts(start_date, n_months)
    assert len(months) == n_months and all(month.day == 1 for month in months)
    assert 0 <= (months[0] - start_date).days <= 30
    assert all(
        28 <= (next_month - month).days <= 31
        for month, next_month in zip(months, months[1:])
    )
