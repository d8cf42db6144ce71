from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from crestcast.operators.distributions import filter_period
from crestcast.operators.filling import regularize, regularize_before
from tests import brute_force
from tests.support import assert_same_rows, make_observations_df

SCHEMA = "series_id bigint, obs_date date, peak_hour int"

sparse_series = st.dictionaries(
    st.dates(date(2021, 12, 25), date(2022, 3, 10)), st.integers(0, 23), max_size=30
)


def test_imputes_gaps_with_seasonal_median_then_series_median(spark):
    mondays = {3: 10, 10: 11}
    tuesdays = {4: 11, 18: 12}
    rows = [(1, date(2022, 1, day), hour) for day, hour in (mondays | tuesdays).items()]
    filled_rows = regularize(spark.createDataFrame(rows, SCHEMA)).collect()
    values_by_day = {
        row.obs_date.day: (row.peak_hour, row.is_imputed) for row in filled_rows
    }

    assert sorted(values_by_day) == list(range(1, 19))
    assert values_by_day[3] == (10, 0)
    assert values_by_day[17] == (10, 1)
    assert values_by_day[11] == (12, 1)
    assert values_by_day[1] == (11, 1)


def test_series_median_includes_seasonally_imputed_values(spark):
    # Four Saturdays are imputed from one at hour 20, outnumbering three February Mondays at hour 6.
    hours = {date(2022, 1, 1): 20} | {date(2022, 2, day): 6 for day in (7, 14, 21)}
    filled_df = regularize(
        spark.createDataFrame([(1, *obs) for obs in hours.items()], SCHEMA)
    )
    assert filled_df.where(col("obs_date") == date(2022, 1, 2)).first().peak_hour == 20


def test_start_after_last_observation_returns_no_rows(spark):
    assert regularize(
        make_observations_df(spark, [9, 10]), start=date(2022, 1, 3)
    ).isEmpty()


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(sparse_series, min_size=5, max_size=12))
def test_imputes_each_series_from_its_own_history_only(spark, series):
    rows = [
        (series_id, *obs)
        for series_id, hours in enumerate(series)
        for obs in hours.items()
    ]
    origins = {"by_february": date(2022, 2, 1), "by_march": date(2022, 3, 1)}
    expected = []
    for series_id, hours in enumerate(series):
        histories = [
            brute_force.fill(hours, before=origin) for origin in origins.values()
        ]
        expected += [
            (
                series_id,
                day,
                hour,
                int(day not in hours),
                *[history.get(day) for history in histories],
            )
            for day, hour in brute_force.fill(hours).items()
        ]
    assert_same_rows(
        regularize_before(spark.createDataFrame(rows, SCHEMA), origins), expected
    )


def test_filters_period_by_year_month_and_weekday(spark):
    observations_df = make_observations_df(spark, [10] * 800)
    assert filter_period(observations_df).count() == 800
    assert filter_period(observations_df, year=2023).count() == 365
    mondays = filter_period(observations_df, year=2022, month=2, dow=0).collect()
    assert sorted(row.obs_date.day for row in mondays) == [7, 14, 21, 28]
