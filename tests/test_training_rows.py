"""Tests for training rows: splitting by date must match dropping rare classes and counting rows."""

import pytest

from crestcast.operators.features import build_features, causal_trend
from crestcast.operators.filling import regularize
from crestcast.sources.folders import materialize
from tests.brute_force import DAY, START
from tests.support import assert_same_rows, make_input_df, make_observations_df

CUTOFF = START + 20 * DAY

# Hours below 8 are rare classes that each occur once before the cutoff: on the first day, on the
# last day, on consecutive days, and in a single-day series.
SERIES_HOURS = {
    1: [0, 9, 9, 1, 2, 3, *[10] * 13, 4, 0, 0, 9],
    2: [9, 10, 9, 10, 9, 10, 9, 10, 5, 9],
    3: [6],
    4: [11],
    5: [11, *[9] * 30],
}


@pytest.fixture(scope="module")
def days(spark):
    rows = [
        (series_id, START + offset * DAY, hour, 0)
        for series_id, hours in SERIES_HOURS.items()
        for offset, hour in enumerate(hours)
    ]
    schema = "series_id bigint, obs_date date, peak_hour int, is_imputed int"
    return materialize(spark.createDataFrame(rows, schema), "days")


def test_causal_trend_can_be_derived_from_non_causal_features(spark):
    filled_df = regularize(
        make_observations_df(spark, [offset**2 % 23 for offset in range(380)])
    )
    holidays_df = make_input_df(spark, "holiday_dates", [])
    assert_same_rows(
        build_features(filled_df, holidays_df).select("obs_date", causal_trend()),
        build_features(filled_df, holidays_df, causal=True).select(
            "obs_date", "hour_trend_365d"
        ),
    )
