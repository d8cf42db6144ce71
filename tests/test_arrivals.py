"""Test that splitting hot keys to handle skew does not change results."""

import random
from datetime import date, datetime, timedelta

import pytest

from crestcast.operators.arrivals import build_hour_versions, get_history_as_of
from crestcast.sources.tables import read_table
from tests.support import assert_matches_statement, write_tables

MORNING = datetime(2025, 1, 10, 6)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write tables skewed to series 1, with timestamp ties and long and short same-hour runs."""
    rng = random.Random(5)

    def sample_timestamp():
        return MORNING + timedelta(minutes=rng.choice((0, 0, 0, *range(8))))

    hours_by_day = {1: [10], 2: [10] * 30 + [11], 3: [10, 11, 12]}
    series_days = (
        [(1, day) for day in hours_by_day for _ in range(200)] + [(2, 3)] * 5 + [(3, 1)]
    )
    reports = [
        (
            report_id,
            series_id,
            1,
            date(2025, 1, day),
            rng.choice(hours_by_day[day]),
            sample_timestamp(),
        )
        for report_id, (series_id, day) in enumerate(series_days)
    ]
    reports += [
        (1000 + n, 1, 1, date(2025, 1, 4 + n), n, sample_timestamp()) for n in range(20)
    ]
    forecasts = [
        (
            forecast_id,
            series_id,
            model,
            MORNING + timedelta(seconds=30 * forecast_id - 90),
            date(2025, 2, 1),
            9,
        )
        for forecast_id, (series_id, model) in enumerate(
            [(1, "a"), (1, ""), (2, "a"), (4, "a")] * 6
        )
    ]
    data_dir = tmp_path_factory.mktemp("skewed")
    return write_tables(
        data_dir, peak_reports=reports + reports[::3], saved_forecasts=forecasts
    )


@pytest.mark.parametrize("max_rows_per_key", [0, 50])
def test_hour_versions_match_reference_sql_for_skewed_days(
    spark, skewed_dir, max_rows_per_key
):
    versions_df = build_hour_versions(
        read_table(spark, skewed_dir, "peak_reports"), max_rows_per_key
    )
    assert_matches_statement(versions_df, skewed_dir, "observation_history")


@pytest.mark.parametrize("max_rows_per_key", [0, 50])
def test_history_as_of_matches_reference_sql_for_skewed_series(
    spark, skewed_dir, max_rows_per_key
):
    forecasts_df = read_table(spark, skewed_dir, "saved_forecasts")
    history_df = get_history_as_of(
        forecasts_df, read_table(spark, skewed_dir, "peak_reports"), max_rows_per_key
    )
    assert_matches_statement(history_df, skewed_dir, "history_known_at_issue")
