"""Test jobs against hand-computed results to catch errors shared by a job and its reference SQL.

The first twelve days of 2022 begin on a Saturday, and the 6th is a holiday. Series 1 is:

    day        1   2   3   4   5   6   7   8   9  10  11  12
    observed           9   9  12  15              11      14
    imputed   11  11                  11  11  11       9

Series 2 is not in the catalog and peaks at hour 20 on the first two days. Series 3 is in the
catalog but has no data. The malformed file lines are synthetic.
"""

from datetime import date, datetime, timedelta
from math import exp, log, sqrt

import pytest

from crestcast.cli import JOBS
from tests.support import assert_same_rows, make_reports, write_tables


def jan(day):
    return date(2022, 1, day)


def jan_timestamp(day, hour):
    return datetime(2022, 1, day, hour)


def make_hour_probabilities(probability_by_hour):
    return [probability_by_hour.get(hour, 0.0) for hour in range(24)]


ISSUED = jan_timestamp(4, 12)
NEW_YEAR = date(2025, 1, 1)
DAY_AFTER = date(2025, 1, 2)
OBSERVED = {1: {3: 9, 4: 9, 5: 12, 6: 15, 10: 11, 12: 14}, 2: {1: 20, 2: 20}}
FORECASTS = {"a": {3: 9, 4: 12, 5: 12, 7: 11}, "b": {3: 9, 4: 24, 5: 10}}

TWELVE_DAY_TABLES = {
    "peak_reports": [
        *make_reports(
            {
                series_id: {jan(d): h for d, h in hours.items()}
                for series_id, hours in OBSERVED.items()
            }
        ),
        # A second sender submits a duplicated report that is later superseded, an invalid report
        # and a late-arriving report.
        *[(100, 1, 2, jan(3), 8, jan_timestamp(3, 23))] * 2,
        (101, 1, 2, None, 24, jan_timestamp(5, 0)),
        (102, 1, 2, jan(4), 9, jan_timestamp(20, 0)),
    ],
    "series_catalog": [(1, "north", "One"), (3, None, "Three")],
    "holiday_dates": [(jan(6),)],
    "saved_forecasts": [
        (ord(model) * 100 + day, 1, model, ISSUED, jan(day), hour)
        for model, hours in FORECASTS.items()
        for day, hour in hours.items()
    ],
    "hour_scores": [
        (1, 1, "a", jan(3), make_hour_probabilities({9: 0.3, 10: 0.3, 11: 0.2})),
        (2, 1, "a", jan(5), make_hour_probabilities({9: 0.6, 12: 0.4})),
        (3, 1, "a", jan(4), make_hour_probabilities({9: 90.0})),
    ],
    "peak_files": [
        (
            1,
            1,
            "f.csv",
            None,
            jan_timestamp(1, 0),
            "05.04.2022 9\n03.01.2022 9\n03.01.2022 8\nx\n\f",
        ),
        (2, 1, "f.csv", None, jan_timestamp(1, 0), None),
    ],
    "forecast_files": [
        (
            1,
            1,
            "p",
            "date,predicted_hour\r\n2022-01-03,9.0\n2022-02-30,9\n2022-01-05,9\n;",
        ),
    ],
    "forecast_requests": [
        *[(1, 1, "February", ISSUED)] * 2,
        (2, 3, "May", ISSUED),
        (3, 1, "may", ISSUED),
        (4, 1, "", ISSUED),
    ],
    "events": [
        (7, jan_timestamp(1, 9), 1.5),
        (7, jan_timestamp(1, 9), 1.5),
        (7, jan_timestamp(1, 18), 3.004),
        (7, jan_timestamp(1, 3), None),
    ],
}

# Maps each job name to a filter on its output, followed by the expected matching rows.
TWELVE_DAY_EXPECTED = {
    "import_forecast_files": (
        "true",
        (1, 2, 1, jan(3), 9, "ok"),
        (1, 3, 1, None, 9, "bad_date"),
        (1, 4, 1, jan(5), 9, "ok"),
        (1, 5, 1, None, None, "bad_fields"),
    ),
    "observation_history": (
        "series_id = 1 AND day(obs_date) <= 4",
        (1, jan(3), 1, 8, jan_timestamp(3, 23), jan_timestamp(4, 6), 1),
        (1, jan(3), 2, 9, jan_timestamp(4, 6), None, 1),
        (1, jan(4), 1, 9, jan_timestamp(5, 6), None, 2),
    ),
    "daily_peaks_from_events": ("true", (7, jan(1), 9, 3.0, 2)),
    "audit_peak_files": (
        "true",
        (1, 1, 3, 1, jan(3), date(2022, 4, 5), 1, 1, 2, True),
        (2, 1, 0, 0, None, None, 0, 0, 0, False),
    ),
    "series_status": (
        "true",
        (1, True, "north", "One", 6, jan(3), jan(12), 14),
        (2, False, None, None, 2, jan(1), jan(2), 20),
        (3, True, None, "Three", 0, None, None, None),
    ),
    "missing_workday_runs": ("true", (1, jan(7), jan(7), 1), (1, jan(11), jan(11), 1)),
    "fill_audit": ("true", (1, jan(1), 12, 6, 1, 5, 0.5), (2, jan(1), 2, 2, 0, 0, 0.0)),
    "imputation_error": ("true", (1, 4, 0, 2.0)),
    "sender_quality": ("true", (1, 8, 8, 0, 0, 0, 0, 0), (2, 4, 3, 1, 1, 1, 0, 1)),
    "feature_profile": (
        "feature = 'hour_7days_ago'",
        (
            "train",
            "hour_7days_ago",
            5,
            9,
            9.0,
            12.0,
            10.4,
            sqrt(7.2 / 4),
            7.6 / sqrt(7.2 * 12.8),
        ),
    ),
    "history_known_at_issue": ("model_name = 'a'", ("a", 1, ISSUED, 1, jan(3), 9)),
    "hour_shares_by_year": (
        "peak_hour < 12",
        (1, 2022, 9, 3, 0.25),
        (1, 2022, 11, 6, 0.5),
    ),
    "hour_shares_by_month": ("peak_hour = 9", (1, 1, 9, 3, 0.25), (2, 1, 9, 0, 0.0)),
    "hour_shares_by_weekday": (
        "dow = 0 AND n_days > 0",
        (1, 0, 9, "Mon", 1, 0.5),
        (1, 0, 11, "Mon", 1, 0.5),
    ),
    "yearly_profile_grid": (
        "series_id = 1 AND period_no = 1",
        (
            1,
            2022,
            "month",
            1,
            12,
            *make_hour_probabilities(
                {9: 0.25, 11: 0.5, 12: 1 / 12, 14: 1 / 12, 15: 1 / 12}
            ),
        ),
        (1, 2022, "weekday", 1, 2, *make_hour_probabilities({9: 1.0})),
    ),
    "monthly_mode_drift": ("series_id = 1", (1, 2022, 1, 11, None, None, 0)),
    "class_balance": (
        "peak_hour <= 12",
        (9, 3, 0, 1, 1, False),
        (11, 6, 0, 5, 1, False),
        (12, 1, 0, 0, 1, True),
    ),
    "zone_hour_rollup": (
        "peak_hour = 9 OR (peak_hour = 20 AND level = 'zone')",
        ("zone_month", "north", 1, 9, 2, 1, 1 / 3),
        ("zone", "north", 0, 9, 2, 1, 1 / 3),
        ("zone", "(none)", 0, 20, 2, 1, 1.0),
        ("total", "(all)", 0, 9, 2, 1, 0.25),
    ),
    "holiday_effect": (
        "true",
        ("ordinary", 1, 4, 2, 2, 0.75),
        ("before_holiday", 1, 1, 0, 1, 2.0),
        ("holiday", 1, 1, 0, 1, 5.0),
    ),
    "hour_transitions": (
        "series_id = 1",
        (1, 9, 9, 1, 0.5),
        (1, 9, 12, 1, 0.5),
        (1, 12, 15, 1, 1.0),
    ),
    "lag_match_rates": (
        "series_id = 1 AND lag_days IN (1, 7, 10)",
        (1, 1, 3, 1, 1 / 3, 2.0),
        (1, 7, 2, 0, 0.0, 2.0),
    ),
    "cluster_peak_days": ("day(obs_date) = 11", (1, jan(11), 9, 1, "noise", -1, True)),
    "anomaly_report": (
        "example_no >= 4",
        (1, 4, jan(4), 9, 12, 12),
        (1, 5, jan(5), 12, 12, 12),
    ),
    "zone_anomaly_days": (
        "place = 2",
        ("north", jan(4), 1, 1, 1.0, 9, 2),
        ("(none)", jan(2), 1, 1, 1.0, 20, 2),
    ),
    # Both Saturdays are at distance 1 from both Sundays and sqrt(2) from the Friday.
    "anomaly_parameter_sweep": (
        "radius < 2 AND min_neighbours = 5",
        (1.0, 5, 0, 0, 14, 2),
        (1.5, 5, 2, 3, 9, 2),
    ),
    "validate_forecast_requests": (
        "true",
        (1, 1, 2, date(2025, 2, 1), date(2025, 2, 28), "predictions_2025_02.csv", "ok"),
        (
            2,
            3,
            5,
            date(2025, 5, 1),
            date(2025, 5, 31),
            "predictions_2025_05.csv",
            "no_history",
        ),
        (3, 1, None, None, None, None, "bad_month"),
        (4, 1, None, None, None, None, "no_month"),
    ),
    "evaluate_forecasts": (
        "model_name = 'a' OR scope = 'all'",
        ("a", "all", 4, 0.75, 0.75, 0.875, 0.75, 0.75, 0.5),
        ("a", "observed", 3, 2 / 3, 2 / 3, 2.5 / 3, 2 / 3, 2 / 3, 2 / 3),
        ("b", "all", 3, 1 / 3, 1.0, 2 / 3, 1 / 3, 4 / 9, 2 / 3),
    ),
    "forecast_confusion_matrix": (
        "model_name = 'b'",
        ("b", 9, 9, 1),
        ("b", 9, 12, 0),
        ("b", 12, 9, 0),
        ("b", 12, 12, 0),
    ),
    "per_hour_metrics": (
        "model_name = 'b' AND class_hour != 10",
        ("b", 9, 2, 1, 1, 1.0, 0.5, 2 / 3),
        ("b", 12, 1, 0, 0, 0.0, 0.0, 0.0),
        ("b", 24, 0, 1, 0, 0.0, 0.0, 0.0),
    ),
    "accuracy_by_day_kind": (
        "model_name = 'a'",
        ("a", 0, "noise", 3, 2, 2 / 3, 1.0),
        ("a", 1, "noise", 1, 1, 1.0, 0.0),
    ),
    "accuracy_by_lead_time": (
        "model_name = 'b'",
        ("b", -1, 1, 1, 1, 1.0, 0.0),
        ("b", 0, 1, 0, 0, 0.0, 15.0),
        ("b", 1, 1, 0, 0, 0.0, 2.0),
    ),
    "accuracy_rollup": (
        "model_name = 'a'",
        ("a", "zone_month", "north", "2022-01", 3, 1, 2, 2 / 3),
        ("a", "zone", "north", "(all)", 3, 1, 2, 2 / 3),
        ("a", "month", "(all)", "2022-01", 3, 1, 2, 2 / 3),
        ("a", "total", "(all)", "(all)", 3, 1, 2, 2 / 3),
    ),
    "best_model_per_series": ("true", (1, "a", 2, 3, 2, 2 / 3, 1)),
    "exported_forecast_accuracy": ("true", (1, 2, 0.5, 0.5, 0.25, 0.5, 1 / 3, 0.5)),
    "forecast_vote": (
        "true",
        (1, jan(3), 9, 2, 2, 0),
        (1, jan(4), 12, 1, 1, 0),
        (1, jan(5), 10, 1, 2, 2),
        (1, jan(7), 11, 1, 1, 0),
    ),
    "likeliest_hours": (
        "place > 1",
        (1, 2, 1, "a", jan(3), 10, 0.3),
        (1, 3, 1, "a", jan(3), 11, 0.2),
        (2, 2, 1, "a", jan(5), 12, 0.4),
        (2, 3, 1, "a", jan(5), 0, 0.0),
    ),
    "forecast_log_loss": ("true", ("a", jan(1), 2, -(log(0.3 / 0.8) + log(0.4)) / 2)),
    "shortlist_hit_rate": ("n_hours <= 2", ("a", 1, 2, 1, 0.5), ("a", 2, 2, 2, 1.0)),
    "probability_calibration": (
        "true",
        ("a", 3, 1, 1, 1.0, 0.3),
        ("a", 6, 1, 0, 0.0, 0.6),
    ),
}

# Hour 9 for two years, 10 in January 2024 and 12 for the rest of 2024, then 10 and 12 in 2025.
LONG_SERIES = [*[9] * 730, *[10] * 31, *[12] * 335, 10, 12]

THREE_YEAR_TABLES = {
    "peak_reports": make_reports(
        {5: {jan(1) + timedelta(n): h for n, h in enumerate(LONG_SERIES)}}
    ),
    "saved_forecasts": [
        (1, 5, "a", ISSUED, NEW_YEAR, 10),
        (2, 5, "a", ISSUED, DAY_AFTER, 0),
    ],
    "model_leaves": [(1, 1, 12, 1000, []), (2, 2, 10, 1000, [])],
}

THREE_YEAR_EXPECTED = {
    "year_on_year_shift": (
        "month(month_start) = 1",
        (5, date(2023, 1, 1), 31, 31, 0.0),
        (5, date(2024, 1, 1), 31, 31, 1.0),
        (5, NEW_YEAR, 2, 31, 0.5),
    ),
    "monthly_mode_drift": ("year = 2025", (5, 2025, 1, 10, 10, 9, 1)),
    "baseline_backtest": (
        "true",
        ("commonest", NEW_YEAR, 2, 0, 0.0, 2, 0),
        ("last_year", NEW_YEAR, 2, 1, 0.5, 2, 1),
        ("last_week", NEW_YEAR, 2, 1, 0.5, 2, 1),
    ),
    "forecast_skill": (
        "rule_name != 'last_week'",
        ("a", "commonest", 2, 1, 0.5, 0, 0.5),
        ("a", "last_year", 2, 1, 0.5, 1, 0.0),
    ),
    "transition_forecast": (
        "days_ahead = 1",
        (5, 1, 10, date(2025, 1, 3), 1 / 335),
        (5, 1, 12, date(2025, 1, 3), 334 / 335),
    ),
    "saved_model_loss_curve": (
        "true",
        (1, 220, 1.0, log(1 + exp(-1)), True),
        (2, 220, 0.0, log(2), False),
    ),
    "evaluate_saved_model": (
        "scope = 'all'",
        ("all", 2, 0.5, 0.5, 0.25, 0.5, 1 / 3, 0.5),
    ),
}


@pytest.mark.parametrize(
    ("tables", "name", "case"),
    [
        *[
            pytest.param(TWELVE_DAY_TABLES, *item, id=item[0])
            for item in TWELVE_DAY_EXPECTED.items()
        ],
        *[
            pytest.param(THREE_YEAR_TABLES, *item, id=item[0])
            for item in THREE_YEAR_EXPECTED.items()
        ],
    ],
)
def test_job_output_matches_hand_computed_rows(spark, tmp_path, tables, name, case):
    condition, *expected_rows = case
    assert_same_rows(
        JOBS[name](spark, write_tables(tmp_path, **tables)).where(condition),
        expected_rows,
    )
