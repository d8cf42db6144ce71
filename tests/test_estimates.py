"""Test sketch and resampling estimates against exact values."""

import math
from collections import defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pytest

from crestcast.plans.evaluation import accuracy_confidence_interval
from crestcast.plans.quality import approx_report_delays, approx_reporting_series
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_valid_reports(data_dir):
    query = (
        "FROM peak_reports WHERE obs_date IS NOT NULL AND peak_hour BETWEEN 0 AND 23"
    )
    return run_sql(data_dir, query).to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    reports_by_period = defaultdict(list)
    for report in read_valid_reports(data_dir):
        day = report["obs_date"].isoformat()
        for period in (("day", day), ("month", day[:7]), ("total", "(all)")):
            reports_by_period[period].append(report)

    rows = approx_reporting_series(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*p, len(reports)) for p, reports in reports_by_period.items()],
    )
    for level, label, _, *estimates in rows:
        exact_counts = [
            len({r[column] for r in reports_by_period[level, label]})
            for column in ("series_id", "sender_id")
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays_by_month = defaultdict(list)
    for report in read_valid_reports(data_dir):
        delay = report["received_at"] - datetime.combine(report["obs_date"], time())
        delays_by_month[report["received_at"].date().replace(day=1)].append(
            delay // timedelta(seconds=1)
        )

    rows = approx_report_delays(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(m, len(delays)) for m, delays in delays_by_month.items()],
    )
    for month, _, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            quantile_bounds = [quantile - 0.005, quantile + 0.005]
            low, high = np.quantile(
                delays_by_month[month], quantile_bounds, method="inverted_cdf"
            )
            assert low <= estimate <= high
