"""Tests for incremental updates, which must not read or rewrite data for unchanged series."""

from datetime import date, datetime, timedelta

import pytest

from crestcast.errors import InputError
from crestcast.streaming import feeds
from tests.support import make_input_df, make_reports

DAY = date(2025, 6, 2)
FEED = make_reports(
    {series_id: {DAY + timedelta(n): 9 for n in range(3)} for series_id in range(20)}
)
LATE_REPORT = (1000, 7, 1, date(2025, 7, 1), 11, datetime(2025, 7, 2))


def find_new_buckets(folder, existing_paths):
    return {path.name for path in set(folder.glob("*/*/bucket*")) - existing_paths}


def test_read_rejects_mismatched_bucket_count(spark, tmp_path):
    feeds.InactivityGaps(spark, str(tmp_path), n_buckets=2).apply(
        make_input_df(spark, "peak_reports", FEED), 0
    )
    with pytest.raises(InputError, match="not partitioned by bucket_of_3"):
        feeds.InactivityGaps(spark, str(tmp_path), n_buckets=3).read()
