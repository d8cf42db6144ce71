"""Key columns and default dates shared across jobs."""

from datetime import date

HOURS_PER_DAY = 24

SERIES = ("series_id",)
SERIES_DAY = ("series_id", "obs_date")

# Start date of every series built from the report feed.
HISTORY_START = date(2022, 1, 1)

# Default start date for observation files that do not specify one.
FILE_START = date(2021, 1, 1)

# Dates before the cutoff are used for training and validation; the rest form the test set.
CUTOFF = date(2025, 1, 1)

FORECAST_YEAR = 2025
BACKTEST_MONTHS = (1, 2, 3, 4, 5, 6, 7)
