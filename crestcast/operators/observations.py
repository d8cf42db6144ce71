"""Deduplicate feeds that contain duplicates and corrections to the latest record per key.

These operators are the first step of nearly every job. They use partial aggregation, so a skewed
series or a heavily duplicated message is reduced before the shuffle. Afterwards a series has at
most one row per calendar day, which makes per-series windows safe at any feed size.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hour,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from crestcast.defaults import SERIES_DAY
from crestcast.functions.calendar import timestamp_ntz_literal
from crestcast.functions.statistics import is_hour

# Ordering columns for deduplication: the row that sorts highest is kept for each key.
REPORT_ORDER = ("received_at", "report_id")
FORECAST_ORDER = ("issued_at", "forecast_id")
FILE_ORDER = ("delivered_at", "file_id")
LINE_ORDER = (*FILE_ORDER, "line_no")

FORECAST_KEY = ("model_name", "series_id", "forecast_date")

LATE_AFTER_DAYS = 7

# Loads above this magnitude are treated as meter errors.
MAX_LOAD = 1e15


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``order_cols``."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *value_cols)).alias("latest")
    )
    return latest.select(*key_cols, "latest.*").select(*df.columns)


def is_valid_report() -> Column:
    """Return true for a report with a date and an hour from 0 to 23, otherwise false."""
    return isnotnull("obs_date") & isnotnull("peak_hour") & is_hour(col("peak_hour"))


def get_report_status() -> Column:
    """Return ``ok`` for a valid report, otherwise its first validation error."""
    return (
        when(isnull("obs_date"), "no_date")
        .when(isnull("peak_hour"), "no_hour")
        .when(~is_hour(col("peak_hour")), "bad_hour")
        .otherwise("ok")
    )


def received_before(instant: datetime) -> Column:
    """Return true for a report received before the given timestamp."""
    return col("received_at") < timestamp_ntz_literal(instant)


def get_delay_days() -> Column:
    """Return the number of days from a report's observation date to its arrival date."""
    return datediff(col("received_at").cast("date"), "obs_date")


def get_latest_observations(reports: DataFrame) -> DataFrame:
    """Return ``series_id, obs_date, peak_hour`` from the latest valid report per series and day."""
    valid_reports = reports.where(is_valid_report()).select(
        *SERIES_DAY, "peak_hour", *REPORT_ORDER
    )
    return get_latest_records(valid_reports, SERIES_DAY, REPORT_ORDER).drop(
        *REPORT_ORDER
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest non-null forecast per model, series and day, even if out of range."""
    non_null_forecasts = forecasts.where(isnotnull("predicted_hour"))
    return get_latest_records(non_null_forecasts, FORECAST_KEY, FORECAST_ORDER).select(
        *FORECAST_KEY, "predicted_hour"
    )


def compute_daily_peaks(
    measurements: DataFrame, series_col: str, time_col: str, load_col: str
) -> DataFrame:
    """Find the hour with the highest total load per series and day, taking the earliest on a tie.

    Loads are summed as decimals with scale 2, so ties do not depend on row order.
    """
    hourly_loads = (
        measurements.where(
            isnotnull(series_col) & isnotnull(time_col) & (F.abs(load_col) <= MAX_LOAD)
        )
        .groupBy(
            series_col,
            col(time_col).cast("date").alias("obs_date"),
            hour(time_col).alias("hour"),
        )
        .agg(F.sum(col(load_col).cast("decimal(18, 2)")).alias("load"))
    )
    return hourly_loads.groupBy(series_col, "obs_date").agg(
        max_by("hour", struct("load", -col("hour"))).alias("peak_hour"),
        F.max("load").cast("double").alias("peak_load"),
        count("*").cast("int").alias("n_hours"),
    )
