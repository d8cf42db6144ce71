"""Validate and serve user requests for monthly forecasts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, last_day, lit, make_date, when

from crestcast.defaults import FORECAST_YEAR, HISTORY_START
from crestcast.functions.calendar import forecast_label, month_number
from crestcast.models.scoring import HourModel
from crestcast.operators.forecasting import forecast_months
from crestcast.operators.lookups import skew_safe_join
from crestcast.operators.observations import is_valid_report


def resolve_requests(
    requests: DataFrame,
    reports: DataFrame,
    year: int = FORECAST_YEAR,
    start: date = HISTORY_START,
) -> DataFrame:
    """Return one row per request with its month's date range, a file name and a ``status``.

    The status is the first of ``no_month``, ``bad_month``, ``no_history`` and ``ok`` that applies.
    """
    first_observed = (
        reports.where(is_valid_report() & (col("obs_date") >= start))
        .groupBy("series_id")
        .agg(F.min("obs_date").alias("first_observed"))
    )
    month_name = col("month_name")
    # The month name is free text of unbounded length, so parse it before the shuffle.
    distinct_requests = requests.select(
        "request_id",
        "series_id",
        month_number(month_name).alias("month_no"),
        (month_name.isNull() | (month_name == "")).alias("is_unnamed"),
    ).distinct()
    first_day = make_date(lit(year), "month_no", lit(1))
    file_name = when(
        first_day.isNotNull(), concat(forecast_label(first_day), lit(".csv"))
    )
    status = (
        when(col("is_unnamed"), "no_month")
        .when(isnull("month_no"), "bad_month")
        .when(col("first_observed") < first_day, "ok")
        .otherwise("no_history")
    )
    return skew_safe_join(
        distinct_requests, first_observed, ["series_id"], "left"
    ).select(
        "request_id",
        "series_id",
        "month_no",
        first_day.alias("first_day"),
        last_day(first_day).alias("last_day"),
        file_name.alias("file_name"),
        status.alias("status"),
    )


def forecast_requests(
    model: HourModel,
    accepted_requests: DataFrame,
    observations: DataFrame,
    holidays: DataFrame,
    year: int = FORECAST_YEAR,
    start: date = HISTORY_START,
) -> DataFrame:
    """Forecast every day of the month for each request accepted by :func:`resolve_requests`.

    Each series and month is forecast once, regardless of how many users requested it.
    """
    request_keys = accepted_requests.select(
        "request_id", "series_id", col("first_day").alias("origin_date")
    )
    months = [date(year, month, 1) for month in range(1, 13)]
    forecasts = forecast_months(
        model, observations, holidays, months, start, wanted=request_keys
    )
    return skew_safe_join(request_keys, forecasts, ["series_id", "origin_date"]).select(
        "request_id", "forecast_date", "series_id", "predicted_hour"
    )
