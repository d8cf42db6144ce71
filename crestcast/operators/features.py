"""Build the 23 daily calendar, lag, rolling and year-over-year features.

All windows are partitioned by series and share a sort order, so adding features to a gap-filled
series costs one extra sort, with no additional shuffle or self-join.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    percentile,
    sqrt,
    when,
)

from crestcast.defaults import SERIES
from crestcast.functions.calendar import (
    boundary_flags,
    calendar_parts,
    is_weekend,
    month_index,
)
from crestcast.functions.statistics import commonest, round_half_even
from crestcast.functions.tallies import encode_hour_histogram, histogram_median
from crestcast.operators.filling import with_date_bounds
from crestcast.operators.lookups import flag_holidays

# Feature names and types, in the column order used by tables and models.
FEATURE_TYPES = {
    "is_imputed": "int",
    "dow": "int",
    "month": "int",
    "day": "int",
    "weekofyear": "int",
    "is_weekend": "int",
    "is_month_start": "int",
    "is_month_end": "int",
    "is_quarter_start": "int",
    "is_quarter_end": "int",
    "is_year_start": "int",
    "is_year_end": "int",
    "hour_yesterday": "int",
    "hour_2days_ago": "int",
    "hour_7days_ago": "int",
    "hour_14days_ago": "int",
    "hour_unique_7d": "int",
    "is_holiday": "int",
    "historical_mode_diff": "int",
    "hour_mean_7d": "double",
    "hour_std_7d": "double",
    "hour_median_30d": "double",
    "hour_trend_365d": "int",
}
FEATURES = tuple(FEATURE_TYPES)

# Lookback periods, in days, for the lag, rolling and trend features.
LAGS = {
    "hour_yesterday": 1,
    "hour_2days_ago": 2,
    "hour_7days_ago": 7,
    "hour_14days_ago": 14,
}
WEEK_DAYS = 7
MEDIAN_DAYS = 30
TREND_DAYS = 365

# With insufficient history, these fall back to the series' median hour; other features stay null.
WARM_UP_FEATURES = ("hour_mean_7d", "hour_std_7d", "hour_median_30d", "hour_trend_365d")


def build_features(
    days: DataFrame,
    holidays: DataFrame,
    keys: Sequence[str] = SERIES,
    *,
    causal: bool = False,
    since: date | Column | None = None,
) -> DataFrame:
    """Return the keys, ``obs_date``, ``peak_hour`` and features per day of a gap-filled series.

    ``causal`` excludes the current day's hour from the trend; see :func:`seasonal_diff`.
    ``since`` limits the output to days on or after that date without changing their values.
    Earlier days are filtered out as soon as no remaining window needs them. Any other columns
    of ``days`` are appended after the features.
    """
    output_cols = dict.fromkeys(
        [*keys, "obs_date", "peak_hour", *FEATURES, *days.columns]
    )

    def filter_to_lookback(df: DataFrame, lookback_days: int) -> DataFrame:
        return (
            df
            if since is None
            else df.where(date_add("obs_date", lookback_days) >= since)
        )

    order_cols = ("month_index", "obs_date")
    series_window = Window.partitionBy(*keys).orderBy(*order_cols)
    return (
        days.withColumn("month_index", month_index("obs_date"))
        .sortWithinPartitions(*keys, *order_cols)
        .withColumns(prior_year_modes(commonest("peak_hour"), keys))
        .withColumn("series_median", series_median(keys))
        .transform(filter_to_lookback, TREND_DAYS + 1)
        .transform(with_history_features, series_window, causal)
        .transform(filter_to_lookback, 0)
        .transform(finish_features, holidays)
        .select(*output_cols)
    )


def build_next_day(
    days: DataFrame,
    holidays: DataFrame,
    keys: Sequence[str] = SERIES,
    *,
    causal: bool = False,
) -> DataFrame:
    """Return one feature row per series for ``forecast_date``, the day after its last date.

    A single day needs no rolling windows: each feature is a conditional aggregate on row age.
    """
    hour, age = col("peak_hour"), col("age")

    def get_lagged_hour(days_back: int) -> Column:
        return F.max(when(age == days_back, hour))

    def get_month_mode(months_back: int) -> Column:
        return commonest(when(col("age_in_months") == months_back, hour))

    week_lags = [get_lagged_hour(offset) for offset in range(1, WEEK_DAYS + 1)]
    recent_median = F.median(when(age <= MEDIAN_DAYS, hour))
    aggregates = {
        **{name: get_lagged_hour(offset) for name, offset in LAGS.items()},
        **week_statistics(week_lags),
        "hour_median_30d": when(F.max(age) >= MEDIAN_DAYS, recent_median),
        "hour_trend_365d": get_lagged_hour(int(causal))
        - get_lagged_hour(TREND_DAYS + int(causal)),
        "mode_last_year": get_month_mode(12),
        "mode_two_years_ago": get_month_mode(24),
        "series_median": round_half_even(F.median(hour)),
        "is_imputed": lit(0),
    }
    next_date = date_add("last_date", 1)
    return (
        with_date_bounds(days, keys)
        .withColumn("age", datediff(next_date, "obs_date"))
        .withColumn("age_in_months", month_index(next_date) - month_index("obs_date"))
        .groupBy(*keys, next_date.alias("obs_date"))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .transform(finish_features, holidays)
        .select(*keys, col("obs_date").alias("forecast_date"), *FEATURES)
    )


def series_median(keys: Sequence[str] = SERIES, weight: Column | int = 1) -> Column:
    """Compute the series' rounded median hour in the same pass as :func:`prior_year_modes`."""
    month_window = Window.partitionBy(*keys).orderBy("month_index")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return round_half_even(percentile("peak_hour", 0.5, weight).over(full_window))


def prior_year_modes(
    month_mode: Column, keys: Sequence[str] = SERIES
) -> dict[str, Column]:
    """Evaluate the ``month_mode`` aggregate over the same month one and two years earlier.

    Uses range frames on ``month_index``, so a missing year yields null instead of an older value.
    """
    month_window = Window.partitionBy(*keys).orderBy("month_index")
    return {
        "mode_last_year": month_mode.over(month_window.rangeBetween(-12, -12)),
        "mode_two_years_ago": month_mode.over(month_window.rangeBetween(-24, -24)),
    }


def mode_drift() -> Column:
    """Return last year's monthly mode minus that of the year before, or 0 if either is null."""
    return coalesce(col("mode_last_year") - col("mode_two_years_ago"), lit(0))


def with_history_features(
    rows: DataFrame, in_time: WindowSpec, causal: bool = False
) -> DataFrame:
    """Add the lag, rolling and trend features; each is null without enough history."""
    offsets = {*range(1, WEEK_DAYS + 1), *LAGS.values(), MEDIAN_DAYS}
    lag_names = {offset: f"lag_{offset}" for offset in sorted(offsets)}
    lag_cols = {
        name: F.lag("peak_hour", offset).over(in_time)
        for offset, name in lag_names.items()
    }
    week_lags = [col(lag_names[offset]) for offset in range(1, WEEK_DAYS + 1)]
    lag_features = {name: col(lag_names[offset]) for name, offset in LAGS.items()}
    return (
        rows.withColumns(lag_cols | {"hour_trend_365d": seasonal_diff(in_time, causal)})
        .withColumns(lag_features | week_statistics(week_lags))
        .transform(with_rolling_median, in_time, col(lag_names[MEDIAN_DAYS]))
        .drop(*lag_names.values())
    )


def week_statistics(week_lags: Sequence[Column]) -> dict[str, Column]:
    """Return the rolling feature expressions over the previous seven days."""
    return {
        "hour_unique_7d": rolling_distinct(week_lags),
        "hour_mean_7d": rolling_mean(week_lags),
        "hour_std_7d": rolling_std(week_lags),
    }


def rolling_distinct(lags: Sequence[Column]) -> Column:
    """Count the distinct hours in ``lags`` using a bitmask."""
    masks = [call_function("shiftleft", lit(1), lag) for lag in lags]
    return bit_count(reduce(lambda acc, mask: acc.bitwiseOR(mask), masks))


def rolling_mean(lags: Sequence[Column]) -> Column:
    """Return the mean of ``lags``."""
    return reduce(add, lags) / len(lags)


def rolling_std(lags: Sequence[Column]) -> Column:
    """Return the sample standard deviation of ``lags``, using integer sums to avoid float error."""
    n = len(lags)
    total = reduce(add, lags)
    sum_of_squares = reduce(add, [lag * lag for lag in lags])
    return sqrt((n * sum_of_squares - total * total) / (n * (n - 1)))


def with_rolling_median(
    rows: DataFrame, in_time: WindowSpec, oldest: Column
) -> DataFrame:
    """Add ``hour_median_30d``, where ``oldest`` is the first hour in each row's window.

    Maintains a sliding histogram: after each row, its hour is added and ``oldest`` is removed.
    """
    preceding_window = in_time.rowsBetween(Window.unboundedPreceding, -1)
    updates = zip(
        ("morning", "afternoon"),
        encode_hour_histogram(col("peak_hour")),
        encode_hour_histogram(oldest),
    )
    histograms = {
        name: F.sum(added - removed).over(preceding_window)
        for name, added, removed in updates
    }
    median = when(
        oldest.isNotNull(),
        histogram_median([col(name) for name in histograms], MEDIAN_DAYS),
    )
    return (
        rows.withColumns(histograms)
        .withColumn("hour_median_30d", median)
        .drop(*histograms)
    )


def seasonal_diff(in_time: WindowSpec, causal: bool = False) -> Column:
    """Return the current row's hour minus the hour 365 rows earlier.

    The default form leaks the prediction target. The ``causal`` form lags the difference by one
    day, so it is also available at prediction time.
    """
    reference_hour = F.lag("peak_hour").over(in_time) if causal else col("peak_hour")
    return reference_hour - F.lag("peak_hour", TREND_DAYS + int(causal)).over(in_time)


def causal_trend(keys: Sequence[str] = SERIES) -> Column:
    """Derive the causal trend by lagging the non-causal trend; requires complete feature series."""
    prev_trend = F.lag("hour_trend_365d").over(
        Window.partitionBy(*keys).orderBy("obs_date")
    )
    return coalesce(prev_trend, "hour_trend_365d")


def with_calendar_features(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the features that depend only on ``obs_date``."""
    weekend_flag = {"is_weekend": is_weekend("obs_date").cast("int")}
    return flag_holidays(rows, holidays).withColumns(
        calendar_parts("obs_date") | weekend_flag | boundary_flags("obs_date")
    )


def finish_features(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the non-window features and fill null warm-up features with the series median."""
    filled_cols = {name: coalesce(name, "series_median") for name in WARM_UP_FEATURES}
    features = rows.withColumns(filled_cols | {"historical_mode_diff": mode_drift()})
    return with_calendar_features(features, holidays)
