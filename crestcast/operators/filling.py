"""Gap-fill sparse observations into a complete daily series, flagging imputed values.

Every step is a window within one series, so the whole pipeline needs a single shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    isnull,
    lag,
    lit,
    median,
    month,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    weekday,
    when,
)

from crestcast.defaults import FILE_START, HISTORY_START, SERIES
from crestcast.functions.statistics import round_half_even


def _season_keys() -> list[Column]:
    return [month("obs_date"), weekday("obs_date")]


def mark_gaps(
    observations: DataFrame,
    start: date | Column = HISTORY_START,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add a row with a null hour for each missing day from ``start`` to a series' last date.

    To avoid a calendar join, each observation is exploded to cover the gap preceding it, with its
    own date as ``next_observed``. Rows dated before ``start`` are dropped, duplicate dates are
    kept, and ``is_imputed`` is 1 wherever the hour is null.
    """
    prev_date = lag("obs_date").over(Window.partitionBy(*keys).orderBy("obs_date"))
    gap = datediff("obs_date", coalesce(date_add(prev_date, 1), lit(start)))
    days = (
        observations.where(col("obs_date") >= start)
        .withColumn("gap", greatest(gap, lit(0)))
        .withColumn("days_back", explode(sequence(lit(0), "gap")))
    )
    hour = when(col("days_back") == 0, col("peak_hour"))
    return days.select(
        *keys,
        date_sub("obs_date", "days_back").alias("obs_date"),
        hour.alias("peak_hour"),
        hour.isNull().cast("int").alias("is_imputed"),
        col("obs_date").alias("next_observed"),
    )


def impute_seasonal(hour: str, keys: Sequence[str] = SERIES) -> Column:
    """Impute null hours with the series' median for that month and weekday across all years."""
    return _fill_with_median(hour, [*keys, *_season_keys()])


def impute_fallback(hour: str, keys: Sequence[str] = SERIES) -> Column:
    """Impute null hours with the overall series median."""
    return _fill_with_median(hour, keys)


def _fill_with_median(hour: str, partition_cols: Sequence[Column | str]) -> Column:
    return coalesce(
        hour, round_half_even(median(hour).over(Window.partitionBy(*partition_cols)))
    )


def regularize(
    observations: DataFrame,
    start: date | Column = HISTORY_START,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Return gap-filled daily series with the keys, ``obs_date``, ``peak_hour`` and ``is_imputed``.

    The fallback runs second, so its median includes the seasonally imputed values.
    """
    return (
        mark_gaps(observations, start, keys)
        .withColumn("peak_hour", impute_seasonal("peak_hour", keys))
        .withColumn("peak_hour", impute_fallback("peak_hour", keys))
        .drop("next_observed")
    )


def with_date_bounds(days: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add each series' ``first_date`` and ``last_date``, unless both columns already exist.

    The bounds identify a row's position in its series, even after it is written to storage.
    """
    if {"first_date", "last_date"} <= set(days.columns):
        return days
    window = Window.partitionBy(*keys)
    return days.withColumns(
        {
            "first_date": F.min("obs_date").over(window),
            "last_date": F.max("obs_date").over(window),
        }
    )


def regularize_files(file_rows: DataFrame) -> DataFrame:
    """Gap-fill each observation file independently, from its own start date."""
    return regularize(
        file_rows, coalesce("start_date", lit(FILE_START)), ("file_id", "series_id")
    )


def regularize_before(
    observations: DataFrame, origins: Mapping[str, date], start: date = HISTORY_START
) -> DataFrame:
    """Gap-fill each series and add a point-in-time hour column per name and date in ``origins``.

    Each added column is imputed only from observations before its origin date, so its medians
    leak no future data. It is null after the last of those observations. Using columns instead of
    duplicating rows lets all histories share one shuffle and the same sorts.
    """
    known_masks = {
        name: col("next_observed") < origin for name, origin in origins.items()
    }
    days = mark_gaps(observations, start).withColumns(
        {
            name: when(is_known, col("peak_hour"))
            for name, is_known in known_masks.items()
        }
    )
    for impute in (impute_seasonal, impute_fallback):
        histories = {
            name: when(is_known, impute(name)) for name, is_known in known_masks.items()
        }
        days = days.withColumns({"peak_hour": impute("peak_hour"), **histories})
    return days.drop("next_observed")


def leave_one_out_estimates(
    observations: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return each observed ``peak_hour`` with its leave-one-out seasonal median as ``estimate``.

    A month-weekday group has at most five days per year. The median is read from the middle of
    the group's sorted hours, shifting indices at or after the held-out position up by one.
    """
    seasonal_hours = (
        observations.groupBy(*keys, *_season_keys())
        .agg(sort_array(collect_list("peak_hour")).alias("hours"))
        .where(size("hours") > 1)
        .select(*keys, "hours", posexplode("hours").alias("omitted", "peak_hour"))
    )
    n_remaining = size("hours") - 1
    low, high = (
        get("hours", mid_index + (mid_index >= col("omitted")).cast("int"))
        for mid_index in (shiftright(n_remaining - 1, 1), shiftright(n_remaining, 1))
    )
    return seasonal_hours.select(
        *keys, "peak_hour", round_half_even((low + high) / 2).alias("estimate")
    )


def get_changed_days(
    old_days: DataFrame, new_days: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return the inserts and updates in the gap-filled ``new_days`` relative to ``old_days``."""
    old_values = old_days.withColumnsRenamed(
        {"peak_hour": "old_hour", "is_imputed": "old_is_imputed"}
    )
    is_new = isnull("old_is_imputed")
    is_changed = struct("peak_hour", "is_imputed") != struct(
        "old_hour", "old_is_imputed"
    )
    return (
        new_days.join(old_values.hint("merge"), [*keys, "obs_date"], "left")
        .where(is_new | is_changed)
        .select(
            *keys,
            "obs_date",
            when(is_new, "insert").otherwise("update").alias("change_kind"),
            "peak_hour",
            "is_imputed",
            "old_hour",
            "old_is_imputed",
        )
    )
