"""Peak hour distributions by period, zone and day type."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_max,
    array_position,
    avg,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    grouping,
    lag,
    lit,
    median,
    posexplode,
    struct,
    weekday,
    when,
    zip_with,
)

from crestcast.defaults import CUTOFF, HOURS_PER_DAY
from crestcast.functions.calendar import day_name, is_weekend, month_index, month_start
from crestcast.functions.statistics import commonest, hour_counts, share_within
from crestcast.operators.features import mode_drift, prior_year_modes
from crestcast.operators.lookups import ALL, flag_holidays, with_zone
from crestcast.operators.training_rows import MIN_CLASS_DAYS


def filter_period(
    days: DataFrame,
    year: int | None = None,
    month: int | None = None,
    dow: int | None = None,
) -> DataFrame:
    """Filter days by year, month and day of week; each filter is optional."""
    if year is not None:
        days = days.where(col("obs_date").between(date(year, 1, 1), date(year, 12, 31)))
    if month is not None:
        days = days.where(F.month("obs_date") == month)
    if dow is not None:
        days = days.where(weekday("obs_date") == dow)
    return days


def _histograms(days: DataFrame, *period_cols: Column | str) -> DataFrame:
    """Aggregate per-hour ``counts`` and their total ``n_days`` by series and period."""
    return days.groupBy("series_id", *period_cols).agg(
        hour_counts(col("peak_hour")).alias("counts"), F.count("*").alias("n_days")
    )


def _hour_shares(days: DataFrame, period_name: str, period_col: Column) -> DataFrame:
    hourly_counts = _histograms(days, period_col.alias(period_name)).select(
        "series_id",
        period_name,
        col("n_days").alias("period_days"),
        posexplode("counts").alias("peak_hour", "n_days"),
    )
    return hourly_counts.withColumn("share", col("n_days") / col("period_days")).drop(
        "period_days"
    )


def distribution_by_year(days: DataFrame) -> DataFrame:
    """Return hour counts and shares per series and year, omitting hours a series never has."""
    total_days = F.sum("n_days").over(Window.partitionBy("series_id", "peak_hour"))
    shares = _hour_shares(days, "year", F.year("obs_date"))
    return shares.withColumn("occurs", total_days > 0).where("occurs").drop("occurs")


def distribution_by_month(days: DataFrame) -> DataFrame:
    """Return day counts and shares for all 24 hours per series and month of the year."""
    return _hour_shares(days, "month", F.month("obs_date"))


def distribution_by_weekday(days: DataFrame) -> DataFrame:
    """Return day counts and shares for all 24 hours per series and weekday."""
    return _hour_shares(days, "dow", weekday("obs_date")).select(
        "series_id",
        "dow",
        "peak_hour",
        day_name("dow").alias("day_name"),
        "n_days",
        "share",
    )


def profile_grid(days: DataFrame) -> DataFrame:
    """Return hour shares ``h00`` to ``h23`` per series and year, by month and by weekday."""
    periods = days.select(
        "series_id",
        "peak_hour",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        weekday("obs_date").alias("weekday"),
    ).selectExpr(
        "*", "stack(2, 'month', month, 'weekday', weekday) AS (period_kind, period_no)"
    )
    share_cols = {
        f"h{hour:02d}": col("counts")[hour] / col("n_days")
        for hour in range(HOURS_PER_DAY)
    }
    histograms = _histograms(periods, "year", "period_kind", "period_no")
    return histograms.withColumns(share_cols).drop("counts")


def monthly_modes(days: DataFrame) -> DataFrame:
    """Return ``n_days``, the modal hour and its frequency per series and calendar month."""
    mode_days = array_max("counts")
    return _histograms(days, month_start("obs_date").alias("month_start")).select(
        "series_id",
        "month_start",
        "n_days",
        (array_position("counts", mode_days) - 1).cast("int").alias("month_mode"),
        mode_days.alias("mode_days"),
    )


def mode_history(days: DataFrame) -> DataFrame:
    """Return each month's modal hour and the modes of the same month one and two years earlier."""
    modes = monthly_modes(days).withColumn("month_index", month_index("month_start"))
    return modes.withColumns(prior_year_modes(commonest("month_mode"))).select(
        "series_id",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "month_mode",
        "mode_last_year",
        "mode_two_years_ago",
        mode_drift().alias("historical_mode_diff"),
    )


def class_counts(days: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Count days per hour on each side of the cutoff, across all series, and flag rare classes."""
    is_before_cutoff = col("obs_date") < cutoff
    counts = days.groupBy("peak_hour").agg(
        count_if(is_before_cutoff).alias("n_before"),
        count_if(~is_before_cutoff).alias("n_after"),
        F.sum("is_imputed").alias("n_imputed"),
        count_distinct("series_id").alias("n_series"),
    )
    return counts.withColumn("is_rare", col("n_before") < MIN_CLASS_DAYS)


def yearly_shift(observations: DataFrame) -> DataFrame:
    """Compute the year-over-year total variation distance between monthly hour distributions."""
    histograms = _histograms(observations, month_start("obs_date").alias("month_start"))
    yoy_window = Window.partitionBy("series_id", F.month("month_start")).orderBy(
        "month_start"
    )
    previous = col("before")
    share_diffs = zip_with(
        "counts",
        previous["counts"],
        lambda count, prev_count: F.abs(
            count / col("n_days") - prev_count / previous["n_days"]
        ),
    )
    return (
        histograms.withColumn(
            "before", lag(struct("month_start", "counts", "n_days")).over(yoy_window)
        )
        .where(previous["month_start"] == add_months("month_start", -12))
        .select(
            "series_id",
            "month_start",
            "n_days",
            previous["n_days"].alias("n_days_before"),
            (aggregate(share_diffs, lit(0.0), lambda acc, x: acc + x) / 2).alias(
                "distance"
            ),
        )
    )


def zone_distribution(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up each hour's day count, series count and share by zone-month, zone and overall."""
    series_counts = observations.groupBy(
        "series_id", F.month("obs_date").alias("month"), "peak_hour"
    ).count()
    level = (
        when(grouping("zone_code") == 1, "total")
        .when(grouping("month") == 1, "zone")
        .otherwise("zone_month")
    )
    grouping_sets = [
        ("peak_hour", "zone_code", "month"),
        ("peak_hour", "zone_code"),
        ("peak_hour",),
    ]
    return (
        with_zone(series_counts, catalog)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            F.sum("count").alias("n_days"),
            count_distinct("series_id").alias("n_series"),
        )
        .fillna({"zone_code": ALL, "month": 0})
        .select("level", "zone_code", "month", "peak_hour", "n_days", "n_series")
        .withColumn("share", share_within("n_days", "level", "zone_code", "month"))
    )


def day_kind_shifts(observations: DataFrame, holidays: DataFrame) -> DataFrame:
    """Summarise peak hour deviation from the monthly ordinary-day median, by day type and month."""
    flagged = (
        observations.transform(flag_holidays, holidays)
        .transform(flag_holidays, holidays, date_add("obs_date", 1), "is_holiday_next")
        .transform(
            flag_holidays, holidays, date_sub("obs_date", 1), "was_holiday_before"
        )
    )
    day_kind = (
        when(col("is_holiday") == 1, "holiday")
        .when(is_weekend("obs_date"), "weekend")
        .when(col("is_holiday_next") == 1, "before_holiday")
        .when(col("was_holiday_before") == 1, "after_holiday")
        .otherwise("ordinary")
    )
    ordinary_hour = when(col("day_kind") == "ordinary", col("peak_hour"))
    baseline = median(ordinary_hour).over(
        Window.partitionBy("series_id", month_index("obs_date"))
    )
    shift = col("shift")
    return (
        flagged.withColumn("day_kind", day_kind)
        .withColumn("shift", col("peak_hour") - baseline)
        .where(shift.isNotNull())
        .groupBy("day_kind", F.month("obs_date").alias("month"))
        .agg(
            F.count("*").alias("n_days"),
            count_if(shift < 0).alias("n_earlier"),
            count_if(shift > 0).alias("n_later"),
            avg(shift).alias("mean_shift"),
        )
    )
