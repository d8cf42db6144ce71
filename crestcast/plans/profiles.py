"""Jobs that profile peak hour distributions and find similar series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crestcast.defaults import CUTOFF, HISTORY_START
from crestcast.operators import distributions, dynamics, similarity
from crestcast.plans.inputs import (
    read_filled_series,
    read_holidays,
    read_observations,
    read_partitioned_observations,
)
from crestcast.sources.tables import read_table


def hour_shares_by_year(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Compute each series' peak hour distribution by year."""
    return distributions.distribution_by_year(
        read_filled_series(spark, data_dir, start)
    )


def hour_shares_by_month(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    year: int | None = None,
) -> DataFrame:
    """Compute each series' peak hour distribution by month, optionally for a single year."""
    filled_series = distributions.filter_period(
        read_filled_series(spark, data_dir, start), year
    )
    return distributions.distribution_by_month(filled_series)


def hour_shares_by_weekday(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    year: int | None = None,
) -> DataFrame:
    """Compute each series' peak hour distribution by weekday, optionally for a single year."""
    filled_series = distributions.filter_period(
        read_filled_series(spark, data_dir, start), year
    )
    return distributions.distribution_by_weekday(filled_series)


def yearly_profile_grid(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Pivot each series' month and weekday distributions for each year to one column per hour."""
    return distributions.profile_grid(read_filled_series(spark, data_dir, start))


def monthly_mode_drift(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Compare each month's modal peak hour with the same month one and two years earlier."""
    return distributions.mode_history(read_filled_series(spark, data_dir, start))


def class_balance(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Count days per peak hour before and after the cutoff, and flag classes too rare to learn."""
    return distributions.class_counts(
        read_filled_series(spark, data_dir, start), cutoff
    )


def zone_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up observed peak hours by zone and month, with zone subtotals and a grand total."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return distributions.zone_distribution(read_observations(spark, data_dir), catalog)


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the peak hour shifts on and around holidays and on weekends."""
    holidays = read_holidays(spark, data_dir)
    return distributions.day_kind_shifts(
        read_partitioned_observations(spark, data_dir), holidays
    )


def year_on_year_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year shift in each month's peak hours."""
    return distributions.yearly_shift(read_partitioned_observations(spark, data_dir))


def hour_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day transition frequencies between observed peak hours."""
    return dynamics.transition_shares(read_partitioned_observations(spark, data_dir))


def lag_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well lagged peak hours predict the current one, to help select lag features."""
    return dynamics.lag_agreement(read_partitioned_observations(spark, data_dir))


def similar_series(
    spark: SparkSession, data_dir: str, n_neighbours: int = 5
) -> DataFrame:
    """Find each series' nearest neighbours by peak hour distribution."""
    profiles = similarity.build_hour_profiles(read_observations(spark, data_dir))
    return similarity.find_nearest_series(profiles, n_neighbours)


def segment_series(
    spark: SparkSession, data_dir: str, n_segments: int = 8
) -> DataFrame:
    """Cluster the series into segments with similar peak hour distributions."""
    profiles = similarity.build_hour_profiles(read_observations(spark, data_dir))
    return similarity.cluster_profiles(profiles, n_segments)
