"""Data quality jobs that check completeness and reliability."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from crestcast.defaults import CUTOFF, HISTORY_START, SERIES_DAY
from crestcast.operators import quality, sketches
from crestcast.operators.arrivals import get_history_as_of
from crestcast.operators.filling import leave_one_out_estimates
from crestcast.plans.inputs import (
    read_features,
    read_holidays,
    read_partitioned_observations,
)
from crestcast.session import repartition_for_compute
from crestcast.sources.tables import read_table
from crestcast.sources.text_files import parse_observation_lines


def audit_peak_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for invalid lines, duplicate dates, unsorted blocks and missing months."""
    files = read_table(spark, data_dir, "peak_files")
    return quality.audit_files(
        files, parse_observation_lines(repartition_for_compute(files, "file_id"))
    )


def series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' first and latest observation, including uncatalogued and empty series."""
    return quality.compute_series_coverage(
        read_table(spark, data_dir, "peak_reports"),
        read_table(spark, data_dir, "series_catalog"),
    )


def missing_workday_runs(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Find gaps of consecutive workdays for which a series has no observation."""
    observations = read_partitioned_observations(spark, data_dir).where(
        col("obs_date") >= start
    )
    return quality.find_workday_gaps(
        observations.select(*SERIES_DAY), read_holidays(spark, data_dir)
    )


def fill_audit(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Count observed days and days imputed by each fill rule, per series and month."""
    return quality.count_days_by_fill_rule(
        read_partitioned_observations(spark, data_dir), start
    )


def imputation_error(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Measure the leave-one-out error of seasonal median imputation for each series."""
    observations = read_partitioned_observations(spark, data_dir).where(
        col("obs_date") >= start
    )
    abs_error = F.abs(col("estimate") - col("peak_hour"))
    return (
        leave_one_out_estimates(observations)
        .groupBy("series_id")
        .agg(
            count("*").alias("n_estimated"),
            count_if(abs_error == 0).alias("n_exact"),
            avg(abs_error).alias("mean_abs_error"),
        )
    )


def sender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each sender by its duplicate, invalid, late and superseded reports."""
    return quality.compute_sender_quality(read_table(spark, data_dir, "peak_reports"))


def feature_profile(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compare each feature's range, spread and label correlation between train and test sets."""
    return quality.compute_feature_statistics(
        read_features(spark, data_dir, start), cutoff
    )


def history_known_at_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the history available as of each forecast's issue time, for a fair evaluation."""
    return get_history_as_of(
        read_table(spark, data_dir, "saved_forecasts"),
        read_table(spark, data_dir, "peak_reports"),
    )


def approx_reporting_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct series and senders report per day, per month and overall."""
    return sketches.estimate_distinct_reporters(
        read_table(spark, data_dir, "peak_reports")
    )


def approx_report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate report delay quantiles, to determine when a month is complete enough to use."""
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "peak_reports")
    )
