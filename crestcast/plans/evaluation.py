"""Jobs that evaluate and ensemble forecasts from external models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crestcast.defaults import BACKTEST_MONTHS, FORECAST_YEAR, HISTORY_START, SERIES
from crestcast.functions.calendar import first_of_month
from crestcast.functions.statistics import share_within
from crestcast.operators import calibration, comparison, metrics
from crestcast.operators.clustering import dbscan
from crestcast.operators.comparison import align_actuals, from_first_forecast
from crestcast.operators.forecasting import backtest_rules
from crestcast.operators.observations import get_latest_forecasts, get_latest_records
from crestcast.plans.inputs import (
    read_filled_series,
    read_forecast_lines,
    read_forecasts,
    read_observations,
    read_partitioned_observations,
)
from crestcast.sources.tables import read_table
from crestcast.sources.text_files import OK

_MODEL_KEYS = ("model_name",)


def evaluate_forecasts(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Report each model's accuracy and weighted precision, recall and F1.

    The ``all`` scope treats imputed days as ground truth, and ``observed`` excludes them.
    """
    pairs = _join_forecasts_to_days(
        spark, data_dir, read_filled_series(spark, data_dir, start)
    )
    return metrics.scoped_metrics(pairs, _MODEL_KEYS)


def forecast_confusion_matrix(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Build each model's confusion matrix of actual versus predicted hours."""
    pairs = _join_forecasts_to_days(
        spark, data_dir, read_filled_series(spark, data_dir, start)
    )
    return metrics.confusion_matrix(
        metrics.pair_counts(pairs, _MODEL_KEYS), _MODEL_KEYS
    )


def per_hour_metrics(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Compute precision, recall and F1 for each model and hour."""
    pairs = _join_forecasts_to_days(
        spark, data_dir, read_filled_series(spark, data_dir, start)
    )
    return metrics.class_metrics(metrics.pair_counts(pairs, _MODEL_KEYS), _MODEL_KEYS)


def accuracy_by_day_kind(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Break down each model's accuracy by normal, anomalous and imputed days."""
    pairs = _join_forecasts_to_days(
        spark, data_dir, dbscan(read_filled_series(spark, data_dir, start))
    )
    return (
        pairs.groupBy(*_MODEL_KEYS, "is_imputed", "point_kind")
        .agg(*metrics.hit_counts())
        .withColumn(
            "miss_share", share_within(col("n_pairs") - col("n_hits"), *_MODEL_KEYS)
        )
    )


def accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast accuracy by lead time, in days from the issue date to the target date."""
    forecasts = read_table(spark, data_dir, "saved_forecasts")
    return comparison.lead_time_accuracy(
        forecasts, _read_observations_for_forecasts(spark, data_dir, forecasts)
    )


def accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's accuracy by zone and month, with subtotals."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return comparison.zone_month_accuracy(
        _read_forecasts_with_actuals(spark, data_dir), catalog
    )


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate model for each series, using only the days all models cover."""
    return comparison.best_models(_read_forecasts_with_actuals(spark, data_dir))


def accuracy_confidence_interval(
    spark: SparkSession, data_dir: str, n_resamples: int = 1000
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's accuracy by resampling whole series."""
    return comparison.bootstrap_accuracy(
        _read_forecasts_with_actuals(spark, data_dir), n_resamples
    )


def forecast_skill(
    spark: SparkSession,
    data_dir: str,
    year: int = FORECAST_YEAR,
    months: tuple[int, ...] = BACKTEST_MONTHS,
    start: date = HISTORY_START,
) -> DataFrame:
    """Compare each model with the rule-based baselines on the same days."""
    origins = [first_of_month(year, month) for month in months]
    baselines = backtest_rules(
        read_partitioned_observations(spark, data_dir), origins, start
    )
    return comparison.skill_over_rules(read_forecasts(spark, data_dir), baselines)


def exported_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate user-exported forecasts against the observed days of each series.

    Files have no timestamp, so deduplication keeps the last line of the highest ``export_id`` for
    each series and day.
    """
    key_cols = ("series_id", "forecast_date")
    order_cols = ("export_id", "line_no")
    lines = read_forecast_lines(spark, data_dir)
    valid_lines = lines.where(col("status") == OK).select(
        *key_cols, *order_cols, "predicted_hour"
    )
    pairs = align_actuals(
        get_latest_records(valid_lines, key_cols, order_cols),
        read_observations(spark, data_dir),
    )
    return metrics.summary_metrics(metrics.pair_counts(pairs, SERIES), SERIES)


def forecast_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the models' latest forecasts into one hour per series and day by majority vote."""
    return comparison.majority_vote(read_forecasts(spark, data_dir))


def likeliest_hours(spark: SparkSession, data_dir: str, n_hours: int = 3) -> DataFrame:
    """Return the top ``n_hours`` hours of each forecast, ranked by probability."""
    scores = calibration.filter_valid_scores(read_table(spark, data_dir, "hour_scores"))
    return calibration.top_hours(scores, n_hours)


def forecast_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the multiclass log loss of hour probabilities per model and month."""
    return calibration.monthly_log_loss(_read_scores_with_actuals(spark, data_dir))


def shortlist_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-k accuracy: how often the actual peak is among the k most probable hours."""
    return calibration.top_k_accuracy(_read_scores_with_actuals(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing each model's confidence with its observed accuracy."""
    return calibration.reliability_bins(_read_scores_with_actuals(spark, data_dir))


def _join_forecasts_to_days(
    spark: SparkSession, data_dir: str, days: DataFrame
) -> DataFrame:
    forecasts = read_table(spark, data_dir, "saved_forecasts")
    return align_actuals(
        get_latest_forecasts(forecasts), from_first_forecast(days, forecasts)
    )


def _read_observations_for_forecasts(
    spark: SparkSession, data_dir: str, forecasts: DataFrame
) -> DataFrame:
    return from_first_forecast(read_observations(spark, data_dir), forecasts)


def _read_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_table(spark, data_dir, "saved_forecasts")
    return align_actuals(
        get_latest_forecasts(forecasts),
        _read_observations_for_forecasts(spark, data_dir, forecasts),
    )


def _read_scores_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "hour_scores")
    observations = _read_observations_for_forecasts(spark, data_dir, scores)
    return align_actuals(calibration.filter_valid_scores(scores), observations)
