"""Jobs that score, forecast and backtest with the saved model, and publish forecasts.

``model_path`` is the ``model`` folder of a training job or a table of tree leaves. It defaults to
the ``model_leaves`` input table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from crestcast.defaults import (
    BACKTEST_MONTHS,
    CUTOFF,
    FORECAST_YEAR,
    HISTORY_START,
    SERIES_DAY,
)
from crestcast.functions.calendar import first_of_month
from crestcast.models.saved import compute_feature_ablation
from crestcast.models.scoring import loss_curve, score
from crestcast.operators.dynamics import markov_forecast
from crestcast.operators.filling import with_date_bounds
from crestcast.operators.forecasting import (
    backtest_model,
    backtest_rules,
    forecast_months,
)
from crestcast.operators.metrics import (
    confusion_matrix,
    hit_counts,
    is_hit,
    pair_counts,
    scoped_metrics,
)
from crestcast.operators.requests import forecast_requests, resolve_requests
from crestcast.operators.training_rows import validation_features
from crestcast.plans.inputs import (
    read_features,
    read_file_observations,
    read_filled_series,
    read_forecasts,
    read_holidays,
    read_model,
    read_saved_model,
    read_partitioned_observations,
)
from crestcast.plans.reports import write_evaluation
from crestcast.session import repartition_for_compute
from crestcast.sources import forecast_csv
from crestcast.sources.folders import (
    VersionedFolder,
    resolve_job_folder,
    materialize,
    write_table,
)
from crestcast.sources.tables import read_table
from crestcast.sources.text_files import format_forecast_files

_RESPONSE_SCHEMA = "request_id bigint, date date, series_id bigint, predicted_hour int"


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    start: date = HISTORY_START,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Score each holdout day with the saved model, one day ahead using actual lagged hours."""
    model = read_model(spark, data_dir, model_path)
    scored = score(
        model, read_features(spark, data_dir, start, causal=model.causal, since=cutoff)
    )
    return scored.select(
        *SERIES_DAY, "actual_hour", "is_imputed", "predicted_hour", "confidence"
    )


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    start: date = HISTORY_START,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Report the saved model's accuracy and weighted precision, recall and F1 on the holdout set.

    The ``all`` scope treats imputed days as ground truth, and ``observed`` excludes them. Writes
    the predictions to ``holdout``, and a ``confusion_matrix`` over all days.
    """
    job_dir = resolve_job_folder(spark, "evaluate_saved_model", out_dir)
    scored = score_with_saved_model(spark, data_dir, model_path, start, cutoff)
    scored = write_table(scored, f"{job_dir}/holdout")
    write_table(
        confusion_matrix(pair_counts(scored, ()), ()), f"{job_dir}/confusion_matrix"
    )
    return scoped_metrics(scored)


def forecast_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    year: int = FORECAST_YEAR,
    month: str | int | None = "September",
    start: date = HISTORY_START,
) -> DataFrame:
    """Generate and export a recursive daily forecast of one month for every series.

    ``month`` is a number or an English name. Overwrites the CSV folder ``predictions_YYYY_MM``
    and returns its contents. Other months are not modified.
    """
    target_month = first_of_month(year, month)
    model = read_model(spark, data_dir, model_path)
    forecasts = forecast_months(
        model,
        read_partitioned_observations(spark, data_dir),
        read_holidays(spark, data_dir),
        [target_month],
        start,
    )
    job_dir = resolve_job_folder(spark, "forecast_month", out_dir)
    return forecast_csv.publish_month(forecasts, job_dir, target_month)


def files_to_forecast_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    year: int = FORECAST_YEAR,
    month: str | int | None = "September",
    start: date = HISTORY_START,
) -> DataFrame:
    """Generate one forecast file per series from its observation files, bypassing the feed.

    Forecasts the month as in :func:`forecast_month`, using the latest valid line for each day.
    Writes and returns ``forecast_files/YYYY-MM``, with one row of CSV text per series.
    """
    target_month = first_of_month(year, month)
    model = read_model(spark, data_dir, model_path)
    history = repartition_for_compute(
        read_file_observations(spark, data_dir), "series_id"
    )
    forecasts = forecast_months(
        model, history, read_holidays(spark, data_dir), [target_month], start
    )
    job_dir = resolve_job_folder(spark, "files_to_forecast_files", out_dir)
    return write_table(
        format_forecast_files(forecasts),
        f"{job_dir}/forecast_files/{target_month:%Y-%m}",
    )


def validate_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    year: int = FORECAST_YEAR,
    start: date = HISTORY_START,
) -> DataFrame:
    """Validate forecast requests and resolve each month name to its dates and file name."""
    requests = read_table(spark, data_dir, "forecast_requests")
    return resolve_requests(
        requests, read_table(spark, data_dir, "peak_reports"), year, start
    )


def answer_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    year: int = FORECAST_YEAR,
    start: date = HISTORY_START,
) -> DataFrame:
    """Process user requests incrementally, forecasting the requested series and month for each.

    Each run adds one CSV folder to ``answers`` for requests that no completed run has answered,
    and writes invalid requests to ``rejected_requests``. Returns all responses to date.
    """
    job_dir = resolve_job_folder(spark, "answer_forecast_requests", out_dir)
    model = read_model(spark, data_dir, model_path)
    runs = VersionedFolder(spark, f"{job_dir}/answers")

    def read_responses() -> DataFrame:
        return forecast_csv.read_csv(spark, runs.complete(), _RESPONSE_SCHEMA)

    requests = validate_forecast_requests(spark, data_dir, year, start)
    answered_ids = read_responses().select("request_id").distinct()
    pending = materialize(
        requests.join(answered_ids, "request_id", "left_anti"), "requests"
    )
    is_valid = col("status") == "ok"
    accepted = pending.where(is_valid)
    rejected = pending.where(~is_valid)
    write_table(
        rejected.withColumnRenamed("status", "reason"), f"{job_dir}/rejected_requests"
    )
    if not accepted.isEmpty():
        observations = read_partitioned_observations(spark, data_dir)
        holidays = read_holidays(spark, data_dir)
        new_responses = forecast_requests(
            model, accepted, observations, holidays, year, start
        )
        forecast_csv.build_csv_writer(new_responses).save(runs.next())
    return read_responses()


def backtest_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    year: int = FORECAST_YEAR,
    months: tuple[int, ...] = BACKTEST_MONTHS,
    start: date = HISTORY_START,
) -> DataFrame:
    """Backtest the saved model with recursive monthly forecasts, each using only prior history.

    Writes and returns ``backtest``. Also writes the pooled ``metrics`` and ``confusion_matrix``.
    """
    job_dir = resolve_job_folder(spark, "backtest_saved_model", out_dir)
    model = read_model(spark, data_dir, model_path)
    origins = [first_of_month(year, month) for month in months]
    predictions = backtest_model(
        model,
        read_partitioned_observations(spark, data_dir),
        read_holidays(spark, data_dir),
        origins,
        start,
    )
    predictions = write_table(
        predictions.withColumn("is_hit", is_hit()), f"{job_dir}/backtest"
    )
    write_evaluation(predictions, job_dir)
    return predictions


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    year: int = FORECAST_YEAR,
    months: tuple[int, ...] = BACKTEST_MONTHS,
    start: date = HISTORY_START,
) -> DataFrame:
    """Backtest three rule-based baselines that any model should outperform."""
    origins = [first_of_month(year, month) for month in months]
    is_observed = col("is_imputed") == 0
    return (
        backtest_rules(read_partitioned_observations(spark, data_dir), origins, start)
        .groupBy("rule_name", "origin_date")
        .agg(
            *hit_counts(),
            count_if(is_observed).alias("n_observed"),
            count_if(is_observed & is_hit()).alias("n_observed_hits"),
        )
    )


def transition_forecast(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START, horizon: int = 31
) -> DataFrame:
    """Forecast each series' peak hour probabilities from a Markov chain of daily transitions."""
    return markov_forecast(read_filled_series(spark, data_dir, start), horizon)


def saved_model_loss_curve(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    start: date = HISTORY_START,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compute the saved model's validation loss per boosting round and flag the best round."""
    model = read_model(spark, data_dir, model_path)
    filled_series = materialize(
        with_date_bounds(read_filled_series(spark, data_dir, start)), "filled_series"
    )
    features = validation_features(
        filled_series, read_holidays(spark, data_dir), cutoff, model.causal
    )
    return loss_curve(model, features)


def saved_model_feature_reliance(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    start: date = HISTORY_START,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Measure how ablating each feature affects the holdout accuracy of a leaf-table model."""
    model = read_saved_model(spark, data_dir, model_path)
    return compute_feature_ablation(
        model, read_features(spark, data_dir, start, since=cutoff)
    )


def export_forecast_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest forecasts as CSV, partitioned by model and month.

    Overwrites only the exported partitions. Returns the full contents of ``forecasts``.
    """
    forecasts_dir = (
        f"{resolve_job_folder(spark, 'export_forecast_files', out_dir)}/forecasts"
    )
    forecast_csv.publish_by_model(read_forecasts(spark, data_dir), forecasts_dir)
    return forecast_csv.read_by_model(spark, forecasts_dir)
