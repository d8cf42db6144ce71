"""Readers for derived inputs shared across jobs. All are lazy except the model readers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crestcast.defaults import HISTORY_START, SERIES_DAY
from crestcast.models.classifier import load_classifier
from crestcast.models.saved import SavedModel, load_saved_model
from crestcast.models.scoring import HourModel
from crestcast.operators.features import build_features
from crestcast.operators.filling import regularize
from crestcast.operators.observations import (
    LINE_ORDER,
    get_latest_forecasts,
    get_latest_observations,
    get_latest_records,
)
from crestcast.session import repartition_for_compute, repartition_if_small
from crestcast.sources.folders import compute_fingerprint, glob
from crestcast.sources.snapshot import read_snapshot
from crestcast.sources.tables import read_with_schema_check, read_table, get_table_path
from crestcast.sources.text_files import (
    OK,
    parse_forecast_lines,
    parse_observation_lines,
)


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holiday calendar."""
    return read_table(spark, data_dir, "holiday_dates")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest observation per series and day from a snapshot, falling back to the feed."""
    snapshot = read_snapshot(spark, data_dir)
    return _read_feed_observations(spark, data_dir) if snapshot is None else snapshot


def read_partitioned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations, partitioned by ``series_id`` for per-series processing."""
    snapshot = read_snapshot(spark, data_dir)
    return (
        repartition_for_compute(_read_feed_observations(spark, data_dir), "series_id")
        if snapshot is None
        else snapshot
    )


def read_filled_series(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Read every series in the report feed, gap-filled to one row per day."""
    return regularize(read_partitioned_observations(spark, data_dir), start)


def read_features(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    *,
    causal: bool = False,
    since: date | None = None,
) -> DataFrame:
    """Build features for each series and day, optionally only for dates from ``since`` onward."""
    filled_series = read_filled_series(spark, data_dir, start)
    return build_features(
        filled_series, read_holidays(spark, data_dir), causal=causal, since=since
    )


def read_observation_lines(
    spark: SparkSession, data_dir: str, date_format: str | None = None
) -> DataFrame:
    """Parse all observation files into typed rows. Large tables are parsed without a shuffle."""
    files = repartition_if_small(read_table(spark, data_dir, "peak_files"), "file_id")
    return parse_observation_lines(files, date_format)


def read_file_observations(
    spark: SparkSession, data_dir: str, date_format: str | None = None
) -> DataFrame:
    """Read the latest valid line per series and day from the observation files."""
    valid_lines = read_observation_lines(spark, data_dir, date_format).where(
        col("status") == OK
    )
    observations = valid_lines.select(*SERIES_DAY, "peak_hour", *LINE_ORDER)
    return get_latest_records(observations, SERIES_DAY, LINE_ORDER)


def read_forecast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all user-exported forecast files into typed rows."""
    files = read_table(spark, data_dir, "forecast_files")
    return parse_forecast_lines(repartition_if_small(files, "export_id"))


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest forecast per external model, series and day."""
    return get_latest_forecasts(read_table(spark, data_dir, "saved_forecasts"))


def read_saved_model(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> SavedModel:
    """Load a model from the leaf table at ``path``, by default the ``model_leaves`` input table."""
    path = path or get_table_path(data_dir, "model_leaves")
    return load_saved_model(read_with_schema_check(spark, path, "model_leaves"))


def read_model(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> HourModel:
    """Load the trained classifier at ``path``, falling back to :func:`read_saved_model`."""
    if path and glob(spark, path, "trees"):
        return load_classifier(spark, path)
    return read_saved_model(spark, data_dir, path)


def get_feed_fingerprints(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the table fingerprints that resumable training jobs use to detect input changes."""
    table_names = ("peak_reports", "holiday_dates")
    return {
        name: compute_fingerprint(spark, get_table_path(data_dir, name))
        for name in table_names
    }


def _read_feed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_observations(read_table(spark, data_dir, "peak_reports"))
