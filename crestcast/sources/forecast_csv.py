"""Read and write forecasts as CSV with a header, ISO dates and one folder per month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit, url_decode, url_encode

from crestcast.functions.calendar import forecast_label
from crestcast.sources.folders import build_success_marker_writer, read_folders

FORECAST_SCHEMA = "series_id bigint, date date, predicted_hour int"
FORECAST_COLUMNS = ("series_id", "forecast_date", "predicted_hour")


def build_csv_writer(forecasts: DataFrame) -> DataFrameWriter:
    """Return a writer for the published CSV format, with ``forecast_date`` renamed to ``date``."""
    renamed = forecasts.withColumnRenamed("forecast_date", "date")
    return build_success_marker_writer(renamed).format("csv").option("header", True)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: str = FORECAST_SCHEMA
) -> DataFrame:
    """Read published forecasts, failing fast on records that do not match the schema."""
    forecasts = read_folders(spark, paths, schema, "csv", header=True, mode="FAILFAST")
    return forecasts.withColumnRenamed("date", "forecast_date")


def publish_month(forecasts: DataFrame, out_dir: str, month: date) -> DataFrame:
    """Overwrite the month's ``predictions_YYYY_MM`` folder and return its new contents."""
    month_dir = f"{out_dir}/predictions_{month.year:04d}_{month.month:02d}"
    build_csv_writer(forecasts.select(*FORECAST_COLUMNS)).mode("overwrite").save(
        month_dir
    )
    return read_csv(forecasts.sparkSession, [month_dir])


def publish_by_model(forecasts: DataFrame, out_dir: str) -> None:
    """Write forecasts partitioned by model and month, overwriting only the affected partitions.

    Model names are free text, so they are URL-encoded to be safe on any file system.
    """
    partition_cols = ("model_name", "month_label")
    output_df = forecasts.select(
        *FORECAST_COLUMNS,
        url_encode("model_name").alias("model_name"),
        forecast_label("forecast_date").alias("month_label"),
    )
    writer = build_csv_writer(output_df.hint("rebalance", *partition_cols)).partitionBy(
        *partition_cols
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(out_dir)


def read_by_model(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all forecasts written by :func:`publish_by_model`."""
    forecasts = read_csv(
        spark, [out_dir], f"{FORECAST_SCHEMA}, model_name string, month_label string"
    )
    # Spark reads an empty-string partition value as null.
    model_name = coalesce(url_decode("model_name"), lit(""))
    return forecasts.select(
        model_name.alias("model_name"), *FORECAST_COLUMNS, "month_label"
    )
