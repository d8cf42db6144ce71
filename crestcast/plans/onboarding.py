"""Jobs that set up the data folder used by all other jobs."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.plans.ingestion import files_to_reports
from crestcast.sources.folders import glob, resolve_job_folder
from crestcast.sources.holidays import build_fixed_holidays
from crestcast.sources.snapshot import estimate_bucket_count, write_snapshot
from crestcast.sources.tables import read_table, get_table_path
from crestcast.sources.text_files import read_observation_folder


def import_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Convert a folder of observation text files into a folder of input tables.

    Writes ``peak_files`` and ``peak_reports``, which must not exist yet, and a calendar of fixed
    holidays unless ``out_dir`` already contains ``holiday_dates``. Returns the reports.
    """
    job_dir = resolve_job_folder(spark, "import_folder", out_dir)
    read_observation_folder(spark, data_dir).write.parquet(
        get_table_path(job_dir, "peak_files")
    )
    reports = files_to_reports(spark, job_dir, date_format=date_format)
    reports.write.parquet(get_table_path(job_dir, "peak_reports"))
    if not glob(spark, job_dir, "holiday_dates.parquet"):
        build_fixed_holidays(spark).write.parquet(
            get_table_path(job_dir, "holiday_dates")
        )
    return read_table(spark, job_dir, "peak_reports")


def snapshot_observations(
    spark: SparkSession, data_dir: str, n_buckets: int | None = None
) -> DataFrame:
    """Write a deduplicated, bucketed snapshot of the feed so per-series jobs avoid a shuffle.

    Writes to ``observation_snapshots`` under ``data_dir``. Downstream jobs use the snapshot until
    the feed changes. Each bucket maps to one task; the default count scales with the feed size.
    """
    return write_snapshot(
        spark, data_dir, n_buckets or estimate_bucket_count(spark, data_dir)
    )
