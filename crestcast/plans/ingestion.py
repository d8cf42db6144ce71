"""Jobs that ingest files, reports and measurements into tables."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from crestcast.defaults import SERIES_DAY
from crestcast.errors import InputError
from crestcast.operators.arrivals import build_hour_versions
from crestcast.operators.filling import regularize_files
from crestcast.operators.observations import (
    LINE_ORDER,
    REPORT_ORDER,
    compute_daily_peaks,
    is_valid_report,
    get_latest_records,
    received_before,
    get_report_status,
)
from crestcast.plans.inputs import (
    read_file_observations,
    read_forecast_lines,
    read_observation_lines,
)
from crestcast.session import run_concurrently, repartition_for_compute
from crestcast.sources.folders import resolve_job_folder, write_table
from crestcast.sources.keyed_table import KeyedTable, by_month
from crestcast.sources.stores import ObservationTable
from crestcast.sources.tables import SCHEMAS, read_table
from crestcast.sources.text_files import parse_observation_lines, route_lines


def ingest_peak_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Parse the observation files into typed rows and quarantine invalid lines.

    Overwrites ``observation_lines`` and ``quarantine`` on each run. Returns every non-blank line
    with its status. Dates are dot-separated by default; override this with ``date_format``, a
    Spark datetime pattern such as ``d/M/yyyy``.
    """
    job_dir = resolve_job_folder(spark, "ingest_peak_files", out_dir)
    return route_lines(
        read_observation_lines(spark, data_dir, date_format),
        ("file_id", "line_no", "series_id", "obs_date", "peak_hour"),
        table=f"{job_dir}/observation_lines",
        quarantine=f"{job_dir}/quarantine",
    )


def load_peak_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Convert each observation file independently into a gap-filled daily series.

    Writes and returns ``filled_files``. Files without a usable date are listed in ``empty_files``.
    """
    job_dir = resolve_job_folder(spark, "load_peak_files", out_dir)
    files = read_table(spark, data_dir, "peak_files")
    # Shuffling whole files is cheaper than shuffling parsed lines for the gap-filling windows.
    lines = parse_observation_lines(
        repartition_for_compute(files, "file_id"), date_format
    )
    filled_files = write_table(regularize_files(lines), f"{job_dir}/filled_files")
    loaded_ids = filled_files.select("file_id").distinct()
    write_table(
        files.drop("content").join(loaded_ids, "file_id", "left_anti"),
        f"{job_dir}/empty_files",
    )
    return filled_files


def files_to_reports(
    spark: SparkSession,
    data_dir: str,
    sender_id: int = 0,
    date_format: str | None = None,
) -> DataFrame:
    """Convert delivered files to the report feed schema, so series with no feed can be forecast.

    Returns one report per series and day from the latest valid line, with the file's delivery
    time as ``received_at``.
    """
    return read_file_observations(spark, data_dir, date_format).select(
        xxhash64("file_id", "line_no").alias("report_id"),
        "series_id",
        lit(sender_id).cast("bigint").alias("sender_id"),
        "obs_date",
        "peak_hour",
        col("delivered_at").alias("received_at"),
    )


def import_forecast_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse user-exported forecast CSV files into typed rows and quarantine invalid lines.

    Writes ``forecast_lines`` and ``quarantine``. Returns every data line with its status.
    """
    job_dir = resolve_job_folder(spark, "import_forecast_files", out_dir)
    return route_lines(
        read_forecast_lines(spark, data_dir),
        ("export_id", "line_no", "series_id", "forecast_date", "predicted_hour"),
        table=f"{job_dir}/forecast_lines",
        quarantine=f"{job_dir}/quarantine",
    )


def merge_peak_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Merge the report feed in batches, keeping the latest observation per series and day.

    Updates and returns ``observations``; invalid reports go to ``rejected_reports`` with a reason.
    Each batch is first deduplicated to its latest reports, and both tables rewrite only the
    affected month partitions. The merge is idempotent, so an interrupted job can be rerun safely.
    """
    if n_batches < 1:
        raise InputError(f"n_batches must be at least 1, not {n_batches}")
    job_dir = resolve_job_folder(spark, "merge_peak_reports", out_dir)
    reports = read_table(spark, data_dir, "peak_reports")
    schema = f"{SCHEMAS['peak_reports']}, reason string"
    partitioning = by_month("received_at")
    rejected_table = KeyedTable(
        spark, f"{job_dir}/rejected_reports", schema, ["report_id"], partitioning
    )
    invalid_reports = (
        reports.where(~is_valid_report())
        .distinct()
        .withColumn("reason", get_report_status())
    )
    observation_table = ObservationTable(spark, job_dir)

    def merge_batches() -> None:
        for batch in _batch_by_file(reports, n_batches):
            observation_table.merge(batch)

    run_concurrently(
        spark, [merge_batches, partial(rejected_table.upsert, invalid_reports)]
    )
    return observation_table.read()


def backfill_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing days from delivered files and reconcile the files against the feed.

    Upserts into ``observations``, with the feed taking precedence, and writes ``conflicts`` for
    manual review. Returns each day with both hours and the comparison outcome.
    """
    job_dir = resolve_job_folder(spark, "backfill_from_files", out_dir)
    observation_table = ObservationTable(spark, job_dir)
    reports = read_table(spark, data_dir, "peak_reports").where(is_valid_report())
    existing_reports = observation_table.read().where(isnotnull("report_id"))
    feed_observations = get_latest_records(
        reports.unionByName(existing_reports), SERIES_DAY, REPORT_ORDER
    )
    file_observations = read_file_observations(spark, data_dir).drop(*LINE_ORDER)
    outcome = (
        when(isnull("file_hour"), "feed_only")
        .when(isnull("feed_hour"), "file_only")
        .when(col("feed_hour") == col("file_hour"), "agree")
        .otherwise("conflict")
    )
    comparison = write_table(
        feed_observations.withColumnRenamed("peak_hour", "feed_hour")
        .join(
            file_observations.withColumnRenamed("peak_hour", "file_hour"),
            list(SERIES_DAY),
            "full",
        )
        .withColumns(
            {"peak_hour": coalesce("feed_hour", "file_hour"), "outcome": outcome}
        ),
        f"{job_dir}/comparison",
    )
    observation_table.upsert(comparison)
    result = comparison.select(
        *SERIES_DAY, "peak_hour", "feed_hour", "file_hour", "outcome"
    )
    write_table(result.where(col("outcome") == "conflict"), f"{job_dir}/conflicts")
    return result


def observation_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the version history of each day's peak hour, with validity intervals (SCD Type 2).

    Writes and returns ``observation_history``.
    """
    job_dir = resolve_job_folder(spark, "observation_history", out_dir)
    versions = build_hour_versions(read_table(spark, data_dir, "peak_reports"))
    return write_table(versions, f"{job_dir}/observation_history")


def daily_peaks_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each user's daily peak hour from timestamped load measurements."""
    return compute_daily_peaks(
        read_table(spark, data_dir, "events"), "user_id", "ts", "value"
    )


def _batch_by_file(reports: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into batches of consecutive files, so each file is scanned only once.

    Files adjacent by name mostly cover the same months, so each batch rewrites few partitions.
    Falls back to batching by arrival time if there are fewer files than batches.
    """
    files = sorted(reports.inputFiles())
    if len(files) < n_batches:
        return _batch_by_arrival_time(reports, n_batches)
    bounds = [files[len(files) * i // n_batches] for i in range(1, n_batches)]
    # Normalize the URI: Spark may format the same path with one or three slashes after the scheme.
    path = regexp_replace(col("_metadata.file_path"), "^([^/]+):///", "$1:/")
    is_before = [
        lit(False),
        *[path < bound.replace(":///", ":/", 1) for bound in bounds],
        lit(True),
    ]
    return [
        reports.where(~before_start & before_end)
        for before_start, before_end in pairwise(is_before)
    ]


def _batch_by_arrival_time(reports: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into batches covering equal intervals of arrival time."""
    min_ts, max_ts = reports.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return []
    bounds = [min_ts + (max_ts - min_ts) * i / n_batches for i in range(1, n_batches)]
    is_before = [lit(False), *map(received_before, bounds), lit(True)]
    return [
        reports.where(~before_start & before_end)
        for before_start, before_end in pairwise(is_before)
    ]
