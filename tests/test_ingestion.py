"""Test the output and rerun behavior of the ingestion and preparation jobs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from crestcast.errors import InputError
from crestcast.plans import ingestion
from crestcast.sources.folders import VersionedFolder
from crestcast.sources.tables import read_table
from tests.support import assert_same_rows, run_statement, write_tables

DAY = date(2025, 1, 6)
NEXT_DAY = date(2025, 1, 7)
LATER = datetime(2025, 2, 1)


def read_latest_version(spark, path):
    """Read each partition from the latest complete version that contains it."""
    versions = map(Path, VersionedFolder(spark, str(path)).complete())
    latest_partition_paths = {
        folder.name: str(folder)
        for version in versions
        for folder in version.glob("*=*")
    }
    return spark.read.parquet(*latest_partition_paths.values())


def test_quarantines_malformed_lines_with_raw_text_idempotently(spark, tmp_path):
    # Synthetic file with deliberately malformed lines.
    files = [
        (
            1,
            7,
            "a.csv",
            None,
            LATER,
            "06.01.2025 9\n\n31.02.2025  9\r\n07.01.2025 x\n\f",
        )
    ]
    data_dir = write_tables(tmp_path / "in", peak_files=files)
    for _ in range(2):
        ingestion.ingest_peak_files(spark, data_dir, str(tmp_path))

    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/observation_lines"), [(1, 1, 7, DAY, 9)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select(
            "line_no", "raw_line", "status"
        ),
        [(3, "31.02.2025  9\r", "bad_date"), (4, "07.01.2025 x", "bad_hour")],
    )


def test_supports_custom_date_format(spark, tmp_path):
    files = [(1, 7, "a.csv", None, LATER, "06/01/2025 11\n31/02/2025 9\n07.01.2025 9")]
    data_dir = write_tables(tmp_path, peak_files=files)
    lines_df = ingestion.ingest_peak_files(spark, data_dir, date_format="d/M/yyyy")
    assert_same_rows(
        lines_df.select("obs_date", "status"), [(DAY, "ok"), *[(None, "bad_date")] * 2]
    )


def test_lists_files_that_produce_no_rows(spark, odd_dir, tmp_path):
    ingestion.load_peak_files(spark, odd_dir, str(tmp_path))
    empty_files = spark.read.parquet(f"{tmp_path}/empty_files").collect()
    assert sorted(row.file_id for row in empty_files) == [7, 9, 11]


def test_converts_files_to_one_report_per_series_and_day(spark, odd_dir):
    reports_df = ingestion.files_to_reports(spark, odd_dir)
    expected = [row[:3] for row in run_statement(odd_dir, "file_observations")]
    assert_same_rows(reports_df.select("series_id", "obs_date", "peak_hour"), expected)
    assert reports_df.select("report_id").distinct().count() == len(expected)


def test_merge_requires_at_least_one_batch(spark, odd_dir):
    with pytest.raises(InputError, match="n_batches"):
        ingestion.merge_peak_reports(spark, odd_dir, n_batches=0)
