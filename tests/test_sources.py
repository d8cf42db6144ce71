from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from crestcast.errors import InputError, SchemaError
from crestcast.sources.folders import (
    resolve_job_folder,
    resolve_resumable_folder,
    get_shared_root,
    read_or_build,
)
from crestcast.sources.tables import read_table
from tests.support import assert_same_rows, make_input_df

SCHEMA = "day date, hour int, revision int"
JANUARY = date(2025, 1, 5)
FEBRUARY = date(2025, 2, 5)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = (
        make_input_df(spark, "peak_reports", [])
        .drop("sender_id")
        .withColumn("peak_hour", lit("9"))
    )
    invalid_df.write.parquet(f"{tmp_path}/peak_reports.parquet")
    with pytest.raises(SchemaError, match="sender_id .* missing; peak_hour .* string"):
        read_table(spark, str(tmp_path), "peak_reports")


def test_accepts_extra_columns_and_timezone_aware_timestamps(spark, tmp_path):
    reports_df = make_input_df(
        spark, "peak_reports", [(1, 1, 1, JANUARY, 9, datetime(2025, 1, 6, 7))]
    )
    tz_timestamp = lit("2025-01-06 10:00:00+03:00").cast("timestamp")
    source_df = reports_df.withColumns({"note": lit(""), "received_at": tz_timestamp})
    source_df.write.parquet(f"{tmp_path}/peak_reports.parquet")
    assert_same_rows(read_table(spark, str(tmp_path), "peak_reports"), reports_df)


def test_resume_rejects_changed_inputs(spark, tmp_path):
    for _ in range(2):
        assert resolve_resumable_folder(
            spark, "job", str(tmp_path), cutoff=JANUARY
        ) == str(tmp_path)
    with pytest.raises(InputError, match="cannot resume"):
        resolve_resumable_folder(spark, "job", str(tmp_path), cutoff=FEBRUARY)


def test_job_folders_are_unique_under_shared_root(spark):
    first_dir = resolve_job_folder(spark, "job")
    second_dir = resolve_job_folder(spark, "job")
    assert first_dir != second_dir and first_dir.startswith(get_shared_root(spark))
    assert resolve_job_folder(spark, "job", "/chosen") == "/chosen"


def test_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_rebuilds_only_incomplete_tables(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("cut short")
    assert read_or_build(spark, str(tmp_path), lambda: spark.range(3)).count() == 3
    assert read_or_build(spark, str(tmp_path), lambda: spark.range(5)).count() == 3
