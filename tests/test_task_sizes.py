"""Test that larger inputs increase the task count rather than the task size."""

import os

import pytest

from crestcast import session
from crestcast.cli import JOBS
from crestcast.operators import filling
from crestcast.plans.inputs import read_filled_series
from crestcast.plans.onboarding import snapshot_observations
from crestcast.sources.tables import read_table, get_table_path
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables

SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class FillReachedError(Exception):
    """Raised to abort a job when it reaches the gap-filling step."""


@pytest.fixture
def n_tasks(spark, small_dir, monkeypatch):
    """Patch ``TASK_BYTES`` so that the small input requires the returned number of tasks."""
    n_tasks = 5 * spark.sparkContext.defaultParallelism
    n_bytes = os.path.getsize(get_table_path(small_dir, "peak_reports"))
    monkeypatch.setattr(session, "TASK_BYTES", n_bytes // n_tasks, raising=False)
    return n_tasks


def test_small_table_does_not_change_session_config(spark, small_dir):
    read_table(new_session := spark.newSession(), small_dir, "peak_reports")
    assert not any(
        new_session.conf.get(key, None)
        for key in (SPLIT_BYTES_KEY, SHUFFLE_BYTES_KEY, INITIAL_PARTITIONS_KEY)
    )


def test_large_table_tunes_only_unset_partition_configs(spark, small_dir, n_tasks):
    new_session = spark.newSession()
    new_session.conf.set(SHUFFLE_BYTES_KEY, "3m")
    assert (
        read_table(new_session, small_dir, "peak_reports").rdd.getNumPartitions()
        >= n_tasks / 4
    )
    assert (
        new_session.conf.get(SHUFFLE_BYTES_KEY) == "3m"
        and int(new_session.conf.get(INITIAL_PARTITIONS_KEY)) >= n_tasks
    )


@pytest.mark.parametrize(
    "name",
    [
        "evaluate_saved_model",
        "score_with_saved_model",
        "saved_model_feature_reliance",
        "feature_profile",
        "anomaly_parameter_sweep",
        "yearly_profile_grid",
        "baseline_backtest",
    ],
)
def test_gap_filling_task_count_scales_with_input_size(
    spark, small_dir, n_tasks, monkeypatch, name
):
    def raise_with_partition_count(observations_df, *_):
        raise FillReachedError(observations_df.rdd.getNumPartitions())

    monkeypatch.setattr(filling, "mark_gaps", raise_with_partition_count)
    with pytest.raises(FillReachedError) as exc_info:
        JOBS[name](spark.newSession(), small_dir)
    assert exc_info.value.args[0] >= n_tasks


def test_snapshot_respects_max_buckets_config(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, **make_edge_case_tables())
    new_session = spark.newSession()
    n_bytes = os.path.getsize(get_table_path(data_dir, "peak_reports"))
    monkeypatch.setattr(session, "TASK_BYTES", n_bytes // 20)
    new_session.conf.set("spark.sql.sources.bucketing.maxBuckets", 12)
    snapshot_observations(new_session, data_dir)
    assert read_filled_series(new_session, data_dir).rdd.getNumPartitions() == 12
