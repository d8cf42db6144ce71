"""Snapshots of the latest observations, bucketed by series and stored alongside the feed.

Dozens of jobs start by deduplicating the feed and shuffling it by series. A snapshot does both
once, so downstream jobs impute, derive features, cluster and forecast without a shuffle. Its path
contains a fingerprint of the feed's files, so a change to any of them invalidates it.
"""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from crestcast.defaults import SERIES_DAY
from crestcast.operators.observations import get_latest_observations
from crestcast.session import estimate_task_count
from crestcast.sources.folders import (
    SUCCESS_MARKER,
    qualify_path,
    compute_fingerprint,
    glob,
    is_complete,
    build_success_marker_writer,
)
from crestcast.sources.tables import read_table, get_table_path

logger = logging.getLogger(__name__)

_SNAPSHOT_FOLDER = "observation_snapshots"


def estimate_bucket_count(spark: SparkSession, data_dir: str) -> int:
    """Estimate the bucket count: one per input task, and at least one per shuffle partition.

    Each task sorts a whole bucket, so with a fixed count, task memory would grow with the feed.
    """
    n_tasks = estimate_task_count(read_table(spark, data_dir, "peak_reports"))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(n_tasks, n_partitions),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def write_snapshot(spark: SparkSession, data_dir: str, n_buckets: int) -> DataFrame:
    """Write a deduplicated snapshot with one file per bucket, unless it exists, and return it."""
    # Fingerprint the feed before reading it, so a file arriving in between invalidates the snapshot.
    path = f"{_get_snapshot_folder(spark, data_dir)}/{n_buckets}"
    if not is_complete(spark, path):
        observations = get_latest_observations(
            read_table(spark, data_dir, "peak_reports")
        )
        (
            build_success_marker_writer(
                observations.repartition(n_buckets, "series_id")
            )
            .bucketBy(n_buckets, "series_id")
            .sortBy(*SERIES_DAY)
            .saveAsTable(
                _get_table_name(path), format="parquet", mode="overwrite", path=path
            )
        )
    return _read_bucketed_table(spark, path, n_buckets)


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return the snapshot that matches the current feed, or None if there is none."""
    if not glob(spark, data_dir, _SNAPSHOT_FOLDER):
        return None
    folder = _get_snapshot_folder(spark, data_dir)
    markers = glob(spark, folder, f"*/{SUCCESS_MARKER}")
    if not markers:
        logger.warning(
            "no snapshot in %s matches the feed, so the feed is read instead", data_dir
        )
        return None
    n_buckets = max(int(marker.partition("/")[0]) for marker in markers)
    return _read_bucketed_table(spark, f"{folder}/{n_buckets}", n_buckets)


def _read_bucketed_table(spark: SparkSession, path: str, n_buckets: int) -> DataFrame:
    """Register the bucketed table if needed, and read it.

    Spark gets bucketing metadata only from the catalog, which may be empty in a new session.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_get_table_name(path)} "
        "(series_id bigint, obs_date date, peak_hour int) USING parquet "
        f"CLUSTERED BY (series_id) INTO {n_buckets} BUCKETS LOCATION {{path}}",
        path=path,
    )
    return spark.table(_get_table_name(path))


def _get_snapshot_folder(spark: SparkSession, data_dir: str) -> str:
    fingerprint = compute_fingerprint(spark, get_table_path(data_dir, "peak_reports"))
    return f"{qualify_path(spark, data_dir)}/{_SNAPSHOT_FOLDER}/feed-{fingerprint}"


def _get_table_name(path: str) -> str:
    return f"crestcast_observations_{sha256(path.encode()).hexdigest()[:16]}"
