"""Spark session setup and tuning helpers that depend on the session configuration."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crestcast.sources.folders import get_size_bytes

MAX_CONCURRENT_STEPS = 6

# Parquet bytes per task: about half a million reports, whose daily rows need about 200 MB to sort.
TASK_BYTES = 4 << 20

# A scan or plain shuffle sorts its rows only once, so it can handle this multiple of TASK_BYTES.
_TASKS_PER_SPLIT = 4
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Maximum number of files sampled to estimate a table's size.
_SIZED_FILES = 200

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Rows are a few small integers and compress well, so one megabyte is enough work for a task.
    # Both settings only matter when the input is too small to saturate the cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Jobs also accept any existing session from the caller."""
    builder = SparkSession.builder.appName("crestcast").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for ``df``, at one task per ``TASK_BYTES`` of input files."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: 1 + len(files) // _SIZED_FILES]
    sampled_bytes = sum(
        get_size_bytes(df.sparkSession, unquote(file)) for file in sampled_files
    )
    return ceil(sampled_bytes * len(files) / max(len(sampled_files), 1) / TASK_BYTES)


def repartition_for_compute(
    df: DataFrame, *keys: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` for stages that are compute-heavy relative to their input size.

    Adaptive query execution (AQE) coalesces partitions by size, which would leave cores idle on
    small inputs and give each task many millions of daily rows to sort on large ones. The partition
    count is instead based on :func:`estimate_task_count` of ``df``, or of its source table
    ``sized_by`` if given.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (n_tasks := estimate_task_count(df if sized_by is None else sized_by)) > min(
        n_partitions, n_cores
    ):
        return df.repartition(ceil(n_tasks / n_cores) * n_cores, *keys)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions <= 2 * n_cores
        else df.repartition(*keys)
    )


def configure_task_sizes(table: DataFrame) -> DataFrame:
    """Tune scan and shuffle partition sizes if ``table`` is large, and return it unchanged.

    Spark reads these settings only from the session, at execution time, so they remain set after
    the call. Explicitly configured sizes are not overridden.
    """
    spark = table.sparkSession
    n_tasks = estimate_task_count(table)
    if n_tasks > _TASKS_PER_SPLIT * spark.sparkContext.defaultParallelism:
        for name in _SPLIT_SETTINGS:
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, _TASKS_PER_SPLIT * TASK_BYTES)
        n_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        # AQE coalesces small partitions but does not split large ones.
        if n_tasks > int(n_partitions):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, n_tasks)
    return table


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`repartition_for_compute` unless the scan has enough splits to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_compute(df, *keys)
        if df.rdd.getNumPartitions() <= 2 * n_cores
        else df
    )


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps in a thread pool and return their results in order.

    Fitting a model runs many short Spark jobs in sequence, leaving most cores idle between them.
    If a step fails, the others run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of the block, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
