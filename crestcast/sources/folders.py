"""Helpers for output folders and Parquet tables on any file system that Spark supports."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructType

from crestcast.errors import InputError

SUCCESS_MARKER = "_SUCCESS"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crestcast-"))
    return sc.getCheckpointDir()


def resolve_job_folder(
    spark: SparkSession, name: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared root."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    )


def resolve_resumable_folder(
    spark: SparkSession, name: str, out_dir: str | None, **inputs: object
) -> str:
    """Like :func:`resolve_job_folder`, but raise if the folder was started with other inputs."""
    job_dir = resolve_job_folder(spark, name, out_dir)
    current_inputs = {key: str(value) for key, value in inputs.items()}
    inputs_df = spark.range(1, numPartitions=1).select(
        *[lit(v).alias(k) for k, v in current_inputs.items()]
    )
    if (
        stored_inputs := read_or_build(spark, f"{job_dir}/inputs", lambda: inputs_df)
        .first()
        .asDict()
    ) != current_inputs:
        raise InputError(
            f"{job_dir} was started with {stored_inputs}, and cannot resume with {current_inputs}"
        )
    return job_dir


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a table's files for change detection."""
    files = spark.read.load(path, format="binaryFile")
    (combined_hash,) = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{(combined_hash or 0) % 2**64:016x}"


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(path)
        .getLength()
    )


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern`` under ``folder``, relative to that folder."""
    escaped_folder = "".join(
        f"\\{char}" if char in "[]{}*?" else char for char in str(folder)
    )
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{escaped_folder}/{pattern}")
    matches = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI, since the catalog resolves relative paths in its warehouse."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def build_success_marker_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker, even if the cluster disables markers."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the success marker of a completed Spark write."""
    return bool(glob(spark, path, SUCCESS_MARKER))


def read_folders(
    spark: SparkSession,
    folders: Sequence[str],
    schema: str,
    format: str = "parquet",
    **options,
) -> DataFrame:
    """Read the given folders, or return an empty DataFrame with ``schema`` if there are none."""
    if folders:
        return spark.read.load(list(folders), format, schema, **options)
    columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    build_success_marker_writer(rows).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_or_build(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building it first unless a previous run completed it."""
    return (
        spark.read.parquet(path)
        if is_complete(spark, path)
        else write_table(build(), path)
    )


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to shared storage so that it survives executor loss."""
    return write_table(rows, resolve_job_folder(rows.sparkSession, name))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    root = get_shared_root(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions inside the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class VersionedFolder:
    """A folder of numbered, write-once versions. Partially written versions are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def complete(self) -> list[str]:
        """Return the paths of all completed versions, oldest first."""
        markers = glob(self._spark, self._path, f"version-*/{SUCCESS_MARKER}")
        return [f"{self._path}/{marker.partition('/')[0]}" for marker in markers]

    def next(self, suffix: str = "") -> str:
        """Return the path for the next version, without reusing numbers from incomplete writes."""
        versions = glob(self._spark, self._path, "version-*")
        next_version = int(versions[-1].split("-")[1]) + 1 if versions else 1
        return f"{self._path}/version-{next_version:09d}{suffix}"
