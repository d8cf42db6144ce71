"""Helpers for running NumPy on size-limited batches in Spark and broadcasting small tables."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit

from crestcast.llm.ragged import Ragged

SLICE_BYTES = 1 << 20
MAX_JOIN_SIDE_BYTES = 32 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_slices(
    df: DataFrame,
    step: Callable[[Batches], Batches],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``step`` via ``mapInArrow``, slicing batches to about 1 MB of the ``sized_by`` column.

    Larger values are not split, so task memory scales with the largest row, not the partition size.
    """
    _limit_arrow_batch_bytes(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from step(
            batch[start:end]
            for batch in batches
            for start, end in _slice_bounds(batch[sized_by])
        )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    spark: SparkSession, step: Callable[[Ragged], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``step`` to slices of a binary column without nulls."""
    _limit_arrow_batch_bytes(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                step(Ragged.from_binary(texts[start:end]))
                for start, end in _slice_bounds(texts)
            ]
        )

    return arrow_udf(apply, return_type)


def fits_broadcast(df: DataFrame, row_bytes: Column | int = 64) -> bool:
    """Return whether a materialized table is small enough to broadcast to every executor."""
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= MAX_JOIN_SIDE_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a small materialized table to avoid shuffling the other side's texts.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if fits_broadcast(df, row_bytes) else df


def _slice_bounds(column: pa.Array) -> Iterable[tuple[int, int]]:
    is_list = pa.types.is_list(column.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = sizes.cumsum(dtype=np.int64) * (4 if is_list else 1) // SLICE_BYTES
    return pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(column)]
    )


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless it is already configured.

    Spark's default suits narrow rows. With texts, a task would hold several copies of 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))
