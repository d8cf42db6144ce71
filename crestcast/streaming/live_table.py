"""Base class and append-only storage shared by the streaming tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crestcast.session import default_setting
from crestcast.sources.folders import (
    SUCCESS_MARKER,
    cached,
    glob,
    build_success_marker_writer,
    read_folders,
)
from crestcast.sources.keyed_table import KeyedTable, Partitioning

# Number of batches that only append to a stored table before one compacts it by rewriting partitions.
MAX_PENDING_BATCHES = 15

# Without a watermark, state never expires, so keep it on disk and upload only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """Base class for results stored in ``folder`` and updated incrementally from a stream.

    A restarted query replays its interrupted batch from the checkpoint in the same folder.
    :meth:`apply` is idempotent, so a replay neither loses nor duplicates rows.
    """

    reads_batch_once = False
    """Whether :meth:`apply` reads its batch only once. If False, the batch is cached."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before :meth:`apply`; the transformations may be stateful."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on any streaming source, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply if self.reads_batch_once else self._apply_cached)
        )
        with ExitStack() as stack:
            for name, value in _STATE_STORE_SETTINGS.items():
                stack.enter_context(default_setting(self.spark, name, value))
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data, stop the query and return the result."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
        latest_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a keyed table under ``folder``, configured for cheap per-batch upserts."""
        path = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark, path, schema, key, partitioning, latest_by, MAX_PENDING_BATCHES
        )

    def _apply_cached(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.apply(batch, batch_id)


class BatchLog:
    """An append-only table with one folder per batch, so a replay overwrites its earlier output."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of one batch."""
        build_success_marker_writer(df).mode("overwrite").parquet(
            f"{self._path}/batch={batch_id}"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id lower than ``before``."""
        markers = glob(self._spark, self._path, f"batch=*/{SUCCESS_MARKER}")
        batch_ids = [
            int(marker.partition("/")[0].removeprefix("batch=")) for marker in markers
        ]
        folders = [
            f"{self._path}/batch={n}" for n in batch_ids if before is None or n < before
        ]
        return read_folders(self._spark, folders, self._schema)
