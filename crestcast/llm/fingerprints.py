"""Group matching fingerprints across a corpus that has one fingerprint per word.

Shuffling one Spark row per fingerprint would cost several times the size of the text. Instead,
each task pre-aggregates within a block of texts, which leaves at most one record per fingerprint
and block, even for hot keys. It then packs the records of each hash bucket into a single row,
and Spark groups those rows by bucket.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from crestcast.llm.ragged import Ragged, lengths_to_offsets
from crestcast.llm.tasks import Batches, map_slices

BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class FingerprintRecords:
    """Unsigned 64-bit fingerprints, with named integer fields that locate each occurrence."""

    fingerprints: np.ndarray
    fields: dict[str, np.ndarray]


def group_fingerprints(
    texts: DataFrame,
    order: Sequence[str],
    fields: Sequence[str],
    read_block: Callable[[pa.Table], tuple[pa.Table, FingerprintRecords, np.ndarray]],
    settle_bucket: Callable[[FingerprintRecords], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the result rows of ``read_block`` (map side) and ``settle_bucket`` (reduce side).

    ``read_block`` receives about ``block_bytes`` of ``texts``, sorted by the unique key ``order``
    so that a retried task builds the same blocks. It returns result rows, the records to compare
    across blocks, and a hash per record that determines its bucket. The bucket count scales with
    the block count, so each step needs about 25 times ``block_bytes`` of memory at any corpus size.
    Larger blocks pack more records per row and are worth the extra memory on a large corpus.
    """
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_bytes // block_bytes + 1, min(2 * n_partitions, n_bytes >> 16))
    packed_columns = ["settled", "fingerprints", *fields]

    def pack_block(block: pa.Table) -> list[pa.RecordBatch]:
        local_results, records, bucket_hashes = read_block(block)
        payload = _serialize_rows(local_results)
        bucket = zlib.crc32(block["text"][0].as_py() + payload) % n_buckets
        columns = [[bucket], [payload], *[[b""]] * (len(packed_columns) - 1)]
        results_batch = pa.record_batch(columns, ["bucket", *packed_columns])
        return [
            results_batch,
            _pack_records(records, (bucket_hashes >> 32) * n_buckets >> 32),
        ]

    def map_partition(batches: Batches) -> Batches:
        return chain.from_iterable(map(pack_block, _blocks(batches, block_bytes)))

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        records = FingerprintRecords(
            Ragged.from_binary(bucket["fingerprints"], "<u8").values,
            {name: _from_varints(Ragged.from_binary(bucket[name])) for name in fields},
        )
        serialized = Ragged.from_binary(bucket["settled"])
        payloads = serialized.take(np.flatnonzero(serialized.lengths)).split()
        local_results = [
            pa.ipc.open_stream(pa.py_buffer(data)).read_all() for data in payloads
        ]
        return pa.concat_tables([settle_bucket(records), *local_results])

    packed_schema = ", ".join(
        ["bucket long", *[f"{name} binary" for name in packed_columns]]
    )
    packed = map_slices(
        texts.sortWithinPartitions(*order), map_partition, packed_schema
    )
    return packed.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def _blocks(batches: Batches, block_bytes: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= block_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_rows(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _pack_records(records: FingerprintRecords, buckets: np.ndarray) -> pa.RecordBatch:
    # Sorting keys with the index in their low bits is several times faster than a stable argsort.
    sorted_keys = np.sort(buckets.view(np.int64) << 32 | np.arange(len(buckets)))
    buckets = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = np.append(bucket_starts, len(buckets))
    columns = {
        "bucket": buckets[bucket_starts],
        "settled": pa.repeat(b"", len(bucket_starts)),
        "fingerprints": Ragged(records.fingerprints[order], offsets).to_binary(),
    }
    for name, values in records.fields.items():
        columns[name] = _to_varints(Ragged(values[order], offsets)).to_binary()
    return pa.record_batch(columns)


def _to_varints(rows: Ragged) -> Ragged:
    """Delta-encode each row and store the deltas as zigzag varints, 7 bits per byte."""
    deltas = np.diff(rows.values, prepend=0)
    deltas[rows.offsets[:-1]] = rows.values[rows.offsets[:-1]]
    remaining = (deltas << 1 ^ deltas >> 63).view(np.uint64)
    widths = np.ones(len(remaining), np.uint8)
    for n_bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << n_bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = (
            remaining.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_more)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    return Ragged(data, offsets[rows.offsets])


def _from_varints(rows: Ragged) -> np.ndarray:
    last_bytes = np.flatnonzero(rows.values <= 0x7F)
    zigzag = rows.values[last_bytes].astype(np.uint64)
    widths = np.diff(last_bytes, prepend=-1)
    for lookback in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > lookback)
        zigzag[pending] = (
            zigzag[pending] << 7 | rows.values[last_bytes[pending] - lookback] & 0x7F
        )
    deltas = (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    prefix_sums = np.cumulative_sum(deltas, include_initial=True)
    offsets = np.searchsorted(last_bytes, rows.offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
