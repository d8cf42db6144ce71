"""Compact token ID storage using a corpus-wide Huffman code and independently decodable blocks.

A store is a folder of three Parquet tables, so it works on any file system that Spark supports,
and an executor failure cannot leave partially written files in it.

``code``
    ``token_id``, its count ``n`` and its code length ``n_bits``. The canonical code is derived
    from the code lengths.
``documents``
    One file per shard, sorted by ``doc_id`` within and across files. Each row has its ``shard``,
    ``start_in_shard`` and ``n_tokens``, the encoded ``payload``, and ``checkpoints``: the bit
    offsets of the tokens at positions 0, 128, 256 and so on.
``shards``
    Each ``shard`` and its ``n_tokens``. It is written last and marks the store as complete.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, xxhash64

from crestcast.errors import InputError
from crestcast.llm.documents import doc_id
from crestcast.llm.huffman import CanonicalCode, EncodedRows, code_lengths
from crestcast.llm.ragged import Ragged, lengths_to_offsets
from crestcast.llm.tasks import Batches, broadcast_if_small, map_slices
from crestcast.sources.folders import (
    glob,
    is_complete,
    resolve_job_folder,
    build_success_marker_writer,
    materialize,
)
from crestcast.workers import PerWorker

BLOCK_IDS = 128
MAX_VOCABULARY = 1 << 20

_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, payload binary"
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, shard int, start_in_shard long"


def write_token_files(
    tokens: DataFrame, folder: str, max_bits: int = 20, shard_bytes: int = 128 << 20
) -> None:
    """Write the ``doc_id`` and ``ids`` from :func:`~crestcast.llm.tokenizing.tokenize` to a store.

    ``folder`` must be new or empty. Null ``ids`` are stored as an empty document, and documents
    are never truncated or deduplicated. Rows with the same ``doc_id`` are ordered by a hash of
    their token IDs, and rows with a null ``doc_id`` sort last. Other columns are ignored, and
    empty input produces a store with no documents.
    """
    spark = tokens.sparkSession
    if glob(spark, folder, "*"):
        raise InputError(f"{folder} is not empty")
    ids = _stage_ids(tokens.select(doc_id(), coalesce("ids", lit(b"")).alias("ids")))
    counts = _count_ids(ids).toArrow().sort_by("token_id")
    lengths = code_lengths(counts["n"].to_numpy(), max_bits)
    code_table = spark.createDataFrame(
        counts.append_column("n_bits", pa.array(lengths))
    )
    code_table.coalesce(1).write.parquet(f"{folder}/code")
    huffman_code = _load_huffman_code(spark, folder)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            encoded = huffman_code.get().encode(
                rows := Ragged.from_binary(batch["ids"], "<u4")
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": rows.lengths,
                    "checkpoints": encoded.checkpoints.to_lists(),
                    "payload": encoded.payloads.to_binary(),
                }
            )

    # Encode before sorting, so the only shuffle moves about one byte per token.
    n_bytes = int(counts["n"].to_numpy() @ lengths) // 8
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_bytes // shard_bytes + 1, min(n_partitions, n_bytes >> 20))
    sort_keys = [
        col("doc_id").asc_nulls_last(),
        xxhash64("payload"),
        "n_tokens",
        "copy",
    ]
    sorted_docs = (
        map_slices(ids, encode, _ENCODED_SCHEMA, sized_by="ids")
        .withColumn("copy", spark_partition_id())
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("copy")
        .withColumn("shard", spark_partition_id())
    )
    documents = map_slices(
        sorted_docs, _with_shard_offsets, _STORED_SCHEMA, sized_by="payload"
    )
    documents.write.parquet(f"{folder}/documents", compression="none")
    stored_docs = spark.read.schema(_STORED_SCHEMA).parquet(f"{folder}/documents")
    shards = stored_docs.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    build_success_marker_writer(shards.repartition(1)).parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and the decoded ``ids`` of each stored document.

    ``start`` is the total token count of all preceding documents. A ``doc_id`` predicate in
    ``where`` is pushed down to the Parquet scan, so other documents are neither read nor decoded.
    """
    if not is_complete(spark, f"{folder}/shards"):
        raise InputError(f"{folder} holds no complete token store")
    huffman_code = _load_huffman_code(spark, folder)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            bit_offsets = batch["checkpoints"]
            checkpoints = Ragged(
                bit_offsets.flatten().to_numpy(),
                lengths_to_offsets(bit_offsets.value_lengths()),
            )
            encoded = EncodedRows(Ragged.from_binary(batch["payload"]), checkpoints)
            ids = huffman_code.get().decode(encoded, batch["n_tokens"].to_numpy())
            metadata = batch.drop_columns(["checkpoints", "payload"])
            yield metadata.append_column("ids", ids.to_binary())

    # This unpartitioned window runs in a single task, but over only one row per file.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards = spark.read.parquet(f"{folder}/shards").select(
        "shard", shard_start.alias("shard_start")
    )
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    documents = (
        spark.read.schema(_STORED_SCHEMA)
        .parquet(f"{folder}/documents")
        .filter(where)
        .join(broadcast_if_small(materialize(shards, "shard-starts"), 32), "shard")
        .select("doc_id", start, "n_tokens", "checkpoints", "payload")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_slices(documents, decode, schema, sized_by="payload")


def _stage_ids(ids: DataFrame) -> DataFrame:
    """Stage token IDs in Parquet, which is cheaper than tokenizing twice to count and encode."""
    path = resolve_job_folder(ids.sparkSession, "token-ids")
    ids.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return ids.sparkSession.read.schema(ids.schema).parquet(path)


def _count_ids(ids: DataFrame) -> DataFrame:
    """Count occurrences of each token ID, returning at most one row per vocabulary entry."""

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(MAX_VOCABULARY, np.int64)
        for batch in batches:
            token_ids = Ragged.from_binary(batch["ids"], "<u4").values
            if token_ids.max(initial=0) >= MAX_VOCABULARY:
                raise InputError(f"token ids must be below {MAX_VOCABULARY}")
            batch_counts = np.bincount(token_ids)
            counts[: len(batch_counts)] += batch_counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_slices(
        ids.select("ids"), count_tokens, "token_id long, n long", sized_by="ids"
    )
    return partial_counts.groupBy("token_id").agg(F.sum("n").alias("n"))


def _load_huffman_code(spark: SparkSession, folder: str) -> PerWorker:
    table = spark.read.parquet(f"{folder}/code").toArrow()
    ids = table["token_id"].to_numpy()
    lengths = table["n_bits"].to_numpy()
    return PerWorker(spark, CanonicalCode, ids, lengths, BLOCK_IDS)


def _with_shard_offsets(batches: Batches) -> Batches:
    batch_offset = 0
    for batch in batches:
        starts = batch_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        yield batch.append_column("start_in_shard", pa.array(starts[:-1]))
        batch_offset = starts[-1]
