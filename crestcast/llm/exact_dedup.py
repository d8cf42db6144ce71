"""Exact deduplication using content-defined chunking.

Texts are normalised by collapsing each run of ASCII whitespace to one space, then represented by
a manifest: the ordered list of their chunk ids, stored in the ``recipe`` column. A chunk's id is
its digest. Chunks that share a digest are compared byte by byte to detect hash collisions, so
equal manifests guarantee equal texts.

Documents are never shuffled. Grouping uses the manifests, which are about 2% of the text size,
and only repeated chunks are shuffled, at most once per task.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
)

from crestcast.errors import InputError
from crestcast.llm.documents import DOCUMENT_KEY, with_document_key, exclude_documents
from crestcast.llm.hashing import BASE, OTHER_BASE, is_whitespace
from crestcast.llm.joins import join_preserving_partitions
from crestcast.llm.ragged import Ragged, Spans
from crestcast.llm.tasks import Batches, fits_broadcast, map_slices
from crestcast.operators.lookups import skew_safe_join
from crestcast.sources.folders import materialize
from crestcast.workers import PerWorker

_ROLLING_WINDOW_BYTES = 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and digest settings. These affect performance but never the duplicate groups.

    A chunk ends where the rolling hash of its last 16 bytes falls below a threshold, about once
    every ``spacing`` bytes, subject to the ``min_bytes`` and ``max_bytes`` limits.
    """

    min_bytes: int = 512
    spacing: int = 1024
    max_bytes: int = 8192
    digest_bytes: int = 12

    def __post_init__(self):
        if (
            not _ROLLING_WINDOW_BYTES <= self.min_bytes <= self.max_bytes
            or self.digest_bytes < 1
        ):
            raise InputError(f"{self} cannot cut texts")

    def cut(self, texts: Ragged) -> Spans:
        """Split texts into chunks, preserving order. Empty texts produce no chunks."""
        words = np.ndarray(
            max(len(texts.values) - 7, 0), "<u8", texts.values, strides=1
        )
        rolling_hashes = words[:-8] * BASE + words[8:] * OTHER_BASE
        candidates = (
            np.flatnonzero(rolling_hashes < (1 << 64) // self.spacing)
            + _ROLLING_WINDOW_BYTES
        ).tolist()
        candidates.append(len(texts.values) + self.min_bytes)
        boundaries = [0]
        for end in texts.offsets.tolist():
            while (start := boundaries[-1]) < end:
                next_candidate = candidates[
                    bisect_left(candidates, start + self.min_bytes)
                ]
                boundaries.append(min(next_candidate, start + self.max_bytes, end))
        return Spans(
            texts.values,
            np.array(boundaries[:-1], np.int64),
            np.array(boundaries[1:], np.int64),
        )

    def digest(self, chunk: bytes) -> bytes:
        return hashlib.sha256(chunk).digest()[: self.digest_bytes]


def group_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Each duplicate group keeps the document with the smallest id, and ``group_size`` is its row
    count. ``text_sha256`` is the digest of the normalised text. Null text is treated as empty, and
    texts are compared in full regardless of length. Rows with the same id and text are one
    document and get the same result; other ties are broken by a text hash. A row with a null id is
    kept only if all ids in its group are null. Other columns are ignored, and empty input returns
    no rows.
    """
    return _groups(with_document_key(docs), chunking).drop(*DOCUMENT_KEY)


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`group_exact_duplicates` group, preserving all columns."""
    keyed_docs = with_document_key(docs)
    return exclude_documents(
        keyed_docs, _groups(keyed_docs, chunking).filter(~col("kept"))
    )


def _groups(keyed_docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    manifests = _build_verified_manifests(
        keyed_docs.select(*DOCUMENT_KEY, "doc_id", "text"), chunking
    )
    groups = manifests.groupBy("recipe").agg(
        F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first"),
        count("*").alias("group_size"),
    )
    # Materializing both sides lets adaptive query execution split skewed join partitions.
    duplicate_groups = materialize(
        groups.filter(col("group_size") > 1), "copied-recipes"
    )
    canonical = coalesce("first", struct(*DOCUMENT_KEY, "doc_id"))
    return manifests.join(duplicate_groups, "recipe", "left").select(
        *DOCUMENT_KEY,
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (
            (canonical["rank"] == col("rank"))
            & (canonical["variant"] == col("variant"))
        ).alias("kept"),
        lower(F.hex("text_digest")).alias("text_sha256"),
    )


def _build_verified_manifests(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Build manifests, resolving hash collisions so that only identical chunks share an id."""
    manifests = _build_chunk_manifests(texts, chunking, {})
    chunks = _find_shared_chunks(texts, manifests, chunking)
    chunks_by_digest = chunks.groupBy("digest").agg(
        sort_array(collect_set("chunk")).alias("chunks")
    )
    indexed_chunks = chunks_by_digest.select(
        "digest", posexplode("chunks").alias("number", "chunk")
    )
    collisions = materialize(
        indexed_chunks.filter(col("number") > 0), "clashing-chunks"
    )
    if collisions.isEmpty():
        return manifests
    if not fits_broadcast(collisions, length("chunk") + 128):
        return _build_verified_manifests(
            texts, replace(chunking, digest_bytes=2 * chunking.digest_bytes)
        )
    id_overrides = {
        bytes(row.chunk): bytes(row.digest) + row.number.to_bytes(4)
        for row in collisions.collect()
    }
    return _build_chunk_manifests(texts, chunking, id_overrides)


def _build_chunk_manifests(
    texts: DataFrame, chunking: ChunkingConfig, id_overrides: Mapping[bytes, bytes]
) -> DataFrame:
    worker_overrides = PerWorker(texts.sparkSession, dict, id_overrides)

    def build_manifests(batches: Batches) -> Batches:
        overrides = worker_overrides.get()
        for batch in batches:
            normalized = _normalize_whitespace(Ragged.from_binary(batch["text"]))
            chunks = chunking.cut(normalized)
            chunk_ids = [
                overrides.get(chunk) or chunking.digest(chunk)
                for chunk in chunks.to_bytes()
            ]
            bounds = np.searchsorted(chunks.starts, normalized.offsets).tolist()
            manifests = pa.array(
                [chunk_ids[start:end] for start, end in pairwise(bounds)],
                pa.list_(pa.binary()),
            )
            digests = pa.array(
                [hashlib.sha256(text).digest() for text in normalized.split()]
            )
            keys = batch.drop_columns("text")
            yield keys.append_column("recipe", manifests).append_column(
                "text_digest", digests
            )

    schema = (
        "rank long, variant long, doc_id long, recipe array<binary>, text_digest binary"
    )
    return materialize(map_slices(texts, build_manifests, schema), "recipes")


def _find_shared_chunks(
    texts: DataFrame, manifests: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return the chunk bytes for each repeated digest. A digest that occurs once cannot collide."""
    chunk_refs = manifests.select(
        *DOCUMENT_KEY, posexplode("recipe").alias("number", "digest")
    )
    shared_digests = (
        chunk_refs.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    shared_refs = skew_safe_join(chunk_refs, shared_digests, ["digest"]).groupBy(
        *DOCUMENT_KEY
    )
    shared_refs = materialize(
        shared_refs.agg(collect_set("number").alias("numbers")), "shared-chunks"
    )
    matched_docs = join_preserving_partitions(
        texts, shared_refs, DOCUMENT_KEY, row_bytes=64 + 4 * size("numbers")
    )

    def extract_chunks(batches: Batches) -> Batches:
        for batch in batches:
            normalized = _normalize_whitespace(Ragged.from_binary(batch["text"]))
            positions = batch["numbers"]
            spans = chunking.cut(normalized)
            doc_offsets = np.searchsorted(spans.starts, normalized.offsets[:-1])
            chunk_indices = (
                np.repeat(doc_offsets, positions.value_lengths())
                + positions.flatten().to_numpy()
            )
            chunks = list(dict.fromkeys(spans[chunk_indices].to_bytes()))
            columns = {"digest": list(map(chunking.digest, chunks)), "chunk": chunks}
            yield pa.record_batch(
                columns, pa.schema(dict.fromkeys(columns, pa.binary()))
            )

    return map_slices(
        matched_docs.select("text", "numbers"),
        extract_chunks,
        "digest binary, chunk binary",
    )


def _normalize_whitespace(texts: Ragged) -> Ragged:
    is_space = is_whitespace(texts.values)
    follows_space = np.append(False, is_space)
    follows_space[texts.offsets] = False
    is_redundant = is_space & follows_space[:-1]
    offsets = texts.offsets - np.searchsorted(
        np.flatnonzero(is_redundant), texts.offsets
    )
    return Ragged(
        np.maximum(texts.values, is_space.view(np.uint8) * 0x20)[~is_redundant], offsets
    )
