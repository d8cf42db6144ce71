"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece longer than ``1 / (k + 1)`` and at most ``1 / k`` of the capacity is in size class ``k``,
and a sequence of that class holds exactly ``k`` pieces. Placement is independent of other lengths,
so each task packs its own documents with one open sequence per class and no shuffle.

Packing whole documents could leave up to half of a sequence empty. If a document would need too
much padding, a piece that fills the next smaller slot is split off and the process repeats on the
remainder. Remainders shrink as in an Egyptian fraction expansion, so few splits are needed.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crestcast.errors import InputError
from crestcast.llm.documents import doc_id, text_bytes
from crestcast.llm.ragged import Ragged
from crestcast.llm.tasks import Batches, map_slices
from crestcast.llm.tokenizing import make_document_encoder

_SEQUENCE_SCHEMA = (
    "sequence_id long, size_class long, n_tokens long, ids binary, pieces "
    "array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. ``max_waste`` caps a document's padding as a fraction of its token count.

    The last of the ``n_classes`` size classes holds all smaller pieces. It is filled in arrival
    order and splits pieces at sequence boundaries, so it needs no padding.
    """

    capacity: int = 4096
    n_classes: int = 32
    max_waste: float = 0.02
    pad_id: int = 0

    def __post_init__(self):
        if not 1 <= self.n_classes <= self.capacity or self.max_waste < 0:
            raise InputError(f"{self} is out of range")

    def size_class(self, length: int) -> int:
        return min(self.capacity // length, self.n_classes)

    def cut(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Split a document into pieces, yielding the start offset and length of each."""
        start = 0
        while length := min(n_tokens - start, self.capacity):
            pieces_per_sequence = self.size_class(length)
            padding = self.capacity // pieces_per_sequence - length
            if (
                pieces_per_sequence < self.n_classes
                and padding > self.max_waste * n_tokens
            ):
                length = self.capacity // (pieces_per_sequence + 1)
            yield start, length
            start += length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The columns are ``sequence_id``, ``size_class``, ``n_tokens``, ``ids`` and ``pieces``. ``ids``
    holds little-endian uint32 values, padded to the capacity unless ``n_tokens`` is a power of two.
    ``sequence_id`` is the partition id times 2**32 plus a counter, so identical partitions produce
    identical sequences.

    ``end_id`` is appended to every text, so a null or empty text yields only that token. Long texts
    span as many sequences as needed, and equal-length pieces are packed in arrival order. Every row
    is packed, including duplicates and rows with a null id. Other columns are ignored, and empty
    input returns no sequences.
    """
    encoder = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Batches) -> Batches:
        bins = _Bins(config, first_id=TaskContext.get().partitionId() << 32)
        for batch in batches:
            encoded_docs = encoder(Ragged.from_binary(batch["text"])).split()
            for document_id, ids in zip(batch["doc_id"].to_pylist(), encoded_docs):
                for start, length in config.cut(len(ids)):
                    bins.add(
                        _Piece(
                            document_id,
                            start,
                            len(ids),
                            ids[start : start + length].copy(),
                        )
                    )
            yield pa.RecordBatch.from_pylist(bins.take_closed(), schema)
        bins.close_all()
        yield pa.RecordBatch.from_pylist(bins.take_closed(), schema)

    return map_slices(
        docs.select(doc_id(), text_bytes()), pack_partition, _SEQUENCE_SCHEMA
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its slice of ``ids`` and their checksum."""
    ids = col("ids").substr(4 * col("offset") + 1, 4 * col("length"))
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class _Bins:
    """Per-task packing state, with one open sequence per size class."""

    def __init__(self, config: PackingConfig, first_id: int):
        self._packing = config
        self._next_id = first_id
        self._open: dict[int, list[_Piece]] = defaultdict(list)
        self._room_in_last = config.capacity
        self._closed: list[dict] = []

    def add(self, piece: _Piece) -> None:
        size_class = self._packing.size_class(len(piece.ids))
        if size_class == self._packing.n_classes:
            self._add_to_last(piece)
            return
        self._open[size_class].append(piece)
        if len(self._open[size_class]) == size_class:
            self._close(size_class)

    def close_all(self) -> None:
        """Flush pending pieces via the last class, so a task leaves at most one partial sequence."""
        for size_class in range(1, self._packing.n_classes):
            for piece in self._open.pop(size_class, []):
                self._add_to_last(piece)
        if self._open:
            self._close(self._packing.n_classes)

    def take_closed(self) -> list[dict]:
        closed, self._closed = self._closed, []
        return closed

    def _add_to_last(self, piece: _Piece) -> None:
        while length := min(len(piece.ids), self._room_in_last):
            self._open[self._packing.n_classes].append(
                piece._replace(ids=piece.ids[:length])
            )
            piece = piece._replace(start=piece.start + length, ids=piece.ids[length:])
            self._room_in_last -= length
            if not self._room_in_last:
                self._close(self._packing.n_classes)
                self._room_in_last = self._packing.capacity

    def _close(self, size_class: int) -> None:
        pieces = self._open.pop(size_class)
        metadata = []
        n_tokens = 0
        ids = np.full(self._packing.capacity, self._packing.pad_id, "<u4")
        for piece in pieces:
            metadata.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
            )
            ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
            n_tokens += len(piece.ids)
        self._closed.append(
            {
                "sequence_id": self._next_id,
                "size_class": size_class,
                "n_tokens": n_tokens,
                "ids": (ids[:n_tokens] if n_tokens.bit_count() == 1 else ids).tobytes(),
                "pieces": metadata,
            }
        )
        self._next_id += 1
