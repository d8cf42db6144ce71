"""Count the tokens in each text map-side, using a two-tier cache.

The first tier is a broadcast table of token counts for the corpus's frequent pre-tokens. Misses
fall back to a per-worker cache, and only misses in both tiers reach the tokenizer. Pre-tokens are
never used as shuffle keys: each task tracks the frequent ones in a bounded top-k counter, and the
counters are merged by tree aggregation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from crestcast.llm.documents import doc_id, text_bytes
from crestcast.llm.lookup import (
    MAX_KEY_BYTES,
    KeyTable,
    PieceCache,
    keys_to_pieces,
    pieces_to_keys,
)
from crestcast.llm.ragged import Ragged, Spans
from crestcast.llm.tasks import Batches, map_slices
from crestcast.llm.tokenizing import load_tokenizer
from crestcast.workers import PerWorker

_COUNTER_SCHEMA = "branch long, keys binary, counts binary"
_COUNTERS_PER_MERGE = 16


@dataclass(frozen=True)
class PretokenLengthCache:
    """Pre-token keys and their token counts for a given tokenizer, at 25 bytes per entry."""

    keys: np.ndarray
    lengths: np.ndarray


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    length_cache: PretokenLengthCache | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Counts match the tokenizer library with no added tokens, truncation or padding. A special token
    within a text counts as one token. A null or empty text has zero bytes and tokens, and long
    texts are counted in full. Rows are counted independently, including duplicates and rows with
    a null id. Other columns are ignored, and empty input returns no rows. Pass a ``length_cache``
    built from an earlier corpus with the same tokenizer to skip the first of the two passes.
    """
    length_cache = length_cache or build_pretoken_length_cache(docs, tokenizer_path)
    tokenizer_cls, *tokenizer_args = load_tokenizer(tokenizer_path)

    def init_worker(
        keys: np.ndarray, lengths: np.ndarray, *tokenizer_args: object
    ) -> tuple:
        tokenizer = tokenizer_cls(*tokenizer_args)

        def compute_lengths(pretokens: Spans) -> Ragged:
            return Ragged(
                tokenizer.encode(pretokens).lengths, np.arange(len(pretokens) + 1)
            )

        return (
            tokenizer,
            *KeyTable.of(keys, lengths, absent=0),
            PieceCache(compute_lengths),
        )

    worker_state = PerWorker(
        docs.sparkSession,
        init_worker,
        length_cache.keys,
        length_cache.lengths,
        *tokenizer_args,
    )

    def count_partition(batches: Batches) -> Batches:
        tokenizer, table, cached_lengths, worker_cache = worker_state.get()
        for batch in batches:
            pretokens = tokenizer.cut(texts := Ragged.from_binary(batch["text"]))
            lengths = np.zeros(len(pretokens), np.int64)
            short_idx = np.flatnonzero(pretokens.lengths <= MAX_KEY_BYTES)
            lengths[short_idx] = cached_lengths[
                table.find(pieces_to_keys(pretokens[short_idx]))
            ]
            miss_idx = np.flatnonzero(lengths == 0)
            lengths[miss_idx] = worker_cache.encode(pretokens[miss_idx]).values
            n_tokens = pretokens.by_text(lengths, texts).sums()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": texts.lengths,
                    "n_tokens": n_tokens,
                }
            )

    texts = docs.select(doc_id(), text_bytes())
    return map_slices(
        texts, count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


def build_pretoken_length_cache(
    docs: DataFrame, tokenizer_path: str, size: int = 1 << 16
) -> PretokenLengthCache:
    """Build the first-tier cache from all texts. Its contents affect speed, never token counts."""
    tokenizer_cls, *tokenizer_args = load_tokenizer(tokenizer_path)
    worker_tokenizer = PerWorker(docs.sparkSession, tokenizer_cls, *tokenizer_args)

    def count_pretokens(batches: Batches) -> Batches:
        counter, partition_id = _TopKCounter(size), 0
        for batch in batches:
            pretokens = worker_tokenizer.get().cut(Ragged.from_binary(batch["text"]))
            counter.add(
                pieces_to_keys(pretokens[pretokens.lengths <= MAX_KEY_BYTES]), 1
            )
            partition_id = batch["branch"][0].as_py()
        yield counter.to_row(partition_id // _COUNTERS_PER_MERGE)

    def merge_branch(rows: pa.Table) -> pa.Table:
        parent_branch = rows["branch"][0].as_py() // _COUNTERS_PER_MERGE
        return pa.table(_merge_counters(rows, size).to_row(parent_branch))

    texts = docs.select(spark_partition_id().alias("branch"), text_bytes())
    counters = map_slices(texts, count_pretokens, _COUNTER_SCHEMA)
    n_counters = texts.rdd.getNumPartitions()
    while n_counters > _COUNTERS_PER_MERGE:
        counters = counters.groupBy("branch").applyInArrow(
            merge_branch, _COUNTER_SCHEMA
        )
        n_counters = -(-n_counters // _COUNTERS_PER_MERGE)
    keys, _ = _merge_counters(counters.toArrow(), size).commonest()
    lengths = tokenizer_cls(*tokenizer_args).encode(keys_to_pieces(keys)).lengths
    return PretokenLengthCache(
        keys[lengths < 256], lengths[lengths < 256].astype(np.uint8)
    )


class _TopKCounter:
    """A bounded-memory counter that evicts all but the ``size`` most frequent keys when full."""

    def __init__(self, size: int):
        self._size = size
        self._table = KeyTable(0)
        self._counts = np.zeros(1, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray | int) -> None:
        if not self._table.has_room(len(keys)):
            top_entries = self.commonest()
            self._table = KeyTable(4 * self._size + 2 * len(keys))
            self._counts = np.zeros(len(self._table.keys), np.int64)
            self.add(*top_entries)
        np.add.at(self._counts, self._table.find(keys, add=True), counts)

    def commonest(self) -> tuple[np.ndarray, np.ndarray]:
        top_idx = np.argsort(-self._counts[: self._table.size], kind="stable")[
            : self._size
        ]
        return self._table.keys[top_idx], self._counts[top_idx]

    def to_row(self, branch: int) -> pa.RecordBatch:
        keys, counts = (array.tobytes() for array in self.commonest())
        return pa.record_batch({"branch": [branch], "keys": [keys], "counts": [counts]})


def _merge_counters(rows: pa.Table, size: int) -> _TopKCounter:
    merged = _TopKCounter(size)
    keys = Ragged.from_binary(rows["keys"], "<u8")
    counts = Ragged.from_binary(rows["counts"], "<i8")
    for row_keys, row_counts in zip(keys.split(), counts.split()):
        merged.add(row_keys.reshape(-1, 3), row_counts)
    return merged
