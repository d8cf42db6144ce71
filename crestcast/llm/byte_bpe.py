"""Byte-level BPE implemented as a binary tree reduction over each text.

Encodings form a monoid: two encodings combine into the encoding of their concatenated bytes. Each
text is split in half recursively, at arbitrary byte offsets. The leaves are encoded, and siblings
are joined bottom-up by re-encoding a window around their split point. The window doubles in size
until the tokens outside it are guaranteed not to change.

That guarantee holds once, on each side, the window's outermost token is unchanged or the window
reaches a pre-token or node boundary. A token sequence is the encoding of a pre-token if and only
if every adjacent pair is the encoding of its own bytes: the first merge across a token boundary
would also occur in that pair alone. Pairs inside the window satisfy this invariant, and all other
pairs already did.

Each task reduces the trees of many texts in a batch, one level at a time.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, when

from crestcast.errors import InputError
from crestcast.llm.documents import doc_id, text_bytes
from crestcast.llm.lookup import MAX_CACHED_PIECES, KeyTable, PieceCache
from crestcast.llm.pretokens import character_kinds, mark_pretoken_boundaries
from crestcast.llm.ragged import Ragged, Spans, lengths_to_offsets, concat_ranges
from crestcast.llm.tasks import Batches, map_slices
from crestcast.workers import PerWorker

_INSIDE_TOKEN = -1
_NO_MERGE = np.iinfo(np.int32).max
_INITIAL_WINDOW_RADIUS = 8


def encode_texts(docs: DataFrame, ranks_path: str, leaf_bytes: int = 1024) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, matching tiktoken without special tokens.

    Null or empty text yields no ids. Texts and words are never truncated. Rows are encoded
    independently, including duplicates and rows with a null id. Other columns are ignored, and
    empty input returns no rows.
    """
    if leaf_bytes < 1:
        raise InputError("a leaf needs at least one byte")
    vocab = read_ranks(ranks_path)
    merge_tables = _build_merge_tables(vocab)
    encoder = PerWorker(
        docs.sparkSession, _TreeEncoder, *merge_tables, character_kinds()
    )

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            ids = encoder.get().encode(Ragged.from_binary(batch["text"]), leaf_bytes)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.to_lists()})

    return map_slices(
        docs.select(doc_id(), text_bytes()), encode, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, ranks_path: str, leaf_ids: int = 512) -> DataFrame:
    """Decode each row into ``doc_id``, ``ids`` and ``decoded`` bytes, which may be invalid UTF-8.

    ``decoded`` is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    worker_vocab = PerWorker(encoded.sparkSession, pa.array, read_ranks(ranks_path))

    def decode(batches: Batches) -> Batches:
        vocab = worker_vocab.get()
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            nodes = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
            counts = batch["ids"].value_lengths().to_numpy().astype(np.int64)
            fan_in = leaf_ids
            while (counts != 1).any():
                nodes, counts = _concatenate_tree_level(nodes, counts, fan_in)
                fan_in = 2
            yield batch.append_column("decoded", nodes)

    ids = col("ids").cast("array<int>")
    is_null = ids.isNull().alias("is_null")
    ids_or_empty = coalesce(ids, array()).alias("ids")
    id_lists = encoded.select(doc_id(), is_null, ids_or_empty)
    schema = "doc_id long, is_null boolean, ids array<int>, decoded binary"
    output_cols = [
        when(~col("is_null"), col(name)).alias(name) for name in ("ids", "decoded")
    ]
    return map_slices(id_lists, decode, schema, sized_by="ids").select(
        "doc_id", *output_cols
    )


def read_ranks(path: str) -> list[bytes]:
    """Read a tiktoken rank file and return its tokens ordered by id."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(by_rank) != list(range(len(lines))):
        raise InputError(f"{path} does not number its tokens from 0 without gaps")
    return [by_rank[rank] for rank in range(len(lines))]


def _concatenate_tree_level(
    nodes: pa.Array, counts: np.ndarray, fan_in: int
) -> tuple[pa.Array, np.ndarray]:
    """Build the next level of the decoding trees, with at least one node per text."""
    n_parents = np.maximum(-(-counts // fan_in), 1)
    starts = np.repeat(
        lengths_to_offsets(counts)[:-1], n_parents
    ) + fan_in * concat_ranges(0, n_parents)
    sibling_groups = pa.LargeListArray.from_arrays(np.append(starts, len(nodes)), nodes)
    return pc.binary_join(sibling_groups, b""), n_parents


def _build_merge_tables(
    vocab: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte ids, token lengths and ``(left, right, merged)`` merge rules.

    Every token must be reachable from its bytes through lower-rank merges, as in any BPE-trained
    vocabulary. Each token is then formed by only one pair, so equal-rank merges can be batched.
    """
    ranks = {token: rank for rank, token in enumerate(vocab)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError("the vocabulary lacks a single byte")
    candidate_merges = [
        (left, right, rank)
        for rank, token in enumerate(vocab)
        for split in range(1, len(token))
        if (left := ranks.get(token[:split], -1)) >= 0
        and (right := ranks.get(token[split:], -1)) >= 0
    ]
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    token_bytes = Ragged.from_rows(vocab, "u1")
    merged_ids = np.flatnonzero(token_bytes.lengths > 1)
    encoder = _BatchBpeEncoder(
        byte_ids, np.array(candidate_merges, np.int32).reshape(-1, 3)
    )
    parts = encoder.merge(token_bytes.take(merged_ids), below=merged_ids)
    if (parts.lengths != 2).any():
        raise InputError(
            "the vocabulary holds tokens that merges of lower rank do not lead to"
        )
    merges = np.column_stack([parts.values.reshape(-1, 2), merged_ids.astype(np.int32)])
    return byte_ids, token_bytes.lengths, merges


class _BatchBpeEncoder:
    """Standard BPE, vectorized over a batch of pieces."""

    def __init__(self, byte_ids: np.ndarray, merges: np.ndarray):
        self._byte_ids = byte_ids
        keys = self._keys(merges[:, 0], merges[:, 1])
        self._pairs, self._ranks = KeyTable.of(keys, merges[:, 2], absent=_NO_MERGE)

    def merge(self, pieces: Ragged, below: np.ndarray | None = None) -> Ragged:
        """Encode pieces as token ids. ``below`` sets an optional exclusive rank limit per piece."""
        rank_limits = np.full(len(pieces), _NO_MERGE) if below is None else below
        tokens = self._byte_ids[pieces.values]
        rows = pieces.row_numbers()
        positions = np.arange(len(tokens))
        while len(positions):
            ids = tokens[positions]
            row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
            ranks = self._ranks[self._pairs.find(self._keys(ids, np.roll(ids, -1)))]
            ranks[row_starts - 1] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, row_starts),
                np.diff(row_starts, append=len(ids)),
            )
            is_active = min_ranks < rank_limits[rows]
            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            # When pairs overlap, as in "aaaa", merge every other pair starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_indices, prepend=-2) > 1, merge_indices, 0)
            )
            merge_indices = merge_indices[(merge_indices - run_starts) % 2 == 0]
            tokens[positions[merge_indices]], tokens[positions[merge_indices + 1]] = (
                ranks[merge_indices],
                _INSIDE_TOKEN,
            )
            is_active[merge_indices + 1] = False
            positions = positions[is_active]
            rows = rows[is_active]
        return Ragged(tokens, pieces.offsets).where(tokens != _INSIDE_TOKEN)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.column_stack([left, right]).view(np.uint64)


class _TreeEncoder:
    """BPE encoder that uses tree reduction.

    Each id is stored at the first byte offset of its token, so a join only rewrites its window.
    """

    def __init__(
        self,
        byte_ids: np.ndarray,
        lengths: np.ndarray,
        merges: np.ndarray,
        char_kinds: np.ndarray,
    ):
        encoder = _BatchBpeEncoder(byte_ids, merges)
        self._cache = PieceCache(
            lambda misses: encoder.merge(misses.to_ragged()), MAX_CACHED_PIECES // 2
        )
        self._lengths = lengths
        self._kinds = char_kinds

    def encode(self, texts: Ragged, leaf_bytes: int) -> Ragged:
        is_boundary = mark_pretoken_boundaries(texts, self._kinds)
        pretoken_offsets = np.flatnonzero(is_boundary)
        levels = []
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:]
        while (needs_split := ends - starts > leaf_bytes).any():
            starts = starts[needs_split]
            ends = ends[needs_split]
            splits = (starts + ends) // 2
            # Merges never cross pre-token boundaries, so splits on a boundary need no re-encoding.
            in_pretoken = ~is_boundary[splits]
            next_indices = np.searchsorted(pretoken_offsets, splits)
            lower_bounds = np.maximum(starts, pretoken_offsets[next_indices - 1])
            upper_bounds = np.minimum(ends, pretoken_offsets[next_indices])
            levels.append(
                (
                    lower_bounds[in_pretoken],
                    splits[in_pretoken],
                    upper_bounds[in_pretoken],
                )
            )
            is_boundary[splits] = True
            starts = np.concatenate([starts, splits])
            ends = np.concatenate([splits, ends])

        tokens = np.full(len(is_boundary), _INSIDE_TOKEN, np.int32)
        boundaries = np.flatnonzero(is_boundary)
        tokens[-1] = 0
        leaf_tokens = self._cache.encode(
            Spans(texts.values, boundaries[:-1], boundaries[1:])
        ).values
        tokens[lengths_to_offsets(self._lengths[leaf_tokens])[:-1]] = leaf_tokens
        for level in reversed(levels):
            self._join(texts.values, tokens, *level)
        return Ragged(tokens, texts.offsets).where(tokens[:-1] != _INSIDE_TOKEN)

    def _join(
        self,
        data: np.ndarray,
        tokens: np.ndarray,
        lower_bounds: np.ndarray,
        splits: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> None:
        """Re-encode a window around each split point of one tree level, within the given bounds."""

        def seek_token_start(positions: np.ndarray, direction: int) -> np.ndarray:
            while (in_token := tokens[positions] == _INSIDE_TOKEN).any():
                positions = positions + direction * in_token
            return positions

        radius = _INITIAL_WINDOW_RADIUS
        while len(splits):
            starts = seek_token_start(np.maximum(lower_bounds, splits - radius), -1)
            ends = seek_token_start(np.minimum(upper_bounds, splits + radius), 1)
            ids = self._cache.encode(Spans(data, starts, ends))
            first_unchanged = ids.values[ids.offsets[:-1]] == tokens[starts]
            last_unchanged = (
                ids.values[ids.offsets[1:] - 1]
                == tokens[seek_token_start(ends - 1, -1)]
            )
            stable = (first_unchanged | (starts == lower_bounds)) & (
                last_unchanged | (ends == upper_bounds)
            )

            positions = concat_ranges(starts[stable], (ends - starts)[stable])
            stable_ids = ids.take(np.flatnonzero(stable)).values
            tokens[positions] = _INSIDE_TOKEN
            tokens[positions[lengths_to_offsets(self._lengths[stable_ids])[:-1]]] = (
                stable_ids
            )
            lower_bounds = lower_bounds[~stable]
            splits = splits[~stable]
            upper_bounds = upper_bounds[~stable]
            radius *= 2
