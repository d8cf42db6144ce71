"""Deduplicate passages across the corpus using Rabin-Karp hashes of sliding word windows.

A word is removed if it is covered by a window that also occurs earlier, either in a document with
a smaller id or at an earlier position in the same document. All windows are evaluated against the
original input, so the first occurrence of a passage is always retained.

Windows are bucketed by one hash and compared within each bucket by a separate 64-bit hash. A bucket
holds about a million windows regardless of corpus size, so the collision probability per window is
less than one in 10**13.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from crestcast.errors import InputError
from crestcast.llm.documents import DOCUMENT_KEY, with_document_key, deduplicate_by_key
from crestcast.llm.fingerprints import (
    BLOCK_BYTES,
    FingerprintRecords,
    group_fingerprints,
)
from crestcast.llm.hashing import (
    OTHER_BASE,
    interval_coverage_mask,
    hash_words,
    rolling_hashes,
    window_starts,
)
from crestcast.llm.joins import join_preserving_partitions
from crestcast.llm.ragged import Ragged
from crestcast.llm.tasks import Batches, map_slices
from crestcast.sources.folders import materialize

_INTERVALS_TYPE = "array<struct<start long, end long>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` for each row.

    ``removed`` lists the maximal removed intervals as zero-based, end-exclusive word indices.
    ``kept_text`` is the remaining words joined by single spaces. A null or empty text has no words,
    and nothing is removed from a text shorter than one window. Long texts are never truncated.
    Rows with the same id and text count as one document and get the same result. Different texts
    that share an id are ordered by hash, and null ids sort last. Other columns are ignored, and
    empty input returns no rows.
    """
    if window_words < 1:
        raise InputError("a window needs at least one word")
    keyed_docs = with_document_key(docs)
    repeats = group_fingerprints(
        deduplicate_by_key(keyed_docs).select(*DOCUMENT_KEY, "text"),
        order=DOCUMENT_KEY,
        fields=[*DOCUMENT_KEY, "start"],
        read_block=partial(_find_repeats_in_block, width=window_words),
        settle_bucket=partial(_find_repeats_in_bucket, width=window_words),
        schema="rank long, variant long, start long, end long",
        block_bytes=block_bytes,
    )
    removals = materialize(_merge_intervals(repeats), "removed-passages")
    joined = join_preserving_partitions(
        keyed_docs.drop("row"),
        removals,
        DOCUMENT_KEY,
        "left",
        64 + 32 * size("removed"),
    )
    removed = coalesce("removed", array().cast(_INTERVALS_TYPE)).alias("removed")
    schema = f"doc_id long, n_words long, n_removed long, removed {_INTERVALS_TYPE}, kept_text string"
    return map_slices(
        joined.select("doc_id", "text", removed), _remove_intervals, schema
    )


def _find_repeats_in_block(
    block: pa.Table, width: int
) -> tuple[pa.Table, FingerprintRecords, np.ndarray]:
    """Return a block's repeated intervals, plus records and bucket hashes for first occurrences.

    Blocks are in corpus order, so every occurrence of a window after the first is a repeat.
    """
    words = hash_words(Ragged.from_binary(block["text"]))
    windows = window_starts(words, width)
    fingerprints = rolling_hashes(words.values, windows.values, width)
    is_repeat = pd.Series(fingerprints).duplicated().to_numpy()
    row_idx = windows.row_numbers()

    def locate_windows(indices: np.ndarray) -> dict[str, np.ndarray]:
        keys = {name: block[name].to_numpy()[row_idx[indices]] for name in DOCUMENT_KEY}
        return keys | {
            "start": windows.values[indices] - words.offsets[row_idx[indices]]
        }

    runs = windows.runs(is_repeat)
    first_idx = np.flatnonzero(~is_repeat)
    repeats = locate_windows(runs.starts)
    repeats["end"] = repeats["start"] + runs.lengths - 1 + width
    bucket_hashes = rolling_hashes(
        words.values, windows.values[first_idx], width, OTHER_BASE
    )
    return (
        pa.table(repeats),
        FingerprintRecords(fingerprints[first_idx], locate_windows(first_idx)),
        bucket_hashes,
    )


def _find_repeats_in_bucket(windows: FingerprintRecords, width: int) -> pa.Table:
    """Group windows by fingerprint and return all but the earliest occurrence in each group."""
    group_ids, _ = pd.factorize(windows.fingerprints)
    shared_idx = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    sort_keys = [
        windows.fields[name][shared_idx] for name in ("start", "variant", "rank")
    ]
    shared_idx = shared_idx[np.lexsort([*sort_keys, group_ids[shared_idx]])]
    repeat_idx = shared_idx[1:][np.diff(group_ids[shared_idx]) == 0]
    repeats = {name: values[repeat_idx] for name, values in windows.fields.items()}
    return pa.table(repeats | {"end": repeats["start"] + width})


def _merge_intervals(repeats: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent intervals in a single shuffle."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    # Intervals come from disjoint runs of fixed-width windows: a later start implies a later end.
    is_first = coalesce(col("start") > lag("end").over(window_spec), lit(True))
    is_last = coalesce(col("end") < lead("start").over(window_spec), lit(True))
    boundaries = repeats.withColumns({"opens": is_first, "closes": is_last}).filter(
        "opens OR closes"
    )
    end = when(col("closes"), col("end")).otherwise(lead("end").over(window_spec))
    merged = boundaries.withColumn("end", end).filter("opens")
    intervals = sort_array(collect_list(struct("start", "end")))
    return merged.groupBy(*DOCUMENT_KEY).agg(intervals.alias("removed"))


def _remove_intervals(batches: Batches) -> Batches:
    for batch in batches:
        parts = pc.ascii_split_whitespace(batch["text"].view(pa.string()))
        part_idx = Ragged(np.arange(len(parts.values)), parts.offsets.to_numpy())
        words = part_idx.where(pc.binary_length(parts.values).to_numpy() > 0)
        intervals = batch["removed"].flatten()
        doc_offsets = np.repeat(
            words.offsets[:-1], batch["removed"].value_lengths().to_numpy()
        )
        starts, ends = (doc_offsets + bound.to_numpy() for bound in intervals.flatten())
        retained_idx = words.where(
            ~interval_coverage_mask(len(words.values), starts, ends)
        )
        offsets = pa.array(retained_idx.offsets, pa.int32())
        retained_words = pa.ListArray.from_arrays(
            offsets, parts.values.take(retained_idx.values)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.lengths,
                "n_removed": words.lengths - retained_idx.lengths,
                "removed": batch["removed"],
                "kept_text": pc.binary_join(retained_words, " "),
            }
        )
