"""Split regions of documents into Voronoi regions by Jaccard distance, keeping all matching pairs.

**Pivots.** Unrelated texts share almost no shingles, so a few sampled documents would be at
distance 1 from nearly everything and fail to partition the data. Instead, the members of a region
are ordered randomly, and each defines one pivot: the set of shingles that first occur in it. These
pivots are disjoint, so a single group-by on shingle gives the exact distance from every member to
every pivot, and few pivots are near any one member.

**Replication windows.** Let ``x`` and ``y`` be a matching pair, with ``x`` at least as close to its
nearest pivot ``p`` as ``y`` is to its nearest pivot ``q``. By the triangle inequality

    d(y, p) <= d(y, x) + d(x, p) <= radius + d(y, q).

So the pair shares a region if each member is replicated to the regions of all pivots that are at
most ``radius`` farther from it than its nearest one.

**The outer region.** For a member that is far from all pivots, that window would include every
pivot. Such members form one additional region. They are still replicated to any region that could
contain a matching document near its pivot.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from crestcast.errors import InputError
from crestcast.llm.fingerprints import (
    BLOCK_BYTES,
    FingerprintRecords,
    group_fingerprints,
)
from crestcast.llm.hashing import BASE, mix64
from crestcast.llm.ragged import Ragged
from crestcast.llm.shingles import JaccardSimilarity
from crestcast.operators.lookups import skew_safe_join
from crestcast.sources.folders import materialize

# Widens every replication window, so rounding errors can add a replica but never drop one.
FLOAT_TOLERANCE = 1e-9

# Similarities to a pivot below this never matter, so a member is near at most 20 pivots.
_MIN_PIVOT_SIMILARITY = 0.05

_COUNT_COLUMNS = ("holder", "team", "member", "region", "size", "pivot", "n")


@dataclass(frozen=True)
class TaskLimits:
    """Memory limits for a single step. These affect cost, never the result.

    A region is compared directly if it has at most ``leaf_documents`` members, where each member
    has a weight of 1, plus 1 for every ``shingles_per_document`` shingles it contains.
    """

    leaf_documents: int = 256
    shingles_per_document: int = 4096
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.leaf_documents < 2:
            raise InputError("a leaf has to hold at least two documents")

    def weight(self) -> Column:
        return 1 + floor(col("size") / self.shingles_per_document)


def compute_pivot_overlaps(
    members: DataFrame, likeness: JaccardSimilarity, limits: TaskLimits
) -> DataFrame:
    """Count the shingles each member shares with each pivot.

    ``members`` has a unique ``member`` ID, its ``region`` and its ``text``. Returns rows
    ``(member, region, size, pivot, n)``, where ``n`` is the overlap and ``pivot`` is the ID of the
    member that defines the pivot. Every member has a row for its own pivot and for each pivot it
    overlaps.
    """
    counts = group_fingerprints(
        members.select("member", "region", "text"),
        order=["member"],
        fields=["holder", "team"],
        read_block=partial(_group_shingles_by_owners, likeness=likeness),
        settle_bucket=_count_shingles_by_pivot,
        schema=", ".join(f"{name} long" for name in _COUNT_COLUMNS),
        block_bytes=limits.block_bytes,
    )
    counts = materialize(counts, "shingle-counts")
    reassignments = counts.filter(col("pivot").isNotNull()).repartition(
        "holder", "team"
    )
    reassigned_counts = (
        reassignments.groupBy("holder", "team", "pivot")
        .agg(F.sum("n").alias("n"))
        .groupBy("holder", "team")
        .agg(
            collect_list(struct("pivot", "n")).alias("ceded"),
            F.sum("n").alias("n_ceded"),
        )
    )
    n_retained = col("n") - coalesce("n_ceded", lit(0))
    retained = array(struct(col("holder").alias("pivot"), n_retained.alias("n")))
    pivot_counts = coalesce(concat("ceded", retained), retained)
    is_own_pivot = col("member") == col("pivot")
    overlaps = (
        counts.filter(col("pivot").isNull())
        .join(reassigned_counts, ["holder", "team"], "left")
        .select("member", "region", "size", inline(pivot_counts))
        .filter(is_own_pivot | (col("n") > 0))
        .groupBy("member", "region", "size", "pivot")
        .agg(F.sum("n").alias("n"))
    )
    return materialize(overlaps, "pivot-overlaps")


def assign_voronoi_regions(
    overlaps: DataFrame, likeness: JaccardSimilarity, limits: TaskLimits
) -> DataFrame:
    """Return one row per member of each new region that could contain a matching pair.

    Columns: ``member``, its ``size``, ``weight`` and ``max_common``, its ``similarity`` to the
    region's pivot (0 in an outer region), ``region``, and that region's ``load``, the sum of its
    weights. ``max_common`` is an upper bound on the shingles shared with any other member: the
    number outside the member's own pivot, plus that pivot's largest overlap with another member.

    A pivot that contains a very common passage is near too many members to partition them well
    (``is_crowded``). Members are therefore assigned to the other pivots first, and only those
    still unassigned fall back to the crowded ones.
    """
    is_own_pivot = col("member") == col("pivot")
    is_near = is_own_pivot | (
        col("n") >= (_min_pivot_similarity(likeness) - FLOAT_TOLERANCE) * col("size")
    )
    overlaps = overlaps.filter(col("size") > 0).withColumn("weight", limits.weight())
    pivot_stats = overlaps.groupBy("pivot").agg(
        F.max(when(is_own_pivot, col("n"))).alias("pivot_size"),
        F.max(when(is_own_pivot, 0).otherwise(col("n"))).alias("most_held"),
        (F.sum(when(is_near, col("weight"))) > limits.leaf_documents).alias(
            "is_crowded"
        ),
    )
    similarity = col("similarity")
    is_crowded = col("is_crowded")
    assignment_threshold = likeness.radius + _min_pivot_similarity(likeness)

    def max_per_member(condition: Column, value: Column = similarity) -> Column:
        return F.max(when(condition, value).otherwise(0)).over(
            Window.partitionBy("member")
        )

    candidates = (
        skew_safe_join(overlaps.filter(is_near), pivot_stats, ["pivot"])
        .withColumn("similarity", expr("n / (size + pivot_size - n)"))
        .select(
            "*",
            max_per_member(~is_crowded).alias("best_free"),
            max_per_member(is_crowded).alias("best_crowded"),
            max_per_member(is_own_pivot, expr("size - pivot_size + most_held")).alias(
                "max_common"
            ),
        )
    )
    is_unassigned = col("best_free") < assignment_threshold
    best_similarity = when(is_crowded, col("best_crowded")).otherwise(col("best_free"))
    home_threshold = greatest(best_similarity, lit(assignment_threshold))
    in_window = (similarity >= home_threshold - likeness.radius - FLOAT_TOLERANCE) & (
        is_unassigned | ~is_crowded
    )
    is_outer = (
        is_own_pivot & is_unassigned & (col("best_crowded") < assignment_threshold)
    )
    assignment_array = array(
        when(
            in_window,
            _region_assignment(
                xxhash64("region", "pivot"), similarity, similarity >= home_threshold
            ),
        ),
        when(is_outer, _region_assignment(xxhash64("region"), lit(0.0), lit(True))),
    )
    assignment_cols = inline(array_compact(assignment_array))
    assignments = materialize(
        candidates.select("member", "size", "weight", "max_common", assignment_cols),
        "cells",
    )
    region_stats = assignments.groupBy("region").agg(
        F.sum("weight").alias("load"),
        (bool_or("is_home") & (count("*") > 1)).alias("has_pairs"),
    )
    members = skew_safe_join(assignments, region_stats.filter("has_pairs"), ["region"])
    return materialize(members.drop("is_home", "has_pairs"), "region-members")


def _min_pivot_similarity(likeness: JaccardSimilarity) -> float:
    return min(_MIN_PIVOT_SIMILARITY, likeness.min_percent / 200)


def _region_assignment(region: Column, similarity: Column, is_home: Column) -> Column:
    assignment = struct(region, similarity, is_home)
    return assignment.cast("struct<region long, similarity double, is_home boolean>")


def _group_shingles_by_owners(
    block: pa.Table, likeness: JaccardSimilarity
) -> tuple[pa.Table, FingerprintRecords, np.ndarray]:
    """Emit each distinct shingle in a block once, tagged with the group of members containing it.

    A group is identified by its first owner (``holder``) and a group ID (``team``), which is 0 for
    a single member. The returned table counts the shingles for each member and group.
    """
    shingle_sets = likeness.shingle_sets(Ragged.from_binary(block["text"]))
    members = block["member"].to_numpy()
    regions = block["region"].to_numpy()
    rows = shingle_sets.row_numbers()
    fingerprints = mix64(shingle_sets.values + mix64(regions)[rows])
    priorities = _random_priorities(members)[rows]
    shingle_ids, first_indices = _find_first_owners(fingerprints, priorities)

    shared_indices = np.flatnonzero(np.bincount(shingle_ids)[shingle_ids] > 1)
    signatures = np.zeros(len(first_indices), np.uint64)
    np.add.at(signatures, shingle_ids[shared_indices], priorities[shared_indices])
    group_ids = np.zeros(len(rows), np.int64)
    group_ids[shared_indices] = (
        pd.factorize(signatures[shingle_ids[shared_indices]])[0] + 1
    )
    _, membership_indices, n_shared = np.unique(
        group_ids[shared_indices] * len(shingle_sets) + rows[shared_indices],
        return_index=True,
        return_counts=True,
    )
    membership_indices = shared_indices[membership_indices]
    singleton_rows = np.arange(len(shingle_sets))
    member_rows = np.concatenate([singleton_rows, rows[membership_indices]])
    member_counts = _counts(
        holder=members[
            np.concatenate(
                [singleton_rows, rows[first_indices[shingle_ids[membership_indices]]]]
            )
        ],
        team=np.concatenate(
            [np.zeros_like(singleton_rows), group_ids[membership_indices]]
        ),
        member=members[member_rows],
        region=regions[member_rows],
        size=shingle_sets.lengths[member_rows],
        n=np.concatenate(
            [
                shingle_sets.lengths
                - np.bincount(rows[shared_indices], minlength=len(shingle_sets)),
                n_shared,
            ]
        ),
    )
    output_indices = np.sort(first_indices)
    fields = {
        "holder": members[rows[output_indices]],
        "team": group_ids[output_indices],
    }
    return (
        member_counts,
        FingerprintRecords(fingerprints[output_indices], fields),
        fingerprints[output_indices],
    )


def _count_shingles_by_pivot(records: FingerprintRecords) -> pa.Table:
    """Count the shingles reassigned from each owner group to each earlier member's pivot."""
    owners = records.fields["holder"]
    group_ids = records.fields["team"]
    shingle_ids, first_indices = _find_first_owners(
        records.fingerprints, _random_priorities(owners)
    )
    pivots = owners[first_indices][shingle_ids]
    reassigned = np.flatnonzero(pivots != owners)
    reassignments = pa.table(
        {
            "holder": owners[reassigned],
            "team": group_ids[reassigned],
            "pivot": pivots[reassigned],
        }
    )
    counts = reassignments.group_by(
        reassignments.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return _counts(
        n=counts["count_all"],
        **{name: counts[name] for name in reassignments.column_names},
    )


def _random_priorities(members: np.ndarray) -> np.ndarray:
    """Hash member IDs into pseudorandom priorities.

    In ID order, a long series of revisions would yield only tiny pivots.
    """
    return mix64(members.view(np.uint64) + BASE)


def _find_first_owners(
    fingerprints: np.ndarray, priorities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the fingerprints and find the record with the smallest priority value for each."""
    shingle_ids, unique_fingerprints = pd.factorize(fingerprints)
    min_priorities = np.full(
        len(unique_fingerprints), np.iinfo(np.uint64).max, np.uint64
    )
    np.minimum.at(min_priorities, shingle_ids, priorities)
    min_indices = np.flatnonzero(priorities == min_priorities[shingle_ids])
    first_indices = np.empty(len(unique_fingerprints), np.int64)
    first_indices[shingle_ids[min_indices]] = min_indices
    return shingle_ids, first_indices


def _counts(**columns: np.ndarray) -> pa.Table:
    null_column = pa.nulls(len(columns["n"]), pa.int64())
    return pa.table({name: columns.get(name, null_column) for name in _COUNT_COLUMNS})
