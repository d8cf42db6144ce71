"""Group near-duplicates with an exact similarity self-join in the metric space of shingle sets.

The corpus is partitioned into Voronoi regions whose windows hold the boundary documents (see
:mod:`crestcast.llm.voronoi`). A region that fits in one task is a leaf, and its members are
compared directly. Larger regions are split recursively, using pivots from their own members.

A dense region, such as a huge near-duplicate cluster, is one that splitting fails to shrink. Its
members are first assigned to random leaves, which connects most of them at linear cost. Blocks are
then compared only if they are still unconnected and cannot be pruned by pivot distance. This
prunes members that remain isolated because of their unique shingles. For any others, the last
step costs their count times the region size, and is distributed over leaves of bounded size.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crestcast.llm.components import connected_components
from crestcast.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    deduplicate_by_key,
    exclude_documents,
)
from crestcast.llm.joins import join_preserving_partitions
from crestcast.llm.ragged import Ragged
from crestcast.llm.shingles import JaccardSimilarity
from crestcast.llm.tasks import Batches, broadcast_if_small, map_slices
from crestcast.llm.voronoi import (
    FLOAT_TOLERANCE,
    TaskLimits,
    compute_pivot_overlaps,
    assign_voronoi_regions,
)
from crestcast.operators.lookups import skew_safe_join
from crestcast.sources.folders import materialize

# An oversized region is dense if it retains more than this fraction of its parent's load.
_DENSE_REGION_SHARE = 0.75

# Shingle set sizes within a stratum of a dense region differ by at most this factor.
_SIZE_BUCKET_RATIO = 1.05


def group_near_duplicates(
    docs: DataFrame,
    likeness: JaccardSimilarity = JaccardSimilarity(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. A null
    or empty text has no shingles and forms a singleton. The similarity threshold is inclusive, and
    texts are never truncated. Rows with the same id and text get the same result, while different
    texts with the same id are separate documents. Rows with a null id are matched normally, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns no rows.
    """
    groups = _groups(with_document_key(docs), likeness, limits)
    return groups.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: JaccardSimilarity = JaccardSimilarity(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep one full row with the smallest id from each :func:`group_near_duplicates` group."""
    keyed_docs = with_document_key(docs)
    groups = _groups(keyed_docs, likeness, limits)
    return exclude_documents(
        keyed_docs, groups.filter("first.rank != rank OR first.variant != variant")
    )


def _groups(
    docs: DataFrame, likeness: JaccardSimilarity, limits: TaskLimits
) -> DataFrame:
    """Return each row's key and shingle count, plus its group's ``first`` document key and id."""
    node = (
        when(col("variant") == 0, col("rank")).otherwise(col("variant")).alias("node")
    )
    corpus = deduplicate_by_key(docs).select(
        node.alias("member"),
        node,
        "text",
        lit(0).cast("long").alias("region"),
        lit(float("inf")).alias("load"),
    )
    overlaps = compute_pivot_overlaps(corpus, likeness, limits)
    leaves, dense_regions = (
        reduce(DataFrame.union, levels)
        for levels in zip(*_split_regions(corpus, overlaps, likeness, limits))
    )
    if dense_regions.isEmpty():
        roots = connected_components(_join_leaves(leaves, likeness))
    else:
        leaves = leaves.union(_assign_random_leaves(dense_regions, limits))
        roots = connected_components(_join_leaves(leaves, likeness))
        edges = _join_leaves(
            _pair_unconnected_blocks(dense_regions, roots, likeness, limits), likeness
        )
        roots = connected_components(roots.union(edges))

    sizes = overlaps.filter("member = pivot").selectExpr(
        "member AS node", "size AS n_shingles"
    )
    document = struct(*DOCUMENT_KEY, "doc_id")
    labelled = (
        docs.select(*DOCUMENT_KEY, "doc_id", node)
        .join(sizes, "node")
        .join(roots, "node", "left")
    )
    labelled = materialize(
        labelled.withColumn("root", coalesce("root", "node")), "roots"
    )
    groups = labelled.groupBy("root").agg(
        F.min(document).alias("first"), count("*").alias("n")
    )
    grouped = skew_safe_join(
        labelled, groups.filter("n > 1").drop("n"), ["root"], "left"
    )
    return grouped.withColumn("first", coalesce("first", document))


def _split_regions(
    members: DataFrame,
    overlaps: DataFrame,
    likeness: JaccardSimilarity,
    limits: TaskLimits,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Recursively split regions level by level, yielding each level's leaves and dense regions."""
    assignments = assign_voronoi_regions(overlaps, likeness, limits)
    texts = members.select("member", "node", "text", col("load").alias("parent_load"))
    assigned = join_preserving_partitions(texts, assignments, ["member"])
    # Materialize the new ids before anything reads them, so a task retry cannot change them.
    assigned = assigned.withColumn("member", monotonically_increasing_id())
    assigned = materialize(assigned, "regions-with-texts")
    is_leaf = col("load") <= limits.leaf_documents
    has_shrunk = col("load") <= _DENSE_REGION_SHARE * col("parent_load")
    leaves = assigned.filter(is_leaf).select(
        col("region").alias("leaf"), "node", "text"
    )
    yield leaves, assigned.filter(~is_leaf & ~has_shrunk)
    if not (large := assigned.filter(~is_leaf & has_shrunk)).isEmpty():
        yield from _split_regions(
            large, compute_pivot_overlaps(large, likeness, limits), likeness, limits
        )


def _assign_random_leaves(dense_regions: DataFrame, limits: TaskLimits) -> DataFrame:
    """Hash each dense region into leaves with two salts, so each set of leaves bridges the other."""
    n_leaves = ceil(col("load") / limits.leaf_documents)
    leaf_ids = [
        xxhash64("region", lit(salt), pmod(xxhash64("node", lit(salt)), n_leaves))
        for salt in range(2)
    ]
    return dense_regions.select(explode(array(*leaf_ids)).alias("leaf"), "node", "text")


def _pair_unconnected_blocks(
    dense_regions: DataFrame,
    roots: DataFrame,
    likeness: JaccardSimilarity,
    limits: TaskLimits,
) -> DataFrame:
    """Build a leaf for each pair of blocks in a dense region that could still yield a new edge.

    Members are stratified by distance ring around the pivot, size and current component. Components
    too small to fill a block share strata with a null component key (``camp``). By the triangle
    inequality, an edge can only connect the same or adjacent rings. A member that shares at most
    ``max_common`` shingles can only match a document with at most ``max_partner`` shingles.
    """
    block_load = limits.leaf_documents / 2
    percent = likeness.min_percent
    members = dense_regions.drop("text", "load").join(roots, "node", "left")
    members = materialize(
        members.withColumn("root", coalesce("root", "node")), "crowd-members"
    )
    loads = members.groupBy("region", "root").agg(F.sum("weight").alias("load"))
    large_components = loads.filter(col("load") >= block_load).selectExpr(
        "region", "root", "root AS camp"
    )
    stratum = struct(
        floor(col("similarity") / (likeness.radius + FLOAT_TOLERANCE)).alias("ring"),
        floor(log(_SIZE_BUCKET_RATIO, "size")).alias("size_class"),
        "camp",
    )
    max_match_size = expr(
        f"max_common * (100 + {percent}) DIV {percent} - size AS max_partner"
    )
    members = skew_safe_join(
        members, large_components, ["region", "root"], "left"
    ).select(
        "region", "node", "size", "weight", max_match_size, stratum.alias("stratum")
    )
    members = materialize(members, "crowd-members")
    strata = members.groupBy("region", "stratum").agg(
        least(ceil(F.sum("weight") / block_load), count("*")).alias("n_blocks"),
        F.min("size").alias("least_offered"),
        F.max("max_partner").alias("most_wanted"),
    )
    strata = materialize(strata, "strata")
    other_strata = strata.toDF(
        "region", "other", "n_other_blocks", "other_least", "other_wanted"
    )
    candidate_pairs = strata.join(other_strata, "region").filter(
        "abs(stratum.ring - other.ring) <= 1 AND (stratum.camp = other.camp) IS NOT TRUE "
        "AND least_offered <= other_wanted AND other_least <= most_wanted"
    )

    def hash_block(stratum_col: str, block_index: Column) -> Column:
        return xxhash64("region", col(stratum_col).cast("string"), block_index)

    block_id = hash_block("stratum", pmod(xxhash64("node"), col("n_blocks")))
    other_block_id = hash_block("other", col("other_block"))
    return (
        dense_regions.select("region", "node", "text")
        .join(members, ["region", "node"])
        .join(
            broadcast_if_small(materialize(candidate_pairs, "meetings"), 192),
            ["region", "stratum"],
        )
        .filter("size <= other_wanted AND other_least <= max_partner")
        .withColumn("other_block", explode(sequence(lit(0), col("n_other_blocks") - 1)))
        .select(
            xxhash64(sort_array(array(block_id, other_block_id))).alias("leaf"),
            "node",
            "text",
        )
    )


def _join_leaves(leaves: DataFrame, likeness: JaccardSimilarity) -> DataFrame:
    """Compare each leaf's members and link each to the smallest node in its local component.

    This emits fewer edges than the leaf has members, with the same connectivity as all its matches.
    """

    def find_edges(batches: Batches) -> Batches:
        for table in _rebatch_by_leaf(batches):
            sets = likeness.shingle_sets(Ragged.from_binary(table["text"]))
            nodes = table["node"].to_numpy()
            root_indices = np.arange(len(table))
            boundaries = np.flatnonzero(np.diff(table["leaf"].to_numpy())) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(table)]):
                root_indices[start:end] = start + likeness.first_linked(
                    sets.take(np.arange(start, end))
                )
            is_child = nodes[root_indices] != nodes
            yield pa.record_batch(
                {"node": nodes[is_child], "root": nodes[root_indices][is_child]}
            )

    sorted_leaves = leaves.repartition("leaf").sortWithinPartitions("leaf", "node")
    return map_slices(sorted_leaves, find_edges, "node long, root long")


def _rebatch_by_leaf(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by leaf so that no leaf is split across tables."""
    buffer = []
    for batch in batches:
        leaves = batch["leaf"].to_numpy()
        if last_leaf_start := int(np.searchsorted(leaves, leaves[-1])):
            buffer.append(batch[:last_leaf_start])
        if buffer and buffer[-1]["leaf"][-1].as_py() != leaves[-1]:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch[last_leaf_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
