"""Nearest-neighbour search and clustering of series by their peak-hour distributions."""

from functools import partial
from math import ceil

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    explode,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from crestcast.defaults import HOURS_PER_DAY
from crestcast.functions.statistics import hour_counts
from crestcast.operators.pivots import PivotIndex, compute_squared_distances
from crestcast.session import run_concurrently
from crestcast.sources.folders import materialize
from crestcast.workers import PerWorker

# Target number of series per pivot, so comparisons per series do not grow with the series count.
CELL_SIZE = 32

# The pivots are broadcast: 524,288 profiles are 100 MB. Beyond 16 million series the cells grow.
MAX_PIVOTS = 1 << 19

# Approximate number of series on each side of a block that a task compares at a time.
BLOCK_SIZE = 2048

_PROFILES_PER_PARTITION = 100_000


def build_hour_profiles(observations: DataFrame) -> DataFrame:
    """Compute each series' ``n_observations`` and ``profile``, a normalised 24-hour histogram."""
    histograms = observations.groupBy("series_id").agg(
        F.count("*").alias("n_observations"),
        hour_counts(col("peak_hour")).alias("counts"),
    )
    shares = transform("counts", lambda count: count / col("n_observations"))
    return histograms.withColumn("profile", shares).drop("counts")


def find_nearest_series(
    profiles: DataFrame, k: int = 5, epsilon: float = 0.1, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each series by Euclidean distance between profiles.

    Uses a Voronoi-partitioned kNN join (Lu et al., VLDB 2012). Each series is assigned to its
    nearest pivot, and that home cell is searched first. Other cells are probed only if their
    boundary is close enough for them to contain a nearer neighbour. Every distance returned is at
    most ``1 + epsilon`` times the true k-th distance, and an epsilon of 0 makes the search exact.
    """
    profiles = materialize(profiles.select("series_id", "profile"), "profiles")
    # Keep at most k + 1 candidates per distinct profile, since further duplicates would only tie.
    duplicate_rank = row_number().over(
        Window.partitionBy("profile").orderBy("series_id")
    )
    pivot_index = PerWorker(profiles.sparkSession, PivotIndex, _choose_pivots(profiles))
    assigned_profiles = materialize(
        profiles.withColumn("cell", _assign_cell(pivot_index)), "cells"
    )
    candidates = (
        assigned_profiles.withColumn("copy_no", duplicate_rank)
        .where(col("copy_no") <= k + 1)
        .drop("copy_no")
    )

    same_cell_neighbours = materialize(
        _keep_k_nearest(
            _search_cell_blocks(assigned_profiles, candidates, k, block_size), k
        ),
        "neighbours",
    )
    radii = same_cell_neighbours.where(col("place") == k).select(
        "series_id", (col("distance") / (1 + epsilon)).alias("radius")
    )
    probes = (
        assigned_profiles.join(radii, "series_id", "left")
        .fillna({"radius": float("inf")})
        .select(
            "series_id", "profile", _find_candidate_cells(pivot_index, k).alias("cell")
        )
    )
    probes = materialize(probes, "visits").withColumn("cell", explode("cell"))
    cross_cell_neighbours = _search_cell_blocks(probes, candidates, k, block_size)
    return _keep_k_nearest(
        same_cell_neighbours.drop("place").unionByName(cross_cell_neighbours), k
    )


def cluster_profiles(
    profiles: DataFrame, n_segments: int = 8, n_starts: int = 3, seed: int = 42
) -> DataFrame:
    """Cluster profiles with k-means, adding ``segment_no`` and the ``distance`` to the centroid.

    The lowest-cost run is kept. Seeded initialisation depends on partitioning and row order, so
    both are derived from the data alone, and a rerun on any Spark cluster gives the same segments.
    """
    profiles = materialize(profiles, "profiles")
    points = profiles.withColumn("features", array_to_vector("profile"))
    # MLlib fails if k exceeds the number of distinct points.
    k = profiles.select("profile").distinct().limit(n_segments).count()
    if k < 2:
        assignments = points.withColumn("segment_no", lit(0))
    else:
        n_partitions = ceil(profiles.count() / _PROFILES_PER_PARTITION)
        sorted_points = points.repartition(
            n_partitions, "series_id"
        ).sortWithinPartitions("series_id")
        estimators = [
            KMeans(k=k, predictionCol="segment_no", maxIter=50, tol=1e-3, seed=seed + i)
            for i in range(n_starts)
        ]
        models = run_concurrently(
            profiles.sparkSession,
            [partial(kmeans.fit, sorted_points) for kmeans in estimators],
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)

    means = [avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)]
    centroids = assignments.groupBy("segment_no").agg(array(*means).alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "segment_no").select(
        "series_id", "n_observations", "segment_no", distance.alias("distance")
    )


def _choose_pivots(profiles: DataFrame) -> np.ndarray:
    """Sample distinct profiles as pivots, in a deterministic pseudorandom order."""
    n_pivots = min(ceil(profiles.count() / CELL_SIZE), MAX_PIVOTS)
    sampled_profiles = (
        profiles.select("profile")
        .distinct()
        .orderBy(xxhash64("profile"))
        .limit(n_pivots)
    )
    shares = sampled_profiles.toArrow()["profile"].combine_chunks().flatten()
    return shares.to_numpy().reshape(-1, HOURS_PER_DAY)


def _assign_cell(pivot_index: PerWorker) -> Column:
    @pandas_udf("int")
    def find_nearest_pivot(profiles: pd.Series) -> pd.Series:
        return pd.Series(pivot_index.get().homes(np.stack(profiles)))

    return find_nearest_pivot("profile")


def _find_candidate_cells(pivot_index: PerWorker, k: int) -> Column:
    """Return the cells to probe for each series, excluding its home cell.

    Pivots are series too, so they bound the search radius when the home cell has too few series.
    """

    @pandas_udf("array<int>")
    def find_cells_in_radius(
        profiles: pd.Series, home_cells: pd.Series, radii: pd.Series
    ) -> pd.Series:
        points = np.stack(profiles)
        index = pivot_index.get()
        radii = np.minimum(radii.to_numpy(), index.radii_holding(points, k + 1))
        return pd.Series(index.cells_in_reach(points, home_cells.to_numpy(), radii))

    return find_cells_in_radius("profile", "cell", "radius")


def _search_cell_blocks(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Find each query's ``k`` nearest candidates in every block of its cell.

    Large cells are split into blocks on both sides, so work per task is independent of cell size.
    """

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        n_blocks = F.ceil(F.count("*") / block_size).alias(output_col)
        return df.groupBy("cell").agg(n_blocks)

    def assign_blocks(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # Both sides share lineage, so alias the columns to avoid ambiguous self-join references.
        return df.join(broadcast(block_counts), "cell").select(
            *[col(name).alias(name) for name in ("series_id", "profile", "cell")],
            pmod(xxhash64("series_id"), salt_col).alias(salt_col),
            explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col),
        )

    def find_nearest_in_block(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        left = np.stack(query_pdf["profile"])
        right = np.stack(candidate_pdf["profile"])
        n_nearest = min(k + 1, len(right))
        nearest_indices = compute_squared_distances(left, right).argpartition(
            n_nearest - 1, axis=1
        )[:, :n_nearest]
        return pd.DataFrame(
            {
                "series_id": query_pdf["series_id"].to_numpy().repeat(n_nearest),
                "neighbour_id": candidate_pdf["series_id"]
                .to_numpy()[nearest_indices]
                .ravel(),
                "distance": np.linalg.norm(
                    left[:, None] - right[nearest_indices], axis=2
                ).ravel(),
            }
        )

    # One row per cell, so at most MAX_PIVOTS rows are broadcast.
    block_counts = count_blocks(queries, "row").join(
        count_blocks(candidates, "column"), "cell"
    )
    block_key = ("cell", "row", "column")
    return (
        assign_blocks(queries, "row", "column")
        .groupBy(*block_key)
        .cogroup(assign_blocks(candidates, "column", "row").groupBy(*block_key))
        .applyInPandas(
            find_nearest_in_block,
            "series_id bigint, neighbour_id bigint, distance double",
        )
        .where(col("series_id") != col("neighbour_id"))
    )


def _keep_k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("series_id").orderBy("distance", "neighbour_id")
    )
    ranked_pairs = pairs.select(
        "series_id", rank.alias("place"), "neighbour_id", "distance"
    )
    return ranked_pairs.where(col("place") <= k)
