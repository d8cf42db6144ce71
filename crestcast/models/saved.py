"""Load and evaluate an externally trained boosted ensemble stored as a table of leaves."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    find_in_set,
    forall,
    lit,
    nanvl,
    struct,
    transform,
    when,
)

from crestcast.errors import ModelError
from crestcast.models.forest import Forest, ForestBuilder, Split, softmax
from crestcast.models.scoring import feature_matrix
from crestcast.operators.features import FEATURES
from crestcast.workers import MAX_BYTES, PerWorker

# Memory used per leaf in the built forest, and per split condition during loading. A model with
# 3,000 boosting rounds x 24 hours x 27 leaves fits the limit at up to ten conditions per leaf.
_LEAF_BYTES = 66
_SPLIT_BYTES = 13

# Leaf scores are stored in thousandths, so sums and ties are free of floating-point error.
_SCORE_UNIT = 1000


@dataclass(frozen=True)
class SavedModel:
    """One tree per boosting round and hour. Probabilities are the softmax of the summed scores."""

    hours: np.ndarray
    forest: Forest
    tree_rounds: np.ndarray
    tree_hours: np.ndarray
    causal = False

    def trees_testing(self, feature_index: int) -> np.ndarray:
        """Return the indices of the trees that split on the given feature."""
        uses_feature = np.zeros(len(self.tree_hours), bool)
        for nodes, trees in self.forest.levels():
            uses_feature[trees[self.forest.features[nodes] == feature_index]] = True
        return np.flatnonzero(uses_feature)

    def scores(
        self, features: np.ndarray, trees: np.ndarray | None = None
    ) -> np.ndarray:
        """Return (days, hours) leaf scores summed over ``trees``, or over all trees by default."""
        trees = np.arange(len(self.tree_hours)) if trees is None else trees
        trees = trees[np.argsort(self.tree_hours[trees])]
        hours, offsets = np.unique(self.tree_hours[trees], return_index=True)
        scores = np.zeros((len(features), len(self.hours)))
        columns = self.hours.searchsorted(hours)
        for row_slice, leaves in self.forest.leaves(features, trees):
            scores[row_slice, columns] = np.add.reduceat(
                self.forest.values.take(leaves), offsets
            ).T
        return scores

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probabilities, with shape (days, hours)."""
        return softmax(self.scores(features) / _SCORE_UNIT)

    def staged_probabilities(
        self, features: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each boosting round and its probabilities, evaluating each tree only once."""
        scores = 0
        for boost_round in np.unique(self.tree_rounds).tolist():
            scores = scores + self.scores(
                features, np.flatnonzero(self.tree_rounds == boost_round)
            )
            yield boost_round, softmax(scores / _SCORE_UNIT)

    def staged_odds(self, features: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the staged probabilities, transposed to (hours, days)."""
        for boost_round, probabilities in self.staged_probabilities(features):
            yield boost_round, np.ascontiguousarray(probabilities.T)


def load_saved_model(leaves_df: DataFrame) -> SavedModel:
    """Load a model from a leaf table, validating that it is non-empty and small enough for a task.

    A leaf with an incomplete split condition or an unknown feature is unreachable and contributes
    0. Leaves of the same round and hour with conflicting paths all still count, and are placed in
    as many trees as needed.
    """
    n_leaves, n_conditions = leaves_df.agg(
        count("*"), F.sum(array_size("path_tests"))
    ).first()
    if not n_leaves:
        raise ModelError("the saved model needs leaves, but has 0")
    if (
        n_bytes := max(_LEAF_BYTES * n_leaves, _SPLIT_BYTES * n_conditions)
    ) > MAX_BYTES:
        raise ModelError(
            f"the saved model takes {n_bytes} bytes, and may take {MAX_BYTES}"
        )

    builder = ForestBuilder()
    trees_by_key = defaultdict(list)
    tree_keys = []
    for batch in _compact_leaves(leaves_df).toArrow().to_batches(max_chunksize=4096):
        for boost_round, hour, score, conditions in zip(*batch.to_pydict().values()):
            path = [
                (Split(c["column"], c["threshold"], c["null_up"]), c["up"])
                for c in conditions
            ]
            if not any(
                builder.add_leaf(tree, path, score)
                for tree in trees_by_key[boost_round, hour]
            ):
                trees_by_key[boost_round, hour].append(tree := builder.new_tree())
                builder.add_leaf(tree, path, score)
                tree_keys.append((boost_round, hour))
    tree_rounds, tree_hours = np.array(tree_keys, np.int32).T
    return SavedModel(np.unique(tree_hours), builder.build(), tree_rounds, tree_hours)


def compute_feature_ablation(model: SavedModel, features_df: DataFrame) -> DataFrame:
    """Compute accuracy and count changed predictions with each feature set to null in turn.

    The ``(none)`` row is the baseline. Only trees that split on the ablated feature are rescored.
    """
    trees_by_feature = [
        model.trees_testing(feature_index) for feature_index in range(len(FEATURES))
    ]
    broadcast_state = PerWorker.holding(
        features_df.sparkSession, (model, trees_by_feature)
    )

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, trees_by_feature = broadcast_state.get()
        for batch in batches:
            matrix, labels = feature_matrix(batch), batch["peak_hour"].to_numpy()
            scores = model.scores(matrix)
            baseline = model.hours[scores.argmax(axis=1)]
            predictions = {"(none)": baseline}
            for feature_index, trees in enumerate(trees_by_feature):
                ablated = np.where(
                    np.arange(len(FEATURES)) == feature_index, np.nan, matrix
                )
                ablated_scores = (
                    scores - model.scores(matrix, trees) + model.scores(ablated, trees)
                )
                predictions[FEATURES[feature_index]] = model.hours[
                    ablated_scores.argmax(axis=1)
                ]
            rows = [
                (name, len(batch), (hours == labels).sum(), (hours != baseline).sum())
                for name, hours in predictions.items()
            ]
            yield pd.DataFrame(
                rows, columns=["feature", "n_days", "n_hits", "n_changed"]
            )

    return (
        features_df.select("peak_hour", *FEATURES)
        .mapInPandas(
            aggregate_batches,
            "feature string, n_days bigint, n_hits bigint, n_changed bigint",
        )
        .groupBy("feature")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.sum("n_hits").alias("n_hits"),
            (F.sum("n_hits") / F.sum("n_days")).alias("accuracy"),
            F.sum("n_changed").alias("n_changed"),
        )
    )


def _compact_leaves(leaves_df: DataFrame) -> DataFrame:
    """Map feature names to column indices. Invalid leaves get an empty path and a score of 0."""

    def encode_condition(condition: Column) -> Column:
        return struct(
            (find_in_set(condition.feature, lit(",".join(FEATURES))) - 1).alias(
                "column"
            ),
            nanvl(condition.threshold, lit(np.inf)).alias("threshold"),
            (condition.is_above == condition.if_null).alias("null_up"),
            condition.is_above.alias("up"),
        )

    def is_valid_condition(condition: Column) -> Column:
        return (
            (condition.column >= 0)
            & condition.threshold.isNotNull()
            & condition.null_up.isNotNull()
        )

    is_valid_leaf = forall("tests", is_valid_condition)
    return leaves_df.withColumn(
        "tests", transform("path_tests", encode_condition)
    ).select(
        "boost_round",
        "class_hour",
        when(is_valid_leaf, col("leaf_score")).otherwise(0).alias("score"),
        when(is_valid_leaf, col("tests")).otherwise(array()).alias("tests"),
    )
