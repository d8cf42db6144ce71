"""Global peak-hour classifier: one MLlib gradient-boosted tree model shared by all series."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from crestcast.errors import InputError, ModelError, NoRowsError
from crestcast.models.candidates import build_candidate_inputs, build_candidate_rows
from crestcast.models.forest import Forest, ForestBuilder, Split, softmax
from crestcast.models.leaf_masks import MAX_DEPTH, LeafMasks
from crestcast.models.scoring import DAYS_PER_BATCH, loss_curve
from crestcast.operators.features import FEATURES
from crestcast.operators.training_rows import (
    IMPUTED_WEIGHT,
    RECENCY_RATE,
    sample_weight,
)
from crestcast.session import run_concurrently
from crestcast.sources.folders import (
    checkpoint_rows,
    glob,
    is_complete,
    materialize,
    write_table,
)

logger = logging.getLogger(__name__)

# Seeded sampling depends on partitioning, so the partition count is derived from the data size
# rather than the cluster size.
_DAYS_PER_PARTITION = 1250

# Enough bins to split between any two weeks of the year, days of the month or hours.
_MAX_BINS = 64

# The loss usually reaches its minimum before n_trees * learning_rate reaches this value. It only
# sets the tree count of the initial fit and does not affect the final model.
_TYPICAL_BOOSTING_LENGTH = 5.5

# If the loss drops by this fraction over the last ``patience`` trees, it is far from converged.
_STEEP_LOSS_DROP = 0.01

# Refits are first evaluated on a sample of about this many validation days. Like the two values
# above, this is only an optimization: the tree count is always selected on the full validation set.
_PREVIEW_DAYS = 200_000

_DAYS_PER_STEP = 512

# Below this batch size, traversing the trees is cheaper than building their bitmasks.
_SMALL_BATCH_DAYS = 24

# Renormalize the odds before the log odds can drift this far, to avoid overflow and underflow.
_MAX_LOG_ODDS = 100


@dataclass(frozen=True)
class ClassifierConfig:
    """Boosting hyperparameters and sample weight settings.

    Each row is a (day, candidate hour) pair, as in the per-class trees of a multiclass booster.
    ``min_leaf_rows`` and ``row_share`` therefore count and sample days per hour, and rows are
    never merged.
    """

    learning_rate: float = 0.1105
    max_depth: int = 5
    """Depth 5 allows up to 32 leaves, the closest MLlib equivalent of a 27-leaf limit."""
    min_leaf_rows: int = 20
    row_share: float = 0.8
    feature_share: float = 0.807
    seed: int = 42
    max_rounds: int = 3000
    patience: int = 10
    """Stop early after this many consecutive trees without an improvement in loss."""
    max_days: int = 5000
    """Maximum number of training days, sampled uniformly using a seeded hash."""
    imputed_weight: float = IMPUTED_WEIGHT
    recency_rate: float = RECENCY_RATE

    def __post_init__(self):
        if min(self.max_rounds, self.patience, self.max_days) < 1:
            raise InputError("max_rounds, patience and max_days must be at least 1")

    def estimator(self, n_trees: int) -> GBTClassifier:
        """Build an MLlib estimator from this config."""
        return GBTClassifier(
            featuresCol="inputs",
            weightCol="weight",
            maxIter=n_trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            maxBins=_MAX_BINS,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )


DEFAULT_CLASSIFIER_CONFIG = ClassifierConfig()


@dataclass(frozen=True)
class HourClassifier:
    """A trained classifier that can be evaluated on executors.

    The first ``n_trees`` trees give the log odds of each hour being the peak. Each day has exactly
    one peak hour, so the probabilities are the softmax of the log odds.
    """

    hours: np.ndarray
    causal: bool
    forest: Forest
    n_trees: int

    def leaves(
        self, features: np.ndarray, candidates: np.ndarray | None = None
    ) -> np.ndarray:
        """Return leaf indices as (trees, days, hours), or (trees, days, 1) given one hour per day."""
        if candidates is None:
            leaves_by_tree = self._at_leaves(
                np.arange(len(self.forest.values)), features
            )
            return np.stack([leaves.T for leaves in leaves_by_tree])
        return self._descend(features, candidates[:, None])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the summed leaf values, with shape (days, hours)."""
        log_odds = np.empty((len(features), len(self.hours)))
        for start in range(0, len(features), DAYS_PER_BATCH):
            batch_slice = slice(start, start + DAYS_PER_BATCH)
            sums = np.zeros(log_odds[batch_slice].T.shape)
            for values in self._at_leaves(self.forest.values, features[batch_slice]):
                sums += values
            log_odds[batch_slice] = sums.T
        return log_odds

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probabilities, with shape (days, hours)."""
        return softmax(self.log_odds(features))

    def staged_odds(self, features: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each boosting round and its (hours, days) odds. The array is updated in place."""
        odds = np.ones((len(self.hours), len(features)))
        rescale_interval = max(
            1, int(_MAX_LOG_ODDS / np.abs(self.forest.values).max(initial=1))
        )
        for boost_round, factors in enumerate(
            self._at_leaves(np.exp(self.forest.values), features), 1
        ):
            odds *= factors
            if boost_round % rescale_interval == 0:
                odds /= odds.sum(axis=0)
            yield boost_round, odds

    def staged_probabilities(
        self, features: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each boosting round and its (days, hours) probabilities."""
        for boost_round, odds in self.staged_odds(features):
            yield boost_round, (odds / odds.sum(axis=0)).T

    def steps(self, features: np.ndarray) -> list[np.ndarray]:
        """Split the days into batches whose :meth:`leaves` output takes a few megabytes."""
        batch_size = max(1, min(_DAYS_PER_STEP, 64 * _DAYS_PER_STEP // self.n_trees))
        return np.split(features, range(batch_size, len(features), batch_size))

    @cached_property
    def _masks(self) -> LeafMasks | None:
        is_shallow = self.forest.depths[: self.n_trees].max() <= MAX_DEPTH
        return LeafMasks(self.forest, self.n_trees) if is_shallow else None

    def _at_leaves(
        self, node_values: np.ndarray, features: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Look up ``node_values`` at the leaves reached, as one (hours, days) array per tree."""
        if len(features) >= _SMALL_BATCH_DAYS and self._masks:
            return self._masks.lookup(node_values, features, self.hours)
        candidate_hours = np.broadcast_to(self.hours, (len(features), len(self.hours)))
        return map(
            node_values.take, self._descend(features, candidate_hours).swapaxes(1, 2)
        )

    def _descend(self, features: np.ndarray, hours: np.ndarray) -> np.ndarray:
        inputs = build_candidate_inputs(
            features.repeat(hours.shape[1], axis=0), hours.ravel()
        )
        leaves = np.empty((self.n_trees, len(inputs)), np.int32)
        for row_slice, chunk_leaves in self.forest.leaves(
            inputs, np.arange(self.n_trees)
        ):
            leaves[:, row_slice] = chunk_leaves
        return leaves.reshape(self.n_trees, *hours.shape)


class TrainingData(NamedTuple):
    """Training and validation sets, reusable by models with the same seed and ``max_days``."""

    hours: Sequence[int]
    training: DataFrame
    validation: DataFrame


def prepare_training_data(
    days: DataFrame, config: ClassifierConfig = DEFAULT_CLASSIFIER_CONFIG
) -> TrainingData:
    """Collect the distinct training peak hours and sample training days from a time-based split."""
    train_df = days.where(~col("is_validation"))
    if not (hour_counts := dict(train_df.groupBy("peak_hour").count().collect())):
        raise NoRowsError("there are no rows to train on")
    n_days = sum(hour_counts.values())
    key_cols = ("series_id", "day_no")
    sample_size = min(n_days, config.max_days)
    hash_bucket = pmod(xxhash64(*key_cols, lit(config.seed)), lit(n_days))
    # Prefilter to about twice the sample size to keep the top-N sort small.
    sampled_df = (
        train_df.where(hash_bucket < 2 * sample_size + 100)
        .select(*key_cols, "is_validation", "peak_hour", *FEATURES)
        .orderBy(hash_bucket, *key_cols)
        .limit(sample_size)
        .repartition(ceil(sample_size / _DAYS_PER_PARTITION), *key_cols)
        .sortWithinPartitions(*key_cols)
    )
    return TrainingData(
        sorted(hour_counts), checkpoint_rows(sampled_df), days.where("is_validation")
    )


def fit_classifier(
    data: TrainingData,
    folder: str,
    config: ClassifierConfig = DEFAULT_CLASSIFIER_CONFIG,
    causal: bool = True,
) -> HourClassifier:
    """Fit boosted trees on the weighted training set and save the model with its ``loss_curve``.

    Training stops early once ``patience`` consecutive trees fail to improve the unweighted
    multiclass log loss on the full validation set. The model keeps the trees up to the best
    iteration. MLlib has no warm start, so a fit that ends too soon is rerun with more trees, which
    reproduces the earlier ones.
    ``causal`` records which variant of the trend feature was used.
    """
    spark = data.training.sparkSession
    hours = np.array(data.hours, np.int32)
    # Balance the classes by weighting a day's peak as much as all its other hours combined.
    # Otherwise most trees would be spent learning that peaks are rare. This shifts all log odds
    # equally, which does not affect the softmax.
    class_weight = when(col("label") == 1, max(len(hours) - 1, 1)).otherwise(1)
    weight = class_weight * sample_weight(config.imputed_weight, config.recency_rate)
    candidates_df = build_candidate_rows(data.training, data.hours).withColumn(
        "weight", weight
    )
    n_requested = (
        ceil(_TYPICAL_BOOSTING_LENGTH / config.learning_rate) + config.patience
    )
    preview_df = None
    while True:
        n_rounds = min(n_requested, config.max_rounds)
        config.estimator(n_rounds).fit(candidates_df).write().overwrite().save(
            f"{folder}/trees"
        )
        model = HourClassifier(hours, causal, _read_forest(spark, folder), n_rounds)
        curve = _compute_loss_curve(model, data.validation, preview_df, config)
        if _should_stop_boosting(
            losses := curve["log_loss"].to_pylist(), n_rounds, config
        ):
            break
        if preview_df is None:
            preview_df = _sample_preview_days(data.validation, curve, config.seed)
        n_requested *= _tree_count_growth_factor(losses, config.patience)

    n_trees = _find_best_iteration(losses, config.patience)
    curve = curve[: n_trees + config.patience].drop_columns("is_best")
    curve = curve.append_column("is_best", pc.equal(curve["boost_round"], n_trees))
    logger.info(
        "validation loss chose %d of %d trees for %s", n_trees, n_rounds, folder
    )
    summary = pa.table({"hours": [hours], "causal": [causal], "n_trees": [n_trees]})
    _save_tables(*map(spark.createDataFrame, (curve, summary)), folder)
    return replace(model, n_trees=n_trees)


def copy_classifier(spark: SparkSession, source: str, target: str) -> None:
    """Copy a saved classifier from ``source`` to ``target``."""
    GBTClassificationModel.load(f"{source}/trees").write().overwrite().save(
        f"{target}/trees"
    )
    tables = [
        spark.read.parquet(f"{source}/{name}") for name in ("loss_curve", "summary")
    ]
    _save_tables(*tables, target)


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a fully written classifier."""
    has_trees = bool(glob(spark, folder, "trees/data/part-*"))
    return has_trees and is_complete(spark, f"{folder}/summary")


def load_classifier(spark: SparkSession, folder: str) -> HourClassifier:
    """Load a saved classifier. Its size depends on the config, not on the training data."""
    if not is_saved(spark, folder):
        raise ModelError(f"there is no trained model in {folder}")
    hours, causal, n_trees = spark.read.parquet(f"{folder}/summary").first()
    return HourClassifier(
        np.array(hours, np.int32), causal, _read_forest(spark, folder), n_trees
    )


def _find_best_iteration(losses: Sequence[float], patience: int) -> int:
    """Return the tree count with the lowest loss seen before early stopping triggers."""
    best_index = 0
    for index, loss in enumerate(losses):
        if index - best_index <= patience and loss < losses[best_index]:
            best_index = index
    return best_index + 1


def _should_stop_boosting(
    losses: Sequence[float], n_trees: int, config: ClassifierConfig
) -> bool:
    """Return whether early stopping or ``max_rounds`` ends training within ``n_trees`` trees."""
    rounds_since_best = n_trees - _find_best_iteration(losses, config.patience)
    return rounds_since_best >= config.patience or n_trees == config.max_rounds


def _tree_count_growth_factor(losses: Sequence[float], patience: int) -> int:
    """Return the tree count multiplier for refitting a model that has not converged."""
    recent_losses = losses[-patience - 1 :]
    return (
        4
        if recent_losses
        and recent_losses[-1] < (1 - _STEEP_LOSS_DROP) * recent_losses[0]
        else 2
    )


def _sample_preview_days(
    validation_df: DataFrame, curve: pa.Table, seed: int
) -> DataFrame | None:
    """Sample the validation set, or return None if scoring all of it is about as fast."""
    n_days = max(curve["n_days"].to_pylist(), default=0)
    if n_days <= 2 * _PREVIEW_DAYS:
        return None
    sampled_df = validation_df.select("peak_hour", *FEATURES).sample(
        _PREVIEW_DAYS / n_days, seed
    )
    return materialize(sampled_df, "preview")


def _compute_loss_curve(
    model: HourClassifier,
    validation_df: DataFrame,
    preview_df: DataFrame | None,
    config: ClassifierConfig,
) -> pa.Table:
    """Compute the loss curve, using the full validation set whenever training stops in this fit.

    ``preview_df`` is scored first, to avoid a full pass when the model still has too few trees and
    to skip trees far beyond the stopping point.
    """

    def evaluate(days: DataFrame, n_trees: int) -> tuple[pa.Table, bool]:
        curve = (
            loss_curve(replace(model, n_trees=n_trees), days)
            .toArrow()
            .sort_by("boost_round")
        )
        return curve, _should_stop_boosting(
            curve["log_loss"].to_pylist(), n_trees, config
        )

    if preview_df is not None:
        curve, should_stop = evaluate(preview_df, model.n_trees)
        if not should_stop:
            return curve
        margin = 2 * config.patience
        estimated_n_trees = (
            _find_best_iteration(curve["log_loss"].to_pylist(), margin) + margin
        )
        if estimated_n_trees < model.n_trees:
            curve, should_stop = evaluate(validation_df, estimated_n_trees)
            if should_stop:
                return curve
    return evaluate(validation_df, model.n_trees)[0]


def _save_tables(curve_df: DataFrame, summary_df: DataFrame, folder: str) -> None:
    """Write the loss curve, then the summary, which serves as the model's completion marker."""
    write_table(curve_df.coalesce(1), f"{folder}/loss_curve")
    write_table(summary_df.coalesce(1), f"{folder}/summary")


def _read_forest(spark: SparkSession, folder: str) -> Forest:
    """Build a forest from the Parquet files of a saved MLlib model.

    MLlib cannot predict with only the first N trees, and Python can only access the nodes through
    the saved files.
    """

    def collect_rows(table: str) -> list:
        return spark.read.parquet(f"{folder}/trees/{table}").collect()

    trees, nodes = run_concurrently(
        spark, [partial(collect_rows, t) for t in ("treesMetadata", "data")]
    )
    nodes_by_id = {(tree, node.id): node for tree, node in nodes}
    builder = ForestBuilder()
    for tree, _, weight in sorted(trees):
        stack = [(nodes_by_id[builder.new_tree(), 0], [])]
        while stack:
            node, path = stack.pop()
            if node.leftChild < 0:
                # MLlib's margin is half the log odds.
                builder.add_leaf(tree, path, 2 * weight * node.prediction)
                continue
            split = Split(
                node.split.featureIndex, *node.split.leftCategoriesOrThreshold
            )
            for goes_right, child in enumerate((node.leftChild, node.rightChild)):
                stack.append(
                    (nodes_by_id[tree, child], [*path, (split, bool(goes_right))])
                )
    return builder.build()
