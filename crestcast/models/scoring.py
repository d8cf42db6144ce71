"""Apply a model to a feature table, in Arrow batches and without a shuffle."""

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pandas_udf, row_number, struct

from crestcast.functions.probabilities import MIN_PROBABILITY
from crestcast.operators.features import FEATURES
from crestcast.workers import PerWorker

# Sized so that several (hours, days) arrays fit in the CPU cache.
DAYS_PER_BATCH = 1280


class HourModel(Protocol):
    """Model interface for scoring and forecasting. Implementations are pickled and broadcast."""

    hours: np.ndarray
    """The hours that the model can predict, in ascending order."""

    causal: bool
    """Whether the model expects the trend feature as of the previous day."""

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return (days, hours) probabilities for a (days, features) matrix with nulls as NaN."""

    def staged_odds(self, features: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each boosting round and its unnormalized (hours, days) probabilities.

        The next round may overwrite the array.
        """


def feature_matrix(batch: pd.DataFrame) -> np.ndarray:
    """Convert a batch's feature columns to a float matrix, with nulls as NaN."""
    return batch[list(FEATURES)].to_numpy(dtype=float, na_value=np.nan)


def score(model: HourModel, features_df: DataFrame) -> DataFrame:
    """Add the most likely hour as ``predicted_hour`` and its probability as ``confidence``.

    Ties go to the earliest hour. If the input has a ``peak_hour`` column, it is renamed to
    ``actual_hour`` and its predicted probability is added as ``p_actual``.
    """
    broadcast_model = PerWorker.holding(features_df.sparkSession, model)

    @pandas_udf("predicted_hour int, confidence double, p_actual double")
    def predict(batch: pd.DataFrame, labels: pd.Series) -> pd.DataFrame:
        model = broadcast_model.get()
        probabilities = model.probabilities(feature_matrix(batch))
        label_mask = labels.to_numpy()[:, None] == model.hours
        return pd.DataFrame(
            {
                "predicted_hour": model.hours[probabilities.argmax(axis=1)],
                "confidence": probabilities.max(axis=1),
                "p_actual": (probabilities * label_mask).sum(axis=1),
            }
        )

    is_labelled = "peak_hour" in features_df.columns
    label_col = col("peak_hour") if is_labelled else lit(None).cast("int")
    scored_df = features_df.withColumn(
        "prediction", predict(struct(*FEATURES), label_col)
    )
    scored_df = scored_df.select(*features_df.columns, "prediction.*")
    if is_labelled:
        return scored_df.withColumnRenamed("peak_hour", "actual_hour")
    return scored_df.drop("p_actual")


def loss_curve(model: HourModel, features_df: DataFrame) -> DataFrame:
    """Compute accuracy and multiclass log loss per boosting round, and flag the lowest loss."""
    broadcast_model = PerWorker.holding(features_df.sparkSession, model)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, totals = broadcast_model.get(), None
        for features, labels in _iter_feature_batches(batches):
            rounds, sums = _sum_metrics_by_round(model, features, labels)
            totals = sums if totals is None else [*map(np.add, totals, sums)]
        if totals is not None:
            yield pd.DataFrame(dict(enumerate([rounds, *totals])))

    # An unpartitioned window is safe here: there is one row per boosting round at any input size.
    loss_rank = row_number().over(Window.orderBy("log_loss", "boost_round"))
    return (
        features_df.select("peak_hour", *FEATURES)
        .mapInPandas(
            aggregate_partition,
            "boost_round int, n_days bigint, n_hits bigint, loss double",
        )
        .groupBy("boost_round")
        .agg(
            F.sum("n_days").alias("n_days"),
            (F.sum("n_hits") / F.sum("n_days")).alias("accuracy"),
            (F.sum("loss") / F.sum("n_days")).alias("log_loss"),
        )
        .withColumn("is_best", loss_rank == 1)
    )


def _iter_feature_batches(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        features = feature_matrix(batch)
        labels = batch["peak_hour"].to_numpy()
        for start in range(0, len(batch), DAYS_PER_BATCH):
            yield features[start : start + DAYS_PER_BATCH], labels[
                start : start + DAYS_PER_BATCH
            ]


def _sum_metrics_by_round(
    model: HourModel, features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the boosting rounds and each round's day count, hit count and total log loss."""
    label_mask = model.hours[:, None] == labels
    label_indices = label_mask.argmax(axis=0)
    is_known = label_mask.any(axis=0)
    stages = []
    flat_indices = label_indices * len(labels) + np.arange(len(labels))
    for boost_round, odds in model.staged_odds(features):
        flat_odds = odds.ravel()
        label_odds, flat_odds[flat_indices] = flat_odds[flat_indices], 0
        max_other_odds = flat_odds.reshape(odds.shape).max(axis=0)
        flat_odds[flat_indices] = label_odds
        # argmax is much slower than max, so use it only to break ties.
        is_hit = label_odds > max_other_odds
        tie_indices = np.flatnonzero(label_odds == max_other_odds)
        is_hit[tie_indices] = (
            odds[:, tie_indices].argmax(axis=0) == label_indices[tie_indices]
        )
        stages.append((boost_round, is_hit, label_odds / odds.sum(axis=0)))
    rounds, is_hit, p_actual = map(np.array, zip(*stages))
    losses = -np.log((p_actual * is_known).clip(min=MIN_PROBABILITY)).sum(axis=1)
    return rounds, [
        np.full(len(rounds), len(labels)),
        (is_hit & is_known).sum(axis=1),
        losses,
    ]
