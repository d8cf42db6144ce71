"""Train and score a separate lightweight classifier for each series.

Each model is a weighted ridge classifier on one-hot encoded, rounded feature values. The
closed-form solution fits a thousand-day series in milliseconds, and series are trained in parallel.
Each model is stored as a single row, so a million models fit in an ordinary table.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from crestcast.defaults import SERIES_DAY
from crestcast.functions.statistics import round_half_even
from crestcast.operators.features import FEATURES
from crestcast.sources.folders import write_table

MODEL_SCHEMA = (
    "series_id bigint, n_train bigint, hours array<int>, levels array<int>, "
    "intercepts array<float>, coefficients array<float>"
)

_NULL_VALUE = -99


def encode_levels(features_df: DataFrame) -> DataFrame:
    """Replace the features with ``levels``, one categorical code per (feature, rounded value)."""
    levels = [
        coalesce(round_half_even(name), lit(_NULL_VALUE)) * len(FEATURES)
        + feature_index
        for feature_index, name in enumerate(FEATURES)
    ]
    return features_df.select(
        *SERIES_DAY, "peak_hour", "is_imputed", array(levels).alias("levels")
    )


def fit_per_series(days_df: DataFrame, l2_penalty: float = 20.0) -> DataFrame:
    """Fit one model per series from daily rows with ``levels`` and ``weight`` columns."""

    def fit(series: pa.Table) -> pa.Table:
        series = series.sort_by("obs_date")
        weights = series["weight"].to_numpy().astype("f4")
        labels = series["peak_hour"].to_numpy()
        day_levels = _flatten_to_numpy(series["levels"])
        hours = np.unique(labels)
        levels = np.unique(day_levels)
        targets = labels[:, None] == hours
        intercepts = weights @ targets / weights.sum()
        sqrt_weights = np.sqrt(weights)[:, None]
        inputs = _one_hot_encode(day_levels, levels) * sqrt_weights
        coefficients = np.linalg.solve(
            inputs.T @ inputs + l2_penalty * np.eye(len(levels)),
            inputs.T @ ((targets - intercepts) * sqrt_weights),
        )
        return pa.table(
            {
                "series_id": series["series_id"][:1],
                "n_train": [len(series)],
                "hours": [hours],
                "levels": [levels],
                "intercepts": [intercepts],
                "coefficients": [coefficients.astype("f4").ravel()],
            }
        )

    train_df = days_df.select(*SERIES_DAY, "peak_hour", "weight", "levels")
    return train_df.groupBy("series_id").applyInArrow(fit, MODEL_SCHEMA)


def save_per_series(models_df: DataFrame, folder: str) -> DataFrame:
    """Write the models sorted by ``series_id``, so single-series reads skip most row groups."""
    return write_table(models_df.sortWithinPartitions("series_id"), folder)


def load_per_series(
    spark: SparkSession, folder: str, series_id: int | None = None
) -> DataFrame:
    """Load the saved models, optionally filtered to one series."""
    models_df = spark.read.schema(MODEL_SCHEMA).parquet(folder)
    return (
        models_df
        if series_id is None
        else models_df.where(col("series_id") == series_id)
    )


def score_per_series(models_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Score each day's ``levels`` with its series' model. Series without a model get nulls."""

    def predict(series: pa.Table, model: pa.Table) -> pa.Table:
        n_train = predictions = [None] * len(series)
        if len(series) and len(model):
            hours = _flatten_to_numpy(model["hours"])
            levels = _flatten_to_numpy(model["levels"])
            coefficients = _flatten_to_numpy(model["coefficients"]).reshape(
                len(levels), len(hours)
            )
            scores = (
                _one_hot_encode(_flatten_to_numpy(series["levels"]), levels)
                @ coefficients
            )
            predictions = hours[
                (scores + _flatten_to_numpy(model["intercepts"])).argmax(axis=1)
            ]
            n_train = model["n_train"].to_numpy().repeat(len(series))
        return (
            series.drop_columns("levels")
            .append_column("n_train", pa.array(n_train, pa.int64()))
            .append_column("predicted_hour", pa.array(predictions, pa.int32()))
        )

    schema = "series_id bigint, obs_date date, actual_hour int, n_train bigint, predicted_hour int"
    return (
        days_df.select(*SERIES_DAY, col("peak_hour").alias("actual_hour"), "levels")
        .groupBy("series_id")
        .cogroup(models_df.groupBy("series_id"))
        .applyInArrow(predict, schema)
    )


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()


def _one_hot_encode(day_levels: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return a (days, levels) indicator matrix, ignoring levels not seen during training."""
    positions = np.searchsorted(levels, day_levels).clip(max=len(levels) - 1)
    known_indices = np.flatnonzero(levels[positions] == day_levels)
    indicators = np.zeros((len(day_levels) // len(FEATURES), len(levels)), dtype="f4")
    indicators[known_indices // len(FEATURES), positions[known_indices]] = 1
    return indicators
