"""Temporal dependence of the peak hour: transitions, lag agreement and Markov forecasts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from crestcast.defaults import HOURS_PER_DAY
from crestcast.functions.lists import as_lists, each_list
from crestcast.functions.statistics import share_within

# Lags in days: every day up to two weeks, one month, 52 weeks and one year.
CANDIDATE_LAGS = (*range(1, 15), 30, 364, 365)


def transition_shares(observations: DataFrame) -> DataFrame:
    """Return ``from_hour`` to ``to_hour`` transition rates per series over consecutive dates."""
    series_window = Window.partitionBy("series_id").orderBy("obs_date")
    transitions = observations.select(
        "series_id",
        F.lag("peak_hour").over(series_window).alias("from_hour"),
        col("peak_hour").alias("to_hour"),
        datediff("obs_date", F.lag("obs_date").over(series_window)).alias("days_apart"),
    )
    return (
        transitions.where(col("days_apart") == 1)
        .groupBy("series_id", "from_hour", "to_hour")
        .agg(count("*").alias("n_transitions"))
        .withColumn("share", share_within("n_transitions", "series_id", "from_hour"))
    )


def lag_agreement(
    observations: DataFrame, lags: Sequence[int] = CANDIDATE_LAGS
) -> DataFrame:
    """Compute the match rate and mean absolute difference per series and calendar-day lag.

    Gaps are padded with null rows so that row offsets equal date offsets, with padding capped at
    the longest lag. All lags then share one window and are aggregated before being exploded into
    rows, which avoids both a self-join and duplicating the observations per lag.
    """
    series_window = Window.partitionBy("series_id").orderBy("obs_date")
    hour = col("peak_hour")
    gap = coalesce(
        datediff(lead("obs_date").over(series_window), "obs_date") - 1, lit(0)
    )
    lag_diffs = (
        observations.withColumn("padding", least(gap, lit(max(lags))))
        .withColumn("ahead", explode(sequence(lit(0), "padding")))
        .select(
            "series_id",
            date_add("obs_date", "ahead").alias("obs_date"),
            when(col("ahead") == 0, hour).alias("peak_hour"),
        )
        .withColumns(
            {
                f"diff_{lag}": F.abs(hour - F.lag(hour, lag).over(series_window))
                for lag in lags
            }
        )
        .where(hour.isNotNull())
    )
    lag_stats = [
        struct(
            lit(lag).alias("lag_days"),
            count(f"diff_{lag}").alias("n_pairs"),
            count_if(col(f"diff_{lag}") == 0).alias("n_equal"),
            F.sum(f"diff_{lag}").alias("total_diff"),
        )
        for lag in lags
    ]
    return (
        lag_diffs.groupBy("series_id")
        .agg(array(*lag_stats).alias("lags"))
        .select("series_id", inline("lags"))
        .where(col("n_pairs") > 0)
        .withColumn("match_rate", col("n_equal") / col("n_pairs"))
        .withColumn("mean_abs_diff", col("total_diff") / col("n_pairs"))
        .drop("total_diff")
    )


def markov_forecast(days: DataFrame, horizon: int = 31) -> DataFrame:
    """Forecast hour probabilities beyond each gap-filled series with a first-order Markov chain.

    Spark aggregates each series to at most 24 x 24 counts; NumPy only computes the matrix powers.
    """

    @arrow_udf("array<double>")
    def forecast_udf(
        cells: pa.Array, counts: pa.Array, last_hours: pa.Array
    ) -> pa.Array:
        forecasts = np.empty((len(cells), max(horizon, 1) * HOURS_PER_DAY))
        for row, transitions, last_hour in zip(
            forecasts, each_list(cells, counts), last_hours.to_pylist()
        ):
            row[:] = _propagate_probabilities(*transitions, last_hour, horizon)
        return as_lists(forecasts)

    next_hour = lead("peak_hour").over(
        Window.partitionBy("series_id").orderBy("obs_date")
    )
    transition = when(isnotnull("cell"), struct("cell", "n"))
    chains = (
        days.withColumn("cell", col("peak_hour") * HOURS_PER_DAY + next_hour)
        .groupBy("series_id", "peak_hour", "cell")
        .agg(count("*").alias("n"), F.max("obs_date").alias("last_date"))
        .groupBy("series_id")
        .agg(
            collect_list(transition).alias("transitions"),
            F.max("last_date").alias("last_date"),
            max_by("peak_hour", "last_date").alias("last_hour"),
        )
    )
    probabilities = forecast_udf("transitions.cell", "transitions.n", "last_hour")
    days_ahead = (floor(col("position") / HOURS_PER_DAY) + 1).cast("int")
    return (
        chains.select("*", posexplode(probabilities).alias("position", "probability"))
        .where(col("probability") > 0)
        .select(
            "series_id",
            days_ahead.alias("days_ahead"),
            (col("position") % HOURS_PER_DAY).alias("class_hour"),
            date_add("last_date", days_ahead).alias("forecast_date"),
            "probability",
        )
    )


def _propagate_probabilities(
    cells: np.ndarray, counts: np.ndarray, last_hour: int, horizon: int
) -> np.ndarray:
    """Return 24 probabilities per forecast day as a flat array.

    An hour with no outgoing transitions is treated as an absorbing state.
    """
    transition_matrix = np.zeros((HOURS_PER_DAY, HOURS_PER_DAY))
    transition_matrix.flat[cells] = counts
    transition_matrix += np.diag(transition_matrix.sum(axis=1) == 0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    daily_probs = [transition_matrix[last_hour]]
    while len(daily_probs) < horizon:
        daily_probs.append(daily_probs[-1] @ transition_matrix)
    return np.concatenate(daily_probs)
