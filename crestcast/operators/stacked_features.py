"""Build features for series stacked from separately imputed periods.

Periods may overlap or leave gaps, so lags are row-based rather than date-based, and the date range
no longer bounds the length of a series. Series-level steps therefore run on run-length encoded
rows, and row windows run on fixed-size blocks, each padded with the lookback rows its lags need.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    max_by,
    sequence,
    struct,
    when,
)

from crestcast.functions.calendar import month_index
from crestcast.operators.features import (
    FEATURES,
    TREND_DAYS,
    finish_features,
    prior_year_modes,
    series_median,
    with_history_features,
)

BLOCK_ROWS = 100_000

_ROW_ORDER = ("obs_date", "peak_hour", "is_imputed")


def build_stacked_features(
    days: DataFrame, holidays: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``series_id, row_no, obs_date, peak_hour`` and features for rows with a non-null hour.

    ``row_no`` is 1-based and ordered by date, then hour, then ``is_imputed``.
    """
    block_window = Window.partitionBy("series_id", "block").orderBy("row_no")
    return (
        _run_length_encode(days)
        .transform(_expand_runs_by_block, block_rows)
        .transform(with_history_features, block_window)
        .where(_get_block_index(col("row_no"), block_rows) == col("block"))
        .transform(finish_features, holidays)
        .select(
            "series_id", col("row_no").cast("int"), "obs_date", "peak_hour", *FEATURES
        )
    )


def with_lagged_trend(features: DataFrame) -> DataFrame:
    """Replace each stored row's trend with the preceding row's, if any, to avoid target leakage.

    The output is grouped by series and sorted by row number, as a time-based split requires.
    """
    series_window = Window.partitionBy("series_id").orderBy("row_no")
    prev_series_id, prev_row_no, prev_trend = (
        lag(name).over(series_window)
        for name in ("series_id", "row_no", "hour_trend_365d")
    )
    is_consecutive = (col("series_id") == prev_series_id) & (
        col("row_no") == prev_row_no + 1
    )
    lagged_trend = coalesce(when(is_consecutive, prev_trend), "hour_trend_365d")
    return features.withColumn("hour_trend_365d", lagged_trend)


def _run_length_encode(days: DataFrame) -> DataFrame:
    """Collapse identical rows into runs with row number ranges and series-level statistics.

    There are at most 48 runs per series and date.
    """
    runs = (
        days.where(isnotnull("peak_hour"))
        .groupBy("series_id", *_ROW_ORDER)
        .agg(count("*").alias("n_rows"))
        .withColumn("month_index", month_index("obs_date"))
    )
    series_window = Window.partitionBy("series_id").orderBy(*_ROW_ORDER)
    month_hour_window = Window.partitionBy("series_id", "month_index", "peak_hour")
    month_mode = max_by("peak_hour", struct("n_in_month", -col("peak_hour")))
    return (
        runs.withColumn("last_row", F.sum("n_rows").over(series_window))
        .withColumn("first_row", col("last_row") - col("n_rows") + 1)
        .withColumn("n_in_month", F.sum("n_rows").over(month_hour_window))
        .withColumns(prior_year_modes(month_mode))
        .withColumn("series_median", series_median(weight=col("n_rows")))
    )


def _expand_runs_by_block(runs: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each run to the blocks whose rows or lookback range it overlaps.

    Runs are exploded after the shuffle, and only into the rows that each block needs.
    """
    block_indices = sequence(
        _get_block_index(col("first_row"), block_rows),
        _get_block_index(col("last_row") + TREND_DAYS, block_rows),
    )
    block_offset = col("block") * block_rows
    row_numbers = sequence(
        greatest("first_row", block_offset + 1 - TREND_DAYS),
        least("last_row", block_offset + block_rows),
    )
    return (
        runs.withColumn("block", explode(block_indices))
        .repartition("series_id", "block")
        .withColumn("row_no", explode(row_numbers))
    )


def _get_block_index(row_no: Column, block_rows: int) -> Column:
    return floor((row_no - 1) / block_rows)
