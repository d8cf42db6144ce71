"""Single-pass approximate aggregations over the report feed, using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    date_format,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    minute,
    percentile_approx,
    second,
)

from crestcast.functions.calendar import month_start
from crestcast.operators.lookups import ALL
from crestcast.operators.observations import get_delay_days, is_valid_report

# HyperLogLog with 2^13 registers has a standard error of about 1.1%.
_REGISTER_BITS = 13

# The relative rank error of the quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (50, 90, 99)


def estimate_distinct_reporters(reports: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct series and senders per day, per month and overall.

    Only daily sketches are built from the feed. They are merged for the monthly and overall counts.
    """
    metric_sources = {"n_series": "series_id", "n_senders": "sender_id"}
    daily_sketches = (
        reports.where(is_valid_report())
        .groupBy("obs_date")
        .agg(
            count("*").alias("n_rows"),
            *[
                hll_sketch_agg(id_col, _REGISTER_BITS).alias(name)
                for name, id_col in metric_sources.items()
            ],
        )
        .withColumn("month", date_format("obs_date", "yyyy-MM"))
        .withColumn("day", col("obs_date").cast("string"))
    )
    period_counts = daily_sketches.rollup("month", "day").agg(
        get(lit(["day", "month", "total"]), bit_count(grouping_id())).alias("level"),
        F.sum("n_rows").alias("n_rows"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in metric_sources
        ],
    )
    label = coalesce("day", "month", lit(ALL)).alias("period_label")
    return period_counts.select("level", label, "n_rows", *metric_sources)


def estimate_delay_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate delay quantiles per arrival month, in seconds since the start of ``obs_date``."""
    received_at = col("received_at")
    delay_minutes = (
        get_delay_days().cast("bigint") * 24 + hour(received_at)
    ) * 60 + minute(received_at)
    delay_seconds = delay_minutes * 60 + second(received_at)
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = percentile_approx(delay_seconds, probabilities, _QUANTILE_ACCURACY)
    return (
        reports.where(is_valid_report())
        .groupBy(month_start(received_at.cast("date")).alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            *[
                quantiles[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(_PERCENTILES)
            ],
        )
    )
