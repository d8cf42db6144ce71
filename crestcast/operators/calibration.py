"""Rank and evaluate probabilistic forecasts with per-hour probabilities in ``hour_probs``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    floor,
    get,
    least,
    lit,
    posexplode,
)

from crestcast.functions.calendar import month_start
from crestcast.functions.probabilities import (
    is_usable,
    likeliest_hour,
    normalised_probability,
    ranked_hours,
)
from crestcast.functions.statistics import hour_counts
from crestcast.operators.metrics import hit_counts, log_loss


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows where ``hour_probs`` is a valid probability array for the 24 hours."""
    return scores.where(is_usable(col("hour_probs")))


def top_hours(scores: DataFrame, n_hours: int = 3) -> DataFrame:
    """Return each row's top hours with their raw probabilities and 1-based rank in ``place``."""
    top_k_hours = F.slice(ranked_hours(col("hour_probs")), 1, n_hours)
    return scores.select(
        "*", posexplode(top_k_hours).alias("index", "class_hour")
    ).select(
        "score_id",
        (col("index") + 1).alias("place"),
        "series_id",
        "model_name",
        "forecast_date",
        "class_hour",
        get("hour_probs", "class_hour").alias("probability"),
    )


def monthly_log_loss(pairs: DataFrame) -> DataFrame:
    """Compute log loss per model and month, after normalising probabilities to sum to 1."""
    p_actual = normalised_probability(col("hour_probs"), col("actual_hour"))
    return pairs.groupBy(
        "model_name", month_start("forecast_date").alias("month_start")
    ).agg(count("*").alias("n_pairs"), log_loss(p_actual))


def top_k_accuracy(pairs: DataFrame) -> DataFrame:
    """Compute top-k accuracy per model for every k from 1 to 24."""
    actual_rank = (
        array_position(ranked_hours(col("hour_probs")), col("actual_hour")) - 1
    )
    cumulative_hits = F.sum("n_at_place").over(
        Window.partitionBy("model_name").orderBy("index")
    )
    return (
        pairs.withColumn("hours_ahead", actual_rank)
        .groupBy("model_name")
        .agg(
            hour_counts(col("hours_ahead")).alias("places"), count("*").alias("n_pairs")
        )
        .select("*", posexplode("places").alias("index", "n_at_place"))
        .select(
            "model_name",
            (col("index") + 1).alias("n_hours"),
            "n_pairs",
            cumulative_hits.alias("n_caught"),
            (cumulative_hits / col("n_pairs")).alias("hit_rate"),
        )
    )


def reliability_bins(pairs: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute top-1 accuracy per model and confidence bin."""
    confidence = array_max("hour_probs")
    bin_no = least(floor(confidence * n_bins), lit(n_bins - 1)).cast("int")
    return (
        pairs.withColumn("predicted_hour", likeliest_hour(col("hour_probs")))
        .groupBy("model_name", bin_no.alias("bin_no"))
        .agg(*hit_counts(), avg(confidence).alias("mean_confidence"))
        .withColumnRenamed("accuracy", "hit_rate")
    )
