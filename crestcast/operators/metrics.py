"""Classification metrics for rows with an ``actual_hour`` and a ``predicted_hour``.

The input is scanned once, by :func:`pair_counts`. Every metric derives from that small aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from crestcast.functions.probabilities import surprise
from crestcast.functions.statistics import is_hour, ratio_or_zero


def is_hit() -> Column:
    """Return true where the predicted hour equals the actual hour."""
    return col("predicted_hour") == col("actual_hour")


def hit_counts() -> list[Column]:
    """Return aggregate expressions for ``n_pairs``, ``n_hits`` and ``accuracy``."""
    n_pairs = count("*")
    n_hits = count_if(is_hit())
    return [
        n_pairs.alias("n_pairs"),
        n_hits.alias("n_hits"),
        try_divide(n_hits, n_pairs).alias("accuracy"),
    ]


def log_loss(p_actual: Column | str = "p_actual") -> Column:
    """Return the multiclass log loss aggregate, given the actual hour's predicted probability."""
    return avg(surprise(p_actual)).alias("log_loss")


def pair_counts(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``n_pairs`` per group, actual hour and predicted hour."""
    return predictions.groupBy(*group_cols, "actual_hour", "predicted_hour").agg(
        count("*").alias("n_pairs")
    )


def class_metrics(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for each actual or predicted hour in :func:`pair_counts`."""
    is_actual = col("class_hour") == col("actual_hour")
    is_predicted = col("class_hour") == col("predicted_hour")
    conditions = {
        "n_actual": is_actual,
        "n_predicted": is_predicted,
        "n_hits": is_hit(),
    }
    class_hours = array_distinct(array("actual_hour", "predicted_hour"))
    return (
        counts.withColumn("class_hour", explode(class_hours))
        .groupBy(*group_cols, "class_hour")
        .agg(
            *[
                F.sum(col("n_pairs") * cond.cast("int")).alias(name)
                for name, cond in conditions.items()
            ]
        )
        .withColumns(
            {
                "class_precision": ratio_or_zero("n_hits", "n_predicted"),
                "class_recall": ratio_or_zero("n_hits", "n_actual"),
                "class_f1": 2 * col("n_hits") / (col("n_actual") + col("n_predicted")),
            }
        )
    )


def summary_metrics(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 from :func:`pair_counts`.

    ``matrix_accuracy`` is the accuracy within :func:`confusion_matrix`. ``majority_rate`` is the
    majority-class baseline, the minimum accuracy a model should achieve.
    """
    n_pairs = F.sum("n_actual")
    n_hits = F.sum("n_hits")
    n_in_matrix = F.sum(when(col("n_actual") > 0, col("n_predicted")))
    weighted_metrics = [
        (F.sum(col(f"class_{name}") * col("n_actual")) / n_pairs).alias(
            f"weighted_{name}"
        )
        for name in ("precision", "recall", "f1")
    ]
    return (
        class_metrics(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            n_pairs.alias("n_pairs"),
            (n_hits / n_pairs).alias("accuracy"),
            try_divide(n_hits, n_in_matrix).alias("matrix_accuracy"),
            *weighted_metrics,
            (F.max("n_actual") / n_pairs).alias("majority_rate"),
        )
    )


def scoped_metrics(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`summary_metrics` per ``scope``: ``all`` or ``observed`` (non-imputed) days."""
    scopes = when(col("is_imputed") == 0, lit(["all", "observed"])).otherwise(
        lit(["all"])
    )
    counts = pair_counts(predictions, [*group_cols, "is_imputed"]).withColumn(
        "scope", explode(scopes)
    )
    return summary_metrics(counts, [*group_cols, "scope"])


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build a square, zero-filled matrix over each group's actual hours (at most 24 x 24 rows).

    Pairs whose predicted hour never occurs as an actual hour are excluded.
    """
    cell = struct("actual_hour", "predicted_hour")
    map_entry = when(is_hour(col("predicted_hour")), struct(cell, "n_pairs"))
    n_pairs = coalesce(try_element_at("cells", cell), lit(0))
    return (
        counts.groupBy(*group_cols)
        .agg(
            sort_array(collect_set("actual_hour")).alias("labels"),
            map_from_entries(collect_list(map_entry)).alias("cells"),
        )
        .withColumn("actual_hour", explode("labels"))
        .withColumn("predicted_hour", explode("labels"))
        .select(*group_cols, "actual_hour", "predicted_hour", n_pairs.alias("n_pairs"))
    )
