import math
import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from crestcast.operators.metrics import (
    confusion_matrix,
    log_loss,
    pair_counts,
    summary_metrics,
)

SCHEMA = "actual_hour int, predicted_hour int"
PAIRS = [(10, 10)] * 3 + [(10, 11), (11, 11), (11, 12), (14, 10), (14, 10)]


def test_confusion_matrix_excludes_classes_absent_from_actuals(spark):
    counts_df = pair_counts(spark.createDataFrame(PAIRS, SCHEMA))
    cells = [row.n_pairs for row in sorted(confusion_matrix(counts_df).collect())]
    assert cells == [3, 1, 0, 0, 1, 0, 2, 0, 0]
    assert summary_metrics(counts_df).first().asDict() == pytest.approx(
        {
            "n_pairs": 8,
            "accuracy": 4 / 8,
            "matrix_accuracy": 4 / 7,
            "weighted_precision": 0.425,
            "weighted_recall": 4 / 8,
            "weighted_f1": 11 / 24,
            "majority_rate": 4 / 8,
        }
    )


def test_metrics_match_mllib(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(5), rng.randrange(1, 7)) for _ in range(300)]
    pairs_df = spark.createDataFrame(rows, SCHEMA)
    metrics = summary_metrics(pair_counts(pairs_df)).first()
    mllib_df = pairs_df.selectExpr(
        "double(actual_hour) label", "double(predicted_hour) prediction"
    )
    for name, value in (
        ("weightedPrecision", metrics.weighted_precision),
        ("f1", metrics.weighted_f1),
    ):
        evaluator = MulticlassClassificationEvaluator(metricName=name)
        assert value == pytest.approx(evaluator.evaluate(mllib_df))


def test_log_loss_clips_zero_probability(spark):
    scored_df = spark.createDataFrame([(1.0,), (0.0,)], "p_actual double")
    assert scored_df.agg(log_loss()).first().log_loss == pytest.approx(
        -math.log(1e-15) / 2
    )
