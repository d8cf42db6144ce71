"""Reduce 24-class peak-hour prediction to binary classification of candidate hours.

MLlib's gradient-boosted trees only support binary classification, and one ensemble per hour would
relearn patterns such as "same hour as last week" 24 times. One ensemble over (day, candidate hour)
rows learns them once; this is the single-call reduction of Allwein, Schapire and Singer
(JMLR 2000).

Every hour seen in training is a candidate on every day. The model inputs are the candidate and all
23 features. Since trees cannot compute differences, the inputs also include the signed and absolute
difference between the candidate and each hour-valued feature.

The inputs have two equivalent implementations: Spark for training, and NumPy inside the prediction
tasks, where a recursive forecast feeds each day's prediction into the next.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit

from crestcast.operators.features import FEATURES, LAGS

HOUR_FEATURES = (*LAGS, "hour_mean_7d", "hour_median_30d")

# The source feature of each input, in order. The last input is the candidate itself.
INPUT_SOURCES = (*FEATURES, *HOUR_FEATURES, *HOUR_FEATURES, None)

# Sentinel for missing values, which MLlib does not accept. It is below every valid input, so one
# split can isolate it.
MISSING = -99.0

_HOUR_COLUMNS = [FEATURES.index(name) for name in HOUR_FEATURES]


def build_candidate_rows(days: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Build one row per day and ``candidate``, with an ``inputs`` vector and a 0/1 ``label``."""
    candidate = col("candidate")
    differences = [candidate - col(name) for name in HOUR_FEATURES]
    inputs = [*map(col, FEATURES), *differences, *map(F.abs, differences), candidate]
    vector = array_to_vector(
        array(*[coalesce(value, lit(MISSING)) for value in inputs])
    )
    label = (candidate == col("peak_hour")).cast("int")
    candidates_df = days.withColumn("candidate", explode(lit(list(hours))))
    return candidates_df.withColumns({"inputs": vector, "label": label})


def build_candidate_inputs(features: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Build inputs for one candidate per ``features`` row, as in :func:`build_candidate_rows`."""
    differences = candidates[:, None] - features[:, _HOUR_COLUMNS]
    inputs = np.column_stack([features, differences, np.abs(differences), candidates])
    inputs[np.isnan(inputs)] = MISSING
    return inputs
