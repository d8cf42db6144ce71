"""Test that Arrow UDFs use little Python worker memory beyond their per-series arrays."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crestcast.cli import JOBS

N_SERIES = 500
POINTS = ([9, 10, 700], [20, 3, 1], [19000, 19007, 19100])
TRANSITIONS = ([9 * 24 + 10, 10 * 24 + 9], [3, 2], 9)


@pytest.mark.parametrize(
    ("name", "series"),
    [
        ("anomaly_report", POINTS),
        ("transition_forecast", TRANSITIONS),
        ("cluster_peak_days", POINTS),
        ("accuracy_by_day_kind", POINTS),
        ("zone_anomaly_days", POINTS),
    ],
)
def test_udf_peak_memory_is_under_8kb_per_series(
    spark, small_dir, monkeypatch, name, series
):
    captured_funcs = []
    original_arrow_udf = arrow_udf

    def capture_arrow_udf(return_type):
        return lambda func: captured_funcs.append(func) or original_arrow_udf(
            func, return_type
        )

    monkeypatch.setattr(F, "arrow_udf", capture_arrow_udf)
    JOBS[name](spark, small_dir)
    (udf_func,), batch = captured_funcs, [
        pa.array([value] * N_SERIES) for value in series
    ]
    tracemalloc.start()
    try:
        result = udf_func(*batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result) == N_SERIES and max(peak_bytes, result.nbytes) < 8000 * N_SERIES
    assert udf_func(*[column[3:5] for column in batch]) == result[3:5]
