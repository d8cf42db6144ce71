from threading import Barrier

import pytest

from crestcast.session import run_concurrently


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def wait_and_count(n_rows):
        barrier.wait()
        return spark.range(n_rows).count()

    assert run_concurrently(
        spark, [lambda: wait_and_count(5), lambda: wait_and_count(2)]
    ) == [5, 2]


def test_failing_step_does_not_cancel_other_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_steps_inherit_local_properties_from_calling_thread(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "grid")
    try:
        assert run_concurrently(spark, [lambda: sc.getLocalProperty("team")]) == [
            "grid"
        ]
    finally:
        sc.setLocalProperty("team", None)
