"""Test saved-model forecasts against a reference that recomputes all features for every day."""

import random
import zlib
from datetime import date, datetime
from functools import cache, partial
from itertools import product

import numpy as np
import pytest

from crestcast.errors import InputError, ModelError
from crestcast.functions.calendar import MONTH_NAMES
from crestcast.models import saved
from crestcast.models.saved import load_saved_model
from crestcast.operators.features import FEATURES
from crestcast.plans import forecasts
from crestcast.sources.text_files import parse_forecast_lines
from tests import brute_force
from tests.odd_tables import NOON, make_edge_case_tables
from tests.support import assert_same_rows, make_input_df, run_statement, write_tables

TABLES = make_edge_case_tables()
OBSERVED = brute_force.get_observed_hours(TABLES["peak_reports"])
HOLIDAYS = {day for (day,) in TABLES["holiday_dates"]}
predict_with_saved_model = partial(brute_force.predict, TABLES["model_leaves"])


@cache
def expected_month(series_id, month):
    observed = OBSERVED.get(series_id, {})
    return brute_force.forecast(
        observed, date(2025, month, 1), HOLIDAYS, predict_with_saved_model
    ).items()


def read_csv_lines(folder):
    return [path.read_text().splitlines() for path in folder.rglob("*.csv")]


def test_month_forecast_matches_reference(spark, odd_dir):
    expected = [
        (series_id, *prediction)
        for series_id in OBSERVED
        for prediction in expected_month(series_id, 9)
    ]
    assert len({hour for *_, hour in expected}) > 1
    assert_same_rows(forecasts.forecast_month(spark, odd_dir), expected)


def test_forecast_ignores_reports_on_or_after_month_start(spark, odd_dir, tmp_path):
    earlier_reports = [
        row for row in TABLES["peak_reports"] if row[3] and row[3] < date(2025, 4, 1)
    ]
    truncated_dir = write_tables(tmp_path, **TABLES | {"peak_reports": earlier_reports})
    assert_same_rows(
        forecasts.forecast_month(spark, truncated_dir, month=4),
        forecasts.forecast_month(spark, odd_dir, month="April"),
    )


def test_rerun_overwrites_only_target_month(spark, odd_dir, tmp_path):
    for month in (1, 2, 2):
        forecasts.forecast_month(spark, odd_dir, str(tmp_path), month=month)
    for month in (1, 2):
        files = read_csv_lines(tmp_path / f"predictions_2025_{month:02d}")
        assert {lines[0] for lines in files} == {"series_id,date,predicted_hour"}
        expected = [
            f"{s},{day},{hour}"
            for s in OBSERVED
            for day, hour in expected_month(s, month)
        ]
        assert sorted(line for lines in files for line in lines[1:]) == sorted(expected)


def test_builds_forecast_file_per_series_from_observation_files(spark, odd_dir):
    observed = {}
    for series_id, day, hour, *_ in run_statement(odd_dir, "file_observations"):
        observed.setdefault(series_id, {})[day] = hour
    expected = []
    for series_id, hours in observed.items():
        if predictions := brute_force.forecast(
            hours, date(2025, 2, 1), HOLIDAYS, predict_with_saved_model
        ):
            lines = "".join(f"{day},{hour}\n" for day, hour in predictions.items())
            expected.append(
                (series_id, "predictions_2025_02.csv", f"date,predicted_hour\n{lines}")
            )

    files_df = forecasts.files_to_forecast_files(spark, odd_dir, month="February")
    assert_same_rows(files_df.drop("export_id"), expected)
    assert_same_rows(
        parse_forecast_lines(files_df).groupBy("status").count(),
        [("ok", 28 * len(expected))],
    )


def test_missing_month_or_empty_model_raises(spark, odd_dir, tmp_path):
    with pytest.raises(InputError, match="no month"):
        forecasts.forecast_month(spark, odd_dir, month=None)
    with pytest.raises(ModelError, match="has 0"):
        forecasts.score_with_saved_model(spark, write_tables(tmp_path))


def test_unconditional_leaf_always_matches_and_malformed_leaf_never_matches(spark):
    malformed_conditions = [
        None,
        ("dow", None, False, True),
        ("dow", 9.0, False, None),
        ("x", 9.0, False, True),
    ]
    leaves = [(0, 1, 9, 1, [])] + [
        (n, 1, n, 500, [condition])
        for n, condition in enumerate(malformed_conditions, 1)
    ]
    model = load_saved_model(make_input_df(spark, "model_leaves", leaves))
    assert model.hours.tolist() == [1, 2, 3, 4, 9]
    assert model.scores(np.zeros((1, len(FEATURES)))).tolist() == [[0, 0, 0, 0, 1]]


def generate_random_leaves(rng, n_rounds):
    """Yield the 27 leaves of a random unbalanced tree for each boosting round and hour."""
    for boost_round, hour in product(range(1, n_rounds + 1), range(24)):
        paths = [[]]
        while len(paths) < 27:
            path, null_goes_right = (
                paths.pop(rng.randrange(len(paths))),
                rng.random() < 0.5,
            )
            split = rng.choice(FEATURES), float(rng.randrange(5))
            paths += [
                [*path, (*split, goes_right, goes_right == null_goes_right)]
                for goes_right in (False, True)
            ]
        yield from (
            (0, boost_round, hour, rng.randrange(-999, 999), path) for path in paths
        )


@pytest.mark.parametrize("form", ["64,800 leaves", "leaves that form no trees"])
def test_tree_traversal_matches_brute_force_leaf_evaluation(spark, form):
    rng = random.Random(0)
    if form == "64,800 leaves":
        leaves = list(generate_random_leaves(rng, 100))
    else:
        sampled_leaves = rng.choices(list(generate_random_leaves(rng, 3)), k=1500)
        leaves = [
            (0, 1, hour, score, path[: rng.randrange(6)])
            for *_, hour, score, path in sampled_leaves
        ]
    feature_rows = [
        [rng.choice((None, *range(6))) for _ in FEATURES] for _ in range(25)
    ]
    model = load_saved_model(make_input_df(spark, "model_leaves", leaves))
    predicted = model.hours[
        model.probabilities(np.array(feature_rows, float)).argmax(axis=1)
    ]
    assert list(predicted) == [
        brute_force.predict(leaves, dict(zip(FEATURES, row))) for row in feature_rows
    ]


def test_rejects_oversized_model_before_loading(spark, monkeypatch):
    monkeypatch.setattr(saved, "MAX_BYTES", 1000)
    with pytest.raises(ModelError, match="may take 1000"):
        load_saved_model(make_input_df(spark, "model_leaves", TABLES["model_leaves"]))


def test_saved_model_holdout_confusion_matrix_matches_accuracy(
    spark, odd_dir, tmp_path
):
    metrics_df = forecasts.evaluate_saved_model(spark, odd_dir, str(tmp_path))
    metrics = metrics_df.where("scope = 'all'").first()
    matrix = spark.read.parquet(f"{tmp_path}/confusion_matrix").collect()
    n_correct = sum(
        row.n_pairs for row in matrix if row.actual_hour == row.predicted_hour
    )
    assert 0 < n_correct == pytest.approx(metrics.accuracy * metrics.n_pairs)


def test_processes_requests_exactly_once_across_runs(spark, odd_dir, tmp_path):
    requests = TABLES["forecast_requests"]
    first_dir = write_tables(
        tmp_path / "in", **TABLES | {"forecast_requests": requests[1:4]}
    )
    for data_dir in (first_dir, odd_dir, odd_dir):
        answers_df = forecasts.answer_forecast_requests(spark, data_dir, str(tmp_path))

    expected = [
        (request_id, day, series_id, hour)
        for request_id, series_id, month_name, _ in set(requests)
        if month_name in MONTH_NAMES
        for day, hour in expected_month(series_id, MONTH_NAMES.index(month_name) + 1)
    ]
    assert_same_rows(answers_df, expected)
    assert sum(len(lines) - 1 for lines in read_csv_lines(tmp_path / "answers")) == len(
        expected
    )
    rejected = [
        row
        for row in run_statement(odd_dir, "validate_forecast_requests")
        if row[-1] != "ok"
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejected_requests"), rejected)


def test_reexporting_month_preserves_other_partitions(spark, tmp_path):
    january = date(2025, 1, 31)
    february = date(2025, 2, 1)
    first_batch = [(1, 7, "m", NOON, january, 9), (2, 7, "m", NOON, february, 9)]
    first_batch += [(3, 8, "m", NOON, february, 9)]
    second_batch = [(4, 7, "m", datetime(2025, 2, 2), february, -1)]
    for name, rows in (("first", first_batch), ("second", second_batch)):
        data_dir = write_tables(tmp_path / name, saved_forecasts=rows)
        forecasts.export_forecast_files(spark, data_dir, str(tmp_path))

    for month, line in ((1, "7,2025-01-31,9"), (2, "7,2025-02-01,-1")):
        partition_dir = (
            tmp_path / f"forecasts/model_name=m/month_label=predictions_2025_0{month}"
        )
        assert read_csv_lines(partition_dir) == [
            ["series_id,date,predicted_hour", line]
        ]
