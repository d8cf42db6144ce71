"""Test that early stopping needs few fits and validation passes for a model with many trees."""

from types import SimpleNamespace
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from crestcast.models import classifier
from crestcast.models.classifier import TrainingData, ClassifierConfig, fit_classifier
from crestcast.operators.features import FEATURES

N_DAYS = 1_000_000


@pytest.fixture
def fit(spark, tmp_path, monkeypatch):
    """Fit with mocked losses, lowest at round ``best`` on the full set and ``previewed`` on samples."""
    columns = dict.fromkeys(["peak_hour", "day_no", *FEATURES], lit(1))
    full_df = spark.range(10).withColumns(columns | {"is_validation": lit(False)})

    def run_fit(best, previewed):
        fitted_tree_counts, validated_tree_counts = [], []

        def fake_loss_curve(model, df):
            best_round = best if df is full_df else previewed
            rounds = range(1, model.n_trees + 1)
            validated_tree_counts.extend([model.n_trees] * (df is full_df))
            curve = {
                "boost_round": rounds,
                "n_days": [N_DAYS if df is full_df else 1] * len(rounds),
                "log_loss": [
                    1 + abs(boost_round - best_round) / 100 for boost_round in rounds
                ],
                "is_best": [False] * len(rounds),
            }
            return SimpleNamespace(toArrow=lambda: pa.table(curve))

        monkeypatch.setattr(
            ClassifierConfig,
            "estimator",
            lambda _, n: fitted_tree_counts.append(n) or MagicMock(),
        )
        monkeypatch.setattr(classifier, "_read_forest", lambda *_: None)
        monkeypatch.setattr(classifier, "loss_curve", fake_loss_curve)
        assert (
            fit_classifier(
                TrainingData([1, 2], full_df, full_df), str(tmp_path)
            ).n_trees
            == best
        )
        saved_curve = spark.read.parquet(f"{tmp_path}/loss_curve").collect()
        assert [row.n_days for row in saved_curve] == [N_DAYS] * (
            best + ClassifierConfig().patience
        )
        return fitted_tree_counts, validated_tree_counts

    return run_fit


def test_only_first_and_last_fits_use_full_validation_set(fit):
    assert fit(best=300, previewed=300) == ([60, 240, 960], [60, 320])


@pytest.mark.parametrize("previewed", [20, 135, 400])
@pytest.mark.parametrize("best", [135, 300])
def test_unrepresentative_validation_sample_does_not_change_model(fit, best, previewed):
    _, validated_tree_counts = fit(best, previewed)
    assert validated_tree_counts[-1] >= best + ClassifierConfig().patience
