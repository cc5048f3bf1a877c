"""The built-in model queries meet quality thresholds on the held-out seasons of realistic tables."""

import numpy as np
import pandas as pd
import pytest

from matchframe.plans.models import matrices, queries
from matchframe.sources.scratch import Staged
from matchframe.sources.tables import Tables


@pytest.fixture(scope="module")
def run(spark, small_dir):
    """Yield a query runner. Feature tables are tested separately, so they are built only once."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("game_rows", "cover_rows"):
            staged_df = Staged(
                getattr(matrices, name)(Tables.at(spark, small_dir))
            ).rows
            patch.setattr(matrices, name, lambda _, df=staged_df: df)
        yield lambda query: query(spark, small_dir).toPandas()


def area_under_curve(probabilities: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (
        probabilities.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.mark.parametrize(
    ("query", "least"),
    [
        (queries.linear_win_models, 0.57),
        (queries.boosted_win_model, 0.53),
        (queries.neural_win_model, 0.53),
    ],
)
def test_win_models_exceed_minimum_auc(run, query, least):
    predictions = run(query)
    assert len(predictions) > 300 and predictions["home_win_prob"].between(0, 1).all()
    assert (predictions["pick_home"] == (predictions["home_win_prob"] > 0.5)).all()
    for _, group in predictions.groupby(
        predictions.get("model_name", np.zeros(len(predictions)))
    ):
        assert area_under_curve(group["home_win_prob"], group["home_wl"]) > least


@pytest.mark.parametrize(
    ("query", "least"),
    [
        (queries.linear_score_models, {"elastic_net": 0.2, "huber": 0.2}),
        (queries.boosted_score_model, {0: 0.1}),
    ],
)
def test_predicted_margins_correlate_with_actual_margins(run, query, least):
    predictions = run(query)
    margins = predictions["home_team_score"] - predictions["away_team_score"]
    correlations = predictions.groupby(
        predictions.get("model_name", np.zeros(len(predictions)))
    )["margin_pred"].corr(margins)
    assert all(correlations[name] > threshold for name, threshold in least.items())


def test_cover_classifiers_beat_random_auc_on_training_data(run):
    model_groups = (
        run(queries.cover_classifiers)
        .query("split_name == 'train'")
        .groupby("model_name")
    )
    auc_scores = [
        area_under_curve(group["cover_prob"], group["team_covered"])
        for _, group in model_groups
    ]
    assert len(auc_scores) == 4 and min(auc_scores) > 0.5
