import numpy as np
import pytest

from docshelf.llm.boosting import BoostedTrees
from docshelf.llm.calibration import best_threshold
from tests.helpers import make_df


def make_noisy_ring(seed, count):
    rng = np.random.default_rng(seed)
    points = rng.uniform(-1, 1, (count, 2))
    is_inside = (points**2).sum(axis=1) < 0.5
    return points, (is_inside ^ (rng.random(count) < 0.1)).astype(int), is_inside


def test_learns_nonlinear_boundary_and_sql_scores_match_numpy(spark):
    model = BoostedTrees.fit(*make_noisy_ring(1, 4000)[:2]).calibrated(
        *make_noisy_ring(2, 2000)[:2]
    )
    points, labels, is_inside = make_noisy_ring(3, 1000)
    probabilities = model.probabilities(points)
    assert ((probabilities > 0.5) == is_inside).mean() > 0.95
    for mask in (probabilities > 0.5, probabilities <= 0.5):
        assert probabilities[mask].mean() == pytest.approx(
            labels[mask].mean(), abs=0.04
        )
    scored_df = make_df(spark, "x DOUBLE, y DOUBLE", points.tolist()).selectExpr(
        model.sql(["x", "y"])
    )
    assert [row[0] for row in scored_df.collect()] == pytest.approx(probabilities)


def test_higher_recall_weight_lowers_threshold():
    scores = np.array([0.9, 0.8, 0.5, 0.5, 0.5, 0.3, 0.1])
    labels = np.array([1, 1, 0, 0, 0, 1, 0])
    assert best_threshold(scores, labels) == pytest.approx(0.65)
    assert best_threshold(scores, labels, recall_weight=3) == pytest.approx(0.2)
