"""Test ROC AUC standard errors against a brute-force pairwise DeLong reference."""

from itertools import combinations

import numpy as np
import pandas as pd

from tallyhouse.metrics.uncertainty import compare_roc_aucs
from tests.support import assert_same_rows, collect_sorted_rows, to_spark_df


def delong_standard_error(pairwise_scores):
    return np.sqrt(
        sum(
            pairwise_scores.mean(axis=axis).var(ddof=1)
            / pairwise_scores.shape[1 - axis]
            for axis in (0, 1)
        )
    )


def test_auc_standard_errors_match_delong_reference(spark, either_scale):
    rng = np.random.default_rng(0)
    labels = (rng.random(300) < 0.3).astype(int)
    base_scores = labels + rng.normal(size=300) / 2
    team_scores = {
        "Constant": labels * 0.0,
        "rounded": base_scores.round(),
        "sharp": base_scores,
        "twin": base_scores * 2,
        "wrong": -base_scores,
    }
    task_masks = {
        "whole": labels >= 0,
        "one positive": (labels == 0) | (labels.cumsum() == 1),
        "no positive": labels == 0,
    }
    predictions = pd.concat(
        pd.DataFrame(
            {
                "task": task,
                "team": team,
                "entity_id": range(300),
                "flag": labels,
                "prediction": scores,
            }
        )[mask]
        for task, mask in task_masks.items()
        for team, scores in team_scores.items()
    )
    pairwise_scores = {
        team: (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
        for team, scores in team_scores.items()
    }
    expected = []
    for (team_a, a), (team_b, b) in combinations(pairwise_scores.items(), 2):
        standard_errors = [
            float(delong_standard_error(matrix)) for matrix in (a, b, a - b)
        ]
        is_significant = abs(a.mean() - b.mean()) > 1.96 * standard_errors[-1]
        expected.append(
            (
                "whole",
                team_a,
                team_b,
                float(a.mean()),
                float(b.mean()),
                *standard_errors,
                is_significant,
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            compare_roc_aucs(to_spark_df(spark, predictions), ["task"], "team")
        ),
        expected,
    )
    assert {row[-1] for row in expected} == {True, False}
