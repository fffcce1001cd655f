"""Test the pairwise ranker against a brute-force reference over all positive-negative pairs."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.jobs.campaign import adoption_ranking_model
from tallyhouse.models.newton import minimize
from tallyhouse.models.pairwise import fit_pairwise_ranker, pairwise_loss
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.tasks import ADOPTION
from tests import brute_force
from tests.labelled_rows import (
    write_modified_bank,
    other_answers,
    load_standardized_splits,
)
from tests.support import (
    read_csv_as_pandas,
    to_pandas_df,
    get_single_run,
    session_settings,
    to_spark_df,
)


def reference_pairwise_loss(features, labels, weights):
    pair_diffs = (features[labels == 1][:, None] - features[labels != 1]).reshape(
        -1, len(weights)
    )
    slack = np.maximum(1 - pair_diffs @ weights, 0)
    return (
        (slack**2).mean(),
        -2 * slack @ pair_diffs / len(pair_diffs),
        2 * pair_diffs.T * (slack > 0) @ pair_diffs / len(pair_diffs),
    )


# None of these weights puts a pair exactly on the margin, where the loss has no second derivative.
@pytest.mark.parametrize("weights", [(0, 0, 0), (0.37, -0.81, 0), (9.13, 4.301, -7.7)])
def test_pairwise_loss_and_derivatives_match_reference(spark, weights):
    rng = np.random.default_rng(0)
    features = rng.integers(-2, 3, size=(400, 3)).astype(float)
    labels = (rng.random(400) < 0.3).astype(int)
    df = to_spark_df(
        spark,
        pd.DataFrame(features, columns=["x", "y", "z"])
        .assign(label=labels)
        .reset_index(names="id"),
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        result = pairwise_loss(df, 10**9, np.array(weights, float))
    for actual, expected in zip(
        result,
        reference_pairwise_loss(features, labels, np.array(weights)),
        strict=True,
    ):
        assert actual == pytest.approx(expected, rel=1e-11, abs=1e-12)


def test_weights_are_zero_without_pairs(spark):
    df = to_spark_df(
        spark, pd.DataFrame({"id": [1, 2], "x": [1.0, 5.0], "label": [1, 1]})
    )
    assert fit_pairwise_ranker(TrainingRows(df, "id", ["x"]), "label").weights == {
        "x": 0.0
    }


def test_newton_halves_step_on_overshoot():
    def pseudo_huber_loss(weights):
        root = np.sqrt(1 + (weights - 5) ** 2)
        return root.sum(), (weights - 5) / root, np.diag(root**-3)

    assert minimize(pseudo_huber_loss, 1, ridge=1e-12) == pytest.approx([5.0])


def test_call_list_matches_reference_regardless_of_eval_labels(
    spark, awkward_dir, tmp_path
):
    input_dir = write_modified_bank(awkward_dir, tmp_path / "in", other_answers)
    actual = to_pandas_df(
        adoption_ranking_model(spark, input_dir, f"{tmp_path}/out")
    ).sort_values("customer_id")
    (train, train_features), (held_out, held_out_features) = load_standardized_splits(
        awkward_dir, ADOPTION
    )
    weights = np.zeros(train_features.shape[1])
    ridge = np.eye(train_features.shape[1]) / len(train)
    for _ in range(100):
        _, gradient, hessian = reference_pairwise_loss(
            train_features, train.flag.to_numpy(), weights
        )
        weights -= np.linalg.solve(hessian + ridge, gradient + ridge @ weights) / 2
    assert list(actual.customer_id) == list(held_out.index)
    assert list(actual.ranking_score) == pytest.approx(
        brute_force.sigmoid(held_out_features @ weights), abs=1e-10
    )

    run_dir = get_single_run(tmp_path / "out")
    ranked = actual.sort_values("ranking_score", ascending=False, kind="stable")
    assert list(ranked.list_rank) == list(range(1, len(actual) + 1))
    assert list(read_csv_as_pandas(run_dir / "call_list").customer_id) == list(
        ranked.customer_id
    )
    metrics = dict(read_csv_as_pandas(run_dir / "metrics").values)
    assert set(metrics) == set(ADOPTION.kind.metrics)
    assert metrics["auc_roc"] == pytest.approx(
        brute_force.reference_roc_auc(
            1 - held_out.flag.to_numpy(), held_out_features @ weights
        )
    )
