"""Test the lasso path against the KKT optimality conditions and proximal gradient descent on row-level data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.jobs.regularization import shortfall_lasso_path
from tallyhouse.models.lasso import fit_lasso_path
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.tasks import CASHFLOW
from tests.labelled_rows import (
    write_modified_bank,
    other_answers,
    load_standardized_splits,
)
from tests.support import read_csv_as_pandas, to_pandas_df, get_single_run, to_spark_df


def assert_optimal(features, targets, penalties, path):
    x_centred = features - features.mean(axis=0)
    y_centred = targets - targets.mean()
    assert (
        penalties[0]
        == pytest.approx(np.abs(y_centred @ x_centred).max() / len(y_centred))
        and not path[0].any()
    )
    for penalty, weights in zip(penalties, path, strict=True):
        neg_gradient = (y_centred - x_centred @ weights) @ x_centred / len(y_centred)
        assert np.abs(neg_gradient).max() <= penalty * (1 + 1e-7)
        assert neg_gradient[weights != 0] == pytest.approx(
            penalty * np.sign(weights[weights != 0]), rel=1e-7
        )


def held_out_errors(features, targets, is_held_out, penalty):
    """Fit a lasso on the training rows by proximal gradient descent and return the held-out prediction errors."""
    feature_means = features[~is_held_out].mean(axis=0)
    target_mean = targets[~is_held_out].mean()
    x_centred = features[~is_held_out] - feature_means
    weights = np.zeros(features.shape[1])
    step_size = len(x_centred) / np.linalg.norm(x_centred, 2) ** 2
    for _ in range(4000):
        weights += (
            step_size
            * (targets[~is_held_out] - target_mean - x_centred @ weights)
            @ x_centred
            / len(x_centred)
        )
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size * penalty, 0
        )
    return (
        (features[is_held_out] - feature_means) @ weights
        + target_mean
        - targets[is_held_out]
    )


@pytest.mark.parametrize("n_rows", [6, 300])
def test_weights_are_optimal_with_duplicate_collinear_and_constant_features(
    spark, n_rows, caplog
):
    rng = np.random.default_rng(n_rows)
    base = rng.normal(size=(n_rows, 8))
    near_duplicate = base[:, 0] + rng.normal(size=n_rows) / 1000
    features = np.column_stack(
        [
            base,
            base[:, 1],
            base[:, 2] - base[:, 3],
            near_duplicate,
            np.full(n_rows, 0.1),
        ]
    )
    targets = base[:, :4] @ [5, -3, 2, 1] + rng.normal(size=n_rows) + 100
    feature_cols = [f"x{n}" for n in range(12)]
    df = to_spark_df(
        spark,
        pd.DataFrame(features, columns=feature_cols)
        .assign(y=targets)
        .reset_index(names="id"),
    )
    path = fit_lasso_path(TrainingRows(df, "id", feature_cols), "y", col("id") % 3)
    assert_optimal(features, targets, path.penalties, path.weights)
    assert not path.weights[:, -1].any() and "converged" not in caplog.text


def test_shortfall_path_is_cross_validated_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    data_dir = write_modified_bank(awkward_dir, tmp_path / "in", other_answers)
    actual = to_pandas_df(shortfall_lasso_path(spark, data_dir, f"{tmp_path}/out"))
    (train, train_features), _ = load_standardized_splits(awkward_dir, CASHFLOW)
    features = train_features[np.isfinite(train.amount)]
    targets = train.amount[np.isfinite(train.amount)].to_numpy()
    steps = actual.groupby("step_no").first()
    assert list(steps.penalty) == pytest.approx(
        steps.penalty[0] * 10 ** (-np.arange(31) / 10)
    )
    assert_optimal(
        features,
        targets,
        steps.penalty.to_numpy(),
        actual.weight.to_numpy().reshape(31, 22),
    )

    folds = np.arange(len(targets)) % 5
    for step in (0, 3, 9):
        errors = np.concatenate(
            [
                held_out_errors(features, targets, folds == n, steps.penalty[step])
                for n in range(5)
            ]
        )
        assert steps.cv_rmse[step] == pytest.approx(np.sqrt((errors**2).mean()))
    assert list(steps.index[steps.chosen]) == [steps.cv_rmse.idxmin()]
    selected = read_csv_as_pandas(
        get_single_run(tmp_path / "out") / "selected_features"
    )
    assert set(selected.feature) == set(
        actual.feature[actual.chosen & (actual.weight != 0)]
    )


@pytest.mark.parametrize(("amount", "n_rows"), [(7.7, 31 * 22), (None, 0)])
def test_handles_constant_or_null_target(spark, awkward_dir, tmp_path, amount, n_rows):
    data_dir = write_modified_bank(
        awkward_dir, tmp_path, lambda row: {"amount": amount}
    )
    actual = to_pandas_df(shortfall_lasso_path(spark, data_dir))
    assert len(actual) == n_rows and not actual[["penalty", "weight", "cv_rmse"]].any(
        axis=None
    )
    assert list(actual.chosen) == list(actual.step_no == 0)
