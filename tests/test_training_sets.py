"""Test nearest neighbours, class rebalancing and feature selection against brute-force references."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.frames import create_local_df
from tallyhouse.functions.draws import Draws
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.rebalancing import rebalance
from tallyhouse.models.selection import forward_selection
from tallyhouse.operators.neighbours import with_nearest
from tallyhouse.plans import training
from tallyhouse.sources.catalog import TRANSACTION_MEASURES
from tests.support import (
    assert_mean,
    assert_proportion,
    to_pandas_df,
    read_parquet_as_pandas,
)


def test_nearest_neighbours_are_exact_with_ties_outliers_and_skew(spark, either_scale):
    points = np.random.default_rng(0).standard_cauchy((1500, 3)).round()
    points[1000:] = 0
    rows = [(n, *point) for n, point in enumerate(points.tolist())]
    df = create_local_df(spark, rows, "id INT, x DOUBLE, y DOUBLE, z DOUBLE")
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2) + np.diag(
        np.full(len(points), np.inf)
    )
    actual_df = with_nearest(df, "id", [col(name) for name in "xyz"], 5, "nearest")
    assert [
        row.nearest for row in sorted(actual_df.collect())
    ] == squared_distances.argsort(kind="stable")[:, :5].tolist()


def test_rebalancing_interpolates_between_nearest_neighbours(spark, small_dir):
    rebalanced = to_pandas_df(training.rebalance_classes(spark, small_dir))
    labelled = (
        read_parquet_as_pandas(small_dir, "card_transactions")
        .dropna(subset="is_fraud")
        .sort_values("row_no")
    )
    labelled = labelled.drop_duplicates("transaction_id").set_index("row_no")
    features = labelled[TRANSACTION_MEASURES].replace([np.inf, -np.inf], 0).fillna(0)
    scaled_fraud = (features / features.std(ddof=0))[labelled.is_fraud == 1]
    original = rebalanced[rebalanced.sample_no == 0]
    synthetic = rebalanced[rebalanced.sample_no > 0]
    assert list(rebalanced.is_fraud.value_counts()) == [3 * len(scaled_fraud)] * 2
    assert not rebalanced.duplicated(["row_no", "sample_no"]).any()
    assert (
        original[TRANSACTION_MEASURES].to_numpy()
        == features.loc[original.row_no].to_numpy()
    ).all() and original.gap.isna().all()

    sources = features.loc[synthetic.row_no].to_numpy()
    neighbours = features.loc[synthetic.neighbour_row_no].to_numpy()
    assert np.allclose(
        synthetic[TRANSACTION_MEASURES],
        sources + synthetic[["gap"]].to_numpy() * (neighbours - sources),
    )
    squared_distances = (
        (
            scaled_fraud.loc[synthetic.row_no].to_numpy()[:, None]
            - scaled_fraud.to_numpy()
        )
        ** 2
    ).sum(axis=2)
    neighbour_squared_distances = squared_distances[
        np.arange(len(synthetic)),
        scaled_fraud.index.get_indexer(synthetic.neighbour_row_no),
    ]
    ranks = (squared_distances < neighbour_squared_distances[:, None]).sum(axis=1)
    assert set(ranks) == {1, 2, 3, 4, 5}
    assert_proportion(ranks == 5, 0.2)
    assert_mean(synthetic.gap, 0.5, 12**-0.5)
    assert_proportion(
        original[original.is_fraud == 0].row_no < np.median(labelled.index), 0.5
    )


@pytest.mark.parametrize(
    ("n_rare", "n_common", "expected"),
    [(0, 4, [0, 0]), (1, 4, [1, 1]), (2, 4, [4, 6]), (0, 0, [0, 0])],
)
def test_rebalancing_handles_small_and_empty_inputs(spark, n_rare, n_common, expected):
    rows = [(n, 1.0, int(n < n_rare)) for n in range(n_rare + n_common)]
    df = create_local_df(spark, rows, "id BIGINT, x DOUBLE, y INT")
    labels = [row.y for row in rebalance(df, Draws("id"), ["x"], "y").collect()]
    assert [labels.count(0), labels.count(1)] == expected


def test_forward_selection_matches_refitting_at_every_step(spark):
    weak, strong, noise, error = np.random.default_rng(1).normal(size=(4, 400))
    columns = {
        "weak": weak,
        "strong": strong * 1e6,
        "copy": 1 - strong,
        "noise": noise,
        "flat": weak * 0 + 0.1,
    }
    target = 3 * strong + weak + error
    rows = np.column_stack([*columns.values(), target]).tolist() + [
        [9.0] * 5 + [np.inf]
    ]
    df = create_local_df(
        spark, rows, ", ".join(f"{name} DOUBLE" for name in (*columns, "target"))
    )
    steps = (
        forward_selection(TrainingRows(df, "weak", list(columns)), "target")
        .orderBy("step_no")
        .collect()
    )
    assert [(row.feature, row.selected) for row in steps] == [
        ("copy", True),
        ("weak", True),
        ("noise", False),
        ("flat", False),
        ("strong", False),
    ]
    for step in steps:
        design_matrix = np.column_stack(
            [np.ones(400), *[columns[row.feature] for row in steps[: step.step_no]]]
        )
        residuals = target - design_matrix @ np.linalg.lstsq(design_matrix, target)[0]
        assert step.train_r2 == pytest.approx(
            1 - residuals.var() / target.var(), abs=1e-9
        )


def test_feature_selection_explains_shortfall_and_handles_empty_input(
    spark, small_dir, empty_dir
):
    steps = to_pandas_df(training.select_features(spark, small_dir)).sort_values(
        "step_no"
    )
    assert (
        list(steps.step_no) == list(range(1, 23))
        and steps.train_r2.is_monotonic_increasing
    )
    assert 0 < steps.selected.sum() < 22 and steps[steps.selected].train_r2.max() > 0.15
    empty_input_steps = to_pandas_df(
        training.select_features(spark, empty_dir)
    ).sort_values("step_no")
    assert (
        list(empty_input_steps.feature) == sorted(steps.feature)
        and not empty_input_steps.selected.any()
        and not empty_input_steps.train_r2.any()
    )
