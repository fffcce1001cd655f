"""Test random forests for large tables against a brute-force search for the best splits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, desc

from tallyhouse.models import forests, tree_arrays
from tallyhouse.models.coalitions import sampled_shapley_values
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.trees import (
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
    load_forest,
)
from tallyhouse.session import LARGE_FOREST_ROWS
from tests import brute_force
from tests.support import (
    to_pandas_df,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    to_spark_df,
)
from tests.test_explanations import (
    pivot_by_feature,
    reference_shapley_values,
    make_value_function,
)

FEATURES = ["a", "b", "noise"]


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code path and fail any fit that is delegated to MLlib."""
    for estimator in (RandomForestClassifier, RandomForestRegressor):
        monkeypatch.setattr(estimator, "fit", None)
    with session_settings(spark, {LARGE_FOREST_ROWS: "1"}):
        yield


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(-10, 10, size=(900, 3)), columns=FEATURES
    ).reset_index(names="id")
    amount = 3 * pdf.a + 2 * pdf.b.abs() + rng.normal(scale=4, size=len(pdf))
    return pdf.assign(
        amount=amount,
        flag=(amount > 20).astype(int),
        copies=rng.integers(1, 4, len(pdf)),
    )


def reference_tree_predictions(pdf, depth, min_leaf_rows):
    """Return per-row predictions from a greedy tree that minimizes weighted squared error at each split."""

    def weighted_sse(subset):
        return (
            subset.copies
            @ (subset.amount - np.average(subset.amount, weights=subset.copies)) ** 2
        )

    splits = (
        [pdf[name] > value for name in FEATURES for value in pdf[name].unique()]
        if depth
        else []
    )
    splits = [
        is_above
        for is_above in splits
        if min_leaf_rows <= is_above.sum() <= len(pdf) - min_leaf_rows
    ]
    if not splits:
        return pd.Series(np.average(pdf.amount, weights=pdf.copies), pdf.index)
    best = min(
        splits,
        key=lambda is_above: weighted_sse(pdf[is_above]) + weighted_sse(pdf[~is_above]),
    )
    return pd.concat(
        [
            reference_tree_predictions(pdf[mask], depth - 1, min_leaf_rows)
            for mask in (best, ~best)
        ]
    ).sort_index()


def test_splits_are_optimal_without_bootstrap(spark, as_if_large, points, monkeypatch):
    monkeypatch.setattr(tree_arrays, "_DRAWS", np.ones_like(tree_arrays._DRAWS))
    df = to_spark_df(spark, points).repartition(3)
    settings = ForestSettings(trees=2, max_depth=4, min_leaf_rows=80)
    forest = fit_forest_regressor(
        TrainingRows(df, "id", FEATURES, col("copies")), "amount", settings
    )
    actual = to_pandas_df(forest.predict(df, "estimate")).sort_values("id")
    assert list(actual.estimate) == pytest.approx(
        list(reference_tree_predictions(points, 4, 80)), abs=1e-9
    )


def test_large_table_uses_histograms_and_bootstraps_each_tree_from_all_rows(spark):
    large_df = spark.range(120_000).withColumn(
        "flag", (col("id") >= 90_000).cast("int")
    )
    forest = fit_forest_classifier(
        TrainingRows(large_df, "id", ["id"]), "flag", ForestSettings(max_depth=1)
    )
    assert list(forest.n_rows[:, 1]) == pytest.approx([120_000] * 100, rel=0.02)
    assert forest.n_rows[:, 1].std() == pytest.approx(120_000**0.5, rel=0.3)
    assert forest.values[:, 2].max() < 0.03 and forest.values[:, 3].min() > 0.95


def test_forest_is_invariant_to_row_order_partitioning_and_save_load(
    spark, as_if_large, points, tmp_path
):
    train_df = to_spark_df(spark, points[:600])
    holdout_df = to_spark_df(spark, points[600:])
    forest, reordered_forest = (
        fit_forest_classifier(
            TrainingRows(df, "id", FEATURES).balanced("flag"),
            "flag",
            ForestSettings(10, 3),
        )
        for df in (train_df, train_df.orderBy(desc("noise")).repartition(3))
    )
    reordered_forest.save(f"{tmp_path}/forest")
    predictions_df = forest.predict(holdout_df, "p")
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        load_forest(spark, f"{tmp_path}/forest").predict(holdout_df, "p")
    )
    assert (
        brute_force.reference_roc_auc(
            *to_pandas_df(predictions_df)[["flag", "p"]].to_numpy().T
        )
        > 0.95
    )


@pytest.mark.parametrize("flag", [0, 1])
def test_forest_trained_on_one_class_always_predicts_it(
    spark, as_if_large, points, flag
):
    train = TrainingRows(
        to_spark_df(spark, points[points.flag == flag]), "id", FEATURES
    )
    forest = fit_forest_classifier(train, "flag", ForestSettings(3, 2))
    assert set(to_pandas_df(forest.predict(to_spark_df(spark, points), "p")).p) == {
        flag
    }


def test_coalitions_are_batch_scored_without_extra_shuffle(spark, as_if_large, points):
    df = to_spark_df(spark, points)
    baseline = dict.fromkeys(FEATURES, 0)
    forest = fit_forest_classifier(
        TrainingRows(df, "id", FEATURES), "flag", ForestSettings(5, 2)
    )
    shapley_df = sampled_shapley_values(forest, df, "id", baseline)
    assert (
        get_physical_plan(shapley_df).count("ArrowEvalPython") == 1
        and get_physical_plan(shapley_df).count("RoundRobin") <= 1
    )
    actual = pivot_by_feature(to_pandas_df(shapley_df), "id", "contribution", baseline)
    assert actual == pytest.approx(
        reference_shapley_values(make_value_function(spark, forest), points, baseline),
        abs=1e-12,
    )


def test_histogram_count_does_not_grow_with_partition_count(
    spark, as_if_large, points, monkeypatch
):
    histogram_counts = []
    original_chosen_splits = forests._chosen_splits

    def chosen_splits_spy(histograms, *args):
        histogram_counts.append(histograms.count())
        return original_chosen_splits(histograms, *args)

    monkeypatch.setattr(forests, "_chosen_splits", chosen_splits_spy)
    train = TrainingRows(to_spark_df(spark, points).repartition(12), "id", FEATURES)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        fit_forest_regressor(train, "amount", ForestSettings(trees=7, max_depth=1))
    assert histogram_counts == [2 * 7]


def test_histogram_subtraction_produces_same_forest(
    spark, as_if_large, points, monkeypatch
):
    noisy_pdf = points.assign(
        flag=points.flag.mask(points.id % 3 == 0, 1 - points.flag)
    )
    train = TrainingRows(
        to_spark_df(spark, noisy_pdf), "id", FEATURES, col("copies")
    ).balanced("flag")
    settings = ForestSettings(trees=2, max_depth=9, min_leaf_rows=1)
    reference_forest = fit_forest_classifier(train, "flag", settings)
    monkeypatch.setattr(forests, "_MIN_SUBTRACTED_ROWS", 1)
    monkeypatch.setattr(forests, "tally_level", None)
    subtraction_forest = fit_forest_classifier(train, "flag", settings)
    assert np.isfinite(reference_forest.thresholds[:, 256:]).any()
    for name in ("splits", "thresholds", "values", "n_rows"):
        assert np.array_equal(
            getattr(subtraction_forest, name), getattr(reference_forest, name)
        )


def random_blocks(rng, n_features):
    """Yield random blocks of varying size in which most rows have target 0 and the same weight."""
    for n_rows in (3000, 1, 700):
        weights = rng.choice([0, 0.5, 3], n_rows, p=[0.1, 0.7, 0.2])
        targets = weights * rng.choice([-2, 0, 1], n_rows, p=[0.1, 0.7, 0.2])
        bins = rng.integers(
            tree_arrays.N_BINS, size=(n_rows, n_features), dtype=np.uint8
        )
        yield rng.integers(2**64, size=n_rows, dtype=np.uint64), weights, targets, bins


@pytest.mark.parametrize("level", [0, 1, 7, 8, 9, 11])
def test_root_histograms_are_batched_and_child_histograms_match_full_level(
    level, monkeypatch
):
    rng = np.random.default_rng(level)
    width = 1 << level
    blocks = list(random_blocks(rng, 3))
    salts = rng.integers(2**64, size=4, dtype=np.uint64)
    tree_state = (
        salts,
        rng.integers(3, size=(4, width)),
        rng.integers(32, size=(4, width), dtype=np.uint8),
    )
    node_mask = forests._smaller_sibling_mask(rng.random((4, 2 * width)))
    level_histograms = tree_arrays.tally_level(
        blocks, *tree_state, np.tile(np.arange(3), (4, width, 1))
    )
    if not level:
        monkeypatch.setattr(tree_arrays, "_bootstrap", None)
    for tree, actual in enumerate(
        tree_arrays.tally_children(blocks, *tree_state, node_mask, 3)
    ):
        expected = tree_arrays.histograms_by_node(level_histograms[tree], width)[
            :, node_mask[tree, width:]
        ]
        assert np.array_equal(
            tree_arrays.histograms_by_node(actual, max(width // 2, 1)), expected
        )


@pytest.mark.parametrize("depth", [1, 7, 10])
@pytest.mark.parametrize("n_rows", [0, 1, 13_001])
def test_bitmap_scoring_matches_node_by_node_traversal(depth, n_rows):
    rng = np.random.default_rng(depth)
    features = rng.integers(5, size=(n_rows, 3)).astype(float)
    offsets = np.arange(n_rows) * 3
    splits = rng.integers(3, size=(5, 1 << depth))
    thresholds = rng.choice([0, 1, 2.5, np.inf], (5, 1 << depth))
    values = rng.random((5, 2 << depth))
    expected = sum(
        values[n][
            tree_arrays.traverse_tree(
                features, offsets, splits[n], thresholds[n], depth
            )
        ]
        for n in range(5)
    )
    actual = tree_arrays.sum_leaf_values(
        features,
        splits,
        thresholds,
        values,
        tree_arrays.top_level_splits(splits, thresholds),
    )
    assert np.array_equal(actual, expected)
