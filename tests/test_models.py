import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from tallyhouse.frames import create_local_df
from tallyhouse.functions.draws import Draws
from tallyhouse.models import trees
from tallyhouse.models.attribution import (
    boosted_shapley_values,
    linear_shapley_values,
    rank_features,
)
from tallyhouse.models.linear import fit_linear, fit_logistic
from tallyhouse.models.preparation import TrainingRows, fit_scaler
from tallyhouse.session import clone_session
from tallyhouse.sources.scratch import materialize
from tests import brute_force
from tests.support import to_pandas_df, collect_sorted_rows

FEATURES = ["a", "b", "noise"]
SMALL_FOREST = trees.ForestSettings(trees=10, max_depth=4)


@pytest.fixture(scope="module")
def rows(spark):
    draws = Draws("id")
    features_df = spark.range(1500).withColumns(
        {name: draws[name].normal() for name in FEATURES}
    )
    amount = 3 * col("a") + 2 * F.abs("b") + draws["error"].normal()
    derived_columns = {
        "complement": 1 - col("a"),
        "constant": lit(0.1),
        "copies": draws["copies"].integer(1, 3),
        "amount": when(col("id") % 50 == 0, math.nan).when(col("id") % 50 > 1, amount),
        "flag": (amount > 4).cast("int"),
    }
    return materialize(features_df.withColumns(derived_columns))


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(rows):
    scaler = fit_scaler(rows, ["a", "constant"])
    scaled = to_pandas_df(scaler.apply(rows))
    assert (scaled.a.mean(), scaled.a.std(ddof=0)) == pytest.approx((0, 1))
    assert scaler.spreads["constant"] == 1 and set(scaled.constant) == {0}


def test_balanced_weights_give_classes_equal_total_weight(rows):
    train = TrainingRows(rows, "id", FEATURES, col("copies")).balanced("flag")
    weighted = to_pandas_df(rows.withColumn("weight", train.weight))
    assert list(weighted.groupby("flag").weight.sum()) == pytest.approx(
        [weighted.copies.sum() / 2] * 2
    )


def test_weighted_logistic_fit_matches_reference_on_repeated_rows(rows):
    features = [*FEATURES, "complement"]
    model = fit_logistic(TrainingRows(rows, "id", features, col("copies")), "flag")
    repeated = to_pandas_df(rows).pipe(
        lambda pdf: pdf.loc[pdf.index.repeat(pdf.copies)]
    )
    weights, intercept = brute_force.logistic_fit(
        repeated[features].to_numpy(), repeated.flag.to_numpy()
    )
    assert [*model.weights.values(), model.intercept] == pytest.approx(
        [*weights, intercept], abs=1e-8
    )


@pytest.mark.parametrize(
    "n_rows",
    [1500, 5, 3],
    ids=["many rows", "fewer rows than features", "one usable row"],
)
def test_least_squares_returns_minimum_norm_solution(rows, n_rows):
    features = [*FEATURES, "complement", "constant"]
    train_df = rows.where(col("id") < n_rows)
    model = fit_linear(TrainingRows(train_df, "id", features), "amount")
    train_pdf = to_pandas_df(train_df)
    weights, intercept = brute_force.fit_least_squares(
        train_pdf[features].to_numpy(), train_pdf.amount.to_numpy()
    )
    assert [*model.weights.values(), model.intercept] == pytest.approx(
        [*weights, intercept], abs=1e-9
    )
    contributions = to_pandas_df(linear_shapley_values(model, rows)).sum(axis=1)
    assert list(contributions + intercept) == pytest.approx(
        list(to_pandas_df(model.predict(rows, "p")).p)
    )


@pytest.mark.parametrize("flag", [0, 1])
def test_classifiers_handle_single_class(rows, flag):
    train = TrainingRows(rows.where(col("flag") == flag), "id", FEATURES).balanced(
        "flag"
    )
    for model in (
        fit_logistic(train, "flag"),
        trees.fit_forest_classifier(train, "flag", SMALL_FOREST),
    ):
        assert set(to_pandas_df(model.predict(rows, "p")).p) == {flag}


def test_fit_raises_on_empty_training_set(rows):
    for fit in (fit_linear, fit_logistic, trees.fit_forest_regressor):
        with pytest.raises(ValueError, match="no training rows"):
            fit(TrainingRows(rows.limit(0), "id", FEATURES), "amount")


def test_forest_is_unchanged_by_row_order_partitioning_and_save_load(rows, tmp_path):
    train_df = rows.where("id < 1000")
    held_out_df = rows.where("id >= 1000")
    forest, repartitioned_forest = (
        trees.fit_forest_classifier(
            TrainingRows(df, "id", FEATURES).balanced("flag"), "flag", SMALL_FOREST
        )
        for df in (train_df, train_df.orderBy(desc("noise")).repartition(3))
    )
    repartitioned_forest.save(f"{tmp_path}/forest")
    predictions_df = forest.predict(held_out_df, "p").select("id", "flag", "p")
    reloaded_predictions_df = (
        trees.TreeModel.load(f"{tmp_path}/forest")
        .predict(held_out_df, "p")
        .select("id", "flag", "p")
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        reloaded_predictions_df
    )
    assert (
        brute_force.reference_roc_auc(
            *to_pandas_df(predictions_df)[["flag", "p"]].to_numpy().T
        )
        > 0.93
    )


def test_forest_predicts_in_session_with_observed_metrics(spark):
    df = clone_session(spark).range(50).withColumn("flag", col("id") % 2)
    df.observe(Observation(), count("*")).collect()
    forest = trees.fit_forest_classifier(
        TrainingRows(df, "id", ["id"]), "flag", SMALL_FOREST
    )
    assert len(forest.predict(df, "p").collect()) == 50


def test_large_forest_bootstraps_each_tree_from_all_rows(spark):
    df = (
        spark.range(70_000)
        .withColumn("a", Draws("id").unit())
        .withColumn("flag", (col("a") > 0.5).cast("int"))
    )
    forest = trees.fit_forest_classifier(
        TrainingRows(df, "id", ["a"]), "flag", trees.ForestSettings(max_depth=1)
    )
    sample_sizes = [
        tree._java_obj.rootNode().impurityStats().rawCount()
        for tree in forest.ensemble.trees
    ]
    assert sample_sizes == pytest.approx([70_000] * 100, rel=0.02)


def test_tree_shapley_values_match_brute_force(rows):
    settings = trees.BoostingSettings(max_trees=3, max_depth=4, min_gain=0.0)
    model = trees.fit_boosted_classifier(
        TrainingRows(rows, "id", FEATURES), "flag", col("id") % 10 == 0, settings
    )
    ensemble = model.ensemble
    roots = [tree_to_dict(tree._java_obj.rootNode()) for tree in ensemble.trees]

    def log_odds(values, known_features):
        return 2 * np.dot(
            ensemble.treeWeights,
            [expected_output(root, values, known_features) for root in roots],
        )

    sample_df = create_local_df(
        rows.sparkSession,
        rows.select(*FEATURES).take(12),
        "a DOUBLE, b DOUBLE, noise DOUBLE",
    )
    explanations = zip(
        model.predict(sample_df, "p").collect(),
        boosted_shapley_values(model, sample_df).collect(),
        strict=True,
    )
    for values, contributions in explanations:
        feature_orders = list(permutations(range(3)))
        expected = np.zeros(3)
        for order in feature_orders:
            for position, feature in enumerate(order):
                expected[feature] += log_odds(values, order[: position + 1]) - log_odds(
                    values, order[:position]
                )
        assert list(contributions) == pytest.approx(
            expected / len(feature_orders), abs=1e-9
        )
        assert brute_force.sigmoid(
            log_odds(values, ()) + sum(contributions)
        ) == pytest.approx(values.p)
    assert [
        row.feature
        for row in rank_features(boosted_shapley_values(model, rows)).collect()
    ] == FEATURES


def tree_to_dict(node):
    node_dict = {"rows": node.impurityStats().rawCount(), "output": node.prediction()}
    if node.numDescendants():
        node_dict["split"] = node.split().featureIndex(), node.split().threshold()
        node_dict["children"] = tree_to_dict(node.leftChild()), tree_to_dict(
            node.rightChild()
        )
    return node_dict


def expected_output(node, values, known_features):
    """Return a tree's expected output, weighting branches on unknown features by training row count."""
    if "split" not in node:
        return node["output"]
    feature, threshold = node["split"]
    if feature in known_features:
        return expected_output(
            node["children"][values[feature] > threshold], values, known_features
        )
    return sum(
        child["rows"] / node["rows"] * expected_output(child, values, known_features)
        for child in node["children"]
    )
