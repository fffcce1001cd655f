"""Test sampled Shapley values against exact values computed by enumerating all coalitions."""

import math
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql.functions import expr, rand

from tallyhouse.jobs.explanations import explain_models, fraud_score_explanations
from tallyhouse.models.coalitions import (
    exact_shapley_values,
    sampled_shapley_values,
    typical_row,
)
from tallyhouse.plans import features_sql
from tallyhouse.plans.fraud_model import FraudModel
from tallyhouse.plans.fraud_rows import FRAUD_FEATURES, read_fraud_transactions
from tests import brute_force
from tests.support import (
    read_csv_as_pandas,
    to_pandas_df,
    get_single_run,
    get_physical_plan,
    run_sql,
    session_settings,
    to_spark_df,
)

BASELINE_VALUES = {"a": 0.5, "b": -1.0, "c": 0.0, "d": 2.0}


class SqlExpressionModel:
    """A test model that predicts by evaluating a single SQL expression."""

    def __init__(self, expression):
        self.expression = expression

    def predict(self, df, output_col):
        return df.withColumn(output_col, expr(self.expression))


def reference_shapley_values(value_fn, rows, baseline):
    """Return exact Shapley values by row and feature. ``value_fn`` maps a pandas DataFrame of features to model outputs."""
    n_features = len(baseline)
    coalition_masks = np.array(list(product([False, True], repeat=n_features)))
    masked_inputs = np.where(
        coalition_masks,
        rows[list(baseline)].to_numpy()[:, None],
        list(baseline.values()),
    )
    coalition_values = np.reshape(
        value_fn(
            pd.DataFrame(masked_inputs.reshape(-1, n_features), columns=list(baseline))
        ),
        (len(rows), -1),
    )
    n_other_features = coalition_masks.sum(axis=1, keepdims=True) - coalition_masks
    weights = np.where(coalition_masks, 1, -1) / (
        n_features * np.vectorize(math.comb)(n_features - 1, n_other_features)
    )
    return coalition_values @ weights


def make_value_function(spark, model):
    def predict(features):
        scored_df = model.predict(to_spark_df(spark, features.reset_index()), "output")
        return to_pandas_df(scored_df).sort_values("index").output.to_numpy()

    return predict


def pivot_by_feature(explanations, key_col, value_col, features):
    return explanations.pivot(index=key_col, columns="feature", values=value_col)[
        list(features)
    ].to_numpy()


@pytest.fixture(scope="module")
def rows():
    values = np.random.default_rng(0).normal(size=(120, 4))
    values[0], values[1:20, 2] = list(BASELINE_VALUES.values()), BASELINE_VALUES["c"]
    return pd.DataFrame(values, columns=list(BASELINE_VALUES)).reset_index(names="id")


def test_estimates_match_full_enumeration_within_reported_error(spark, rows):
    model = SqlExpressionModel("tanh(a * b * c * d) + greatest(a, b, c)")
    actual = to_pandas_df(
        sampled_shapley_values(
            model, to_spark_df(spark, rows), "id", BASELINE_VALUES, n_rings=40
        )
    )
    estimates, std_errors = (
        pivot_by_feature(actual, "id", column, BASELINE_VALUES)
        for column in ("contribution", "std_error")
    )
    residuals = estimates - reference_shapley_values(
        make_value_function(spark, model), rows, BASELINE_VALUES
    )
    assert (
        np.abs(residuals[:20]).max() < 1e-12
        and not estimates[0].any()
        and not estimates[:20, 2].any()
    )
    assert (np.abs(residuals) <= 5 * std_errors + 1e-12).all()
    assert np.sqrt((residuals**2).sum() / (std_errors**2).sum()) == pytest.approx(
        1, abs=0.3
    )


def test_single_ring_is_exact_for_pairwise_interactions_without_python_udfs(
    spark, rows
):
    model = SqlExpressionModel("a * b - 3 * c * d + exp(a) * sin(d)")
    shapley_df = sampled_shapley_values(
        model, to_spark_df(spark, rows).repartition(5), "id", BASELINE_VALUES, n_rings=1
    )
    actual = to_pandas_df(shapley_df)
    expected = reference_shapley_values(
        make_value_function(spark, model), rows, BASELINE_VALUES
    )
    assert pivot_by_feature(
        actual, "id", "contribution", BASELINE_VALUES
    ) == pytest.approx(expected, abs=1e-12)
    assert (
        actual.std_error.isna().all()
        and "Python" not in get_physical_plan(shapley_df)
        and "Join" not in get_physical_plan(shapley_df)
    )


def test_codegen_stays_below_jit_method_size_limit_with_ten_features(spark):
    baseline = {f"x{n}": 0.0 for n in range(10)}
    wide_df = (
        spark.range(5)
        .withColumns({name: rand(n) for n, name in enumerate(baseline)})
        .repartition(2)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        shapley_df = sampled_shapley_values(
            SqlExpressionModel(" + ".join(baseline)), wide_df, "id", baseline
        )
        generated_code = spark._jvm.PythonSQLUtils.explainString(
            shapley_df._jdf.queryExecution(), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_exact_shapley_values_match_reference(spark, rows):
    model = SqlExpressionModel("tanh(a * b * c * d) + greatest(a, b, c)")
    shapley_df = exact_shapley_values(
        model, to_spark_df(spark, rows), "id", BASELINE_VALUES
    )
    actual = pivot_by_feature(
        to_pandas_df(shapley_df), "id", "contribution", BASELINE_VALUES
    )
    assert actual == pytest.approx(
        reference_shapley_values(
            make_value_function(spark, model), rows, BASELINE_VALUES
        ),
        abs=1e-12,
    )
    assert (
        not actual[0].any()
        and not actual[:20, 2].any()
        and "Join" not in get_physical_plan(shapley_df)
    )


def test_exact_shapley_values_rejects_too_many_features(spark):
    with pytest.raises(ValueError, match="sample them"):
        exact_shapley_values(
            SqlExpressionModel("1"),
            spark.range(1),
            "id",
            {f"x{n}": 0 for n in range(17)},
        )


def test_explains_and_ranks_features_of_mllib_pipeline_with_string_categories(
    spark, rows, tmp_path
):
    labelled = rows.assign(
        kind=np.where(rows.b > 0, "up", "down"), label=(rows.a > 0) & (rows.b > 0)
    )
    df = to_spark_df(spark, labelled.astype({"label": float}))
    indexer = StringIndexer(inputCol="kind", outputCol="code")
    assembler = VectorAssembler(inputCols=["a", "code", "d"])
    model = Pipeline(
        stages=[
            indexer,
            assembler.setOutputCol("features"),
            DecisionTreeClassifier(maxDepth=2),
        ]
    ).fit(df)
    actual = to_pandas_df(
        explain_models(
            {"tree": model},
            df,
            "id",
            {"a": 1.0, "kind": "down", "d": 0.0},
            str(tmp_path),
        )
    )
    totals = actual.groupby("id").agg(
        {"contribution": "sum", "prediction": "max", "base_prediction": "max"}
    )
    assert list(totals.contribution) == pytest.approx(
        list(totals.prediction - totals.base_prediction), abs=1e-12
    )
    ranking = read_csv_as_pandas(
        get_single_run(tmp_path) / "feature_ranking"
    ).sort_values("importance_rank")
    assert (
        list(ranking.feature) == ["kind", "a", "d"]
        and ranking.importance.iloc[-1] < 1e-12
    )


def test_typical_row_uses_lower_median(spark):
    assert typical_row(
        to_spark_df(spark, pd.DataFrame({"x": [9, 1, 4, 2]})), ["x"]
    ) == {"x": 2}


def test_fraud_explanations_approximate_exact_values_for_both_models(
    spark, small_dir, tmp_path
):
    actual = to_pandas_df(fraud_score_explanations(spark, small_dir, str(tmp_path)))
    features = run_sql(small_dir, features_sql.FRAUD_FEATURES).to_pandas()
    train_set = features[features.split == "train"]
    eval_set = features[features.split == "eval"]
    eval_set = eval_set.drop_duplicates("transaction_id").sort_values("transaction_id")
    assert (
        len(actual)
        == 20 * len(eval_set)
        == len(read_csv_as_pandas(get_single_run(tmp_path) / "contributions"))
    )
    totals = actual.groupby(["model", "transaction_id"]).contribution.transform("sum")
    assert (totals - actual.fraud_probability + actual.base_probability).abs().max(
        skipna=False
    ) < 1e-12

    x_train = train_set[FRAUD_FEATURES].to_numpy(float)
    weights, intercept = brute_force.logistic_fit(
        *brute_force.standardized(x_train), train_set.is_fraud.to_numpy()
    )

    def predict_logistic(masked_inputs):
        return brute_force.sigmoid(
            brute_force.standardized(x_train, masked_inputs.to_numpy())[1] @ weights
            + intercept
        )

    forest = FraudModel.fit(read_fraud_transactions(spark, small_dir)).forest
    baseline = dict(train_set[FRAUD_FEATURES].quantile(0.5, interpolation="lower"))
    for model_name, value_fn in {
        "logistic": predict_logistic,
        "forest": make_value_function(spark, forest),
    }.items():
        expected = reference_shapley_values(value_fn, eval_set[:100], baseline)
        estimates = pivot_by_feature(
            actual[actual.model == model_name],
            "transaction_id",
            "contribution",
            FRAUD_FEATURES,
        )[:100]
        assert np.abs(estimates - expected).sum() < 0.12 * np.abs(expected).sum()
