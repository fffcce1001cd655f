"""Test accumulated local effects (ALE) against a reference implementation that loops over the intervals."""

import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tallyhouse.frames import create_local_df
from tallyhouse.jobs.explanations import fraud_feature_effects
from tallyhouse.models.effects import accumulated_local_effects
from tallyhouse.models.trees import ForestSettings
from tallyhouse.sources.catalog import TRANSACTION_MEASURES
from tests.support import (
    assert_same_rows,
    read_csv_as_pandas,
    to_pandas_df,
    get_single_run,
    get_physical_plan,
    session_settings,
    read_parquet_as_pandas,
    to_spark_df,
)
from tests.test_explanations import SqlExpressionModel


def reference_ale_curve(predict, rows, feature, n_intervals):
    values = np.sort(rows[feature].to_numpy())
    edges = np.unique(
        values[(len(values) - 1) * np.arange(n_intervals + 1) // n_intervals]
    )
    row_counts, local_effects = [], []
    for low, high in pairwise(edges):
        interval_rows = rows[
            rows[feature].between(low, high, "both" if low == edges[0] else "right")
        ]
        row_counts.append(len(interval_rows))
        local_effects.append(
            (
                predict(interval_rows.assign(**{feature: high}))
                - predict(interval_rows.assign(**{feature: low}))
            ).mean()
        )
    ale_values = np.cumsum([0, *local_effects])
    ale_values -= np.interp(values, edges, ale_values).mean()
    return np.column_stack(
        [edges[:-1], edges[1:], row_counts, ale_values[:-1], ale_values[1:]]
    )


@pytest.fixture(scope="module")
def rows():
    """Return features where ``twin`` is highly correlated with ``a`` and the ``visits`` count is 0 in over a third of rows."""
    rng = np.random.default_rng(0)
    a, b, noise = rng.normal(size=(3, 400))
    return pd.DataFrame(
        {"a": a, "b": b, "twin": a + noise / 20, "visits": rng.poisson(0.9, 400)}
    )


def test_curve_matches_hand_computed_values(spark):
    values = [0.0, 1.0, 2.0, 4.0, 4.0, None, np.nan, np.inf]
    df = create_local_df(
        spark, [(x, 3.0, None) for x in values], "x DOUBLE, same DOUBLE, feature DOUBLE"
    )
    curves_df = accumulated_local_effects(
        SqlExpressionModel("x * x + same"), df, df.columns, n_intervals=2
    )
    # The uncentered ALE values of the rows are 0, 2, 4, 16 and 16, with a mean of 7.6.
    expected = [("x", 0.0, 2.0, 3, -7.6, -3.6), ("x", 2.0, 4.0, 2, -3.6, 8.4)]
    assert_same_rows(sorted(map(tuple, curves_df.collect())), expected)

    empty_curves_df = accumulated_local_effects(
        SqlExpressionModel("x"), df.limit(0), ["x"]
    )
    assert empty_curves_df.isEmpty() and empty_curves_df.dtypes == curves_df.dtypes
    with pytest.raises(ValueError, match="at least one interval"):
        accumulated_local_effects(SqlExpressionModel("x"), df, ["x"], n_intervals=0)


def test_curves_match_reference_and_unused_correlated_feature_has_no_effect(
    spark, rows
):
    formula = "a * b + sin(a) + visits * b * b"
    curves_df = accumulated_local_effects(
        SqlExpressionModel(formula),
        to_spark_df(spark, rows).repartition(5),
        list(rows),
        7,
    )
    actual = to_pandas_df(curves_df).sort_values("value_to").set_index("feature")
    for feature in rows:
        expected = reference_ale_curve(
            lambda perturbed: perturbed.eval(formula), rows, feature, 7
        )
        assert actual.loc[[feature]].to_numpy() == pytest.approx(expected, abs=1e-12)
    assert (
        actual.effect_to["twin"].abs().max() < 1e-12 and len(actual.loc["visits"]) < 7
    )
    assert not [
        operator
        for operator in ("Join", "EvalPython")
        if operator in get_physical_plan(curves_df)
    ]


@pytest.mark.parametrize("n_intervals", [20, 31, 32])
def test_codegen_stays_below_jit_method_size_limit_with_many_intervals(
    spark, capsys, n_intervals
):
    features = pd.DataFrame(
        np.random.default_rng(0).normal(size=(200, 6)), columns=list("abcdef")
    )
    formula = "a * b + c * d + e * f"
    jit_limit_bytes = 8000
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        curves_df = accumulated_local_effects(
            SqlExpressionModel(formula),
            to_spark_df(spark, features),
            list(features),
            n_intervals,
        )
        curves_df.explain("codegen")
        actual = to_pandas_df(curves_df).sort_values("value_to").set_index("feature")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < jit_limit_bytes
    )
    for feature in features:
        expected = reference_ale_curve(
            lambda perturbed: perturbed.eval(formula), features, feature, n_intervals
        )
        assert actual.loc[[feature]].to_numpy() == pytest.approx(expected, abs=1e-12)


def test_linear_pipeline_curve_slopes_match_coefficients(spark, rows):
    df = to_spark_df(spark, rows.assign(label=2 * rows.a - 3 * rows.visits))
    stages = [
        VectorAssembler(inputCols=["a", "visits"], outputCol="features"),
        LinearRegression(),
    ]
    actual = to_pandas_df(
        accumulated_local_effects(Pipeline(stages=stages).fit(df), df, ["a", "visits"])
    )
    slopes = (actual.effect_to - actual.effect_from) / (
        actual.value_to - actual.value_from
    )
    assert list(slopes) == pytest.approx(
        list(actual.feature.map({"a": 2, "visits": -3}))
    )


def test_fraud_feature_effects_cover_every_unlabelled_transaction(
    spark, tiny_dir, tmp_path
):
    actual = to_pandas_df(
        fraud_feature_effects(
            spark, tiny_dir, str(tmp_path), ForestSettings(trees=5, max_depth=3)
        )
    )
    transactions = read_parquet_as_pandas(tiny_dir, "card_transactions")
    curves = actual.sort_values("value_to").groupby(["model", "feature"])
    features = [*TRANSACTION_MEASURES, "account_age_days"]
    assert set(curves.groups) == {
        (model, feature) for model in ("forest", "logistic") for feature in features
    }
    for (model, _), curve in curves:
        assert (
            curve.n_rows.sum()
            == transactions.transaction_id[transactions.is_fraud.isna()].nunique()
        )
        assert list(curve.effect_from)[1:] == pytest.approx(
            list(curve.effect_to)[:-1], abs=1e-12
        )
        assert (
            model == "forest"
            or curve.effect_to.is_monotonic_increasing
            or curve.effect_to.is_monotonic_decreasing
        )
    assert len(read_csv_as_pandas(get_single_run(tmp_path) / "effects")) == len(actual)
