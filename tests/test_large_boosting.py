"""Compare gradient-boosted trees for large tables with MLlib, using features that both bin identically."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import expr

from tallyhouse.models.attribution import boosted_shapley_values
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.trees import BoostingSettings, fit_boosted_classifier
from tallyhouse.session import LARGE_BOOSTING_ROWS
from tests.support import to_pandas_df, session_settings, to_spark_df

FEATURES = ["a", "b", "noise"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(-10, 10, size=(2000, 3)), columns=FEATURES
    ).reset_index(names="id")
    flag = 3 * pdf.a + 2 * pdf.b.abs() + rng.normal(scale=15, size=len(pdf)) > 15
    return to_spark_df(
        spark, pdf.assign(flag=flag.astype(int), weight=rng.uniform(1, 3, len(pdf)))
    )


@pytest.mark.parametrize(
    ("weight", "is_validation", "settings", "stops_early"),
    [
        ("weight", "id % 5 = 0", BoostingSettings(12, 2, min_gain=0.01), True),
        ("2", "false", BoostingSettings(2, 3, min_leaf_rows=300), False),
    ],
)
def test_histogram_boosting_matches_mllib(
    spark, table, monkeypatch, weight, is_validation, settings, stops_early
):
    def fit_and_score():
        train = TrainingRows(table, "id", FEATURES, expr(weight))
        model = fit_boosted_classifier(train, "flag", expr(is_validation), settings)
        probabilities = (
            to_pandas_df(model.predict(table, "p")).sort_values("id").p.to_numpy()
        )
        return (
            model.n_trees,
            probabilities,
            to_pandas_df(boosted_shapley_values(model, table.orderBy("id"))).to_numpy(),
        )

    n_trees, probabilities, contributions = fit_and_score()
    monkeypatch.setattr(GBTClassifier, "fit", None)
    with session_settings(spark, {LARGE_BOOSTING_ROWS: "1"}):
        assert fit_and_score() == (
            n_trees,
            pytest.approx(probabilities, abs=1e-9),
            pytest.approx(contributions, abs=1e-9),
        )
    assert n_trees > 1 and (n_trees < settings.max_trees) == stops_early
