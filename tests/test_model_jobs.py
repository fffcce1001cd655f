"""Test the training jobs against NumPy reference models and minimum held-out metric thresholds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.jobs import baselines, comparisons
from tallyhouse.jobs.signal import signal_report
from tallyhouse.models.trees import ForestSettings
from tallyhouse.plans import features_sql, training, transactions_sql
from tallyhouse.plans.fraud_model import FraudModel
from tallyhouse.plans.fraud_rows import FRAUD_FEATURES, read_fraud_transactions
from tallyhouse.sources.catalog import TABLES, TRANSACTION_MEASURES
from tallyhouse.tasks import ADOPTION, CASHFLOW, LOAN_DEFAULT
from tests import brute_force
from tests.labelled_rows import FEATURES_SQL
from tests.support import (
    read_csv_as_pandas,
    to_pandas_df,
    get_single_run,
    collect_sorted_rows,
    run_sql,
    read_parquet_as_pandas,
    read_parquet_rows,
    write_bank,
)

AUDITED_RUN_OUTPUTS = {
    "_COMPLETE",
    "predictions",
    "metrics",
    "class_balance",
    "table_sizes",
    "null_counts",
    "foreign_keys",
}


def reference_predictions(data_dir, task):
    """Return a task's held-out labels with the ``probability`` predicted by a NumPy reference model.

    Dual-target tasks also include the regression ``estimate`` and feature contributions.
    """
    features = (
        run_sql(data_dir, FEATURES_SQL[task])
        .to_pandas()
        .set_index(task.id_column)
        .astype(float)
    )
    outcomes = (
        read_parquet_as_pandas(data_dir, "outcomes")
        .set_index("entity_id")
        .loc[lambda pdf: pdf.task == task.name]
    )
    labels = outcomes.loc[outcomes.index.intersection(features.index)].sort_index()
    train = labels[labels.split == "train"]
    held_out = labels[labels.split == "eval"].copy()
    x_train, x_eval = brute_force.standardized(
        *(features.loc[split.index].to_numpy() for split in (train, held_out))
    )
    weights, intercept = brute_force.logistic_fit(x_train, train.flag.to_numpy())
    held_out["probability"] = brute_force.sigmoid(x_eval @ weights + intercept)
    if task.is_dual:
        weights, intercept = brute_force.fit_least_squares(
            x_train, train.amount.to_numpy()
        )
        held_out["estimate"] = x_eval @ weights + intercept
        held_out[features.columns] = x_eval * weights
    return held_out


def list_run_outputs(run_dir):
    return {path.name for path in run_dir.iterdir() if not path.name.startswith(".")}


def fraud_pr_auc(data_dir, predictions):
    labelled = predictions.merge(
        read_parquet_as_pandas(data_dir, "outcomes"),
        left_on="transaction_id",
        right_on="entity_id",
    )
    return brute_force.reference_pr_auc(
        labelled.flag.to_numpy(), labelled.fraud_probability.to_numpy()
    )


def collect_metrics(df):
    return {(row.model, row.metric): row.value for row in df.collect()}


def test_adoption_baseline(spark, awkward_dir, tmp_path):
    predictions = to_pandas_df(
        baselines.adoption_baseline(spark, awkward_dir, str(tmp_path))
    ).sort_values("customer_id")
    expected = reference_predictions(awkward_dir, ADOPTION)
    run_dir = get_single_run(tmp_path)
    assert list(predictions.customer_id) == list(expected.index)
    assert list(predictions.adoption_probability) == pytest.approx(
        list(expected.probability), abs=1e-9
    )
    assert list_run_outputs(run_dir) == AUDITED_RUN_OUTPUTS | {"product_types"}
    assert len(read_csv_as_pandas(run_dir / "predictions")) == len(expected)
    roc_auc = read_csv_as_pandas(run_dir / "metrics").set_index("split").auc_roc
    assert roc_auc["eval"] == pytest.approx(
        brute_force.reference_roc_auc(
            expected.flag.to_numpy(), expected.probability.to_numpy()
        )
    )
    assert roc_auc["train"] > 0.5


def test_cashflow_baseline(spark, awkward_dir, tmp_path):
    predictions = to_pandas_df(
        baselines.cashflow_baseline(spark, awkward_dir, str(tmp_path))
    ).sort_values("business_id")
    expected = reference_predictions(awkward_dir, CASHFLOW)
    assert list(predictions.predicted_shortfall_amount) == pytest.approx(
        list(expected.estimate.round(2))
    )
    assert list(predictions.predicted_shortfall_flag) == list(
        expected.probability >= 0.5
    )
    assert list_run_outputs(get_single_run(tmp_path)) == AUDITED_RUN_OUTPUTS | {
        "months"
    }


def test_loan_baseline(spark, awkward_dir, tmp_path):
    predictions = to_pandas_df(
        baselines.loan_default_baseline(spark, awkward_dir, str(tmp_path))
    ).sort_values("loan_id")
    expected = reference_predictions(awkward_dir, LOAN_DEFAULT)
    run_dir = get_single_run(tmp_path)
    assert list(predictions.predicted_days_to_default) == list(
        expected.estimate.round().clip(1, 3650)
    )
    assert list(predictions.predicted_default_flag) == list(expected.probability >= 0.5)
    assert list_run_outputs(run_dir) == AUDITED_RUN_OUTPUTS | {"days_late"}
    assert (
        read_csv_as_pandas(run_dir / "predictions", dtype=str)
        .predicted_days_to_default.str.isdigit()
        .all()
    )


def test_fraud_baseline(spark, small_dir, tmp_path):
    predictions = to_pandas_df(
        baselines.fraud_baseline(spark, small_dir, str(tmp_path))
    )
    run_dir = get_single_run(tmp_path)
    unlabelled = read_parquet_as_pandas(small_dir, "card_transactions").loc[
        lambda pdf: pdf.is_fraud.isna()
    ]
    assert sorted(predictions.transaction_id) == sorted(set(unlabelled.transaction_id))
    assert list_run_outputs(run_dir) == AUDITED_RUN_OUTPUTS | {"eval_repeats"}
    pr_auc = read_csv_as_pandas(run_dir / "metrics").set_index("split").auc_pr
    assert pr_auc["eval"] == pytest.approx(fraud_pr_auc(small_dir, predictions))
    assert pr_auc.min() > 0.4


def test_fraud_report_counts_training_rows_after_join_fanout(
    spark, awkward_dir, tmp_path
):
    settings = ForestSettings(trees=5, max_depth=3)
    transactions = read_fraud_transactions(spark, awkward_dir)
    baselines.fraud_baseline(spark, awkward_dir, str(tmp_path), settings)
    predictions = to_pandas_df(
        FraudModel.fit(transactions, settings)
        .predict(transactions, "p")
        .select("row_no", "p")
    )
    labelled = (
        read_parquet_as_pandas(awkward_dir, "card_transactions")
        .dropna(subset="is_fraud")
        .merge(predictions)
    )
    customers, merchants = (
        read_parquet_as_pandas(awkward_dir, name)
        for name in ("bank_customers", "merchants")
    )
    train = labelled.merge(customers, "left").merge(merchants, "left")
    run_dir = get_single_run(tmp_path)
    assert (
        read_csv_as_pandas(run_dir / "class_balance")
        .query("split == 'train'")
        .n_rows.sum()
        == len(train)
        > len(labelled)
    )
    expected_auc = brute_force.reference_pr_auc(
        train.is_fraud.to_numpy(), train.p.to_numpy()
    )
    assert read_csv_as_pandas(run_dir / "metrics").set_index("split").auc_pr[
        "train"
    ] == pytest.approx(expected_auc)
    assert (
        tuple(
            read_csv_as_pandas(run_dir / "table_sizes")
            .set_index("table_name")
            .loc["merchants"]
        )
        == merchants.shape
    )


def test_outcomes_do_not_leak_into_fraud_model(spark, awkward_dir, tmp_path):
    tables = {name: read_parquet_rows(awkward_dir, name)[::-1] for name in TABLES}
    no_outcomes_dir = write_bank(tmp_path, **tables | {"outcomes": []})
    settings = ForestSettings(trees=5, max_depth=3)
    original_df, no_outcomes_df = (
        baselines.fraud_baseline(spark, data_dir, forest=settings)
        for data_dir in (awkward_dir, no_outcomes_dir)
    )
    assert collect_sorted_rows(original_df) == collect_sorted_rows(no_outcomes_df)


def test_fraud_history_model(spark, small_dir, tmp_path):
    predictions = to_pandas_df(
        baselines.fraud_history_model(spark, small_dir, str(tmp_path))
    )
    history = predictions.set_index("transaction_id").drop(columns="fraud_probability")
    expected = (
        run_sql(small_dir, transactions_sql.FRAUD_HISTORY_FEATURES)
        .to_pandas()
        .set_index("transaction_id")
    )
    assert (
        len(history)
        == expected.is_fraud.isna().sum()
        == len(read_csv_as_pandas(get_single_run(tmp_path) / "predictions"))
    )
    assert np.allclose(history, expected.loc[history.index, history.columns])
    assert fraud_pr_auc(small_dir, predictions) > 0.3


def test_fraud_logistic_weights(spark, awkward_dir):
    coefficients = to_pandas_df(training.fraud_logistic_weights(spark, awkward_dir))
    labelled = read_parquet_as_pandas(awkward_dir, "card_transactions").dropna(
        subset="is_fraud"
    )
    features = np.nan_to_num(
        labelled[TRANSACTION_MEASURES].to_numpy(), posinf=0, neginf=0
    )
    weights, intercept = brute_force.logistic_fit(
        *brute_force.standardized(features), labelled.is_fraud.to_numpy()
    )
    assert list(coefficients.feature) == [*TRANSACTION_MEASURES, "intercept"]
    assert list(coefficients.weight) == pytest.approx([*weights, intercept], abs=1e-9)
    assert list(coefficients.spread[:-1]) == pytest.approx(features.std(axis=0))


def test_linear_feature_attribution(spark, tiny_dir):
    ranking = to_pandas_df(
        training.linear_feature_attribution(spark, tiny_dir)
    ).sort_values("importance_rank")
    expected = reference_predictions(tiny_dir, CASHFLOW)[ranking.feature].abs().mean()
    assert len(ranking) == 22 and ranking.importance.is_monotonic_decreasing
    assert list(ranking.importance) == pytest.approx(list(expected))


def test_compare_adoption_models(spark, small_dir, tmp_path):
    metrics = collect_metrics(
        comparisons.compare_adoption_models(spark, small_dir, str(tmp_path))
    )
    expected = reference_predictions(small_dir, ADOPTION).sort_values(
        "probability", ascending=False
    )
    precision = expected.flag.expanding().mean()
    assert (
        len(metrics)
        == len(read_csv_as_pandas(get_single_run(tmp_path) / "benchmark"))
        == 10
    )
    assert metrics["logistic", "prec_100"] == pytest.approx(precision.iloc[99])
    assert metrics["logistic", "hit_precision_1000"] == pytest.approx(
        precision[expected.flag == 1].mean(), abs=1e-4
    )
    assert metrics["forest", "auc_roc"] > 0.7


def test_compare_fraud_models_keeps_ids_only_for_held_out_rows(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(comparisons, "_report", lambda examples, *_: examples.rows)
    actual_df = comparisons.compare_fraud_models(spark, awkward_dir)
    full_examples = training.fraud_examples(spark, awkward_dir)
    assert (
        not full_examples.held_out.isEmpty() and not full_examples.train.rows.isEmpty()
    )
    held_out_id = when(col("split") == "eval", col("entity_id"))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        full_examples.rows.withColumn("entity_id", held_out_id)
    )


def test_compare_fraud_models_counts_rows_after_join_fanout(spark, small_dir):
    result_df = comparisons.compare_fraud_models(spark, small_dir)
    features = run_sql(small_dir, features_sql.FRAUD_FEATURES).to_pandas()
    metrics = collect_metrics(result_df)
    train = features[features.split == "train"]
    held_out = features[features.split == "eval"]
    assert collect_sorted_rows(result_df.select("n_train", "n_eval").distinct()) == [
        (len(train), len(held_out))
    ]
    assert len(metrics) == 6 and metrics["forest", "auc_pr"] > 0.4

    x_train, x_eval = brute_force.standardized(
        *(split[FRAUD_FEATURES].to_numpy(float) for split in (train, held_out))
    )
    weights, intercept = brute_force.logistic_fit(
        x_train, train.is_fraud.to_numpy(float)
    )
    scores = brute_force.sigmoid(x_eval @ weights + intercept)
    is_fraud = (
        read_parquet_as_pandas(small_dir, "outcomes")
        .set_index("entity_id")
        .flag[held_out.transaction_id]
        .to_numpy()
        == 1
    )
    recalls = [
        (scores[is_fraud] >= threshold).mean()
        for threshold in scores
        if (scores[~is_fraud] >= threshold).mean() <= 0.05
    ]
    assert metrics["logistic", "auc_pr"] == pytest.approx(
        brute_force.reference_pr_auc(is_fraud.astype(int), scores)
    )
    is_flagged = scores > 0.5
    assert metrics["logistic", "f1"] == pytest.approx(
        2 * sum(is_fraud & is_flagged) / (sum(is_fraud) + sum(is_flagged))
    )
    assert metrics["logistic", "recall_at_5fpr"] == pytest.approx(
        max(recalls), abs=0.02
    )


@pytest.mark.parametrize(
    ("compare", "task"),
    [
        (comparisons.compare_cashflow_models, CASHFLOW),
        (comparisons.compare_loan_models, LOAN_DEFAULT),
    ],
    ids=["cashflow", "loan"],
)
def test_compare_dual_target_models(spark, small_dir, compare, task):
    metrics = collect_metrics(compare(spark, small_dir))
    expected = reference_predictions(small_dir, task)
    expected_auc = brute_force.reference_roc_auc(
        expected.flag.to_numpy(), expected.probability.to_numpy()
    )
    assert len(metrics) == 10
    assert metrics["linear", "mae"] == pytest.approx(
        (expected.estimate - expected.amount).abs().mean()
    )
    assert metrics["logistic", "auc_roc"] == pytest.approx(expected_auc, abs=1e-3)
    assert (
        metrics["forest_regressor", "r2"] > 0.25
        and metrics["forest_classifier", "auc_roc"] > 0.75
    )


def test_flipping_held_out_labels_gives_complementary_roc_auc(
    spark, awkward_dir, tmp_path
):
    tables = {name: read_parquet_rows(awkward_dir, name) for name in TABLES}
    flipped_outcomes = [
        row | {"flag": 1 - row["flag"]} if row["split"] == "eval" else row
        for row in tables["outcomes"]
    ]
    original_metrics, flipped_metrics = (
        collect_metrics(
            comparisons.compare_loan_models(
                spark, data_dir, forest=ForestSettings(trees=5, max_depth=3)
            )
        )
        for data_dir in (
            awkward_dir,
            write_bank(tmp_path, **tables | {"outcomes": flipped_outcomes}),
        )
    )
    for model in ("logistic", "forest_classifier"):
        assert original_metrics[model, "auc_roc"] + flipped_metrics[
            model, "auc_roc"
        ] == pytest.approx(1)


def test_all_metrics_are_null_without_outcomes(spark, awkward_dir, tmp_path):
    data_dir = write_bank(
        tmp_path,
        **{
            name: read_parquet_rows(awkward_dir, name)
            for name in TABLES
            if name != "outcomes"
        }
    )
    metrics = collect_metrics(
        comparisons.compare_fraud_models(
            spark, data_dir, forest=ForestSettings(trees=5, max_depth=3)
        )
    )
    assert list(metrics.values()) == [None] * 6


def test_forest_outperforms_logistic_regression_on_clustered_signal(spark, small_dir):
    metrics = collect_metrics(
        comparisons.compare_signal_models(
            spark, small_dir, forest=ForestSettings(trees=20)
        )
    )
    assert metrics["forest", "auc_roc"] > metrics["logistic", "auc_roc"] + 0.05 > 0.6


def test_signal_report(spark, small_dir, tmp_path):
    performance = to_pandas_df(
        signal_report(spark, small_dir, str(tmp_path))
    ).set_index("split")
    run_dir = get_single_run(tmp_path)
    labels = read_parquet_as_pandas(small_dir, "card_transactions").is_fraud.dropna()
    n_held_out = -(-len(labels) // 5)
    assert list(performance.n_rows) == [
        len(labels) - n_held_out,
        n_held_out // 2,
        n_held_out - n_held_out // 2,
    ]
    assert (
        performance.n_positive.sum() == labels.sum()
        and performance.auc_roc.min() > 0.75
    )
    assert list_run_outputs(run_dir) == {
        "_COMPLETE",
        "summary",
        "features",
        "performance",
        "thresholds",
        "feature_ranking",
    }
    [summary] = read_csv_as_pandas(run_dir / "summary").itertuples()
    has_missing = (
        read_parquet_as_pandas(small_dir, "card_transactions")
        .dropna(subset="is_fraud")
        .isna()
        .any(axis=1)
    )
    assert (summary.name, summary.missing_share) == (
        "card_transactions",
        pytest.approx(has_missing.mean()),
    )
    thresholds = read_csv_as_pandas(run_dir / "thresholds")
    assert (
        thresholds.tpr.is_monotonic_increasing
        and thresholds.threshold.is_monotonic_decreasing
    )
    assert set(read_csv_as_pandas(run_dir / "feature_ranking").feature) == {
        *TRANSACTION_MEASURES,
        "is_online",
        "card_present",
    }
