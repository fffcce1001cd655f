"""Test isotonic calibration against a reference pool adjacent violators algorithm (PAVA)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.draws import Draws
from tallyhouse.jobs.calibration import calibrated_fraud_probabilities
from tallyhouse.models.calibration import (
    fit_calibration,
    out_of_fold_scores,
    assign_folds,
)
from tallyhouse.models.linear import LinearModel
from tallyhouse.models.trees import ForestSettings
from tests.labelled_rows import (
    write_modified_bank,
    read_deduplicated_transactions,
    other_answers,
)
from tests.support import (
    assert_same_rows,
    read_csv_as_pandas,
    to_pandas_df,
    get_single_run,
    collect_sorted_rows,
    read_parquet_as_pandas,
    to_spark_df,
)


def reference_isotonic_rates(scores, labels, eval_scores):
    totals = pd.Series(labels).groupby(scores).agg(["sum", "count"])
    blocks = []
    for n_positives, n_rows in totals.to_numpy():
        blocks.append(np.array([n_positives, n_rows, 1]))
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]
        ):
            blocks.append(blocks.pop() + blocks.pop())
    rates = [
        n_positives / n_rows
        for n_positives, n_rows, n_scores in blocks
        for _ in range(int(n_scores))
    ]
    return np.interp(eval_scores, totals.index, rates)


def test_calibration_matches_reference_with_skewed_scores(spark):
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(3000) < 0.4, 0.5, rng.random(3000).round(3))
    labels = (rng.random(3000) < scores**2).astype(int)
    eval_scores = [-1.0, *scores, *rng.random(200), 2.0]
    train_df = to_spark_df(
        spark, pd.DataFrame({"score": scores, "label": labels})
    ).repartition(7)
    calibrated_df = fit_calibration(train_df, "score", "label").apply(
        to_spark_df(spark, pd.DataFrame({"s": eval_scores})), "s", "p"
    )
    assert [row.p for row in calibrated_df.collect()] == pytest.approx(
        reference_isotonic_rates(scores, labels, eval_scores), abs=1e-12
    )


def test_out_of_fold_scores_have_no_training_leakage(spark):
    def fit_id_bitmask_model(train_df):
        return LinearModel({}, float(train_df.agg(F.sum(F.pow(2, "id"))).first()[0]))

    df = spark.range(13).withColumn("label", when(col("id") < 11, 0))
    actual = to_pandas_df(
        out_of_fold_scores(
            assign_folds(df, Draws("id"), "label", 3), 3, fit_id_bitmask_model, "seen"
        )
    )
    labelled = actual.dropna(subset="fold")
    assert sorted(labelled.fold.value_counts()) == [3, 4, 4] and set(labelled.fold) == {
        1,
        2,
        3,
    }
    assert all(
        row.seen == (2 ** labelled.id[labelled.fold != row.fold]).sum()
        for row in labelled.itertuples()
    )
    assert list(actual.seen[actual.fold.isna()]) == pytest.approx(
        [(2**11 - 1) * 2 / 3] * 2
    )


def test_calibrated_fraud_probabilities_outperform_raw_scores_and_base_rate(
    spark, small_dir, tmp_path
):
    actual = to_pandas_df(
        calibrated_fraud_probabilities(spark, small_dir, str(tmp_path))
    ).set_index("transaction_id")
    labelled = actual.dropna(subset="fold")
    run_dir = get_single_run(tmp_path)
    assert actual.is_fraud.sort_index().equals(
        read_deduplicated_transactions(small_dir).is_fraud
    )
    expected = reference_isotonic_rates(
        labelled.raw_score, labelled.is_fraud, actual.raw_score
    )
    assert np.abs(actual.fraud_probability - expected).max() < 1e-12
    mapping = read_csv_as_pandas(run_dir / "mapping", float_precision="round_trip")
    assert (
        np.abs(
            np.interp(actual.raw_score, mapping.raw_score, mapping.fraud_probability)
            - expected
        ).max()
        < 1e-9
    )

    eval_set = actual[actual.fold.isna()].join(
        read_parquet_as_pandas(small_dir, "outcomes").set_index("entity_id")
    )
    mse_before, mse_after = (
        ((eval_set[column] - eval_set.flag) ** 2).mean()
        for column in ("raw_score", "fraud_probability")
    )
    assert dict(read_csv_as_pandas(run_dir / "metrics").values) == pytest.approx(
        {"mse_before": mse_before, "mse_after": mse_after}
    )
    assert mse_after < min(
        mse_before, 0.9 * ((labelled.is_fraud.mean() - eval_set.flag) ** 2).mean()
    )
    assert sorted(read_csv_as_pandas(run_dir / "predictions").transaction_id) == sorted(
        eval_set.index
    )

    bins = read_csv_as_pandas(run_dir / "reliability")
    calibration_errors = (
        ((bins.mean_prediction - bins.observed_rate).abs() * bins.n_rows)
        .groupby(bins.score)
        .sum()
    )
    assert (bins.observed_rate * bins.n_rows).sum() == pytest.approx(
        2 * eval_set.flag.sum()
    )
    assert calibration_errors["fraud_probability"] < calibration_errors["raw_score"] / 3


def test_probabilities_are_independent_of_eval_labels_and_row_order(
    spark, awkward_dir, tmp_path
):
    input_dirs = [
        awkward_dir,
        write_modified_bank(awkward_dir, tmp_path, other_answers),
    ]
    forest = ForestSettings(3, 2)
    assert_same_rows(
        *(
            collect_sorted_rows(
                calibrated_fraud_probabilities(spark, input_dir, forest=forest)
            )
            for input_dir in input_dirs
        )
    )
