"""Test inversion counts, concordance and horizon scores against brute-force pairwise and IPCW references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.frames import create_local_df
from tallyhouse.jobs.loan_survival import compare_survival_models
from tallyhouse.models.survival_metrics import concordance_index, horizon_scores
from tallyhouse.operators.inversions import count_inversions
from tallyhouse.tasks import LOAN_DEFAULT
from tests import brute_force
from tests.labelled_rows import load_standardized_splits
from tests.support import (
    assert_same_rows,
    read_csv_as_pandas,
    get_single_run,
    get_physical_plan,
    collect_sorted_rows,
    to_spark_df,
)
from tests.test_survival import reference_cox_fit

SCHEMA = "time DOUBLE, event INT, risk DOUBLE"


def reference_concordance(times, events, risks):
    """Return the comparable, concordant and tied pair counts, and the concordance index."""
    comparable = events[:, None] & (
        (times[:, None] < times) | (times[:, None] == times) & ~events
    )
    concordant = (comparable & (risks[:, None] > risks)).sum()
    tied = (comparable & (risks[:, None] == risks)).sum()
    return (
        comparable.sum(),
        concordant,
        tied,
        (concordant + tied / 2) / comparable.sum(),
    )


def reference_ipcw_scores(times, events, predicted, horizon):
    """Return the event rate, ROC AUC and Brier score using Kaplan-Meier inverse probability of censoring weights."""
    censor_times, n_censored = np.unique(times[~events], return_counts=True)
    km_factors = 1 - n_censored / (
        n_censored + (times > censor_times[:, None]).sum(axis=1)
    )
    cases = events & (times <= horizon)
    controls = times > horizon
    weights = np.array(
        [1 / km_factors[censor_times < time].prod() for time in times[cases]]
    )
    placements = (
        np.sign(predicted[cases, None] - predicted[controls]).mean(axis=1) + 1
    ) / 2
    weighted_sse = (
        weights @ (1 - predicted[cases]) ** 2
        + (predicted[controls] ** 2).sum() / km_factors[censor_times <= horizon].prod()
    )
    return (
        weights.sum() / len(times),
        weights @ placements / weights.sum(),
        weighted_sse / len(times),
    )


@pytest.fixture(scope="module")
def subjects():
    """Generate survival data with tied times and risks, random censoring and heavy censoring at end of follow-up."""
    rng = np.random.default_rng(0)
    risks = rng.random(700)
    event_times = np.ceil(rng.exponential(25 / (0.1 + risks)))
    times = np.minimum(np.minimum(event_times, np.ceil(rng.exponential(80, 700))), 45)
    kinds = rng.choice(["secured", None], 700)
    risks_with_ties = np.where(np.arange(700) % 2, risks, risks.round(1))
    return pd.DataFrame(
        {
            "kind": kinds,
            "time": times,
            "event": (event_times == times).astype(int),
            "risk": risks_with_ties,
        }
    )


def columns_by_kind(subjects):
    for kind, group in [
        ("secured", subjects[subjects.kind.notna()]),
        (None, subjects[subjects.kind.isna()]),
    ]:
        yield kind, (
            group.time.to_numpy(),
            group.event.to_numpy() == 1,
            group.risk.to_numpy(),
        )


@pytest.mark.parametrize(
    "strip_points", [1000, 30], ids=["one strip", "several rounds"]
)
def test_inversion_counts_match_brute_force(spark, strip_points):
    rng = np.random.default_rng(1)
    groups = []
    expected = []
    for size in (1, 31, 300):
        x, y, (a, b) = (
            np.arange(size) + 1,
            rng.permutation(size) + 1,
            rng.integers(4, size=(2, size)),
        )
        groups.append(pd.DataFrame({"size": size, "x": x, "y": y, "a": a, "b": b}))
        expected.append((size, a @ ((x[:, None] < x) & (y[:, None] > y)) @ b))
    points_df = to_spark_df(spark, pd.concat(groups))
    counts_df = count_inversions(
        points_df, ["size"], ("x", "y"), (col("a"), col("b")), strip_points
    )
    assert collect_sorted_rows(
        counts_df
    ) == expected and "Join" not in get_physical_plan(counts_df)


def test_scores_match_hand_computed_values(spark):
    invalid_rows = [
        (None, 1, 0.5),
        (0.0, 1, 0.5),
        (np.inf, 0, 0.5),
        (1.0, 1, None),
        (1.0, 1, np.nan),
    ]
    valid_rows = [
        (1.0, 1, 0.9),
        (2.0, 1, 0.5),
        (2.0, None, 0.5),
        (3.0, 1, 0.2),
        (5.0, 1, 0.4),
    ]
    loans_df = create_local_df(spark, valid_rows + invalid_rows, SCHEMA)
    assert collect_sorted_rows(
        concordance_index(loans_df, [], "time", "event", "risk")
    ) == [(8, 6, 1, 6.5 / 8)]
    day_3_scores = (
        3.0,
        0.7,
        4 / 7,
        0.2 * 0.1**2 + 0.2 * 0.5**2 + 0.3 * 0.8**2 + 0.3 * 0.4**2,
    )
    expected = [
        (0.5, 0.0, None, (0.81 + 0.25 + 0.25 + 0.04 + 0.16) / 5),
        day_3_scores,
        (5.0, 1.0, None, None),
    ]
    scores_df = horizon_scores(
        loans_df, [], "time", "event", dict.fromkeys([0.5, 3, 5], "risk")
    )
    assert_same_rows(sorted(scores_df.collect()), expected)


def test_concordance_matches_brute_force(spark, subjects, either_scale):
    actual_df = concordance_index(
        to_spark_df(spark, subjects), ["kind"], "time", "event", "risk"
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [
            (kind, *reference_concordance(*columns))
            for kind, columns in columns_by_kind(subjects)
        ],
    )


def test_horizon_scores_match_ipcw_reference(spark, subjects, either_scale):
    actual_df = horizon_scores(
        to_spark_df(spark, subjects),
        ["kind"],
        "time",
        "event",
        {10: "risk", 30.5: "risk"},
    )
    groups = columns_by_kind(subjects)
    expected = [
        (kind, horizon, *reference_ipcw_scores(*columns, horizon))
        for kind, columns in groups
        for horizon in (10, 30.5)
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_empty_input_returns_no_scores(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert collect_sorted_rows(
        concordance_index(empty_df, [], "time", "event", "risk")
    ) == [(0, 0, 0, None)]
    assert horizon_scores(empty_df, [], "time", "event", {1: "risk"}).collect() == []


def test_model_comparison_matches_reference_fits_and_metrics(
    spark, small_dir, tmp_path
):
    actual = {
        row[:3]: row.value
        for row in compare_survival_models(spark, small_dir, str(tmp_path)).collect()
    }
    (train, x_train), (holdout, x_holdout) = load_standardized_splits(
        small_dir, LOAN_DEFAULT
    )
    (days, defaulted), holdout_outcomes = (
        (split.amount.to_numpy(), split.flag.to_numpy() == 1)
        for split in (train, holdout)
    )
    cox_coefs, default_days, cumulative_hazards = reference_cox_fit(
        x_train, days, defaulted
    )
    risks = {
        "hazards": x_holdout @ cox_coefs,
        "linear": -x_holdout @ brute_force.fit_least_squares(x_train, days)[0],
    }
    expected = {
        (model, "concordance", None): reference_concordance(*holdout_outcomes, risk)[-1]
        for model, risk in risks.items()
    }
    for horizon in (365, 730):
        logistic_coefs, intercept = brute_force.logistic_fit(
            x_train, (defaulted & (days <= horizon)).astype(int)
        )
        cox_probabilities = -np.expm1(
            -cumulative_hazards[default_days <= horizon][-1] * np.exp(risks["hazards"])
        )
        predictions = {
            "hazards": cox_probabilities,
            "logistic": brute_force.sigmoid(x_holdout @ logistic_coefs + intercept),
        }
        for model, predicted in predictions.items():
            _, auc, brier = reference_ipcw_scores(*holdout_outcomes, predicted, horizon)
            expected |= {
                (model, "auc_roc", horizon): auc,
                (model, "brier_score", horizon): brier,
            }
    assert (
        actual == pytest.approx(expected, abs=1e-5)
        and actual["hazards", "concordance", None] > 0.7
    )
    assert len(read_csv_as_pandas(get_single_run(tmp_path) / "report")) == len(expected)
