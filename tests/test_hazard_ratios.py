"""Check hazard ratio standard errors and the proportional hazards test against explicit time-dependent covariates."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.frames import create_local_df
from tallyhouse.jobs.loan_survival import loan_hazard_ratios
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.survival import hazard_ratio_tests
from tallyhouse.tasks import LOAN_DEFAULT
from tests.labelled_rows import load_standardized_splits
from tests.support import read_csv_as_pandas, to_pandas_df, get_single_run, to_spark_df
from tests.test_survival import reference_cox_fit

STATISTIC_COLUMNS = ["weight", "std_error", "drift", "drift_z_score"]


def reference_score_and_information(features, times, events):
    """Compute STATISTIC_COLUMNS from the per-event score and information of features and log-time interactions."""
    weights = reference_cox_fit(features, times, events)[0]
    n = features.shape[1]
    score = np.zeros(2 * n)
    information = np.diag([1.0] * n + [0.0] * n)
    for subject in np.flatnonzero(events):
        covariates = np.hstack(
            [
                features,
                features * (np.log(times[subject]) - np.log(times[events]).mean()),
            ]
        )
        risks = (times >= times[subject]) * np.exp(features @ weights)
        score += covariates[subject] - np.average(covariates, axis=0, weights=risks)
        information += np.cov(covariates.T, aweights=risks, bias=True)
    variances = np.full(n, np.nan)
    for feature_idx in np.flatnonzero(information.diagonal()[n:] > 1e-9):
        term_indices = [*range(n), n + feature_idx]
        variances[feature_idx] = np.linalg.inv(
            information[np.ix_(term_indices, term_indices)]
        )[-1, -1]
    std_errors = np.sqrt(np.linalg.inv(information[:n, :n]).diagonal())
    return np.column_stack(
        [weights, std_errors, score[n:] * variances, score[n:] * np.sqrt(variances)]
    )


def test_detects_drift_only_for_time_varying_effect(spark, either_scale):
    rng = np.random.default_rng(1)
    steady, fading = rng.normal(size=(2, 500))
    early_times, late_times = rng.exponential(
        30 * np.exp(-0.7 * steady - [1.5 * fading, 0 * fading])
    )
    survival_times = np.where(early_times < 10, early_times, 10 + late_times)
    observed = np.minimum(np.minimum(survival_times, rng.exponential(200, 500)), 35)
    times = np.where(np.arange(500) % 2, observed, np.ceil(observed))
    events = survival_times == observed
    features = pd.DataFrame({"steady": steady, "fading": fading, "constant": 2.0})
    subjects_df = to_spark_df(
        spark,
        features.assign(time=times, event=events.astype(int)).reset_index(names="id"),
    )

    actual = to_pandas_df(
        hazard_ratio_tests(
            TrainingRows(subjects_df, "id", list(features)), "time", "event"
        )
    )
    expected = reference_score_and_information(features.to_numpy(), times, events)
    assert actual[STATISTIC_COLUMNS].to_numpy() == pytest.approx(
        expected, abs=1e-8, nan_ok=True
    )
    assert abs(actual.drift_z_score[0]) < 3 and actual.drift_z_score[1] < -5
    assert list(np.log(actual.ratio_high / actual.ratio_low)) == pytest.approx(
        list(3.92 * actual.std_error), rel=1e-4
    )
    assert list(np.log(actual.hazard_ratio)) == pytest.approx(
        list(actual.weight), abs=1e-12
    )


@pytest.mark.parametrize(
    "events",
    [[], [0, 0, None], [1, 1, 0]],
    ids=["no rows", "no events", "one time of events"],
)
def test_drift_requires_two_distinct_event_times(spark, events):
    rows = [
        (n, float(n), day, event)
        for n, (day, event) in enumerate(zip([3.0, 3.0, 8.0], events, strict=False))
    ]
    subjects = TrainingRows(
        create_local_df(spark, rows, "id INT, x DOUBLE, day DOUBLE, event INT"),
        "id",
        ["x"],
    )
    [actual] = hazard_ratio_tests(subjects, "day", "event").collect()
    assert actual.drift is None and actual.drift_z_score is None
    assert (
        actual.weight < 0
        if any(events)
        else (actual.hazard_ratio, actual.std_error) == (1.0, 1.0)
    )


def test_loan_hazard_ratios_job_excludes_invalid_durations(
    spark, awkward_dir, tmp_path
):
    actual = to_pandas_df(loan_hazard_ratios(spark, awkward_dir, str(tmp_path)))
    (train, features), _ = load_standardized_splits(awkward_dir, LOAN_DEFAULT)
    days = train.amount.to_numpy()
    is_valid = (np.isfinite(train.amount) & (train.amount > 0)).to_numpy()
    expected = reference_score_and_information(
        features[is_valid], days[is_valid], train.flag.to_numpy()[is_valid] == 1
    )
    assert actual[STATISTIC_COLUMNS].to_numpy() == pytest.approx(
        expected, abs=1e-7, nan_ok=True
    )
    assert list(
        read_csv_as_pandas(get_single_run(tmp_path) / "hazard_ratios").feature
    ) == list(actual.feature)
