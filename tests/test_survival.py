"""Test Kaplan-Meier curves and Cox proportional hazards against references computed from explicit risk sets."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.frames import create_local_df
from tallyhouse.jobs.loan_survival import loan_survival_model
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.survival import (
    fit_proportional_hazards,
    log_rank_tests,
    kaplan_meier_curves,
)
from tallyhouse.tasks import LOAN_DEFAULT
from tests.labelled_rows import write_modified_bank, load_standardized_splits
from tests.support import (
    assert_same_rows,
    read_csv_as_pandas,
    to_pandas_df,
    get_single_run,
    collect_sorted_rows,
    to_spark_df,
)


def reference_cox_fit(features, times, events):
    """Fit a Cox model and return its weights, the distinct event times and the baseline cumulative hazard at each."""
    at_risk = times >= times[events, None]
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        risk_weights = at_risk * np.exp(features @ weights)
        risk_weights /= risk_weights.sum(axis=1, keepdims=True)
        means = risk_weights @ features
        hessian = (
            features.T * risk_weights.sum(axis=0) @ features
            - means.T @ means
            + np.eye(len(weights))
        )
        weights += (
            np.linalg.solve(hessian, (features[events] - means).sum(axis=0) - weights)
            / 4
        )
    event_times, n_events = np.unique(times[events], return_counts=True)
    return (
        weights,
        event_times,
        np.cumsum(
            n_events / ((times >= event_times[:, None]) @ np.exp(features @ weights))
        ),
    )


def reference_restricted_mean_survival(
    hazard_ratios, event_times, cumulative_hazards, horizon
):
    interval_widths = np.diff(np.minimum([0, *event_times, horizon], horizon))
    return np.exp(-np.outer(hazard_ratios, [0, *cumulative_hazards])) @ interval_widths


@pytest.fixture(scope="module")
def subjects():
    """Generate survival data with half the times rounded up to create ties and a third censored at the end of follow-up."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(600, 3))
    survival_times = rng.exponential(40 * np.exp(-features @ [1.0, -0.5, 0.0]))
    times = np.minimum(np.minimum(survival_times, rng.exponential(300, 600)), 45)
    pdf = pd.DataFrame(features, columns=["x", "y", "z"]).reset_index(names="id")
    return pdf.assign(
        time=np.where(pdf.id % 2, times, np.ceil(times)),
        event=(survival_times == times).astype(int),
    )


def test_kaplan_meier_matches_hand_computed_values(spark):
    rows = [
        (1.0, 1),
        (2.0, 0),
        (2.0, 1),
        (3.0, None),
        (5.0, 1),
        (0.0, 1),
        (None, 1),
        (np.inf, 0),
        (np.nan, 1),
    ]
    curve_df = kaplan_meier_curves(
        create_local_df(spark, rows, "day DOUBLE, flag INT"), [], "day", "flag"
    )
    expected = [
        (1.0, 5, 1, 0, 0.8, 0.8 * (1 / 20) ** 0.5),
        (2.0, 4, 1, 1, 0.6, 0.6 * (1 / 20 + 1 / 12) ** 0.5),
        (3.0, 2, 0, 1, 0.6, 0.6 * (1 / 20 + 1 / 12) ** 0.5),
        (5.0, 1, 1, 0, 0.0, None),
    ]
    assert_same_rows(sorted(map(tuple, curve_df.collect())), expected)


def test_log_rank_matches_hand_computed_values(spark):
    rows = [
        ("early", 1.0, 1),
        ("early", 2.0, 0),
        (None, 2.0, 1),
        (None, 3.0, 0),
        ("gone", 0.5, 0),
    ]
    loans_df = create_local_df(spark, rows, "kind STRING, day DOUBLE, flag INT")
    z_score = (1 / 6) / (1 / 4 + 2 / 9) ** 0.5
    expected = [
        ("early", 2, 1, 5 / 6, z_score),
        ("gone", 1, 0, 0.0, None),
        (None, 2, 1, 7 / 6, -z_score),
    ]
    assert_same_rows(
        collect_sorted_rows(log_rank_tests(loans_df, ["kind"], "day", "flag")), expected
    )


def test_partitioned_curves_match_cumulative_product_and_are_non_increasing(
    spark, subjects, as_if_huge
):
    grouped = subjects.assign(kind=np.where(subjects.x > 1, "high", None))
    curves = to_pandas_df(
        kaplan_meier_curves(to_spark_df(spark, grouped), ["kind"], "time", "event")
    )
    for is_high, curve in curves.sort_values("time").groupby(curves.kind.notna()):
        cohort = subjects[(subjects.x > 1) == is_high]
        times = curve.time.to_numpy()[:, None]
        n_at_risk = (cohort.time.to_numpy() >= times).sum(axis=1)
        n_events = (cohort.time.to_numpy() == times) @ cohort.event
        assert list(curve.time) == sorted(set(cohort.time)) and list(
            curve.n_at_risk
        ) == list(n_at_risk)
        assert list(curve.survival) == pytest.approx(
            np.cumprod(1 - n_events / n_at_risk), rel=1e-12
        )
        assert curve.survival.is_monotonic_decreasing


def test_proportional_hazards_match_reference(spark, subjects, either_scale):
    model = fit_proportional_hazards(
        TrainingRows(to_spark_df(spark, subjects), "id", ["x", "y", "z"]),
        "time",
        "event",
    )
    features = subjects[["x", "y", "z"]].to_numpy()
    weights, event_times, cumulative_hazards = reference_cox_fit(
        features, subjects.time.to_numpy(), subjects.event == 1
    )
    assert list(model.log_ratio.weights.values()) == pytest.approx(weights, abs=1e-11)
    assert weights == pytest.approx([1.0, -0.5, 0.0], abs=0.2)
    baseline = to_pandas_df(model.baseline).sort_values("time")
    assert list(baseline.time) == list(event_times) and list(
        baseline.cumulative_hazard
    ) == pytest.approx(cumulative_hazards, rel=1e-10)

    hazard_ratios = [0.0, *10.0 ** np.arange(-6, 9), 1e300]
    ratio_col = col("ratio")
    prediction_cols = [
        model.expected_time(ratio_col, 30),
        *[model.event_probability(ratio_col, horizon) for horizon in (1e-9, 7)],
    ]
    actual = np.array(
        sorted(
            to_spark_df(spark, pd.DataFrame({"ratio": hazard_ratios}))
            .select(ratio_col, *prediction_cols)
            .collect()
        )
    )
    assert actual[:, 1] == pytest.approx(
        reference_restricted_mean_survival(
            hazard_ratios, event_times, cumulative_hazards, 30
        ),
        rel=1e-10,
    )
    assert not actual[:, 2].any() and actual[:, 3] == pytest.approx(
        -np.expm1(-actual[:, 0] * cumulative_hazards[event_times <= 7][-1])
    )


def test_loan_survival_matches_reference_on_edge_case_durations(
    spark, awkward_dir, tmp_path
):
    actual = to_pandas_df(
        loan_survival_model(spark, awkward_dir, str(tmp_path))
    ).sort_values("loan_id")
    (train, train_features), (held_out, held_out_features) = load_standardized_splits(
        awkward_dir, LOAN_DEFAULT
    )
    has_valid_duration = (np.isfinite(train.amount) & (train.amount > 0)).to_numpy()
    valid_loans = train[has_valid_duration]
    weights, event_times, cumulative_hazards = reference_cox_fit(
        train_features[has_valid_duration],
        valid_loans.amount.to_numpy(),
        valid_loans.flag.to_numpy() == 1,
    )
    hazard_ratios = np.exp(held_out_features @ weights)
    assert list(actual.loan_id) == list(held_out.index) and list(
        actual.hazard_ratio
    ) == pytest.approx(hazard_ratios, rel=1e-9)
    assert list(actual.default_by_365) == pytest.approx(
        1 - np.exp(-cumulative_hazards[event_times <= 365][-1] * hazard_ratios),
        abs=1e-9,
    )
    assert list(actual.expected_days) == pytest.approx(
        reference_restricted_mean_survival(
            hazard_ratios, event_times, cumulative_hazards, 1095
        ),
        rel=1e-9,
    )

    run_dir = get_single_run(tmp_path)
    status_counts = [
        valid_loans.flag.sum(),
        len(valid_loans) - valid_loans.flag.sum(),
        len(train) - len(valid_loans),
    ]
    assert (
        read_csv_as_pandas(run_dir / "training_loans").values.tolist()
        == [status_counts]
        and min(status_counts) > 0
    )
    assert list(read_csv_as_pandas(run_dir / "weights").weight) == pytest.approx(
        weights, abs=1e-9
    )
    assert list(
        read_csv_as_pandas(run_dir / "baseline_hazard").cumulative_hazard
    ) == pytest.approx(cumulative_hazards)
    errors = (actual.expected_days.to_numpy() - held_out.amount)[
        np.isfinite(held_out.amount)
    ]
    assert dict(read_csv_as_pandas(run_dir / "metrics").values)[
        "expected_days_rmse"
    ] == pytest.approx((errors**2).mean() ** 0.5)


def test_predicts_zero_risk_without_training_defaults_regardless_of_eval_labels(
    spark, awkward_dir, tmp_path
):
    input_dir = write_modified_bank(
        awkward_dir, tmp_path, lambda row: {"flag": int(row["split"] == "eval")}
    )
    assert {
        row[1:] for row in collect_sorted_rows(loan_survival_model(spark, input_dir))
    } == {(1.0, 0.0, 0.0, 1095.0)}
