from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.frames import create_local_df
from tallyhouse.metrics import curves, suites
from tallyhouse.metrics.estimates import estimate_curve_areas
from tallyhouse.metrics.ranking import cumulative_precision
from tallyhouse.plans.curves import approx_curve_areas
from tallyhouse.plans.curves_sql import CURVE_AREAS
from tests import brute_force
from tests.support import to_pandas_df, collect_sorted_rows, run_sql


def make_scored_df(spark, labels, predictions):
    rows = zip(range(len(labels)), labels, predictions, strict=True)
    return create_local_df(spark, rows, "entity_id INT, flag INT, prediction DOUBLE")


@pytest.fixture(scope="module")
def worked_example(spark):
    return make_scored_df(
        spark,
        [1, 0, 1, 0, 1, 0, 1, 0, 1],
        [0.9, 0.9, 0.8, 0.6, 0.5, 0.3, 0.2, 0.1, None],
    )


def test_auc_and_thresholds_match_worked_example(worked_example):
    confusion_df = curves.cumulative_confusion(worked_example, [], mark_corners=True)
    metrics_df = confusion_df.agg(
        curves.roc_auc(),
        curves.pr_auc(),
        curves.recall_at_fpr(0.05),
        curves.recall_at_fpr(0.25),
    )
    assert tuple(metrics_df.first()) == pytest.approx((19 / 32, 127 / 210, 0, 1 / 2))
    assert collect_sorted_rows(curves.best_f1_thresholds(confusion_df, [])) == [
        (0.2, 8 / 11, 4, 3)
    ]
    assert collect_sorted_rows(
        curves.recall_at_budget(confusion_df, [], Fraction(3, 8))
    ) == [(8, 0.8, 3, 2, 0.5)]
    assert collect_sorted_rows(
        curves.recall_at_budget(confusion_df, [], Fraction(1, 8))
    ) == [(8, None, 0, 0, 0.0)]


def test_cutoff_is_inclusive_by_default(worked_example):
    assert suites.probability_metrics(worked_example, []).first().f1 == pytest.approx(
        2 / 3
    )
    assert suites.probability_metrics(
        worked_example, [], flag_at_cutoff=False
    ).first().f1 == pytest.approx(1 / 2)


def test_cumulative_precision_by_rank(worked_example):
    precision_df = cumulative_precision(worked_example, [], 3).select(
        "list_rank", "entity_id", "precision", "hit_precision"
    )
    assert collect_sorted_rows(precision_df) == [
        (1, 0, 1, 1),
        (2, 1, 1 / 2, 1),
        (3, 2, 2 / 3, pytest.approx(5 / 6)),
    ]


def test_map_and_hit_precision_use_different_denominators(spark):
    metrics = suites.ranking_metrics(
        make_scored_df(spark, [1] * 500 + [0] * 500 + [1] * 700, range(1700, 0, -1)), []
    ).first()
    assert (
        metrics.prec_500,
        metrics.prec_1000,
        metrics.map_1000,
        metrics.hit_precision_1000,
    ) == (1, 0.5, 0.5, 1)


def test_roc_curve_drops_intermediate_points_between_equal_steps(spark):
    confusion_df = curves.cumulative_confusion(
        make_scored_df(spark, [1, 0] * 4, [4, 4, 3, 3, 2, 2, 1, 1]),
        [],
        mark_corners=True,
    )
    assert collect_sorted_rows(curves.roc_curve(confusion_df, [])) == [
        (0, None, 0, 0),
        (1, 4, 0.25, 0.25),
        (2, 1, 1, 1),
    ]
    assert confusion_df.agg(curves.recall_at_fpr(0.5)).first()[0] == 0.25


@pytest.mark.parametrize(("flag", "expected"), [(0, (0, 0, 0)), (1, (1, 2 / 3, 1))])
def test_metrics_with_single_class(spark, flag, expected):
    df = make_scored_df(spark, [flag, flag], [0.2, 0.7])
    assert tuple(suites.rare_event_metrics(df, []).first()) == pytest.approx(expected)
    assert suites.probability_metrics(df, []).first().auc_roc is None


def test_dual_target_metrics(spark):
    rows = [
        *[
            ("varied", *row)
            for row in [
                (1, 1, 1, 1),
                (2, 2, 1, 0),
                (3, 3, 0, 0),
                (4, 6, 0, 0),
                (np.inf, 0, 0, 1),
            ]
        ],
        *[("constant and exact", 0.1, 0.1, 1, 1)] * 3,
        *[("constant and off", 5, 7, 0, 0)] * 3,
        ("no amounts", None, 1, 0, 1),
    ]
    df = create_local_df(
        spark,
        rows,
        "case STRING, amount DOUBLE, prediction DOUBLE, flag INT, predicted_flag INT",
    )
    assert {
        row[0]: row[1:] for row in suites.dual_target_metrics(df, ["case"]).collect()
    } == {
        "varied": pytest.approx((1, 0.5, 0.2, 7 / 12, 0.5)),
        "constant and exact": (0, 0, 1, 0, 1),
        "constant and off": (2, 2, 0, 0, 0),
        "no amounts": (None, None, None, 0, 0),
    }


def test_exact_and_approximate_auc_match_brute_force(spark, either_scale):
    rng = np.random.default_rng(5)
    labels = (rng.random(600) < 0.2).astype(int)
    margin = rng.normal(1.5 * labels)
    score_sets = {
        "probabilities": brute_force.sigmoid(margin),
        "tied": margin.round(),
        "far outside": margin * 1e200,
        "crowded": 0.5 + margin * 1e-9,
        "near one": 1 - np.exp(-margin - 25),
    }
    rows = [
        (name, int(y), float(s))
        for name, scores in score_sets.items()
        for y, s in zip(labels, scores, strict=True)
    ]
    df = create_local_df(spark, rows, "name STRING, flag INT, prediction DOUBLE")
    confusion_df = curves.cumulative_confusion(df, ["name"])
    exact = {
        row[0]: row[1:]
        for row in confusion_df.groupBy("name")
        .agg(curves.roc_auc(), curves.pr_auc())
        .collect()
    }
    estimated = {row.name: row for row in estimate_curve_areas(df, ["name"]).collect()}
    for name, scores in score_sets.items():
        roc = brute_force.reference_roc_auc(labels, scores)
        pr = brute_force.reference_pr_auc(labels, scores)
        assert exact[name] == pytest.approx((roc, pr))
        assert estimated[name][1:] == (
            600,
            labels.sum(),
            pytest.approx(roc, abs=0.005),
            pytest.approx(pr, abs=0.02),
        )


def test_approximate_submission_auc_is_within_tolerance(spark, small_dir):
    estimated = to_pandas_df(approx_curve_areas(spark, small_dir)).set_index(
        ["team", "task"]
    )
    errors = (
        estimated
        - run_sql(small_dir, CURVE_AREAS).to_pandas().set_index(["team", "task"])
    ).abs()
    assert (errors <= [0, 0, 0.005, 0.02]).all(axis=None)
