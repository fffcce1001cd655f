"""Survival analysis for right-censored data: Kaplan-Meier curves, log-rank tests and Cox proportional hazards.

A subject is at risk up to and including its observed time. Times may be any positive numbers, so they can
be distinct for every row or heavily skewed towards one value. Sums over risk sets are therefore computed as
running totals over range partitions of time, and no single task has to process all distinct times.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expm1,
    floor,
    least,
    lit,
    log,
    log1p,
    log2,
    sqrt,
    when,
    xxhash64,
)

from tallyhouse.frames import cached, create_local_df
from tallyhouse.functions.numbers import (
    as_flag,
    finite_or_null,
    ratio_or_zero,
    safe_ratio,
)
from tallyhouse.metrics.uncertainty import Z_CRITICAL
from tallyhouse.models.linear import LinearModel
from tallyhouse.models.newton import Derivatives, minimize
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import order_groups, sorted_slices
from tallyhouse.operators.sweeps import fold_slices, register_pickle_by_value
from tallyhouse.sources.scratch import materialize

register_pickle_by_value(__name__)

HAZARD_RATIO_SCHEMA = (
    "feature STRING, weight DOUBLE, std_error DOUBLE, hazard_ratio DOUBLE, ratio_low DOUBLE, ratio_high DOUBLE, "
    "drift DOUBLE, drift_z_score DOUBLE"
)

# Hazards are within 9% of their band's midpoint, so each additional series term adds a digit of precision.
_BANDS_PER_DOUBLING = 4
_SERIES_TERMS = 14
_ROUNDING_TOLERANCE = 1e-12
# For standardized features, drift information per event below this threshold is floating-point noise.
_MIN_INFORMATION = 1e-9


def is_valid_duration(time: str) -> Column:
    """Return whether ``time`` is finite and positive, as survival analysis requires."""
    return coalesce(finite_or_null(time) > 0, lit(False))


def kaplan_meier_curves(
    df: DataFrame, by: Sequence[str], time: str, event: str
) -> DataFrame:
    """Compute the Kaplan-Meier curve of each group, with one row per distinct observed time.

    ``event`` is 1 for an event and anything else for censoring. Returns ``n_at_risk``, ``n_events``,
    ``n_censored``, ``survival`` and Greenwood's ``std_error``, which is null once survival is 0.
    """
    n_at_risk = col("n_at_risk")
    n_events = col("n_events")
    n_leaving = col("_n_leaving")
    survival = when(n_events < n_at_risk, exp("_log_survival"))
    return _cumulative_survival_terms(df, by, time, event).select(
        *by,
        time,
        n_at_risk,
        n_events,
        (n_leaving - n_events).alias("n_censored"),
        coalesce(survival, lit(0.0)).alias("survival"),
        (survival * sqrt("_variance")).alias("std_error"),
    )


def event_shares(df: DataFrame, by: Sequence[str], time: str, event: str) -> DataFrame:
    """Return the Kaplan-Meier probability mass of a single event as ``share``, for each group and event time."""
    n_at_risk = col("n_at_risk")
    n_events = col("n_events")
    denominator = when(n_events < n_at_risk, n_at_risk - n_events).otherwise(n_at_risk)
    steps = _cumulative_survival_terms(df, by, time, event).where(n_events > 0)
    return steps.select(*by, time, (exp("_log_survival") / denominator).alias("share"))


def log_rank_tests(
    df: DataFrame, by: Sequence[str], time: str, event: str
) -> DataFrame:
    """Run a one-vs-rest log-rank test for each group, comparing observed and expected event counts.

    Returns ``n_subjects``, ``n_events``, ``expected_events`` and the standard normal ``z_score`` of observed
    minus expected, which is null if the variance is zero. Each group joins the pooled running totals
    only at its own times, which avoids a cross join of groups and times.
    """
    at_risk = col("n_at_risk").cast("double")
    n_events = col("n_events")
    n_leaving = col("_n_leaving")
    variance_factor = ratio_or_zero(n_events * (at_risk - n_events), at_risk - 1)
    sums = {
        "_hazard": n_events / at_risk,
        "_per_subject": variance_factor / at_risk,
        "_per_pair": variance_factor / at_risk / at_risk,
    }
    pooled = (
        order_groups(_risk_sets(df, [], time, event), [], [time])
        .running_totals(sums)
        .rows
    )
    groups = (
        lookup(
            _risk_sets(df, by, time, event),
            materialize(pooled.select(time, *sums)),
            time,
        )
        .groupBy(*by)
        .agg(
            F.sum(n_leaving).alias("n_subjects"),
            F.sum(n_events).alias("n_events"),
            F.sum(n_leaving * col("_hazard")).alias("expected_events"),
            F.sum(n_leaving * col("_per_subject")).alias("_against_all"),
            F.sum(n_leaving * (2 * at_risk - n_leaving) * col("_per_pair")).alias(
                "_against_own"
            ),
        )
    )
    variance = col("_against_all") - col("_against_own")
    stddev = when(variance > _ROUNDING_TOLERANCE * col("_against_all"), sqrt(variance))
    z_score = (n_events - col("expected_events")) / stddev
    return groups.select(
        *by, "n_subjects", n_events, "expected_events", z_score.alias("z_score")
    )


def _cumulative_survival_terms(
    df: DataFrame, by: Sequence[str], time: str, event: str
) -> DataFrame:
    """Return the risk sets with log survival and Greenwood's sum. A time with no survivors contributes to neither."""
    n_at_risk = col("n_at_risk")
    n_events = col("n_events")
    # Decimal sums are exact, so rounding error can't make the curve increase across a partition boundary.
    terms = {
        "_log_survival": log1p(-n_events / n_at_risk).cast("decimal(27,24)"),
        "_variance": safe_ratio(n_events / n_at_risk, n_at_risk - n_events),
    }
    sums = {name: coalesce(term, lit(0).cast("byte")) for name, term in terms.items()}
    return (
        order_groups(_risk_sets(df, by, time, event), by, [time])
        .running_totals(sums)
        .rows
    )


def _risk_sets(df: DataFrame, by: Sequence[str], time: str, event: str) -> DataFrame:
    counts = (
        df.where(is_valid_duration(time))
        .groupBy(*by, time)
        .agg(
            count("*").alias("_n_leaving"), count_if(col(event) == 1).alias("n_events")
        )
    )
    counts = materialize(counts)
    risk_sets = order_groups(counts, by, [-col(time)]).running_totals(
        {"n_at_risk": col("_n_leaving")}
    )
    return materialize(risk_sets.rows, replaces=[counts])


@dataclass(frozen=True)
class HazardModel:
    """A proportional hazards model, where survival at a given time is ``exp(-cumulative_hazard * hazard_ratio)``.

    ``baseline`` has one row per event ``time``, with ``n_events`` and the ``cumulative_hazard`` that
    applies until the next event time, ``next_time``.
    """

    log_ratio: LinearModel
    baseline: DataFrame

    def hazard_ratio(self) -> Column:
        return exp(self.log_ratio.margin())

    def event_probability(self, hazard_ratio: Column, horizon: float) -> Column:
        """Return the probability that the event occurs at or before ``horizon``."""
        [hazard] = (
            self.baseline.where(col("time") <= horizon)
            .agg(F.max("cumulative_hazard"))
            .first()
        )
        return -expm1(hazard_ratio * -hazard) if hazard else lit(0.0)

    def expected_time(self, hazard_ratio: Column, horizon: float) -> Column:
        """Return the restricted mean survival time: the area under the survival curve from 0 to ``horizon``.

        Baseline steps are binned into narrow hazard bands, each evaluated as a power series around its
        midpoint. The result is exact up to rounding, and the per-row cost is independent of the number of steps.
        """
        midpoints, coefficients = self._bands(horizon)
        event_free_time = horizon - coefficients[0].sum()

        def compute_restricted_mean_survival(ratios: pa.Array) -> pa.Array:
            exponents = np.maximum(
                -np.outer(ratios.to_numpy(zero_copy_only=False), midpoints), -1000.0
            )
            corrections = np.polynomial.polynomial.polyval(
                exponents, coefficients, tensor=False
            )
            return pa.array(
                event_free_time + (np.exp(exponents) * corrections).sum(axis=1)
            )

        return arrow_udf(compute_restricted_mean_survival, "double")(hazard_ratio)

    def _bands(self, horizon: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's midpoint and series coefficients. The range of doubles bounds the number of bands."""
        hazard = col("cumulative_hazard")
        width = least("next_time", lit(horizon)) - col("time")
        midpoint = F.pow(
            2.0, (floor(log2(hazard) * _BANDS_PER_DOUBLING) + 0.5) / _BANDS_PER_DOUBLING
        )
        steps = self.baseline.where(col("time") < horizon).withColumn(
            "middle", midpoint
        )
        offset = hazard / col("middle") - 1
        terms = [
            F.sum(width * F.pow(offset, n)) / float(math.factorial(n))
            for n in range(_SERIES_TERMS)
        ]
        bands = np.array(sorted(steps.groupBy("middle").agg(*terms).collect())).reshape(
            -1, _SERIES_TERMS + 1
        )
        return bands[:, 0], bands[:, 1:].T


def fit_proportional_hazards(
    train: TrainingRows, time: str, event: str, ridge: float = 1.0
) -> HazardModel:
    """Fit a Cox model by maximizing the penalized partial log likelihood, using Breslow's method for ties.

    The penalty is ``ridge`` times half the squared L2 norm of the weights. Rows are unweighted, and those
    without a valid duration are dropped. If there are no events, all weights are 0 and survival is 1.
    The rows are sorted once; each Newton step then scans them twice without a shuffle.
    """
    survival_df = _prepare_survival_rows(train, time, event)
    with cached(_build_timeline(survival_df, train.features)) as timeline:
        weights = minimize(
            partial(_partial_likelihood_loss, timeline), len(train.features), ridge
        )
    log_ratio = LinearModel(
        dict(zip(train.features, weights.tolist(), strict=True)), 0.0
    )
    return HazardModel(
        log_ratio, _baseline_hazard(survival_df, exp(log_ratio.margin()))
    )


def hazard_ratio_tests(
    train: TrainingRows, time: str, event: str, ridge: float = 1.0
) -> DataFrame:
    """Estimate the uncertainty of each ``fit_proportional_hazards`` weight and test whether it is constant over time.

    Returns one row per standardized feature, with schema ``HAZARD_RATIO_SCHEMA``. The standard error and the
    hazard ratio's 95% confidence interval come from the Hessian of the penalized likelihood. ``drift`` estimates
    the change in weight per unit of log time, and its z-score is the score test of Grambsch and Therneau (1994):
    values far from 0 indicate non-proportional hazards. Both are null for a constant feature, or if there are
    fewer than two distinct event times.

    The test needs the loss derivatives with each event weighted by a power of its log time, which
    takes three more passes over the rows already sorted for the fit.
    """
    survival_df = _prepare_survival_rows(train, time, event)
    n_features = len(train.features)
    log_time = log("_time")
    summary = survival_df.where(col("_has_event") == 1).agg(
        count("*"), F.min(log_time), avg(log_time)
    )
    n_events, min_log_time, mean_log_time = (value or 0 for value in summary.first())
    # A marker row with weight 0 would be mistaken for a subject, so put the log time origin before the first event.
    origin = min_log_time - 1

    with cached(_build_timeline(survival_df, [*train.features, "_time"])) as timeline:

        def weight_by_log_time(power: int) -> DataFrame:
            events = {
                name: col(name) * F.pow(log_time - origin, power)
                for name in ("_n_events", "_has_event")
            }
            return timeline.withColumns(events).drop("_time")

        weights = minimize(
            partial(_partial_likelihood_loss, timeline.drop("_time")), n_features, ridge
        )
        derivatives_by_power = [
            _partial_likelihood_loss(weight_by_log_time(power), weights)
            for power in range(3)
        ]

    stats = _std_errors_and_drift_stats(
        derivatives_by_power, mean_log_time - origin, ridge
    )
    rows = []
    for name, weight, (std_error, score, information) in zip(
        train.features, weights, stats, strict=True
    ):
        ratios = np.exp(weight + Z_CRITICAL * std_error * np.array([0, -1, 1]))
        is_testable = information > _MIN_INFORMATION * n_events
        drift = (
            (score / information, score / math.sqrt(information))
            if is_testable
            else (None, None)
        )
        rows.append((name, weight, std_error, *ratios, *drift))
    return create_local_df(survival_df.sparkSession, rows, HAZARD_RATIO_SCHEMA)


def _std_errors_and_drift_stats(
    derivatives_by_power: Sequence[Derivatives], mean_log_time: float, ridge: float
) -> np.ndarray:
    """Return each weight's standard error, drift score and drift information adjusted for the fitted weights."""
    (
        (_, gradient, hessian),
        (_, log_time_gradient, log_time_hessian),
        (_, _, log_time_sq_hessian),
    ) = derivatives_by_power
    covariance = np.linalg.inv(hessian + ridge * np.eye(len(hessian)))
    cross_hessian = log_time_hessian - mean_log_time * hessian
    drift_hessian = log_time_sq_hessian - mean_log_time * (
        log_time_hessian + cross_hessian
    )
    information = (
        drift_hessian - cross_hessian @ covariance @ cross_hessian
    ).diagonal()
    return np.column_stack(
        [
            np.sqrt(covariance.diagonal()),
            mean_log_time * gradient - log_time_gradient,
            information,
        ]
    )


def _prepare_survival_rows(train: TrainingRows, time: str, event: str) -> DataFrame:
    return train.rows.where(is_valid_duration(time)).select(
        col(time).cast("double").alias("_time"),
        as_flag(col(event).eqNullSafe(1)).alias("_has_event"),
        xxhash64(train.key).alias("_draw"),
        *train.features,
    )


def _build_timeline(survival_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sort subjects by descending time, adding a marker row with the event count after each event time.

    A marker's risk set is all preceding subjects, so even subjects with tied times can be split across partitions.
    """
    markers = (
        survival_df.where(col("_has_event") == 1)
        .groupBy("_time")
        .agg(count("*").alias("_n_events"))
    )
    value_cols = ["_n_events", "_has_event", *features]
    rows = survival_df.unionByName(
        materialize(markers), allowMissingColumns=True
    ).fillna(0, value_cols)
    return sorted_slices(rows, [-col("_time"), "_n_events", "_draw"], value_cols)


def _partial_likelihood_loss(timeline: DataFrame, weights: np.ndarray) -> Derivatives:
    """Return the negative partial log likelihood with its gradient and Hessian.

    The first scan sums risk moments per partition; the second initializes each partition with the preceding totals.
    """
    zeros = np.zeros((len(weights) + 1, len(weights) + 1))
    partition_moments = fold_slices(
        timeline, partial(_accumulate_risk_moments, weights), defaultdict(zeros.copy)
    )
    prefix_sums = accumulate(partition_moments.values(), initial=zeros)
    initial_states = {
        partition_id: (at_risk, zeros)
        for partition_id, at_risk in zip(partition_moments, prefix_sums, strict=False)
    }
    loss = sum(
        (
            partition_loss
            for _, partition_loss in fold_slices(
                timeline, partial(_accumulate_loss, weights), initial_states
            ).values()
        ),
        zeros,
    )
    return loss[0, 0], loss[0, 1:], loss[1:, 1:]


def _accumulate_risk_moments(
    weights: np.ndarray, at_risk: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return ``at_risk`` plus this batch's moments of ``[1, *features]``, weighted by hazard ratio."""
    design, ratios = _design_matrix_and_hazard_ratios(weights, rows)
    return at_risk + design.T * ratios @ design


def _accumulate_loss(weights: np.ndarray, state: tuple, rows: np.ndarray) -> tuple:
    """Add a batch to the risk set moments and the loss matrix.

    The matrix stores the loss at ``[0, 0]``, the gradient at ``[0, 1:]`` and the Hessian at ``[1:, 1:]``.
    """
    (at_risk, loss), (design, ratios) = state, _design_matrix_and_hazard_ratios(
        weights, rows
    )
    markers = np.flatnonzero(rows[:, 0])
    event_feature_sums = rows[:, 1] @ design[:, 1:]
    n_events = rows[markers, 0]
    sums = at_risk[0] + np.cumsum(design * ratios[:, None], axis=0)[markers]
    means = sums / sums[:, :1]
    remaining_hazard = np.bincount(markers, n_events / sums[:, 0], len(rows))[
        ::-1
    ].cumsum()[::-1]

    batch_loss = (
        remaining_hazard[0] * at_risk
        + design.T * (ratios * remaining_hazard) @ design
        - means.T * n_events @ means
    )
    batch_loss[0, 0] = n_events @ np.log(sums[:, 0]) - event_feature_sums @ weights
    batch_loss[0, 1:] = n_events @ means[:, 1:] - event_feature_sums
    return _accumulate_risk_moments(weights, at_risk, rows), loss + batch_loss


def _design_matrix_and_hazard_ratios(
    weights: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = rows[:, 2:]
    is_subject = rows[:, 0] == 0
    return (
        np.column_stack([np.ones(len(rows)), features]),
        np.exp(features @ weights) * is_subject,
    )


def _baseline_hazard(survival_df: DataFrame, hazard_ratio: Column) -> DataFrame:
    """Compute the Breslow estimate: the running sum of each time's event count over its risk set's total hazard ratio."""
    totals = [
        F.sum("_has_event").alias("n_events"),
        F.sum(hazard_ratio).alias("leaving"),
    ]
    times = materialize(survival_df.groupBy(col("_time").alias("time")).agg(*totals))
    risk_sets = (
        order_groups(times, [], [-col("time")])
        .running_totals({"at_risk": col("leaving")})
        .rows
    )
    events = materialize(risk_sets.where(col("n_events") > 0), replaces=[times])
    increment = col("n_events") / col("at_risk")
    steps = (
        order_groups(events, [], ["time"])
        .running_totals({"cumulative_hazard": increment})
        .with_next("next", ["time"])
    )
    columns = [
        "time",
        "n_events",
        "cumulative_hazard",
        col("next.time").alias("next_time"),
    ]
    return materialize(steps.rows.select(*columns), replaces=[events])
