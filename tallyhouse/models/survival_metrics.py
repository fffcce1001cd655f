"""Evaluation metrics for time-to-event predictions on right-censored data.

Standard metrics treat a censored subject as having the event on its last day, or never. These metrics
use only the observed follow-up. As in ``models.survival``, ``event`` is 1 for an event and anything
else for censoring, and a subject censored at a given time is considered to outlive events at that time.
Rows without a valid duration or a finite prediction are excluded. Null group keys form their own group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tallyhouse.frames import alias_columns, rows_from, union_all
from tallyhouse.functions.numbers import as_flag, is_finite, safe_ratio, total
from tallyhouse.metrics.curves import roc_auc
from tallyhouse.models.survival import event_shares, is_valid_duration
from tallyhouse.operators.inversions import count_inversions
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import order_groups
from tallyhouse.sources.scratch import materialize

_PAIR_COUNTS = ["n_comparable", "n_concordant", "n_tied"]


def concordance_index(
    df: DataFrame, by: Sequence[str], time: str, event: str, risk: str
) -> DataFrame:
    """Compute Harrell's C-index per group: how often the subject with the earlier event has the higher ``risk``.

    A pair is comparable if one subject is observed to outlive the other's event. Returns ``n_comparable``,
    ``n_concordant`` and ``n_tied`` as doubles, and ``concordance``, which counts tied risks as half and is
    null if no pair is comparable. All pairs are counted, using two sorts and three aggregations.
    """
    keys = {"_time": time, "_is_censored": ~col(event).eqNullSafe(1), "_risk": risk}
    n_subjects = col("_n_subjects")
    n_events = n_subjects * as_flag(~col("_is_censored"))
    subject_counts = (
        df.where(is_valid_duration(time))
        .groupBy(*by, *alias_columns(keys))
        .agg(count("*").alias("_n_subjects"))
    )
    points = _materialize_finite_predictions(subject_counts, ["_risk"])
    # Each sort breaks ties using the other's keys, so ties are never counted as inversions.
    for rank_col, sort_keys in {
        "_by_time": [*keys],
        "_by_risk": ["_risk", "_time", "_is_censored"],
    }.items():
        ranked = (
            order_groups(points, by, sort_keys)
            .running_totals({rank_col: lit(1), "_n_events": n_events})
            .rows
        )
        prior_events = (
            (col("_n_events") - n_events)
            .cast("double")
            .alias(f"_events_ahead{rank_col}")
        )
        points = materialize(
            ranked.select(*points.columns, rank_col, prior_events), replaces=[points]
        )

    prior_events_by_time = col("_events_ahead_by_time")
    prior_events_by_risk = col("_events_ahead_by_risk")
    n_comparable = F.sum(n_subjects) * F.min(prior_events_by_time)
    n_tied = F.sum(n_subjects * prior_events_by_risk) - F.sum(n_subjects) * F.min(
        prior_events_by_risk
    )
    counts = [
        points.groupBy(*by, "_time", "_is_censored").agg(
            n_comparable.alias("n_comparable")
        ),
        points.groupBy(*by, "_risk").agg(n_tied.alias("n_tied")),
        count_inversions(
            points, by, ("_by_time", "_by_risk"), (n_events, n_subjects)
        ).toDF(*by, "n_concordant"),
    ]
    pairs = (
        union_all(counts, allow_missing=True)
        .groupBy(*by)
        .agg(*[total(name).alias(name) for name in _PAIR_COUNTS])
    )
    return pairs.withColumn(
        "concordance",
        safe_ratio(col("n_concordant") + col("n_tied") / 2, "n_comparable"),
    )


def horizon_scores(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    event: str,
    probability_cols: Mapping[float, str],
) -> DataFrame:
    """Evaluate predicted event probabilities at each horizon; ``probability_cols`` maps horizons to columns.

    Uses inverse probability of censoring weighting (Graf et al., 1999): the weight of a subject censored
    by the horizon is redistributed to those observed longer. This assumes censoring is independent of
    risk. Returns ``event_rate``, ``auc_roc`` and ``brier_score`` for each group and ``horizon``. Both scores
    are null if no subject is observed beyond the horizon, and the AUC is also null if no event has
    occurred by then.
    """
    columns = sorted(set(probability_cols.values()))
    valid_df = _materialize_finite_predictions(
        df.where(is_valid_duration(time)).select(*by, time, event, *columns), columns
    )
    # Use a struct as the join key so that null group keys match.
    join_key = struct(*by, time).alias("_moment")
    shares = materialize(
        event_shares(valid_df, by, time, event).select(
            join_key, col("share").alias("_share")
        )
    )
    subjects = lookup(valid_df.select("*", join_key), shares, "_moment")

    horizon = col("horizon")
    predicted = col("_predicted")
    horizon_predictions = rows_from(
        {"horizon": float(t), "_predicted": col(name)}
        for t, name in probability_cols.items()
    )
    weights = (
        subjects.select(*by, time, event, "_share", horizon_predictions)
        .groupBy(*by, horizon, predicted)
        .agg(
            total(
                when((col(time) <= horizon) & (col(event) == 1), col("_share"))
            ).alias("pos"),
            count_if(col(time) > horizon).alias("neg"),
        )
    )
    confusion = order_groups(
        materialize(weights), [*by, "horizon"], [-predicted]
    ).running_totals({"tp": col("pos")})
    positive_loss = F.sum(col("pos") * (1 - predicted) ** 2)
    negative_loss = (1 - F.sum("pos")) * safe_ratio(
        F.sum(col("neg") * predicted**2), F.sum("neg")
    )
    scores = {
        "event_rate": F.sum("pos"),
        "auc_roc": roc_auc(),
        "brier_score": positive_loss + negative_loss,
    }
    return confusion.rows.groupBy(*by, horizon).agg(*alias_columns(scores))


def _materialize_finite_predictions(
    df: DataFrame, prediction_cols: Sequence[str]
) -> DataFrame:
    """Materialize ``df``, then keep the rows whose predictions are all finite.

    Filtering last prevents predicate pushdown into the model expression, where each feature would
    double the number of constraints the optimizer has to process.
    """
    materialized_df = materialize(df)
    for name in prediction_cols:
        materialized_df = materialized_df.where(is_finite(name))
    return materialized_df
