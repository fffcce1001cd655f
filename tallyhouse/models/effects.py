"""Accumulated local effects (ALE) of each feature on any fitted model's output (Apley and Zhu, 2020).

Each feature is binned by quantile. Every row is scored at both bounds of its interval with the other
features held fixed, and the mean differences are accumulated from the lowest interval up. Perturbations
are small, so the model isn't evaluated on unrealistic feature combinations, and a feature's effect isn't
confounded with that of a correlated feature.

Perturbed rows are generated, scored and aggregated within one task. Only one row per interval is shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from tallyhouse.frames import create_local_df, repartition_for_parallelism
from tallyhouse.functions.numbers import is_finite
from tallyhouse.models.coalitions import FittedModel, make_predict_fn
from tallyhouse.operators.quantiles import order_statistics

DEFAULT_INTERVALS = 20
EFFECTS_SCHEMA = "feature STRING, value_from DOUBLE, value_to DOUBLE, n_rows LONG, effect_from DOUBLE, effect_to DOUBLE"

# Each input row expands to two predictions per feature.
_ALE_BYTES_PER_TASK = 32 << 10


def accumulated_local_effects(
    model: FittedModel,
    df: DataFrame,
    features: Sequence[str],
    n_intervals: int = DEFAULT_INTERVALS,
) -> DataFrame:
    """Compute each numeric feature's ALE curve over all rows, as one ``EFFECTS_SCHEMA`` row per interval.

    Intervals include their upper bound, and the first also includes its lower bound. The curve is
    piecewise linear and centered to a mean of 0 over the rows. Tied quantiles yield fewer intervals,
    and a constant feature or empty input yields none. Rows where a feature is null or non-finite
    are excluded from that feature's curve.
    """
    if n_intervals < 1:
        raise ValueError("A curve needs at least one interval")
    edges = _quantile_edges(df, features, n_intervals)
    if not edges:
        return create_local_df(df.sparkSession, [], EFFECTS_SCHEMA)
    edge_array, stride = _padded_edge_array(edges)
    perturbed = _perturb_to_interval_bounds(
        repartition_for_parallelism(df, _ALE_BYTES_PER_TASK),
        list(edges),
        edge_array,
        stride,
    )
    scored = make_predict_fn(model)(perturbed, "_output")

    output, is_upper, interval = map(col, ["_output", "_is_upper", "_interval"])
    feature = get(lit(list(edges)), (interval / stride).cast("int"))
    low = get(edge_array, interval)
    high = get(edge_array, interval + 1)
    intervals = scored.groupBy(interval).agg(
        count_if(is_upper).alias("n_rows"),
        (avg(when(is_upper, output)) - avg(when(~is_upper, output))).alias("rise"),
        avg((high - col("_value")) / (high - low)).alias("share_ahead"),
    )
    return _accumulate_effects(
        intervals.withColumns({"feature": feature, "value_from": low, "value_to": high})
    )


def _quantile_edges(
    df: DataFrame, features: Sequence[str], n_intervals: int
) -> dict[str, list[float]]:
    """Return each non-constant feature's distinct quantiles. They are observed values, so counts stay integral."""

    def quantile_ranks(n_values: int) -> list[int]:
        return [(n_values - 1) * step // n_intervals for step in range(n_intervals + 1)]

    edges = [
        sorted(set(stats.at_rank.values()))
        for stats in order_statistics([(df, features)], quantile_ranks)
    ]
    return {
        name: bounds
        for name, bounds in zip(features, edges, strict=True)
        if len(bounds) > 1
    }


def _padded_edge_array(edges: Mapping[str, Sequence[float]]) -> tuple[Column, int]:
    """Return all edges as one flat array, and the power-of-two stride to which each feature is padded with infinity."""
    stride = 1 << (max(map(len, edges.values())) - 1).bit_length()
    padded = [
        np.pad(bounds, (0, stride - len(bounds)), constant_values=np.inf)
        for bounds in edges.values()
    ]
    return lit(np.concatenate(padded)), stride


def _perturb_to_interval_bounds(
    df: DataFrame, features: Sequence[str], edge_array: Column, stride: int
) -> DataFrame:
    """Emit two copies of each row per feature, with that feature set to its interval's lower and upper bound.

    ``_interval`` is the lower bound's index in ``_padded_edge_array``. All features share one binary search,
    because comparing against every edge would generate a method too large for the JVM to compile.
    """
    feature, value, interval = map(col, ["_feature", "_value", "_interval"])
    values = posexplode(array(*[col(name).cast("double") for name in features])).alias(
        "_feature", "_value"
    )
    binned = (
        df.select("*", values)
        .where(is_finite(value))
        .withColumn("_interval", feature * stride)
    )
    for power in range(1, stride.bit_length()):
        mid = interval + (stride >> power)
        binned = binned.withColumn(
            "_interval", when(value > get(edge_array, mid), mid).otherwise(interval)
        )
    bound = get(edge_array, interval + col("_is_upper").cast("int"))
    dtypes = dict(df.dtypes)
    perturbed = {
        name: when(feature == n, bound.cast(dtypes[name])).otherwise(col(name))
        for n, name in enumerate(features)
    }
    return binned.withColumn("_is_upper", explode(lit([False, True]))).withColumns(
        perturbed
    )


def _accumulate_effects(intervals: DataFrame) -> DataFrame:
    window = Window.partitionBy("feature")
    delta = col("rise")
    n_rows = col("n_rows")
    cumulative = col("height")
    mean_effect = F.sum(n_rows * (cumulative - delta * col("share_ahead"))).over(
        window
    ) / F.sum(n_rows).over(window)
    accumulated = intervals.withColumn(
        "height", F.sum(delta).over(window.orderBy("value_to"))
    )
    centered = accumulated.withColumn("effect_to", cumulative - mean_effect).withColumn(
        "effect_from", col("effect_to") - delta
    )
    return centered.select(
        "feature", "value_from", "value_to", "n_rows", "effect_from", "effect_to"
    )
