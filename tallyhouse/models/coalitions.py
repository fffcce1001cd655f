"""Model-agnostic Shapley values, estimated from a model's predictions on sampled coalitions.

A coalition's value is the model output with its features taken from the explained row and the rest
from a baseline row. The k features that differ from the baseline are arranged in a random cyclic
permutation (a ring), and every contiguous segment (an arc) is scored. Those k(k - 1) predictions cover
2k full permutations, one starting at each feature in each direction, in which every feature takes every
position equally often. The estimate is therefore unbiased, always sums to the prediction minus the
baseline prediction, and is exact for up to three such features or when all interactions are pairwise.

Coalitions are generated, scored and aggregated within one task. Only one row per ring is shuffled.

With up to six features, scoring every coalition costs no more than two rings; see ``exact_shapley_values``.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bit_count,
    col,
    every,
    explode,
    floor,
    get,
    getbit,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    stddev_samp,
    when,
)

from tallyhouse.frames import Names, as_names, rows_from, repartition_for_parallelism
from tallyhouse.functions.draws import DEFAULT_SEED, Draws
from tallyhouse.functions.numbers import as_flag, total
from tallyhouse.models.preparation import NO_TRAINING_ROWS_MESSAGE
from tallyhouse.models.trees import ForestModel
from tallyhouse.operators.quantiles import order_statistics

DEFAULT_PERMUTATIONS = 2
MAX_EXACT_FEATURES = 16

# Each input row expands to about a hundred predictions.
_SHAPLEY_BYTES_PER_TASK = 4 << 10
# Sentinel arc indices for the empty and full coalitions. Regular arcs start at 0.
_NO_FEATURE, _ALL_FEATURES = -2, -1


class Predictor(Protocol):
    """A model that appends a prediction column and preserves the input columns."""

    def predict(self, df: DataFrame, name: str) -> DataFrame: ...


FittedModel = Predictor | Transformer


def typical_row(train: DataFrame, features: list[str]) -> dict[str, float]:
    """Return each feature's exact median, using the lower middle value so categorical codes stay valid."""
    medians = order_statistics(
        [(train, features)], lambda n_values: [(n_values - 1) // 2]
    )
    if not all(median.n_values for median in medians):
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)
    return {
        name: min(median.at_rank.values())
        for name, median in zip(features, medians, strict=True)
    }


def sampled_shapley_values(
    model: FittedModel,
    df: DataFrame,
    key: str,
    baseline: Mapping[str, object],
    n_rings: int = DEFAULT_PERMUTATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Attribute each row's ``prediction`` minus ``base_prediction`` to the features in ``baseline``.

    Returns one row per unique ``key`` and ``feature``, with its ``contribution`` and the ``std_error``
    across the ``n_rings`` cyclic permutations (null if there is only one). A feature equal to its baseline
    contributes exactly 0. Sampling is keyed on feature values, so identical rows get identical explanations.

    For an MLlib model or pipeline, explains the probability of label 1 if available, otherwise the prediction.
    """
    if n_rings < 1:
        raise ValueError("An estimate needs at least one ring")
    rows = repartition_for_parallelism(
        df.select(key, *baseline), _SHAPLEY_BYTES_PER_TASK
    )
    scored = make_predict_fn(model)(
        _build_coalitions(
            _sample_cyclic_permutations(rows, baseline, n_rings, seed), baseline
        ),
        "_output",
    )

    output = col("_output")
    contribution_cols = {name: f"_share{n}" for n, name in enumerate(baseline)}
    endpoints = {"prediction": _ALL_FEATURES, "base_prediction": _NO_FEATURE}
    # Codegen emits one method per sum. Projecting these terms with the masked features would make one too large to compile.
    terms = [
        _coalition_weight(col(f"_offset{n}"), col("_length"), col("_size")) * output
        for n in range(len(baseline))
    ]
    permutation_totals = scored.groupBy(key, "_ring").agg(
        *[
            F.max(when(col("_arc") == arc, output)).alias(name)
            for name, arc in endpoints.items()
        ],
        *[
            total(term).alias(col_name)
            for term, col_name in zip(terms, contribution_cols.values(), strict=True)
        ],
    )
    estimates = permutation_totals.groupBy(key).agg(
        *[F.max(name).alias(name) for name in endpoints],
        *[
            array(avg(col_name), stddev_samp(col_name) / n_rings**0.5).alias(col_name)
            for col_name in contribution_cols.values()
        ],
    )
    by_feature = rows_from(
        {
            "feature": name,
            "contribution": col(col_name)[0],
            "std_error": col(col_name)[1],
        }
        for name, col_name in contribution_cols.items()
    )
    return estimates.select(key, by_feature, *endpoints)


def exact_shapley_values(
    model: FittedModel, df: DataFrame, key: Names, baseline: Mapping[str, object]
) -> DataFrame:
    """Like ``sampled_shapley_values``, but evaluates every coalition and so returns no ``std_error``.

    Each additional feature doubles the number of predictions per row.
    """
    if len(baseline) > MAX_EXACT_FEATURES:
        raise ValueError(
            f"More than {MAX_EXACT_FEATURES} features have too many coalitions; sample them instead"
        )
    keys = as_names(key)
    n_features = len(baseline)
    member_mask = col("_members")
    output = col("_output")
    endpoints = {"prediction": 2**n_features - 1, "base_prediction": 0}
    is_member = {
        name: getbit(member_mask, lit(n)) == 1 for n, name in enumerate(baseline)
    }
    rows = repartition_for_parallelism(
        df.select(*keys, *baseline), _SHAPLEY_BYTES_PER_TASK
    )
    coalitions = rows.withColumn(
        "_members", explode(sequence(lit(0), lit(endpoints["prediction"])))
    )
    masked_features = {
        name: when(is_member[name], col(name)).otherwise(value)
        for name, value in baseline.items()
    }
    scored = make_predict_fn(model)(coalitions.withColumns(masked_features), "_output")

    # Shapley weights by number of other members: the fraction of permutations in which exactly those precede a feature.
    weights = lit(
        [
            1 / (n_features * math.comb(n_features - 1, n_others))
            for n_others in range(n_features)
        ]
    )

    def contribution(name: str) -> Column:
        size = bit_count(member_mask)
        weight = when(is_member[name], get(weights, size - 1)).otherwise(
            -get(weights, size)
        )
        return when(every(col(name).eqNullSafe(baseline[name])), 0.0).otherwise(
            F.sum(weight * output)
        )

    sums = scored.groupBy(*keys).agg(
        *[
            F.max(when(member_mask == mask, output)).alias(name)
            for name, mask in endpoints.items()
        ],
        array(*map(contribution, baseline)).alias("_values"),
    )
    by_feature = rows_from(
        {"feature": name, "contribution": col("_values")[n]}
        for n, name in enumerate(baseline)
    )
    return sums.select(*keys, by_feature, *endpoints)


def _sample_cyclic_permutations(
    df: DataFrame, baseline: Mapping[str, object], n_rings: int, seed: int
) -> DataFrame:
    """Return one row per cyclic permutation, with its size and each feature's position (null if equal to the baseline)."""
    draws = Draws(["_ring", *baseline], seed)
    random_keys = [
        when(~col(name).eqNullSafe(value), draws[name].bits())
        for name, value in baseline.items()
    ]
    permutations = df.withColumn(
        "_ring", explode(lit(list(range(n_rings))))
    ).withColumn("_tickets", array(*random_keys))
    sort_keys = [col("_tickets")[n] for n in range(len(baseline))]
    positions = {
        f"_place{n}": array_position("_in_order", sort_key) - 1
        for n, sort_key in enumerate(sort_keys)
    }
    size = greatest(
        sum(as_flag(sort_key.isNotNull()) for sort_key in sort_keys), lit(1)
    )
    ranked = permutations.withColumn(
        "_in_order", sort_array("_tickets", asc=False)
    ).withColumns({**positions, "_size": size})
    return ranked.drop("_tickets", "_in_order")


def _build_coalitions(
    permutations: DataFrame, baseline: Mapping[str, object]
) -> DataFrame:
    """Return one row per arc, with its length and feature offsets. Features outside the arc take their baseline values."""
    size, arc = col("_size"), col("_arc")
    length = (
        when(arc == _NO_FEATURE, 0)
        .when(arc == _ALL_FEATURES, size)
        .otherwise(floor(arc / size) + 1)
    )
    offsets = {
        f"_offset{n}": pmod(col(f"_place{n}") - arc, size) for n in range(len(baseline))
    }
    arcs = permutations.withColumn(
        "_arc", explode(sequence(lit(_NO_FEATURE), size * (size - 1) - 1))
    )
    masked_features = {}
    for n, (name, value) in enumerate(baseline.items()):
        masked_features[name] = when(
            col(f"_offset{n}") < col("_length"), col(name)
        ).otherwise(value)
    return arcs.withColumns({"_length": length, **offsets}).withColumns(masked_features)


def _coalition_weight(offset: Column, length: Column, size: Column) -> Column:
    """Return an arc's weight for a feature: positive if the feature is at either end, negative if just outside it."""
    n_as_last = when(length == size, 2).otherwise(
        as_flag(offset == 0) + as_flag(offset == length - 1)
    )
    n_as_next = when(length == 0, 2).otherwise(
        as_flag(offset == length) + as_flag(offset == size - 1)
    )
    return when(offset < length, n_as_last).when(offset >= length, -n_as_next) / (
        2 * size
    )


def make_predict_fn(model: FittedModel) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that appends the model output as a named column, without a shuffle."""
    if isinstance(model, Transformer):
        return partial(_predict_with_transformer, model)
    return model.predict_in_place if isinstance(model, ForestModel) else model.predict


def _predict_with_transformer(
    model: Transformer, df: DataFrame, name: str
) -> DataFrame:
    scored = model.transform(df)
    output = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.withColumn(name, output)
