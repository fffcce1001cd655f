"""Exact Shapley values: each feature's contribution to a model's output for each row."""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tallyhouse.frames import create_local_df
from tallyhouse.models.boosting import BoostedTrees
from tallyhouse.models.linear import LinearModel
from tallyhouse.models.trees import TreeModel
from tallyhouse.sources.scratch import new_scratch_path

# MLlib's boosted margin is half of the log odds.
_LOG_ODDS_PER_MARGIN = 2.0


class _PathCondition(NamedTuple):
    """One feature's bounds along the path to a leaf, and the fraction of training rows that satisfied them."""

    above: float = -math.inf
    at_most: float = math.inf
    share: float = 1.0


def linear_shapley_values(model: LinearModel, standardized: DataFrame) -> DataFrame:
    """Return one column per feature with its contribution. Rows must be centred on the training means."""
    return standardized.select(
        *[(col(name) * weight).alias(name) for name, weight in model.weights.items()]
    )


def boosted_shapley_values(model: TreeModel | BoostedTrees, df: DataFrame) -> DataFrame:
    """Return one column per feature with its contribution to each row's log odds.

    These are the path-dependent TreeSHAP values of Lundberg, Erion and Lee (2018). A leaf's contribution
    depends only on which of its few path conditions a row meets, so it is precomputed once per leaf (Yang,
    2021) and tasks only perform table lookups.
    """
    features = model.features
    leaves = [
        (
            [(feature, c.above, c.at_most) for feature, c in path.items()],
            _contribution_table(value, path),
        )
        for value, path in (
            _iter_array_leaves(model)
            if isinstance(model, BoostedTrees)
            else _iter_leaves(model, df)
        )
        if path
    ]
    shifts = np.arange(len(features), dtype=np.uint32)[:, None]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [column.to_numpy() for column in batch.columns]
            contributions = np.zeros((len(features), batch.num_rows))
            for bounds, table in leaves:
                is_met = [
                    (values[feature] > lower) & (values[feature] <= upper)
                    for feature, lower, upper in bounds
                ]
                bitmask = (
                    (np.array(is_met) << shifts[: len(bounds)])
                    .sum(axis=0, dtype=shifts.dtype)
                    .astype(np.intp)
                )
                for (feature, _, _), feature_table in zip(bounds, table, strict=True):
                    contributions[feature] += feature_table.take(bitmask)
            yield pa.RecordBatch.from_arrays(list(contributions), names=features)

    inputs = df.select(*[col(name).cast("double") for name in features])
    return inputs.mapInArrow(explain_batches, inputs.schema.toNullable())


def rank_features(shapley_values: DataFrame) -> DataFrame:
    """Rank each ``feature`` by ``importance``, its mean absolute Shapley value."""
    means = shapley_values.agg(
        *[avg(F.abs(name)).alias(name) for name in shapley_values.columns]
    ).first()
    importance = {name: value or 0.0 for name, value in means.asDict().items()}
    ranked = sorted(importance, key=lambda name: (-importance[name], name))
    return create_local_df(
        shapley_values.sparkSession,
        [(name, importance[name], rank) for rank, name in enumerate(ranked, start=1)],
        "feature STRING, importance DOUBLE, importance_rank INT",
    )


def _iter_leaves(
    model: TreeModel, df: DataFrame
) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    """Yield each leaf's value and path conditions. MLlib only exposes its nodes in a saved model's data."""
    model_path = new_scratch_path(df.sparkSession, "model")
    model.ensemble.save(model_path)
    node_rows = df.sparkSession.read.parquet(f"{model_path}/data").collect()
    for tree, weight in enumerate(model.ensemble.treeWeights):
        nodes = {
            row.nodeData.id: row.nodeData for row in node_rows if row.treeID == tree
        }
        for value, conditions in _traverse_subtree(nodes, nodes[0], {}):
            yield value * weight * _LOG_ODDS_PER_MARGIN, conditions


def _traverse_subtree(
    nodes: Mapping[int, Row], node: Row, path: dict[int, _PathCondition]
) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    if node.leftChild < 0:
        yield node.prediction, path
        return
    feature, [threshold] = node.split.featureIndex, node.split.leftCategoriesOrThreshold
    lower, upper, fraction = path.get(feature, _PathCondition())
    child_bounds = {
        node.leftChild: (lower, min(upper, threshold)),
        node.rightChild: (max(lower, threshold), upper),
    }
    for child, bounds in child_bounds.items():
        condition = _PathCondition(
            *bounds, fraction * nodes[child].rawCount / node.rawCount
        )
        yield from _traverse_subtree(nodes, nodes[child], {**path, feature: condition})


def _iter_array_leaves(
    model: BoostedTrees,
) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    """Like ``_iter_leaves``, for complete binary trees. An infinite threshold marks a leaf above the last level."""
    stack = [(tree, 1, {}) for tree in range(model.n_trees)]
    while stack:
        tree, node, path = stack.pop()
        if (
            node >= model.splits.shape[1]
            or (threshold := float(model.thresholds[tree, node])) == math.inf
        ):
            yield model.values[tree, node], path
            continue
        feature = int(model.splits[tree, node])
        n_rows = model.n_rows[tree]
        lower, upper, fraction = path.get(feature, _PathCondition())
        child_bounds = {
            2 * node: (lower, min(upper, threshold)),
            2 * node + 1: (max(lower, threshold), upper),
        }
        for child, bounds in child_bounds.items():
            stack.append(
                (
                    tree,
                    child,
                    {
                        **path,
                        feature: _PathCondition(
                            *bounds, fraction * n_rows[child] / n_rows[node]
                        ),
                    },
                )
            )


def _contribution_table(
    leaf_value: float, path: Mapping[int, _PathCondition]
) -> np.ndarray:
    """Compute a leaf's Shapley values, indexed by path feature and by bitmask of the conditions met.

    The leaf's expected value is a product with one factor per feature: 0 or 1 if the feature is known,
    otherwise its fraction of training rows. Owen's integral over this product has a polynomial integrand,
    so Gauss-Legendre quadrature evaluates it exactly.
    """
    depth = len(path)
    fractions = np.array([condition.share for condition in path.values()])
    is_met = (np.arange(2**depth)[:, None] >> np.arange(depth)) & 1
    deltas = is_met - fractions
    points, weights = np.polynomial.legendre.leggauss(depth)
    factors = fractions + (points[:, None, None] + 1) / 2 * deltas
    leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
    return (
        leaf_value * deltas * np.tensordot(weights / 2, leave_one_out_products, axes=1)
    ).T.copy()
