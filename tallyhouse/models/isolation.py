"""Multivariate anomaly detection with an isolation forest (Liu, Ting and Zhou, 2008).

Each tree randomly splits a small random sample until its rows are isolated; outliers need fewer
splits. Trees are built on the executors and stored as a table of arrays. Scoring uses column expressions:
each row is joined to every tree and descends one level per projection, and path lengths are summed map-side.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    nanvl,
    sequence,
)

from tallyhouse.frames import Names, as_names, repartition_for_parallelism
from tallyhouse.functions.draws import Draws
from tallyhouse.functions.numbers import as_flag
from tallyhouse.models.tree_arrays import traverse_tree, raise_malloc_threshold
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.random_order import (
    exact_sample_predicates,
    assign_random_row_numbers,
)
from tallyhouse.operators.sweeps import register_pickle_by_value
from tallyhouse.sources.filesystem import literal_path
from tallyhouse.sources.scratch import materialize

register_pickle_by_value(__name__)

_TREE_SCHEMA = "tree long, n_rows long, splits array<long>, thresholds array<double>, path_lengths array<double>"
_NODE_ARRAYS = ("splits", "thresholds", "path_lengths")
_SCORING_BYTES_PER_TASK = 64 << 10
# Fixed-point unit for path lengths, so identical rows get identical scores regardless of summation order.
_LENGTH_UNIT = 2.0**-40


@dataclass(frozen=True)
class IsolationSettings:
    """The number of trees and the sample size per tree. The algorithm uses small samples by design."""

    trees: int = 100
    rows_per_tree: int = 256

    def __post_init__(self):
        if min(self.trees, self.rows_per_tree) < 1:
            raise ValueError(
                "A forest needs at least one tree, and a tree at least one row"
            )


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees over ``features``, identified by a zero-based ``tree`` column.

    The root is node 1. A row moves from node n to 2n, or to 2n + 1 if feature ``splits[n]`` exceeds
    ``thresholds[n]``. ``path_lengths`` covers the nodes of the deepest level. A shallower leaf propagates
    its path length to its descendants, so every traversal takes the same number of steps.
    """

    trees: DataFrame
    features: Sequence[str]

    def score(self, df: DataFrame, key: Names) -> DataFrame:
        """Return the ``mean_path_length`` and an ``anomaly_score`` between 0 and 1 for each unique ``key``.

        A row scores 0.5 if its mean path length equals the expected length for the sample size.
        """
        n_trees, n_rows = self.trees.agg(
            count("*"), coalesce(F.max("n_rows"), lit(1))
        ).first()
        values = array(*[col(name).cast("double") for name in self.features]).alias(
            "_values"
        )
        rows = repartition_for_parallelism(
            df.select(*as_names(key), values), _SCORING_BYTES_PER_TASK
        )
        traversals = rows.withColumns(
            {"_node": lit(1), "tree": explode(sequence(lit(0), lit(n_trees - 1)))}
        )
        traversals = lookup(traversals, self.trees, "tree", "inner")
        node = col("_node")
        for _ in range(_max_depth(n_rows)):
            is_above = get("_values", get("splits", node).cast("int")) > get(
                "thresholds", node
            )
            traversals = traversals.withColumn("_node", node * 2 + as_flag(is_above))

        units = (
            get("path_lengths", node - 2 ** _max_depth(n_rows)) / _LENGTH_UNIT
        ).cast("long")
        mean = avg(units) * _LENGTH_UNIT
        score = _anomaly_score(mean, n_rows)
        return traversals.groupBy(*as_names(key)).agg(
            mean.alias("mean_path_length"), score.alias("anomaly_score")
        )

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Append each row's anomaly score, so that the forest can be explained like any other model.

        Returns the same scores as ``score``, but traverses the trees in batches, so no key or aggregation is needed.
        """
        trees = self.trees.toArrow()
        if not trees.num_rows:
            return df.limit(0).select("*", lit(None).cast("double").alias(name))
        splits, thresholds, lengths = (
            np.stack(trees[col_name].to_numpy()) for col_name in _NODE_ARRAYS
        )
        n_rows = max(trees["n_rows"].to_pylist())
        units = (lengths / _LENGTH_UNIT).astype(np.int64)

        def compute_mean_units(*columns: pa.Array) -> pa.Array:
            points = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            return _mean_path_units(
                points, splits, thresholds, units, _max_depth(n_rows)
            )

        # Map NaN to infinity: Spark orders NaN above every threshold, whereas the NumPy arrays use it for null.
        inputs = [
            nanvl(col(feature).cast("double"), lit(np.inf)) for feature in self.features
        ]
        mean = arrow_udf(compute_mean_units, "double")(*inputs) * _LENGTH_UNIT
        return df.select("*", _anomaly_score(mean, n_rows).alias(name))

    def save(self, path: str) -> None:
        self.trees.withColumn("features", lit(list(self.features))).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        trees = spark.read.parquet(literal_path(path))
        return cls(trees.drop("features"), trees.select("features").first().features)


def fit_isolation_forest(
    df: DataFrame,
    draws: Draws,
    features: Sequence[str],
    settings: IsolationSettings = IsolationSettings(),
) -> IsolationForest:
    """Fit a forest on finite features. The key of ``draws`` must be unique; it and the seed determine all sampling.

    Rows are ordered randomly and each tree takes the next ``rows_per_tree``, wrapping around
    at the end, so every row is equally likely to be sampled for each tree.
    """
    order = draws["isolation"]
    [is_sampled] = exact_sample_predicates(
        df, order, lambda n_rows: [min(n_rows, settings.trees * settings.rows_per_tree)]
    )
    sampled = materialize(df.where(is_sampled).select(*draws.key_columns, *features))
    numbered, n_sampled = assign_random_row_numbers(sampled, order, "_position")
    n_rows = max(min(n_sampled, settings.rows_per_tree), 1)
    sample_indices = sequence(
        col("_position") - 1, lit(settings.trees * n_rows - 1), lit(max(n_sampled, 1))
    )
    assigned = numbered.withColumn("_turn", explode(sample_indices)).withColumn(
        "tree", floor(col("_turn") / n_rows)
    )
    seed = draws.seed % 2**64

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree = sample["tree"][0].as_py()
        points = np.array([sample[name].to_numpy() for name in features], float).T
        arrays = _grow_tree(points, np.random.default_rng([seed, tree]))
        return pa.table(
            {
                name: [value]
                for name, value in {
                    "tree": tree,
                    "n_rows": len(points),
                    **arrays,
                }.items()
            }
        )

    trees = (
        assigned.select("tree", *features)
        .groupBy("tree")
        .applyInArrow(fit_tree, _TREE_SCHEMA)
    )
    return IsolationForest(materialize(trees, replaces=[sampled]), features)


def average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits to isolate one of ``n_rows`` rows: twice the harmonic number, minus 2."""
    return 2.0 * sum(1 / n for n in range(2, n_rows + 1))


def _anomaly_score(mean_path_length: Column, n_rows: int) -> Column:
    return (
        F.pow(0.5, mean_path_length / average_path_length(n_rows))
        if n_rows > 1
        else lit(0.5)
    )


def _mean_path_units(
    points: np.ndarray,
    splits: np.ndarray,
    thresholds: np.ndarray,
    units: np.ndarray,
    depth: int,
) -> pa.Array:
    """Average each row's fixed-point path lengths, skipping paths that split on a missing feature; null if all do."""
    raise_malloc_threshold()
    row_offsets = np.arange(len(points)) * points.shape[1]
    is_missing = np.isnan(points)
    checked_steps = range(1, depth + 1) if is_missing.any() else ()
    total, n_trees = np.zeros((2, len(points)), np.int64)
    for tree, lengths in enumerate(units):
        node = traverse_tree(points, row_offsets, splits[tree], thresholds[tree], depth)
        is_valid = True
        for step in checked_steps:
            is_valid &= ~is_missing.take(row_offsets + splits[tree][node >> step])
        total += is_valid * lengths.take(node - 2**depth)
        n_trees += is_valid
    return pa.array(total / np.maximum(n_trees, 1), mask=n_trees == 0)


def _max_depth(n_rows: int) -> int:
    """Return a balanced tree's depth as the limit, since only shorter-than-average paths matter."""
    return (n_rows - 1).bit_length()


def _grow_tree(points: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Build one isolation tree. Splits depend only on the feature ranges at each node, so row order doesn't matter."""
    depth = _max_depth(len(points))
    splits = np.zeros(2**depth, np.int64)
    thresholds = np.zeros(2**depth)
    path_lengths = np.zeros(2**depth)
    stack = [(1, 0, points)]
    while stack:
        node, level, points = stack.pop()
        mins = points.min(axis=0)
        maxs = points.max(axis=0)
        if level == depth or (mins == maxs).all():
            first_leaf = (node << (depth - level)) - 2**depth
            path_lengths[first_leaf : first_leaf + 2 ** (depth - level)] = (
                level + average_path_length(len(points))
            )
            continue
        splits[node] = feature = rng.choice(np.flatnonzero(mins < maxs))
        low = mins[feature]
        high = maxs[feature]
        fraction = rng.random()
        thresholds[node] = np.clip(
            low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
        )
        is_above = points[:, feature] > thresholds[node]
        stack += [
            (2 * node, level + 1, points[~is_above]),
            (2 * node + 1, level + 1, points[is_above]),
        ]
    return {"splits": splits, "thresholds": thresholds, "path_lengths": path_lengths}
