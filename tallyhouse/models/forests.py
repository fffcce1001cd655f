"""Random forests for large tables, grown one level per pass from histograms that tasks accumulate in arrays.

The algorithm follows MLlib: 32 bins per feature, a Poisson bootstrap of all rows for each tree, and the
best split among a random feature subset at each node. For binary labels, the split with the largest variance
reduction is also the best by Gini impurity, so classifiers and regressors are trained the same way.

Rows are binned and materialized once. In each pass, a task streams one partition through a group of trees.
The partial histograms are merged by tree, and only the selected splits are collected to the driver.

For tables with many rows and few features, histograms are computed only for the smaller child of each split.
Its sibling's are derived by subtraction from the parent's histograms, which are materialized between levels.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tallyhouse.frames import repartition_for_parallelism, union_all
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.tree_arrays import (
    N_BINS,
    PACKED,
    TALLIES,
    find_best_splits,
    bin_edges,
    pack_binned_batch,
    iter_blocks,
    histograms_by_node,
    feature_matrix,
    raise_malloc_threshold,
    sum_leaf_values,
    tally_children,
    tally_level,
    top_level_splits,
    derive_sibling_histograms,
)
from tallyhouse.sources.filesystem import literal_path
from tallyhouse.sources.scratch import materialized

_BINNED_SCHEMA = ", ".join(f"{name} binary" for name in PACKED)
_SPLITS_SCHEMA = "tree long, node long, feature long, cut long, n_low double, n_high double, low double, high double"
_NODE_ARRAYS = ("splits", "thresholds", "values", "n_rows")
# Sample size for computing bin edges only (MLlib uses 10,000). The trees are trained on all rows.
_EDGE_ROWS = 50_000
_ROWS_PER_FILE = 250_000
# Each partition shuffles a full set of histograms, so spare cores get other trees rather than smaller partitions.
_MIN_ROWS_PER_SLICE = 1_000_000
_HISTOGRAM_BYTES_PER_TASK = 64 << 20
# Histogram subtraction needs all features, not just split candidates, and a materialized table per level.
_MIN_SUBTRACTED_ROWS = 5_000_000
_MAX_SUBTRACTED_FEATURES = 12
_SCORED_BYTES_PER_TASK = 256 << 10


@dataclass(frozen=True)
class Forest:
    """Complete binary trees over ``features``, stored as arrays indexed by tree and node.

    The root is node 1. A row moves from node n to 2n, or to 2n + 1 if feature ``splits[n]`` exceeds
    ``thresholds[n]``. A shallower leaf has an infinite threshold and propagates its value to its descendants,
    so every traversal takes the same number of steps. ``n_rows`` holds each node's bootstrap sample count.
    """

    spark: SparkSession
    features: list[str]
    splits: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    n_rows: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.splits)

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Append the mean tree prediction: a classifier's probability of label 1, or a regressor's estimate."""
        return self.predict_in_place(
            repartition_for_parallelism(df, _SCORED_BYTES_PER_TASK), name
        )

    def predict_in_place(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``predict``, but skips repartitioning, for input that already has enough partitions."""
        splits = self.splits
        thresholds = self.thresholds
        values = self.values
        top_splits = top_level_splits(splits, thresholds)

        def predict_batch(*columns: pa.Array) -> pa.Array:
            raise_malloc_threshold()
            return pa.array(
                sum_leaf_values(
                    feature_matrix(columns), splits, thresholds, values, top_splits
                )
                / len(values)
            )

        inputs = [col(feature).cast("double") for feature in self.features]
        # Marked nondeterministic only so that a downstream filter on the output doesn't re-evaluate the UDF.
        return df.select(
            "*",
            arrow_udf(predict_batch, "double")
            .asNondeterministic()(*inputs)
            .alias(name),
        )

    def save(self, path: str) -> None:
        arrays = {name: list(getattr(self, name)) for name in _NODE_ARRAYS}
        trees = pa.table(
            {
                "tree": range(self.n_trees),
                "features": [self.features] * self.n_trees,
                **arrays,
            }
        )
        self.spark.createDataFrame(trees).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        trees = spark.read.parquet(literal_path(path)).toArrow().sort_by("tree")
        return cls(
            spark,
            trees["features"][0].as_py(),
            *[np.stack(trees[name].to_numpy()) for name in _NODE_ARRAYS],
        )


def fit_random_forest(
    train: TrainingRows,
    target: Column,
    n_rows: int,
    n_trees: int,
    depth: int,
    max_features: int,
    min_leaf: int,
    seed: int,
) -> Forest:
    """Fit a forest to the ``n_rows`` rows of ``train``, considering ``max_features`` features per split.

    Each split leaves at least ``min_leaf`` bootstrap samples per child. A row's bootstrap counts depend
    only on its key and the seed, regardless of partitioning.
    """
    spark = train.rows.sparkSession
    features = list(train.features)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(min(n_rows // _MIN_ROWS_PER_SLICE, n_cores), 2)
    rng = np.random.default_rng(seed % 2**64)
    salts = rng.integers(2**64, size=n_trees, dtype=np.uint64) | np.uint64(1)
    splits = np.zeros((n_trees, 1 << depth), np.intp)
    split_bins = np.full((n_trees, 1 << depth), N_BINS - 1, np.uint8)
    values, sizes = np.zeros((2, n_trees, 2 << depth))
    rows = to_seeded_rows(train, target, seed)
    edges = compute_feature_bin_edges(rows, n_rows)
    use_subtraction = (
        n_rows >= _MIN_SUBTRACTED_ROWS and len(features) <= _MAX_SUBTRACTED_FEATURES
    )
    with ExitStack() as stack:
        n_files = n_partitions * math.ceil(n_rows / n_partitions / _ROWS_PER_FILE)
        binned, parents = (
            stack.enter_context(
                materialized(_bin_features(rows, edges, n_files))
            ).coalesce(n_partitions),
            [],
        )
        for level in range(depth):
            width = 1 << level
            feature_order = rng.random((n_trees, width, len(features))).argsort(axis=2)
            candidates = np.sort(feature_order[:, :, :max_features], axis=2).astype(
                np.min_scalar_type(len(features))
            )
            tree_state = salts, splits[:, :width], split_bins[:, :width]
            if use_subtraction:
                is_computed, is_last_level = (
                    _smaller_sibling_mask(sizes[:, : 2 * width]),
                    level == depth - 1,
                )
                histogram_fn, n_histograms = (
                    partial(tally_children, n_features=len(features)),
                    len(features) * width / 2,
                )
                histograms = _histograms_by_tree_group(
                    binned,
                    n_partitions,
                    n_histograms,
                    histogram_fn,
                    *tree_state,
                    is_computed,
                )
                histograms = union_all(
                    [histograms.withColumn("node", lit(0)), *parents]
                )
                best_splits = _splits_by_subtraction(
                    histograms,
                    is_computed[:, width:],
                    candidates,
                    min_leaf,
                    is_last_level,
                )
                if not is_last_level:
                    best_splits = stack.enter_context(materialized(best_splits))
                    parents = [best_splits.select("tree", "sums", "node")]
            else:
                histograms = _histograms_by_tree_group(
                    binned,
                    n_partitions,
                    max_features * width,
                    tally_level,
                    *tree_state,
                    candidates,
                )
                best_splits = _chosen_splits(histograms, candidates, min_leaf)
            tree, node, feature, split_bin, n_low, n_high, low, high = map(
                np.array, best_splits.drop("sums").toArrow().columns
            )
            is_active = (node == 1) | (split_bins[tree, node // 2] < N_BINS - 1)
            values[:, 2 * width : 4 * width] = values[:, width : 2 * width].repeat(
                2, axis=1
            )
            tree, node = tree[is_active], node[is_active]
            splits[tree, node], split_bins[tree, node] = (
                feature[is_active],
                split_bin[is_active],
            )
            values[tree, 2 * node], values[tree, 2 * node + 1] = (
                low[is_active],
                high[is_active],
            )
            sizes[tree, 2 * node], sizes[tree, 2 * node + 1] = (
                n_low[is_active],
                n_high[is_active],
            )
    sizes[:, 1] = sizes[:, 2] + sizes[:, 3]
    return Forest(spark, features, splits, edges[splits, split_bins], values, sizes)


def to_seeded_rows(train: TrainingRows, target: Column, seed: int) -> DataFrame:
    """Select each row's sampling hash (``ticket``), ``target``, ``weight`` and features, in that order."""
    return train.rows.select(
        xxhash64(lit("bootstrap"), lit(seed), train.key).alias("ticket"),
        target.cast("double").alias("target"),
        train.weight.cast("double").alias("weight"),
        *[
            col(name).cast("double").alias(f"x{n}")
            for n, name in enumerate(train.features)
        ],
    )


def compute_feature_bin_edges(rows: DataFrame, n_rows: int) -> np.ndarray:
    """Compute each feature's upper bin edges from a sample of the ``to_seeded_rows`` output."""
    sample = rows.where(pmod("ticket", lit(max(n_rows // _EDGE_ROWS, 1))) == 0).drop(
        "ticket", "target", "weight"
    )
    return np.array(
        [bin_edges(column) for column in feature_matrix(sample.toArrow().columns).T]
    )


def _bin_features(rows: DataFrame, edges: np.ndarray, n_files: int) -> DataFrame:
    """Encode features as one-byte bin indices, split into small, equal files that coalesce into balanced partitions."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_malloc_threshold()
        return (pack_binned_batch(batch, edges) for batch in batches if batch.num_rows)

    return rows.mapInArrow(bin_rows, _BINNED_SCHEMA).repartition(n_files)


def _smaller_sibling_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a (tree, node) mask of roots and nodes with fewer samples than their sibling. Ties go to the high child."""
    is_high = sizes[:, 1::2] <= sizes[:, ::2]
    is_high[:, 0] = True
    return np.stack([~is_high, is_high], axis=2).reshape(sizes.shape)


def _histograms_by_tree_group(
    binned: DataFrame,
    n_partitions: int,
    histograms_per_tree: float,
    histogram_fn: Callable[..., np.ndarray],
    *tree_arrays: np.ndarray,
) -> DataFrame:
    """Compute histograms per partition and tree, with enough tree groups to use all cores and fit in task memory."""
    n_trees = len(tree_arrays[0])
    n_bytes = n_trees * histograms_per_tree * N_BINS * len(TALLIES) * 8
    n_groups = math.ceil(
        binned.sparkSession.sparkContext.defaultParallelism / n_partitions
    )
    n_groups = min(
        n_groups * math.ceil(n_bytes / n_groups / _HISTOGRAM_BYTES_PER_TASK), n_trees
    )
    return union_all(
        _compute_histograms(
            binned, tree_ids, histogram_fn, [array[tree_ids] for array in tree_arrays]
        )
        for tree_ids in np.array_split(np.arange(n_trees), n_groups)
    )


def _compute_histograms(
    binned: DataFrame,
    trees: Sequence[int],
    histogram_fn: Callable[..., np.ndarray],
    arrays: Sequence[np.ndarray],
) -> DataFrame:
    """Return one row per partition and tree, holding the node histograms from ``histogram_fn`` for one level."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        raise_malloc_threshold()
        for tree, sums in zip(
            trees, histogram_fn(iter_blocks(batches), *arrays), strict=True
        ):
            yield pa.record_batch({"tree": [tree], "sums": [sums.tobytes()]})

    return binned.mapInArrow(aggregate_partition, "tree long, sums binary")


def _chosen_splits(
    histograms: DataFrame, tried: np.ndarray, min_leaf: int
) -> DataFrame:
    """Return the best split for each non-empty node of the level, as ``_SPLITS_SCHEMA`` rows."""

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            tree = batch["tree"][0].as_py()
            sums = sum(
                (np.frombuffer(part.as_buffer()) for part in batch["sums"]), sums
            )
        best_splits = find_best_splits(
            histograms_by_node(sums, tried.shape[1]), tried[tree], min_leaf
        )
        yield pa.record_batch(
            {"tree": np.full(len(best_splits["node"]), tree), **best_splits}
        )

    return _group_by_tree(histograms, len(tried)).applyInArrow(
        select_splits, _SPLITS_SCHEMA
    )


def _splits_by_subtraction(
    histograms: DataFrame,
    is_computed: np.ndarray,
    tried: np.ndarray,
    min_leaf: int,
    is_last_level: bool,
) -> DataFrame:
    """Like ``_chosen_splits``, using each parent ``node``'s histograms and the computed children's (passed as node 0).

    Unless ``is_last_level`` is set, each output row includes its node's histograms in ``sums``.
    """
    width = tried.shape[1]

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            tree = batch["tree"][0].as_py()
            for node, part in zip(
                batch["node"].to_pylist(), batch["sums"], strict=True
            ):
                sums[node] = sums.get(node, 0) + np.frombuffer(part.as_buffer())
        children = histograms_by_node(sums.pop(0), max(width // 2, 1))
        parents = np.zeros(children.shape)
        for node, node_sums in sums.items():
            parents[:, node - width // 2] = node_sums.reshape(len(TALLIES), -1, N_BINS)
        level = derive_sibling_histograms(children, parents, is_computed[tree])
        best_splits = find_best_splits(
            level[:, np.arange(width)[:, None], tried[tree]], tried[tree], min_leaf
        )
        serialized = pa.array(
            [
                None if is_last_level else level[:, node - width].tobytes()
                for node in best_splits["node"]
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {"tree": np.full(len(serialized), tree), **best_splits, "sums": serialized}
        )

    return _group_by_tree(histograms, len(tried)).applyInArrow(
        select_splits, f"{_SPLITS_SCHEMA}, sums binary"
    )


def _group_by_tree(histograms: DataFrame, n_trees: int) -> GroupedData:
    n_tasks = min(histograms.sparkSession.sparkContext.defaultParallelism, n_trees)
    return histograms.repartition(n_tasks, "tree").groupBy("tree")
