"""Histogram-based gradient-boosted trees for large tables, grown one level per pass from per-task NumPy histograms.

The algorithm follows MLlib: labels are encoded as -1 and 1, the first tree fits them at full weight, and each later
tree fits the negative gradient of the log loss. Splits are chosen among 32 bins per feature by variance reduction.

Rows are binned and materialized once. Per-row scores are recomputed from the previous trees on each pass,
which is cheaper than storing them. The driver collects one small set of histograms per core.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyhouse.frames import repartition_for_parallelism
from tallyhouse.models.forests import compute_feature_bin_edges, to_seeded_rows
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.tree_arrays import (
    N_BINS,
    TALLIES,
    find_best_splits,
    assign_bins,
    feature_matrix,
    raise_malloc_threshold,
    sum_leaf_values,
    route_top_levels,
    top_level_splits,
)
from tallyhouse.sources.scratch import materialized

_BINNED_SCHEMA = "is_validation boolean, signs binary, weights binary, bins binary"
_BLOCK_ROWS = 40_000
_MIN_ROWS_PER_SLICE = 250_000
_ROWS_PER_FILE = 2_000_000
_SCORING_BYTES_PER_TASK = 256 << 10
# The early stopping tolerance is relative to the validation loss, which is floored at this value.
_MIN_LOSS = 0.01


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored as in ``forests.Forest``. A row's leaf ``values`` sum to its log odds."""

    features: list[str]
    splits: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    n_rows: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.splits)

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column with the probability of label 1."""
        return self.predict_in_place(
            repartition_for_parallelism(df, _SCORING_BYTES_PER_TASK), name
        )

    def predict_in_place(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``predict``, but without repartitioning, for input that is already distributed across the cores."""
        trees = (
            self.splits,
            self.thresholds,
            self.values,
            top_level_splits(self.splits, self.thresholds),
        )

        def predict_probability(*columns: pa.Array) -> pa.Array:
            raise_malloc_threshold()
            return pa.array(
                1 / (1 + np.exp(-sum_leaf_values(feature_matrix(columns), *trees)))
            )

        inputs = [col(feature).cast("double") for feature in self.features]
        # Marked nondeterministic only so that a downstream filter on the output doesn't re-evaluate the UDF.
        return df.select(
            "*",
            arrow_udf(predict_probability, "double")
            .asNondeterministic()(*inputs)
            .alias(name),
        )


def fit_boosted_trees(
    data: TrainingRows,
    label: Column,
    is_validation: Column,
    n_train: int,
    max_trees: int,
    depth: int,
    learning_rate: float,
    validation_tol: float,
    min_leaf_size: int,
    seed: int,
) -> BoostedTrees:
    """Fit boosted trees to the ``n_train`` non-validation rows, with early stopping on the validation loss."""
    features = list(data.features)
    n_cores = data.rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_train // _MIN_ROWS_PER_SLICE, n_cores), 2)
    splits = np.zeros((max_trees, 1 << depth), np.intp)
    split_bins = np.full((max_trees, 1 << depth), N_BINS - 1, np.uint8)
    values, row_counts = np.zeros((2, max_trees, 2 << depth))
    train, validation = (
        to_seeded_rows(data.where(mask), label, seed)
        for mask in (~is_validation, is_validation)
    )
    edges = compute_feature_bin_edges(train, n_train)
    blocks = _bin_features(train, edges, False).union(
        _bin_features(validation, edges, True)
    )

    def build_model(n: int) -> BoostedTrees:
        return BoostedTrees(
            features,
            splits[:n],
            edges[splits[:n], split_bins[:n]],
            values[:n],
            row_counts[:n],
        )

    with materialized(
        blocks.repartition(
            n_partitions * math.ceil(n_train / n_partitions / _ROWS_PER_FILE)
        )
    ) as stored:
        binned, best_loss = stored.coalesce(n_partitions), math.inf
        for tree in range(max_trees + 1):
            prev_trees = (
                splits[:tree],
                split_bins[:tree],
                values[:tree],
                top_level_splits(splits[:tree], split_bins[:tree]),
            )
            histograms, loss = _compute_level_histograms(
                binned, len(features), prev_trees, splits[:1, :1], split_bins[:1, :1]
            )
            if tree and loss is not None:
                if best_loss - loss < validation_tol * max(loss, _MIN_LOSS):
                    return build_model(tree - 1)
                best_loss = loss
            if tree == max_trees:
                break
            # A tree predicts half of the log odds, hence the factor of 2.
            step = 2 * (learning_rate if tree else 1)
            for width in (1 << level for level in range(depth)):
                if width > 1:
                    histograms, _ = _compute_level_histograms(
                        binned,
                        len(features),
                        prev_trees,
                        splits[[tree], :width],
                        split_bins[[tree], :width],
                    )
                best_splits = find_best_splits(
                    histograms,
                    np.tile(np.arange(len(features)), (width, 1)),
                    min_leaf_size,
                )
                node = best_splits["node"]
                splits[tree, node], split_bins[tree, node] = (
                    best_splits["feature"],
                    best_splits["cut"],
                )
                values[tree, 2 * node], values[tree, 2 * node + 1] = (
                    step * best_splits["low"],
                    step * best_splits["high"],
                )
                row_counts[tree, 2 * node], row_counts[tree, 2 * node + 1] = (
                    best_splits["n_low"],
                    best_splits["n_high"],
                )
            row_counts[tree, 1] = row_counts[tree, 2] + row_counts[tree, 3]
    return build_model(max_trees)


def _bin_features(df: DataFrame, edges: np.ndarray, is_validation: bool) -> DataFrame:
    """Bin and pack rows into blocks, with one byte per label and feature. Uniform weights are stored once per block."""

    def pack_block(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        labels, weights, bins = map(np.concatenate, zip(*buffer, strict=True))
        weights = weights[:1] if (weights == weights[0]).all() else weights
        arrays = {
            "signs": (2 * labels - 1).astype(np.int8),
            "weights": weights,
            "bins": bins,
        }
        return pa.record_batch(
            {"is_validation": [is_validation]}
            | {n: [arr.tobytes()] for n, arr in arrays.items()}
        )

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_malloc_threshold()
        buffer = []
        for batch in filter(len, batches):
            buffer.append(
                (
                    batch["target"].to_numpy(),
                    batch["weight"].to_numpy(),
                    assign_bins(batch, edges),
                )
            )
            if sum(len(labels) for labels, *_ in buffer) >= _BLOCK_ROWS:
                yield pack_block(buffer)
                buffer = []
        if buffer:
            yield pack_block(buffer)

    return df.mapInArrow(bin_rows, _BINNED_SCHEMA)


def _compute_level_histograms(
    binned: DataFrame,
    n_features: int,
    prev_trees: tuple,
    splits: np.ndarray,
    split_bins: np.ndarray,
) -> tuple[np.ndarray, float | None]:
    """Return histograms for the level below one tree's ``splits``, and the validation loss of ``prev_trees`` if any."""
    width = splits.shape[1]
    top_splits = top_level_splits(splits, split_bins)
    is_first_tree = not len(prev_trees[0])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        raise_malloc_threshold()
        sums = np.zeros((n_features, len(TALLIES), width * N_BINS))
        loss = 0.0
        total_weight = 0.0
        for is_validation, *blobs in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            signs, weights, bins = map(
                np.frombuffer,
                [blob.as_buffer() for blob in blobs],
                (np.int8, float, np.uint8),
            )
            bins = bins.reshape(len(signs), n_features)
            margins = signs * sum_leaf_values(bins, *prev_trees)
            if is_validation.as_py():
                loss += 2 * (weights * np.logaddexp(0, -margins)).sum()
                total_weight += weights.mean() * len(signs)
                continue
            targets = weights * (
                signs if is_first_tree else 4 * signs / (1 + np.exp(margins))
            )
            [node] = route_top_levels(bins, *top_splits)
            bin_offsets = (node.astype(np.intp) - width) * N_BINS
            for feature_sums, feature_bins in zip(sums, bins.T, strict=True):
                indices = bin_offsets + feature_bins
                total_bins = feature_sums.shape[1]
                counts = np.bincount(indices, minlength=total_bins)
                weight_sums = (
                    counts * weights
                    if len(weights) == 1
                    else np.bincount(indices, weights, total_bins)
                )
                feature_sums += (
                    counts,
                    weight_sums,
                    np.bincount(indices, targets, total_bins),
                )
        yield pa.record_batch(
            {"sums": [sums.tobytes()], "loss": [loss], "weight": [total_weight]}
        )

    sums, losses, weights = zip(
        *binned.mapInArrow(
            aggregate_partition, "sums binary, loss double, weight double"
        ).collect()
    )
    histograms = (
        sum(map(np.frombuffer, sums))
        .reshape(n_features, len(TALLIES), width, N_BINS)
        .transpose(1, 2, 0, 3)
    )
    return histograms, sum(losses) / sum(weights) if any(weights) else None
