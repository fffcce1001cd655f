"""NumPy kernels that tasks run on row batches to train and score the forests in ``models.forests``.

Trees are stored as arrays in heap order, with the root at index 1. ``splits`` holds each node's feature index, and
``limits`` or ``cuts`` its threshold. Bootstrap samples are derived from per-row random values (``tickets``) and
per-tree ``salts``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tallyhouse.operators.sweeps import register_pickle_by_value

register_pickle_by_value(__name__)

N_BINS = 32
TALLIES = ("draws", "weight", "weighted target")
PACKED = {
    "tickets": np.uint64,
    "weights": np.float64,
    "weighted_targets": np.float64,
    "bins": np.uint8,
}

# Enough rows to amortize loading a tree's histograms into the CPU cache.
_BLOCK_ROWS = 40_000
_REUSED_BYTES = 30 << 20
# Up to this depth, routing rows with per-node bitmaps is cheaper than per-row traversal.
_TOP_LEVELS = 7
_DRAW_BITS = 16
# Rows per sampling chunk, sized so that their random numbers for all trees fit in the CPU cache.
_DRAWN_TOGETHER = 256
# Relative tolerance below which two means differ only by rounding error.
_ROUNDING = 1e-12
# The Poisson(1) CDF at 0, 1, 2 ..., scaled to the range of a ``_DRAW_BITS``-bit integer.
_DRAW_LIMITS = np.rint(
    np.cumsum([2**_DRAW_BITS / math.e / math.factorial(n) for n in range(10)])
)
_DRAWS = np.searchsorted(_DRAW_LIMITS, np.arange(2**_DRAW_BITS), side="right").astype(
    np.uint8
)


def feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a matrix of shape (rows, features), rejecting nulls and NaNs."""
    features = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
    if np.isnan(features).any():
        raise ValueError("A forest can't take features that are null or NaN")
    return features


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of roughly equal-frequency bins, at midpoints between distinct values.

    The last edge and any unused edges are infinite.
    """
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    edges = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > N_BINS:
        indices = np.interp(
            np.arange(1, N_BINS) * counts.sum() / N_BINS,
            counts.cumsum()[:-1],
            np.arange(len(edges)),
        )
        edges = edges[np.unique(np.rint(indices).astype(int))]
    return np.pad(edges, (0, N_BINS - len(edges)), constant_values=np.inf)


def pack_binned_batch(batch: pa.RecordBatch, edges: np.ndarray) -> pa.RecordBatch:
    """Pack a batch into one row of binary arrays, with one byte per binned value. Features must be the last columns."""
    tickets, weights, targets = (
        batch[name].to_numpy() for name in ("ticket", "weight", "target")
    )
    arrays = tickets, weights, weights * targets, assign_bins(batch, edges)
    return pa.record_batch([[array.tobytes()] for array in arrays], list(PACKED))


def assign_bins(batch: pa.RecordBatch, edges: np.ndarray) -> np.ndarray:
    """Return the bin indices of a batch's trailing feature columns, with shape (rows, features)."""
    columns = feature_matrix(batch.columns[-len(edges) :]).T.copy()
    return (columns[:, None] > edges[:, :, None]).sum(axis=1, dtype=np.uint8).T


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Unpack binned batches and yield their arrays concatenated into larger blocks."""
    buffered = []
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            buffered.append(
                list(
                    map(
                        np.frombuffer,
                        [cell.as_buffer() for cell in row],
                        PACKED.values(),
                    )
                )
            )
            if sum(len(tickets) for tickets, *_ in buffered) >= _BLOCK_ROWS:
                yield _block(buffered)
                buffered = []
    if buffered:
        yield _block(buffered)


def _block(batches: list[list[np.ndarray]]) -> tuple[np.ndarray, ...]:
    tickets, weights, targets, bins = map(np.concatenate, zip(*batches, strict=True))
    return tickets, weights, targets, bins.reshape(len(tickets), -1)


def raise_malloc_threshold() -> None:
    """Allocate and free a large block so glibc retains that much for reuse, avoiding page faults on temporaries."""
    np.empty(_REUSED_BYTES, np.uint8)


def top_level_splits(
    splits: np.ndarray, limits: np.ndarray
) -> tuple[list[tuple], np.ndarray]:
    """Return the distinct (feature, threshold) pairs in the trees' top levels, and each node's index into them."""
    top = np.s_[:, 1 : 1 << _TOP_LEVELS]
    conditions, indices = np.unique(
        np.rec.fromarrays([splits[top].ravel(), limits[top].ravel()]),
        return_inverse=True,
    )
    return conditions.tolist(), indices.reshape(splits[top].shape)


def route_top_levels(
    features: np.ndarray, conditions: Sequence[tuple], numbers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each tree, the node each row reaches after the levels covered by ``top_level_splits``.

    ``numbers`` maps nodes to ``conditions``, each of which is evaluated once for all trees. Every node holds
    a bitmap of its rows, so splitting a level takes only a few bitwise operations.
    """
    columns, n_rows = features.T.copy(), len(features)
    is_above = np.empty((len(conditions), (n_rows + 7) // 8), np.uint8)
    for bitmap, (feature, threshold) in zip(is_above, conditions, strict=True):
        bitmap[:] = np.packbits(columns[feature] > threshold)
    trees_per_chunk = max(_BLOCK_ROWS // max(n_rows, 1), 1)
    for start in range(0, len(numbers), trees_per_chunk):
        trees = numbers[start : start + trees_per_chunk]
        nodes = np.ones((len(trees), n_rows), np.uint8)
        masks = np.full((len(trees), 1, is_above.shape[1]), 0xFF, np.uint8)
        for level in range(numbers.shape[1].bit_length()):
            width = 1 << level
            right_masks = is_above.take(trees[:, width - 1 : 2 * width - 1], axis=0)
            right_masks &= masks
            nodes += nodes
            nodes += np.unpackbits(
                np.bitwise_or.reduce(right_masks, axis=1), axis=1, count=n_rows
            )
            if 2 * width < numbers.shape[1]:
                parent_masks = masks
                masks = np.empty((len(trees), 2 * width, is_above.shape[1]), np.uint8)
                np.bitwise_xor(parent_masks, right_masks, out=masks[:, ::2])
                masks[:, 1::2] = right_masks
        yield from nodes


def traverse_tree(
    features: np.ndarray,
    offsets: np.ndarray,
    splits: np.ndarray,
    limits: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Return the node each row reaches after ``steps`` levels of one tree.

    ``offsets`` holds the start of each row in the flattened ``features``.
    """
    if not steps:
        return np.ones(len(offsets), np.intp)
    return _traverse_from_node(
        2 + (_take_unchecked(features, offsets + splits[1]) > limits[1]),
        features,
        offsets,
        splits,
        limits,
        steps - 1,
    )


def sum_leaf_values(
    features: np.ndarray,
    splits: np.ndarray,
    limits: np.ndarray,
    values: np.ndarray,
    top_splits: tuple,
) -> np.ndarray:
    """Sum each row's leaf ``values`` over all trees. ``top_splits`` is the result of ``top_level_splits``."""
    offsets = np.arange(len(features)) * features.shape[1]
    total = np.zeros(len(features))
    steps = splits.shape[1].bit_length() - 1 - _TOP_LEVELS
    for tree, top in enumerate(route_top_levels(features, *top_splits)):
        total += _take_unchecked(
            values[tree],
            _traverse_from_node(
                top, features, offsets, splits[tree], limits[tree], steps
            ),
        )
    return total


def _traverse_from_node(
    node: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
    splits: np.ndarray,
    limits: np.ndarray,
    steps: int,
) -> np.ndarray:
    node = node.astype(np.intp, copy=False)
    for _ in range(steps):
        indices = _take_unchecked(splits, node)
        indices += offsets
        is_above = _take_unchecked(features, indices) > _take_unchecked(limits, node)
        node += node
        node += is_above
    return node


def tally_level(
    blocks: Iterable[tuple[np.ndarray, ...]],
    salts: np.ndarray,
    splits: np.ndarray,
    cuts: np.ndarray,
    tried: np.ndarray,
) -> np.ndarray:
    """Compute per-tree histograms for each node on the level below ``splits``, over its feature subset in ``tried``."""
    _, width, n_candidates = tried.shape
    steps, tried = width.bit_length() - 1 - _TOP_LEVELS, tried.swapaxes(1, 2).astype(
        np.intp, order="C"
    )

    def sample_rows(
        tree: int, top: np.ndarray, tickets: np.ndarray, bins: np.ndarray
    ) -> tuple:
        sampled, sample_counts = _bootstrap(tickets, salts[tree])
        offsets = sampled * bins.shape[1]
        node = (
            _traverse_from_node(
                _take_unchecked(top, sampled),
                bins,
                offsets,
                splits[tree],
                cuts[tree],
                steps,
            )
            - width
        )
        return (
            sampled,
            sample_counts,
            node,
            (
                _take_unchecked(bins, _take_unchecked(features, node) + offsets)
                for features in tried[tree]
            ),
        )

    return _compute_histograms(
        blocks,
        top_level_splits(splits, cuts),
        sample_rows,
        (len(salts), n_candidates, width),
    )


def tally_children(
    blocks: Iterable[tuple[np.ndarray, ...]],
    salts: np.ndarray,
    splits: np.ndarray,
    cuts: np.ndarray,
    is_tallied: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Like ``tally_level``, but over all features, for the root or each pair's sibling selected by ``is_tallied``."""
    width, compact_splits = splits.shape[1], splits.astype(
        np.min_scalar_type(n_features)
    )
    offsets = np.arange(0)

    def sample_rows(
        tree: int, top: np.ndarray, tickets: np.ndarray, bins: np.ndarray
    ) -> tuple:
        nonlocal offsets
        if width <= 1 << _TOP_LEVELS:
            parent, is_selected = (top - width) >> 1, _look_up(is_tallied[tree], top)
        else:
            if len(offsets) != len(bins):
                offsets = np.arange(0, bins.size, n_features)
            parent, is_above = _route_to_last_level(
                top, bins, offsets, compact_splits[tree], cuts[tree]
            )
            is_selected = is_above == _look_up(is_tallied[tree, width + 1 :: 2], parent)
        selected = np.flatnonzero(is_selected)
        sampled, sample_counts = _bootstrap(
            _take_unchecked(tickets, selected), salts[tree]
        )
        sampled = _take_unchecked(selected, sampled)
        return (
            sampled,
            sample_counts,
            _take_unchecked(parent, sampled).astype(np.intp),
            bins.take(sampled, axis=0).T,
        )

    if width == 1:
        return _compute_root_histograms(blocks, salts, n_features)
    return _compute_histograms(
        blocks,
        top_level_splits(splits, cuts),
        sample_rows,
        (len(salts), n_features, width // 2),
    )


def _route_to_last_level(
    top: np.ndarray,
    bins: np.ndarray,
    offsets: np.ndarray,
    splits: np.ndarray,
    cuts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's node index on the last level of ``splits``, and whether it exceeds that node's threshold.

    Traversal starts at ``top``, the nodes from ``route_top_levels``. Indices are relative to the start of their
    level, so they fit in one byte for as long as possible.
    """
    width = 1 << _TOP_LEVELS
    index = top - width
    while True:
        level = np.s_[width : 2 * width]
        is_above = _take_unchecked(
            bins, offsets + _look_up(splits[level], index)
        ) > _look_up(cuts[level], index)
        width *= 2
        if width == len(splits):
            return index, is_above
        index = 2 * index.astype(
            np.min_scalar_type(width - 1), copy=False
        ) + is_above.view(np.uint8)


def _compute_root_histograms(
    blocks: Iterable[tuple], salts: np.ndarray, n_features: int
) -> np.ndarray:
    """Like ``_compute_histograms``, but for root nodes.

    A bin covers the same rows in every root, so bootstrap counts are summed for all trees at once.
    """
    totals = np.zeros((n_features, N_BINS, len(TALLIES), len(salts)))
    for tickets, weights, targets, bins in blocks:
        sample_counts = np.empty((len(tickets), len(salts)), np.uint8)
        for start in range(0, len(tickets), _DRAWN_TOGETHER):
            indices = _bootstrap_indices(
                tickets[start : start + _DRAWN_TOGETHER, None], salts
            )
            sample_counts[start : start + _DRAWN_TOGETHER] = _take_unchecked(
                _DRAWS, indices
            )
        common_weight = np.median(weights)
        is_weighted = (targets != 0) | (weights != common_weight)
        row_stats = np.array([np.ones(len(tickets)), weights, targets])
        for histogram, column in zip(totals, bins.T, strict=True):
            keys = 2 * column + is_weighted
            groups = np.split(
                np.argsort(keys, kind="stable"),
                np.bincount(keys, minlength=2 * N_BINS).cumsum()[:-1],
            )
            for bin_stats, count_only, weighted in zip(
                histogram, groups[::2], groups[1::2], strict=True
            ):
                bin_stats[:2] += np.outer(
                    [1, common_weight],
                    sample_counts.take(count_only, axis=0).sum(axis=0, dtype=np.uint32),
                )
                bin_stats += np.einsum(
                    "ar,rt->at",
                    row_stats[:, weighted],
                    sample_counts.take(weighted, axis=0).astype(float),
                )
    n_samples, weight, target = totals.transpose(2, 3, 0, 1)
    return np.concatenate(
        [
            np.stack([n_samples, weight], axis=3).reshape(len(salts), n_features, -1),
            target,
        ],
        axis=2,
    )


def _compute_histograms(
    blocks: Iterable[tuple],
    top_splits: tuple,
    sample_rows: Callable[..., tuple],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate histograms by tree, feature and node.

    ``sample_rows`` returns a tree's sampled row indices in a block, with their bootstrap counts, nodes and bins.

    In classification, most rows have target 0 and the same weight. These are sorted to the end of each block
    and only counted.
    """
    n_trees, n_features, width = shape
    sums = np.zeros((n_trees, n_features, len(TALLIES) * width * N_BINS))
    counts = np.zeros((n_trees, n_features, width * N_BINS))
    common_weight = 0.0
    for tickets, weights, targets, bins in blocks:
        common_weight = common_weight or np.median(weights)
        is_count_only = (targets == 0) & (weights == common_weight) & (weights != 0)
        order, n_weighted = np.argsort(is_count_only, kind="stable"), np.count_nonzero(
            ~is_count_only
        )
        tickets, weights, targets, bins = (
            array.take(order, axis=0) for array in (tickets, weights, targets, bins)
        )
        for tree, top in enumerate(route_top_levels(bins, *top_splits)):
            sampled, sample_counts, node, columns = sample_rows(
                tree, top, tickets, bins
            )
            n = sampled.searchsorted(n_weighted)
            first_bin = node * N_BINS
            sizes = sample_counts[:n].astype(complex)
            sample_targets = sample_counts[:n] * _take_unchecked(targets, sampled[:n])
            sizes.imag = sample_counts[:n] * _take_unchecked(weights, sampled[:n])
            for column, bin_counts, size_sums, target_sums in zip(
                columns, counts[tree], *_histogram_accumulators(sums[tree]), strict=True
            ):
                indices = first_bin + column
                np.add.at(bin_counts, indices[n:], sample_counts[n:])
                np.add.at(size_sums, indices[:n], sizes)
                np.add.at(target_sums, indices[:n], sample_targets)
    for tree_sums, bin_counts in zip(sums, counts, strict=True):
        size_sums, _ = _histogram_accumulators(tree_sums)
        size_sums += bin_counts * complex(1, common_weight)
    return sums


def _bootstrap(tickets: np.ndarray, salt: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in a tree's Poisson bootstrap sample, and how many times each is sampled."""
    indices = _bootstrap_indices(tickets, salt)
    sampled = np.flatnonzero(indices >= _DRAWS.searchsorted(np.uint8(1)))
    return sampled, _take_unchecked(_DRAWS, _take_unchecked(indices, sampled)).astype(
        float
    )


def _bootstrap_indices(
    tickets: np.ndarray, salts: np.ndarray | np.uint64
) -> np.ndarray:
    """Return pseudorandom indices into ``_DRAWS`` using multiply-shift hashing."""
    hashes = tickets * salts
    hashes >>= np.uint64(64 - _DRAW_BITS)
    return hashes.view(np.int64)


def _histogram_accumulators(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the size and weighted-target accumulators, by node and bin.

    A size packs the sample count and weight into one complex number, so a single addition updates both.
    """
    n_cells = sums.shape[1] // len(TALLIES)
    return sums[:, : 2 * n_cells].view(complex), sums[:, 2 * n_cells :]


def histograms_by_node(sums: np.ndarray, n_nodes: int) -> np.ndarray:
    """Reshape a tree's accumulated histograms to (statistics, nodes, features, bins)."""
    sizes, targets = _histogram_accumulators(
        sums.reshape(-1, len(TALLIES) * n_nodes * N_BINS)
    )
    return (
        np.array([sizes.real, sizes.imag, targets])
        .reshape(len(TALLIES), -1, n_nodes, N_BINS)
        .swapaxes(1, 2)
    )


def derive_sibling_histograms(
    computed: np.ndarray, parents: np.ndarray, is_tallied: np.ndarray
) -> np.ndarray:
    """Return a full level's histograms, deriving each missing one by subtracting its sibling from its parent."""
    siblings = np.where(parents[0] > computed[0], parents - computed, 0)
    level = np.empty((len(TALLIES), len(is_tallied), *computed.shape[2:]))
    level[:, is_tallied], level[:, ~is_tallied] = (
        computed,
        siblings[:, : len(is_tallied) // 2],
    )
    return level


def find_best_splits(
    histograms: np.ndarray, tried: np.ndarray, min_leaf_rows: int
) -> dict[str, np.ndarray]:
    """Return each non-empty ``node`` of a level with its best ``feature`` and ``cut``, and child counts and means.

    If no split improves a node, its cut is the last bin, which sends all rows to the low child.
    """
    width, n_candidates = tried.shape
    nodes = np.flatnonzero(histograms[1, :, 0].sum(axis=1))
    cumulative = histograms[:, nodes].cumsum(axis=3)
    shape = len(TALLIES), len(nodes), n_candidates * N_BINS
    n_low, low_weight, low_sum = cumulative.reshape(shape)
    n_high, high_weight, high_sum = (cumulative[..., -1:] - cumulative).reshape(shape)
    low_mean = low_sum / np.where(low_weight, low_weight, 1)
    high_mean = high_sum / np.where(high_weight, high_weight, 1)
    is_valid = (np.minimum(n_low, n_high) >= min_leaf_rows) & (
        np.abs(low_mean - high_mean) > _ROUNDING * np.abs(low_mean)
    )
    gains = np.where(
        is_valid, np.sqrt(low_weight * high_weight) * np.abs(low_mean - high_mean), 0
    )
    best = np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), N_BINS - 1)
    child_stats = {"n_low": n_low, "n_high": n_high, "low": low_mean, "high": high_mean}
    split = {
        "node": nodes + width,
        "feature": tried[nodes, best // N_BINS].astype(np.int64),
        "cut": best % N_BINS,
    }
    return split | {
        name: stat[np.arange(len(nodes)), best] for name, stat in child_stats.items()
    }


def _look_up(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Like ``_take_unchecked``, but avoids upcasting the indices when both arrays have single-byte elements."""
    if table.itemsize > 1 or indices.itemsize > 1:
        return _take_unchecked(table, indices)
    return np.frombuffer(
        bytearray(indices.data).translate(table.tobytes().ljust(256)), table.dtype
    )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range. Wrap mode is cheaper than bounds checking."""
    return values.take(indices, mode="wrap")
