"""NumPy folds over the sorted slices of a table, for matrix-valued cumulative sums.

A window function would materialize every matrix element on every row. Instead, each task folds its
slices batch by batch, and only one state per slice is collected to the driver.
"""

import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

State = TypeVar("State")


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's NumPy kernels by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def fold_slices(
    df: DataFrame,
    update_state: Callable[[State, np.ndarray], State],
    initial_states: Mapping[int, State],
) -> dict[int, State]:
    """Fold each slice and return the final states, keyed by slice ID in ascending order.

    The first column is the slice ID. Each slice must be sorted and contained in a single partition.
    ``update_state`` takes a state and the next batch of the other columns as a matrix, and returns a new state.
    ``initial_states`` maps each slice ID to its initial state, and may be a ``defaultdict``.
    """

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            ids, *columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            rows = np.array(columns, float).T
            for slice_id in np.unique(ids).tolist():
                states[slice_id] = update_state(
                    states.get(slice_id, initial_states[slice_id]),
                    rows[ids == slice_id],
                )
        yield pa.record_batch({"states": [cloudpickle.dumps(states)]})

    partition_states = [
        pickle.loads(row.states)
        for row in df.mapInArrow(fold_partition, "states binary").collect()
    ]
    return dict(sorted(item for states in partition_states for item in states.items()))
