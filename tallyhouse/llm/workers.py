"""Helpers for running this package's Python kernels on executors in Arrow batches."""

import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle kernels by value with their tasks, so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def batch_udf(
    kernel: Callable[..., pa.Array], return_type: str | DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that operates on whole Arrow arrays."""

    def apply(*columns: pa.Array) -> pa.Array:
        result = kernel(*columns)
        # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return result

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, return_type)


def row_udf(kernel: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that processes one document at a time.

    Rows are transferred in Arrow batches but converted to Python objects one at a time.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                kernel(*[cell.as_py() for cell in row])
                for row in zip(*columns, strict=True)
            ],
            arrow_type,
        )

    apply.__name__ = kernel.__name__
    return batch_udf(apply, spark_type)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker reuses its copy, including any caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def split_batch_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split a batch into consecutive chunks of at most ``max_bytes``, not counting each chunk's first text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(texts.slice, starts, counts)


class _PickleByValue:
    """A wrapper that unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
