"""Array expressions that Spark lacks, composed from built-in functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    from_json,
    get,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(bounds: Sequence[str], key: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = constant_array(bounds, "string")
    steps = constant_array(
        [1 << power for power in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(position: Column, step: Column) -> Column:
        return when(
            get(bounds_array, position + step - 1) <= key, position + step
        ).otherwise(position)

    return aggregate(steps, lit(0), advance)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Scan an integer array with an associative ``combine``, returning 0 and then one running result per value.

    Appending copies the array, so the scan works in blocks to stay fast on very long arrays.
    """
    zero = lit(0).cast("long")

    def append_result(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(items, array(initial), append_result)

    def split_into_blocks(items: Column) -> Column:
        block_starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK))
        return transform(block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: combine(acc, x))
        )
        prefixes = F.slice(scan(block_totals, zero), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 1, _SCAN_BLOCK),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)
