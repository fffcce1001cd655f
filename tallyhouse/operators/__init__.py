"""DataFrame transformations that take column names as arguments.

Operators that first compute statistics (sizes, bounds, percentiles, hot keys) read their input more than
once. Pass them a table scan, or materialize an expensive input with ``sources.scratch.materialize``.
"""
