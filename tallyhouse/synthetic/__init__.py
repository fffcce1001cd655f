"""Synthetic labelled test data at any scale, with controlled fault injection.

Every operator derives its random values from a seed and the row's key (see ``functions.draws``), so
results are independent of partitioning and row order.
"""
