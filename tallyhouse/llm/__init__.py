"""Operators that prepare text and embeddings for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
corpus tables. See ``README.md`` in this directory for an overview.
"""
