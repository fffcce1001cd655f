"""Spark jobs that turn raw relational banking data into scored predictions."""

__version__ = "0.1.0"
