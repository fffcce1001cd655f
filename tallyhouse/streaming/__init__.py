"""Structured Streaming jobs that incrementally update a table and resume exactly where they stopped.

Each ``start_*`` function takes a streaming DataFrame, the directory of static tables and a dedicated
working directory for its checkpoint and output. Restarting with the same working directory resumes
from the checkpoint.
"""
