"""Read tokenizer files once on the driver, so executors don't need their own copies."""

import os

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import read_bytes

MAX_TOKENIZER_BYTES = 64 << 20


def read_tokenizer(
    spark: SparkSession, filename: str, directory: str | None = None
) -> str:
    """Read a tokenizer's JSON file as a string. See ``read_tokenizer_bytes``."""
    return read_tokenizer_bytes(spark, filename, directory).decode()


def read_tokenizer_bytes(
    spark: SparkSession, filename: str, directory: str | None = None
) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    A directory without a URI scheme is local to the submitting machine. The tokenizer built from the
    file is broadcast, so files larger than ``MAX_TOKENIZER_BYTES`` are rejected.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Pass the folder of the tokenizer files, or name it in TOKENIZER_DIR"
        )
    path = (
        f"{directory}/{filename}"
        if ":/" in directory
        else f"file:{os.path.abspath(directory)}/{filename}"
    )
    content = read_bytes(spark, path, MAX_TOKENIZER_BYTES + 1)
    if len(content) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return content
