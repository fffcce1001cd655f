"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tallyhouse.frames import create_local_df

# Column names the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row",
    "doc",
    "key",
    "id",
    "ids",
    "number",
    "draw",
    "rank",
    "cell",
    "task",
    "block",
    "node",
    "group",
    "class",
    "count",
    "hash",
    "lines",
    "removed",
    "changed",
    "text_hash",
    "vector",
    "label",
    "_salt",
    "_slice",
    "a.b",
    "`",
)


def documents(spark, rows):
    """Create a three-partition DataFrame from (doc_id, text) pairs."""
    return create_local_df(spark, rows, "doc_id BIGINT, text STRING").repartition(3)


def with_clashing_columns(df, *output_columns):
    """Add columns that collide with internal columns and ``output_columns``, each set to its own name."""
    return df.select(
        "*", *[lit(name).alias(name) for name in (*CLASHING_NAMES, *output_columns)]
    )


def assert_clashing_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def random_words(seed, count):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "ta", "vé", "zo"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def read_tokenizer_json(filename):
    return (Path(os.environ["TOKENIZER_DIR"]) / filename).read_text()


def read_corpus_rows(data_dir, table="documents"):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
