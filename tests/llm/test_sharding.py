import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from tallyhouse.llm.sharding import Sharding, shard_by_bytes, write_shards
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    to_pandas_df,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

ROWS = [
    (n, random_text(n % 2500, random.Random(n % 2500).randrange(1, 20)))
    for n in range(3000)
]


def collect_and_validate_shards(sharded_df, rows):
    """Assert that all rows are preserved and slots are contiguous, then return the result as a pandas DataFrame."""
    actual = sharded_df.collect()
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.text, row.size) for row in actual) == expected
    row_counts = Counter(row.shard for row in actual)
    expected_slots = [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in actual) == expected_slots
    return to_pandas_df(sharded_df.select("shard", "size", "text"))


def test_shards_are_balanced_and_colocate_duplicate_texts(spark):
    sharded_df = shard_by_bytes(documents(spark, ROWS), Sharding(8))
    pdf = collect_and_validate_shards(sharded_df, ROWS)
    max_group_size = pdf.groupby("text")["size"].sum().max()
    boundaries = pdf.groupby("shard")["size"].sum().cumsum()
    assert list(boundaries) == pytest.approx(
        [pdf["size"].sum() * n / 8 for n in range(1, 9)], abs=max_group_size / 2
    )
    assert pdf.groupby("text").shard.nunique().max() == 1
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(
            shard_by_bytes(documents(spark, ROWS[::-1]), Sharding(8))
        ) == collect_sorted_rows(sharded_df)


def test_shard_assignments_match_sort_and_split_reference(spark):
    docs = documents(spark, ROWS)
    hashed_rows = docs.select(
        "*", *[xxhash64(lit(0), name) for name in ("text", "doc_id")]
    ).collect()
    sorted_rows = sorted(
        (text_hash % 2**64, id_hash % 2**64, n, text)
        for n, text, text_hash, id_hash in hashed_rows
    )
    byte_offsets = [0, *accumulate(len(text.encode()) + 1 for *_, text in sorted_rows)]
    group_starts = [
        n
        for n in range(1, len(sorted_rows))
        if sorted_rows[n][-1] != sorted_rows[n - 1][-1]
    ]
    split_points = [
        min(
            group_starts,
            key=lambda n: abs(byte_offsets[n] - byte_offsets[-1] * shard / 8),
        )
        for shard in range(1, 8)
    ]
    shards = [
        sorted_rows[start:end] for start, end in pairwise([0, *split_points, None])
    ]
    expected = [
        (row[2], shard, slot)
        for shard, shard_rows in enumerate(shards)
        for slot, row in enumerate(shard_rows)
    ]
    assert collect_sorted_rows(
        shard_by_bytes(docs, Sharding(8, tolerance=0)).select("doc_id", "shard", "slot")
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("n_copies", "first_id"), [(160, 5000), (1500, 5000), (1500, None)]
)
def test_duplicate_group_stays_in_one_shard_without_task_skew(
    spark, n_copies, first_id
):
    rows = ROWS + [
        (first_id and first_id + n, random_text(0, 10)) for n in range(n_copies)
    ]
    sharded_df = shard_by_bytes(documents(spark, rows), Sharding(8))
    pdf = collect_and_validate_shards(sharded_df, rows)
    assert pdf.groupby("text").shard.nunique().max() == 1 and pdf.shard.nunique() == 8
    assert (
        to_pandas_df(sharded_df.select(spark_partition_id().alias("task"), "slot"))
        .task.value_counts()
        .max()
        < 1200
    )


@pytest.mark.parametrize(
    "hot_id", [lambda n: 5000 + n, lambda n: None], ids=["copies", "identical rows"]
)
def test_oversized_group_can_be_split_across_shards(spark, hot_id):
    rows = ROWS + [(hot_id(n), random_text(0, 10)) for n in range(1500)]
    sharding = Sharding(8, split_groups=True)
    sizes = (
        collect_and_validate_shards(
            shard_by_bytes(documents(spark, rows), sharding), rows
        )
        .groupby("shard")["size"]
        .sum()
    )
    assert list(sizes) == pytest.approx([sizes.sum() / 8] * 8, rel=0.01)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (None, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (3, "other"),
        (4, "long " * 200_000),
    ]
    sharded_df = shard_by_bytes(
        with_clashing_columns(documents(spark, rows), "size", "shard", "slot"),
        Sharding(20),
    )
    assert collect_and_validate_shards(sharded_df, rows).shard.between(0, 19).all()
    assert_clashing_columns_preserved(sharded_df.collect())


def test_documents_are_shuffled_once_and_written_by_shard(spark, tiny_dir, tmp_path):
    sharded_df = shard_by_bytes(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), Sharding(3)
    )
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    written_df = spark.read.parquet(write_shards(sharded_df, str(tmp_path)))
    assert collect_sorted_rows(
        written_df.select(*sharded_df.columns)
    ) == collect_sorted_rows(sharded_df)
