"""Test ordered computations, percentiles and exact splits against brute-force references."""

import json
import math
import random
import time
from dataclasses import dataclass

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallyhouse.frames import create_local_df
from tallyhouse.functions.draws import Draws
from tallyhouse.operators import ordering, quantiles, splits
from tallyhouse.operators.ordering import order_groups, ordinal_rank, top_k
from tallyhouse.operators.random_order import (
    exact_sample_predicates,
    assign_random_row_numbers,
    shuffle_rows,
)
from tests.support import (
    assert_proportion,
    to_pandas_df,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture(scope="module")
def entries():
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None] * 3 + [""]
    return [
        (
            rng.choice([*groups, f"g{n % 40}"]),
            rng.choice([None, -math.inf, 0.5, rng.random()]),
            f"é{n}",
            n % 7 - 3,
        )
        for n in range(900)
    ]


@pytest.fixture(scope="module")
def table(spark, entries):
    return create_local_df(
        spark, entries, "grp STRING, score DOUBLE, id STRING, amount INT"
    )


@pytest.mark.parametrize("by", [["grp"], []])
def test_running_totals_lag_and_lead_match_brute_force(
    either_scale, table, entries, by
):
    ordered = order_groups(table, by, [-col("score"), "id"])
    result = (
        ordered.running_totals({"sum": col("amount")})
        .with_previous("before", ["id"])
        .with_next("after", ["id"])
    )
    assert result.rows.columns == [
        *table.columns,
        "sum",
        "sum_total",
        "before",
        "after",
    ]

    expected = []
    for group in {entry[0] for entry in entries} if by else [None]:
        group_entries = [entry for entry in entries if not by or entry[0] == group]
        group_entries.sort(
            key=lambda entry: (entry[1] is not None, -(entry[1] or 0), entry[2])
        )
        ids = [entry[2] for entry in group_entries]
        sums = np.cumsum([entry[3] for entry in group_entries])
        expected += zip(
            ids,
            sums,
            [sums[-1]] * len(ids),
            [None, *ids[:-1]],
            [*ids[1:], None],
            strict=True,
        )
    assert collect_sorted_rows(
        result.rows.selectExpr("id", "sum", "sum_total", "before.id a", "after.id b")
    ) == sorted(expected)


def test_skewed_group_is_distributed_across_partitions(spark, as_if_huge):
    df = spark.range(20_000).withColumn("grp", lit("hot"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = ordinal_rank(df, ["grp"], ["id"], "rank").withColumn(
            "task", spark_partition_id()
        )
        ranked_pdf = to_pandas_df(ranked_df)
    assert (ranked_pdf["rank"] == ranked_pdf.id + 1).all()
    assert ranked_pdf.task.value_counts(normalize=True).max() < 0.2


def test_chained_computations_shuffle_and_sort_once(table, as_if_huge):
    ordered = order_groups(table, ["grp"], [-col("score"), "id"])
    plan = get_physical_plan(
        ordered.running_totals({"sum": col("amount")}).with_next("after", ["id"]).rows
    )
    shuffle_and_sort_nodes = [
        line
        for line in plan.splitlines()
        if "passthrough" in line or "Sort [_slice" in line
    ]
    assert (
        len(shuffle_and_sort_nodes) == 2
        and "hashpartitioning(_slice" not in plan
        and "from_json" not in plan
    )


def test_planning_is_fast_with_many_partition_boundaries(spark, monkeypatch):
    boundaries = [
        Row(hash=0, place=json.dumps({"k0": 0, "k1": n})) for n in range(100_000)
    ]
    monkeypatch.setattr(ordering, "_find_cuts", lambda sort_keys, hot_rows: boundaries)
    start = time.monotonic()
    get_physical_plan(ordinal_rank(spark.range(100_000), [], ["id"], "rank"))
    assert time.monotonic() - start < 20


def test_top_k(table, entries):
    top_df = top_k(table.repartition(5), ["grp"], [desc("amount"), "id"], 3).where(
        "grp = 'hot'"
    )
    hot_entries = sorted(
        (entry for entry in entries if entry[0] == "hot"),
        key=lambda entry: (-entry[3], entry[2]),
    )
    assert collect_sorted_rows(top_df.select("rank", "id")) == [
        (rank, entry[2]) for rank, entry in enumerate(hot_entries[:3], 1)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.floats(), max_size=60))
@example([1 + n * 2.0**-52 for n in range(30)] + [1 + 1e-9, 1 + 1e-5, 1.001])
@example([n * 5e-324 for n in range(-200, 200)] + [0.0, -0.0])
def test_order_statistics_match_sorted_finite_values(spark, values):
    df = create_local_df(spark, [(value,) for value in values], "x DOUBLE")
    [stats] = quantiles.order_statistics([(df, ["x"])], range)
    expected = sorted(
        value for value in values if value is not None and math.isfinite(value)
    )
    assert [stats.at_rank[rank] for rank in range(stats.n_values)] == expected


def test_multi_column_percentiles_match_numpy(spark):
    draws = Draws("id")
    columns = {
        "wide": draws["a"].pareto(0.2),
        "crowded": draws["b"].uniform(1e6, 1e6 + 1),
        "tied": draws["c"].index(3),
    }
    df = spark.range(50_000).withColumns(columns)
    pcts = [0, 18, 50, 99.9, 100]
    pdf = to_pandas_df(df)
    for name, stats in zip(
        columns, quantiles.exact_percentiles([(df, list(columns))], pcts), strict=True
    ):
        assert [stats.percentile(pct) for pct in pcts] == pytest.approx(
            np.percentile(pdf[name], pcts), rel=1e-12
        )

    for row in quantiles.approx_percentiles(
        df, ["wide", "crowded"], [18, 85]
    ).collect():
        assert abs((pdf[row.column_name] <= row.value).mean() - row.pct / 100) <= 0.001


def test_group_medians(either_scale, table):
    expected = (
        to_pandas_df(table)
        .replace(-math.inf, math.nan)
        .dropna()
        .groupby("grp")
        .score.agg(["count", "median"])
    )
    medians_df = quantiles.group_medians(
        table.dropna(subset="grp"), ["grp"], "score", "id"
    )
    assert collect_sorted_rows(medians_df) == list(expected.itertuples(name=None))


def test_random_order_depends_only_on_keys_and_seed(spark):
    df, draws = spark.range(2000), Draws("id")
    numbered_df, n_rows = assign_random_row_numbers(df, draws, "position")
    ordered_pdf = to_pandas_df(numbered_df).sort_values("position")
    assert n_rows == 2000 and list(ordered_pdf.position) == list(range(1, 2001))
    assert abs(ordered_pdf.id.corr(ordered_pdf.position)) < 5 / math.sqrt(2000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert [
            row.id for row in shuffle_rows(df.repartition(7), draws, 10**6).collect()
        ] == list(ordered_pdf.id)
    assert collect_sorted_rows(
        assign_random_row_numbers(df, Draws("id", 43), "position")[0]
    ) != collect_sorted_rows(numbered_df)


@dataclass(frozen=True)
class CoarseDraws(Draws):
    def unit(self):
        return (self.index(4) + 0.5) / 4


@pytest.mark.parametrize(
    "draws", [Draws("id"), CoarseDraws("id")], ids=["distinct draws", "tied draws"]
)
def test_sample_predicates_are_exact_and_avoid_shuffle(spark, draws):
    df, sizes = spark.range(500), [0, 1, 333, 500]
    numbered_pdf = to_pandas_df(assign_random_row_numbers(df, draws, "position")[0])
    for size, is_sampled in zip(
        sizes, exact_sample_predicates(df, draws, lambda n_rows: sizes), strict=True
    ):
        assert set(to_pandas_df(df.where(is_sampled)).id) == set(
            numbered_pdf.id[numbered_pdf.position <= size]
        )
        assert "Exchange" not in get_physical_plan(df.where(is_sampled))


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(101, {"train": 80, "eval": 10, "test": 11}), (1, {"test": 1}), (0, {})],
)
def test_three_way_split_sizes(spark, n_rows, sizes):
    assert (
        dict(
            splits.split_three_way(spark.range(n_rows), Draws("id"))
            .groupBy("split")
            .count()
            .collect()
        )
        == sizes
    )


def test_each_entity_is_assigned_to_one_split(spark):
    df = spark.range(300).select((col("id") % 90).alias("entity"))
    assignments = to_pandas_df(
        splits.split_by_entity(df, Draws("entity"))
    ).drop_duplicates()
    assert assignments.entity.is_unique
    assert assignments.split.value_counts().to_dict() == {"train": 62, "eval": 28}


def test_split_is_stratified_by_group(spark, either_scale):
    df = spark.range(2090).withColumn("grp", col("id") < 90)
    assignments = to_pandas_df(splits.split_within_groups(df, ["grp"], Draws("id")))
    assert assignments[assignments.split == "train"].grp.value_counts().to_dict() == {
        True: 62,
        False: 1400,
    }
    assert_proportion(assignments.split[assignments.id < 1000] == "train", 0.7)
