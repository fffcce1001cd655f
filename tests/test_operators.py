"""Test joins, encodings, history features, binning and rollups on inputs with known results."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from tallyhouse.frames import alias_columns, create_local_df
from tallyhouse.functions.draws import Draws
from tallyhouse.operators import binning, history, joins, profiling, rollups
from tallyhouse.operators.cleaning import first_per_key, sanitize_features
from tallyhouse.operators.encoding import fit_label_encoding, fit_target_encoding
from tallyhouse.operators.outliers import deviation_bounds
from tallyhouse.plans import quality
from tests.support import (
    to_pandas_df,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    read_parquet_as_pandas,
)


def make_values_df(spark, values):
    return create_local_df(spark, enumerate(values), "id INT, x DOUBLE")


def collect_ordered_by_id(df, *columns):
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in collect_sorted_rows(df.select("id", *columns))
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_huge, how):
    join_key = when(col("id") % 4 < 2, col("id") % 2).when(
        col("id") % 4 == 2, col("id")
    )
    fact_df = spark.range(400, numPartitions=6).select(join_key.alias("key"))
    dim_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (6, "c"), (None, "d"), (7, "e")],
        "key INT, name STRING",
    )
    joined_df = joins.lookup(fact_df, dim_df, "key", how)
    assert "_salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


def test_lookup_distributes_identical_hot_key_rows_across_partitions(spark, as_if_huge):
    fact_df = spark.range(8000, numPartitions=32).select(
        least("id", lit(0)).alias("id")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = to_pandas_df(
            joins.lookup(fact_df, spark.range(5), "id").select(
                spark_partition_id().alias("task")
            )
        )
    assert (
        len(partition_ids) == 8000
        and partition_ids.task.value_counts(normalize=True).max() < 0.35
    )


def test_lookup_broadcasts_only_small_tables(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup(spark.range(100), spark.range(5), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.lookup(spark.range(100), spark.range(10**9), "id")
    )


def test_repeat_rows(spark):
    counts_df = create_local_df(
        spark, [(0,), (1,), (3,), (65_536,), (140_000,)], "n BIGINT"
    )
    result_df = joins.repeat_rows(counts_df, col("n")).groupBy("n").count()
    assert collect_sorted_rows(result_df) == [
        (1, 1),
        (3, 3),
        (65_536, 65_536),
        (140_000, 140_000),
    ]


def test_first_per_key_preserves_nulls_in_first_row(spark):
    df = create_local_df(
        spark,
        [("a", 2, "late"), ("a", 1, None), ("b", 3, "only")],
        "k STRING, n INT, v STRING",
    )
    assert collect_sorted_rows(first_per_key(df, "k", "n")) == [
        ("a", 1, None),
        ("b", 3, "only"),
    ]


def test_sanitize_features_preserves_dtypes(spark):
    df = create_local_df(
        spark,
        [(None, math.nan, None), (2, math.inf, 1.5)],
        "n INT, x DOUBLE, other DOUBLE",
    )
    cleaned_df = sanitize_features(df, ["n", "x"], fill=-1)
    assert cleaned_df.dtypes == df.dtypes and collect_sorted_rows(cleaned_df) == [
        (-1, -1.0, None),
        (2, -1.0, 1.5),
    ]


@pytest.mark.parametrize("n_values", [3, 700], ids=["inlined", "joined"])
def test_label_encoding_uses_code_point_order(spark, as_if_huge, n_values):
    values = [
        "",
        "Z",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH LATIN SMALL LETTER Z}",
        *map(str, range(n_values)),
    ]
    train_df = create_local_df(
        spark, [(value, "same") for value in values * 2], "a STRING, b STRING"
    )
    test_df = train_df.distinct().union(
        create_local_df(spark, [("new", "same")], train_df.schema)
    )
    encoded_df = fit_label_encoding(train_df, ["a", "b"]).encode(
        test_df, {"a": "a_code", "b": "b_code"}
    )
    expected = [(value, "same", code, 0) for code, value in enumerate(sorted(values))]
    assert collect_sorted_rows(encoded_df) == sorted(
        [*expected, ("new", "same", -1, 0)]
    )


def test_target_encoding_shrinks_rare_categories_toward_global_mean(spark):
    train_df = create_local_df(
        spark,
        [("often", 1)] * 39 + [("once", 1)] + [("never", 0)] * 40,
        "kind STRING, flag INT",
    )
    test_df = create_local_df(
        spark, [("often",), ("once",), ("new",), ("never",)], "kind STRING"
    )
    rates = dict(
        fit_target_encoding(train_df, ["kind"], "flag")
        .encode(test_df, {"kind": "rate"})
        .collect()
    )
    assert rates["never"] < rates["new"] == 0.5 < rates["once"] < rates["often"] < 1


def test_trailing_count_matches_brute_force(spark, either_scale):
    rng = random.Random(3)
    start = datetime(2025, 11, 1)
    lookback = timedelta(hours=24)
    timestamps = [
        None,
        *(
            start + timedelta(hours=6 * n, microseconds=offset)
            for n in range(12)
            for offset in (-1, 0, 1)
        ),
    ]
    events = [
        (n, rng.choice(["hot", "hot", f"c{n % 20}"]), rng.choice([start, *timestamps]))
        for n in range(300)
    ]
    events_df = create_local_df(spark, events, "id INT, who STRING, at TIMESTAMP_NTZ")
    expected = [
        ts
        and sum(
            other_key == key and other_ts is not None and ts - lookback <= other_ts < ts
            for _, other_key, other_ts in events
        )
        for _, key, ts in events
    ]
    assert (
        collect_ordered_by_id(
            history.trailing_count(events_df, "who", "at", "id", lookback, "n"), "n"
        )
        == expected
    )


def test_bins_include_their_upper_edge(spark):
    df = make_values_df(spark, [0, 2.5, 2.6, 5, 7.5, 10, None, math.inf])
    [value_range] = binning.compute_ranges(df, ["x"])
    assert collect_ordered_by_id(df, value_range.to_integers(0, 3)) == [
        0,
        0,
        1,
        1,
        2,
        3,
        None,
        None,
    ]
    assert collect_ordered_by_id(df, value_range.to_categories(["low", "high"])) == [
        *["low"] * 4,
        "high",
        "high",
        None,
        None,
    ]


def test_constant_column_maps_to_middle_bin(spark):
    df = make_values_df(spark, [0.1, 0.1, None])
    assert collect_ordered_by_id(
        df, binning.compute_ranges(df, ["x"])[0].bin(1000)
    ) == [499, 499, None]


def test_jitter_preserves_bin_order(spark):
    df = spark.range(20_000).withColumn("x", col("id") / 7)
    mapped = to_pandas_df(
        df.select(
            *alias_columns(
                binning.compute_ranges(df, ["x"])[0].to_range(1, 9500, Draws("id"))
            )
        )
    )
    assert list(mapped.bin_value) == list((1 + mapped.bin * 9499 / 999).round(2))
    assert (
        3 < (mapped.mapped_value - mapped.bin_value).abs().max() <= 9499 / 3000 + 0.005
    )
    bin_bounds = mapped.groupby("bin").mapped_value.agg(["min", "max"]).stack()
    assert bin_bounds.is_monotonic_increasing and (
        bin_bounds.iloc[0],
        bin_bounds.iloc[-1],
    ) == (1, 9500)


def test_signed_rescale(spark):
    scaled_df = binning.signed_rescale(
        make_values_df(spark, [0, 10, 20, 30, 40, math.nan]), "x"
    )
    assert collect_ordered_by_id(scaled_df, "scaled_amount") == [
        -50_000,
        0,
        33_333.33,
        66_666.67,
        100_000,
        None,
    ]
    assert collect_ordered_by_id(scaled_df, "is_negative") == [1, 0, 0, 0, 0, None]


def test_censored_duration(spark):
    multi_event_df = binning.censored_duration(
        make_values_df(spark, [*range(13), None]), "x"
    )
    assert collect_ordered_by_id(multi_event_df, "duration_days") == [
        30,
        375,
        720,
        *[1095] * 10,
        None,
    ]
    single_event_df = binning.censored_duration(make_values_df(spark, [1, 2]), "x")
    assert collect_ordered_by_id(single_event_df, "is_event", "duration_days") == [
        (1, 375),
        (0, 1095),
    ]


@pytest.mark.parametrize("values", [[0.1] * 30, [7.0, None], []])
def test_no_outliers_when_stddev_is_zero_or_undefined(spark, values):
    df = make_values_df(spark, values)
    bounds = deviation_bounds(df, ["x"], 3)["x"]
    assert collect_ordered_by_id(df, bounds.is_outside(df.x), bounds.clip(df.x)) == [
        (False, value) for value in values
    ]


def test_null_days_delinquent_is_not_counted_as_on_time(spark):
    payments_df = create_local_df(
        spark,
        [("L", days) for days in (0, None, 3, 0)],
        "loan_id STRING, days_delinquent DOUBLE",
    )
    assert collect_sorted_rows(rollups.payment_rollup(payments_df)) == [("L", 0.5, 3.0)]


def test_profile_ratios_round_half_to_even(spark):
    df = spark.range(20_000).select(
        when(col("id") >= 2469, col("id") % 10_001).alias("x")
    )
    [profile] = profiling.profile_columns(df).collect()
    assert (profile.null_share, profile.distinct_share, profile.distinct_ok) == (
        0.1234,
        0.5,
        True,
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approximate_profiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    for row in quality.approx_column_profile(spark, data_dir).collect():
        values = read_parquet_as_pandas(data_dir, row.table_name)[row.column_name]
        assert (row.n_rows, row.n_not_null) == (len(values), values.count())
        assert abs(row.n_distinct - values.nunique()) <= max(2, 0.05 * values.nunique())
        assert row.n_distinct <= row.n_not_null and row.distinct_ok == (
            2 * row.n_distinct <= row.n_rows
        )
    for row in quality.approx_percentiles(spark, data_dir).collect():
        values = read_parquet_as_pandas(data_dir, row.table_name)[row.column_name].loc[
            lambda x: x.abs() < math.inf
        ]
        assert row.n_values == len(values)
        assert (values < row.value).sum() <= len(values) * (row.pct / 100 + 0.001) + 1
        assert (values <= row.value).sum() >= len(values) * (row.pct / 100 - 0.001) - 1
