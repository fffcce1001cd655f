"""Generated data has the declared distributions, and depends on nothing but keys and seed."""

import math
from datetime import date, datetime
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.frames import create_local_df
from tallyhouse.functions.draws import Draws
from tallyhouse.plans import damage, generation, sampling, targets, transactions
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import FINANCIAL_MEASURES, TABLES
from tallyhouse.synthetic import keys
from tallyhouse.synthetic.pools import Pool, with_identities
from tallyhouse.synthetic.recipes import SIGNALS, generate_signal_examples
from tallyhouse.synthetic.signal import (
    ClassSignal,
    with_class_signal,
    with_linear_signal,
)
from tallyhouse.tasks import ADOPTION, CASHFLOW, FRAUD, LOAN_DEFAULT
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_mean,
    assert_same_rows,
    assert_proportion,
    to_pandas_df,
    collect_sorted_rows,
    session_settings,
    read_parquet_as_pandas,
    read_parquet_rows,
    write_bank,
)

SEEDED_QUERIES = (
    generation.classification_signal,
    generation.regression_signal,
    generation.surrogate_ids,
    generation.random_columns,
    generation.placeholder_identities,
    generation.expand_periods,
    generation.expand_optional,
    generation.assign_weighted_keys,
    generation.assign_matching_keys,
    damage.scatter_nulls,
    damage.null_one_per_row,
    damage.vary_case_and_padding,
    damage.plant_outliers,
    damage.plant_duplicates,
    damage.plant_orphans,
    sampling.split_three_way,
    sampling.shuffle_rows,
    targets.bin_to_range,
    transactions.customer_median_attribute,
)


def run_seeded_queries(spark, folder):
    def result(query):
        return collect_sorted_rows(query(spark, folder))

    return run_concurrently(
        spark, {query.__name__: partial(result, query) for query in SEEDED_QUERIES}
    )


def test_results_ignore_row_order_partitioning_and_join_strategy(
    spark, awkward_dir, tmp_path
):
    reversed_dir = write_bank(
        tmp_path,
        **{name: read_parquet_rows(awkward_dir, name)[::-1] for name in TABLES},
    )
    expected = run_seeded_queries(spark, awkward_dir)
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
    ):
        for name, rows in run_seeded_queries(spark, reversed_dir).items():
            assert rows, name
            assert_same_rows(rows, expected[name])


def test_empty_tables_give_empty_results(spark, empty_dir):
    assert not any(run_seeded_queries(spark, empty_dir).values())


def test_class_signal(spark):
    rows = to_pandas_df(
        with_class_signal(spark.range(60_000), Draws("id"), SIGNALS[ADOPTION])
    )
    informative = rows.loc[:, "x0":"x6"]
    redundant = rows.loc[:, "x7":"x9"]
    for cluster, share in enumerate([0.325, 0.175, 0.325, 0.175]):
        assert_proportion(rows.cluster_no == cluster, share)
    assert_proportion(rows.label != rows.cluster_no % 2, 0.04)
    assert_proportion(rows.label == 1, 0.362)
    centres = informative.groupby(rows.cluster_no).mean()
    assert (
        np.allclose(centres.abs(), 0.5, atol=0.1)
        and not np.sign(centres).duplicated().any()
    )
    mixes = np.linalg.lstsq(informative, redundant)[0]
    assert np.allclose(informative @ mixes, redundant) and abs(mixes).max() <= 1


def test_class_signal_with_three_classes(spark):
    signal = ClassSignal(3, 3, class_shares=(0.2, 0.3, 0.5), redraw_rate=0.0)
    assert_proportion(
        to_pandas_df(with_class_signal(spark.range(5000), Draws("id"), signal)).label
        == 2,
        0.5,
    )
    with pytest.raises(ValueError, match="no 6 corners"):
        ClassSignal(2, 2, class_shares=(0.2, 0.3, 0.5))


def test_linear_signal(spark):
    rows = to_pandas_df(
        with_linear_signal(spark.range(30_000), Draws("id"), SIGNALS[CASHFLOW])
    )
    features = rows.loc[:, "x0":"x11"]
    coefficients = np.sort(np.linalg.lstsq(features, rows.signal)[0])
    assert (
        np.allclose(coefficients[:6], 0)
        and 0.001 < coefficients[6] < coefficients[-1] < 100
    )
    assert np.allclose(features.cov(), np.eye(12), atol=0.04)
    assert_mean((rows.target - rows.signal) ** 2, 250**2, math.sqrt(2) * 250**2)


@pytest.mark.parametrize(
    ("task", "rate"), [(FRAUD, 0.0441), (CASHFLOW, 0.25), (LOAN_DEFAULT, 0.18)]
)
def test_recipes_give_their_class_rates(spark, task, rate):
    rows = to_pandas_df(generate_signal_examples(spark.range(20_000), task).rows)
    assert_proportion(rows.flag == 1, rate)
    assert (rows.split == "train").sum() == 14_000


def test_random_columns(spark, small_dir):
    rows = to_pandas_df(generation.random_columns(spark, small_dir))
    assert not rows.isna().any(axis=None)
    assert_proportion(rows.status == "active", 0.85)
    assert_proportion(rows.loan_type == "sba_loan", 0.25)
    assert_proportion(rows.days_late == 0, 1 - math.exp(-0.5))
    assert_mean(rows.paid_share, 0.875, 0.35 / math.sqrt(12))
    assert rows.card_digits.between(1000, 9998).all()
    assert (rows.start_date.min(), rows.start_date.max()) == (
        date(2023, 1, 1),
        date(2024, 12, 30),
    )
    assert (rows.start_date.astype(str) == rows.start_text).all()
    assert rows.event_time.between(
        datetime(2025, 7, 1), datetime(2025, 12, 31, 23, 59)
    ).all()
    assert_proportion(rows.event_time.dt.month == 12, 31 / 184)


def test_surrogate_ids_are_one_to_one(spark, awkward_dir):
    ids = to_pandas_df(generation.surrogate_ids(spark, awkward_dir))
    assert (
        ids.new_id.is_unique
        and ids.new_id.str.fullmatch(r"T[1-9]\d{2,4}-[1-9]\d{4,5}").all()
    )
    assert sorted(ids.transaction_id) == sorted(
        set(read_parquet_as_pandas(awkward_dir, "card_transactions").transaction_id)
    )


def test_identities_are_visibly_fake_and_come_from_the_pools(spark, small_dir):
    rows = to_pandas_df(generation.placeholder_identities(spark, small_dir))
    real = read_parquet_as_pandas(small_dir, "bank_customers")
    assert sorted(rows.customer_id) == sorted(set(real.customer_id))
    assert set(rows.city) <= set(real.city.str.strip()) - {"", None}
    assert set(rows.street.str.extract(r"(?s)^\d+ (.*) Fake St\.$")[0]) <= set(
        real.last_name.dropna().str.strip()
    )
    assert rows.full_name.str.startswith("fake_").all()
    assert rows.email.str.fullmatch(r"fake_\w+@\w+\.example").all()
    assert rows.phone.str.fullmatch(r"\(555\)[1-9]\d\d-[1-9]\d{3}").all()


def test_pools_count_each_value_once_and_may_be_empty(spark):
    values = create_local_df(spark, [("Ada",)] * 50 + [("Bo",), (None,)], "name STRING")
    names = Pool.of(values, "name")
    nothing = Pool.of(values.limit(0), "name")
    rows = to_pandas_df(
        with_identities(spark.range(4000), Draws("id"), names, names, nothing)
    )
    assert_proportion(rows.full_name == "fake_Ada Bo", 0.25)
    assert set(rows.city) == {"unknown"}


def test_older_months_are_noisier(spark, small_dir):
    panel = to_pandas_df(generation.expand_periods(spark, small_dir)).set_index(
        ["reporting_month", "business_id"]
    )
    base = (
        read_parquet_as_pandas(small_dir, "financials")
        .drop_duplicates()
        .set_index(["reporting_month", "business_id"])
    )
    latest = base.loc["2025-12"].sort_index()
    for month, deviation in generation.MONTH_NOISE.items():
        values = panel.loc[month, FINANCIAL_MEASURES].sort_index()
        assert values.isna().equals(latest.isna()) and values.min(axis=None) >= 0
        factors = (values / latest[latest > 100]).stack()
        assert_proportion(factors > 1, 0.5)
        assert_proportion((factors - 1).abs() < deviation, 0.682689)


def test_optional_children(spark, small_dir):
    children = (
        to_pandas_df(generation.expand_optional(spark, small_dir))
        .set_index(["child_no", "loan_id"])
        .sort_index()
    )
    loans = (
        read_parquet_as_pandas(small_dir, "loans")
        .sort_values("row_no")
        .drop_duplicates("loan_id")
        .set_index("loan_id")
    )
    first, second = children.loc[1], children.loc[2]
    assert first.equals(
        loans.loc[
            loans.principal > loans.principal.quantile(0.4), first.columns
        ].sort_index()
    )
    assert_proportion(first.index.isin(second.index), 0.3)
    assert_mean((second.principal / first.principal).dropna(), 0.5, 0.15)
    assert second.interest_rate.dropna().between(3, 25).all()


def test_parents_are_drawn_in_proportion_to_their_weight(spark):
    weights = {
        "heavy": 500,
        "medium": 100,
        "never": 0,
        **{f"light{n}": 1 for n in range(400)},
    }
    parents = create_local_df(spark, weights.items(), "parent STRING, weight BIGINT")
    drawn = to_pandas_df(
        keys.sample_weighted_parents(
            spark.range(50_000), Draws("id"), parents, "parent", "weight"
        )
    )
    assert (
        sorted(drawn.id) == list(range(50_000))
        and (drawn.parent.map(weights) == drawn.weight).all()
    )
    for parent, weight in weights.items():
        assert_proportion(drawn.parent == parent, weight / 1000)
    orphaned = keys.sample_weighted_parents(
        spark.range(1), Draws("id"), parents.limit(0), "parent", "weight"
    )
    assert collect_sorted_rows(orphaned) == [(0, None, None)]


def test_matching_relaxes_only_the_second_attribute(spark):
    members = [
        ("g1", "gas", "no"),
        ("g2", "gas", "no"),
        ("g3", "gas", "yes"),
        ("t1", "travel", "yes"),
    ]
    wishes = [
        ("gas", "no"),
        ("gas", "yes"),
        ("travel", "no"),
        ("dining", "no"),
        (None, "yes"),
    ]
    drawn = keys.sample_matching_members(
        create_local_df(
            spark,
            [(n, *wishes[n % 5]) for n in range(5000)],
            "id INT, kind STRING, abroad STRING",
        ),
        Draws("id"),
        create_local_df(spark, members, "member STRING, kind STRING, abroad STRING"),
        key="member",
        required="kind",
        preferred="abroad",
        fallbacks=["no", "yes"],
    )
    assert collect_sorted_rows(drawn.drop("id").distinct()) == [
        ("dining", "no", None, None),
        ("gas", "no", "no", "g1"),
        ("gas", "no", "no", "g2"),
        ("gas", "yes", "yes", "g3"),
        ("travel", "no", "yes", "t1"),
        (None, "yes", None, None),
    ]
    assert_proportion(to_pandas_df(drawn.where("id % 5 = 0")).member == "g1", 0.5)


def test_median_attribute_falls_back_to_a_draw(spark, awkward_dir):
    result = transactions.customer_median_attribute(spark, awkward_dir)
    distances = (
        read_parquet_as_pandas(awkward_dir, "card_transactions")
        .set_index("customer_id")
        .distance_from_home_miles
    )
    known = distances[
        np.isfinite(distances) & distances.index.isin(to_pandas_df(result).customer_id)
    ].groupby(level=0)
    expected = [
        (name, len(miles), int(miles.median()), int(miles.median()))
        for name, miles in known
    ]
    assert collect_sorted_rows(result.where(col("n_values") > 0)) == expected
    stand_ins = to_pandas_df(result.where(col("n_values") == 0))
    assert (
        len(stand_ins)
        and stand_ins.median_miles.isna().all()
        and stand_ins.filled_miles.between(30, 3649).all()
    )
