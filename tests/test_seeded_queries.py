"""Test that each seeded random query makes only its intended changes to edge-case data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans import damage, generation, sampling, targets, training
from tests.support import (
    assert_proportion,
    to_pandas_df,
    read_parquet_as_pandas,
    read_parquet_rows,
    write_bank,
)

N_ROWS = 4801


@pytest.fixture(scope="module")
def folder(awkward_dir, tmp_path_factory):
    """Write the edge-case dataset with enough transactions to observe rare faults, and fraud correlated with distance."""
    tables = {
        name: read_parquet_rows(awkward_dir, name)
        for name in ("bank_customers", "merchants", "loans", "businesses")
    }
    rng = random.Random(11)
    transactions = rng.choices(
        read_parquet_rows(awkward_dir, "card_transactions"), k=N_ROWS
    )
    rows = [
        row
        | {
            "row_no": 7 * n,
            "is_fraud": int(
                (row["distance_from_home_miles"] or 0) > rng.uniform(500, 1500)
            ),
        }
        for n, row in enumerate(transactions)
    ]
    return write_bank(
        tmp_path_factory.mktemp("deliveries"), card_transactions=rows, **tables
    )


@pytest.fixture(scope="module")
def delivered(folder):
    return read_parquet_as_pandas(folder, "card_transactions").set_index("row_no")


@pytest.fixture
def result_of(spark, folder):
    def run_query(query):
        result = to_pandas_df(query(spark, folder))
        return result.set_index(result.columns[0]).sort_index()

    return run_query


def changed_mask(after, before):
    before = before.loc[after.index, after.columns]
    return (after != before) & ~(after.isna() & before.isna())


def cleaned(texts):
    return texts.str.strip().str.lower()


def test_injects_nulls_except_in_id_and_label_columns(result_of, delivered):
    after = result_of(damage.scatter_nulls)
    changed = changed_mask(after, delivered)
    assert list(after) == list(delivered) and (after.isna() | ~changed).all(axis=None)
    for column in after:
        is_excluded = column.endswith("_id") or column == "is_fraud"
        assert_proportion(
            changed[column][delivered[column].notna()],
            0 if is_excluded else 1 - math.exp(-0.01),
        )


def test_injects_one_null_per_sampled_row(result_of, folder):
    after = result_of(damage.null_one_per_row)
    expected = read_parquet_as_pandas(folder, "loans").set_index("row_no")
    for row_no, column in after.blanked.dropna().items():
        expected.loc[row_no, column] = None
    assert (len(after), after.blanked.count()) == (105, 10)
    assert not changed_mask(after.drop(columns="blanked"), expected).any(axis=None)


def test_vary_case_and_padding(result_of, folder):
    after = result_of(damage.vary_case_and_padding)
    before = (
        read_parquet_as_pandas(folder, "businesses")
        .drop_duplicates("business_id")
        .set_index("business_id")
    )
    changed = changed_mask(after, before).stack()
    assert len(after) == len(before) and changed.any()
    for business_id, column in changed[changed].index:
        original = before.loc[business_id, column]
        variants = [
            original.upper(),
            original.lower(),
            original.title(),
            f" {original}",
            f"{original} ",
        ]
        assert after.loc[business_id, column] in (
            variants if column in ("industry", "state") else [f" {original} "]
        )


def test_injects_outliers(result_of, delivered):
    after = result_of(damage.plant_outliers)
    for column, sign in [
        ("transaction_amount", after.amount_sign),
        ("distance_from_home_miles", after.distance_sign),
    ]:
        finite_values = delivered[column][np.isfinite(delivered[column])]
        expected = delivered[column].where(
            sign == 0, finite_values.mean() + 10 * finite_values.std() * sign
        )
        assert set(sign) == {-1, 0, 1} and np.allclose(
            after[column], expected, equal_nan=True
        )


def test_injects_duplicates(result_of, delivered):
    after = result_of(damage.plant_duplicates)
    assert ((after.copy_no == 0).sum(), (after.copy_no > 0).sum()) == (
        N_ROWS,
        N_ROWS // 100,
    )
    assert not changed_mask(after.drop(columns="copy_no"), delivered).any(axis=None)


def test_injects_orphan_keys(result_of, delivered):
    after = result_of(damage.plant_orphans)
    changed = changed_mask(after, delivered)
    assert len(after) == N_ROWS and not changed.transaction_id.any()
    for column in ("customer_id", "merchant_id"):
        orphan_keys = after[column][changed[column]]
        assert (
            len(orphan_keys)
            and orphan_keys.is_unique
            and not orphan_keys.isin(delivered[column]).any()
        )
        assert_proportion(changed[column], 0.003)


def test_assign_weighted_keys(result_of, folder, delivered):
    assignments = result_of(generation.assign_weighted_keys)
    customer_ids = read_parquet_as_pandas(folder, "bank_customers").customer_id
    weights = (
        delivered.customer_id.value_counts().reindex(
            customer_ids.unique(), fill_value=0
        )
        + 1
    )
    assert list(assignments.index) == list(delivered.index) and list(
        assignments.weight
    ) == list(weights[assignments.new_customer_id])
    assert_proportion(
        assignments.new_customer_id[delivered.customer_id != "C0"] == "C0",
        weights["C0"] / weights.sum(),
    )


def test_assign_matching_keys(result_of, folder, delivered):
    assignments = result_of(generation.assign_matching_keys)
    merchants = (
        read_parquet_as_pandas(folder, "merchants")
        .drop_duplicates("merchant_id")
        .set_index("merchant_id")
    )
    merchant_attrs = dict(
        merchants[["merchant_category", "is_international"]]
        .apply(cleaned)
        .apply(tuple, axis=1)
    )
    online_flags = cleaned(delivered.is_online)
    for row, merchant_id, online_flag in zip(
        assignments.itertuples(), delivered.merchant_id, online_flags, strict=True
    ):
        category, preferred_flag = merchant_attrs.get(merchant_id, [None])[0], (
            "yes" if online_flag == "yes" else "no"
        )
        matched_flag = next(
            (
                flag
                for flag in (preferred_flag, "no", "yes")
                if category and (category, flag) in merchant_attrs.values()
            ),
            None,
        )
        assert (row.wanted_category, row.wanted_flag, row.used_flag) == (
            category,
            preferred_flag,
            matched_flag,
        )
        assert merchant_attrs.get(row.new_merchant_id) == (
            matched_flag and (category, matched_flag)
        )


def test_bin_to_range(result_of, delivered):
    mapped = result_of(targets.bin_to_range)
    miles = delivered.distance_from_home_miles
    miles = miles.where(np.isfinite(miles))
    bins = (
        np.ceil((miles - miles.min()) / (miles.max() - miles.min()) * 1000) - 1
    ).clip(0, 999)
    assert mapped.bin.equals(bins) and mapped.mapped_value.between(1, 9500).equals(
        miles.notna()
    )


def test_split_three_way(result_of, delivered):
    splits = result_of(sampling.split_three_way)
    assert splits.split.value_counts().to_dict() == {
        "train": 3840,
        "eval": 480,
        "test": 481,
    }
    assert splits.transaction_id.equals(delivered.transaction_id)
    assert_proportion(splits.split.iloc[:1000] == "train", 0.8)


def test_shuffle_rows(result_of):
    positions = result_of(sampling.shuffle_rows).new_position.reset_index(drop=True)
    assert sorted(positions) == list(range(1, N_ROWS + 1))
    assert abs(positions.corr(pd.Series(range(N_ROWS)))) < 5 / math.sqrt(N_ROWS)


def test_boosted_attribution_ranks_predictive_feature_first(result_of):
    ranking = result_of(training.boosted_feature_attribution).sort_values(
        "importance_rank"
    )
    assert (
        list(ranking.importance_rank) == list(range(1, 8))
        and ranking.index[0] == "distance_from_home_miles"
    )
    assert ranking.importance.iloc[0] > 3 * ranking.importance.iloc[1]
