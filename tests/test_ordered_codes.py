"""Test ordered target encoding against a sequential reference implementation."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallyhouse.functions.draws import Draws
from tallyhouse.models.learnability import LabelledTable, fit_probe, learnability_report
from tallyhouse.models.trees import BoostingSettings
from tallyhouse.operators.encoding import ordered_target_encode
from tallyhouse.plans.training import ordered_category_codes
from tests.labelled_rows import read_deduplicated_transactions
from tests.support import to_pandas_df, get_physical_plan, to_spark_df

CODES = {
    "customer_id": "customer_code",
    "merchant_id": "merchant_code",
    "is_online": "online_code",
}


def test_encoding_matches_sequential_reference_in_returned_order(
    spark, awkward_dir, either_scale
):
    actual = to_pandas_df(ordered_category_codes(spark, awkward_dir)).set_index(
        "transaction_id"
    )
    transactions = (
        read_deduplicated_transactions(awkward_dir)
        .join(actual)
        .sort_values("new_position")
    )
    assert len(actual) == len(transactions) and list(
        transactions.new_position.isna()
    ) == list(transactions.is_fraud.isna())
    assert list(transactions.new_position.dropna()) == list(
        range(1, transactions.is_fraud.count() + 1)
    )
    for input_col, output_col in CODES.items():
        labelled_counts = Counter()
        fraud_counts = Counter()
        expected = []
        for category, label in zip(
            transactions[input_col], transactions.is_fraud, strict=True
        ):
            expected.append(
                (fraud_counts[category] + 0.04) / (labelled_counts[category] + 1)
            )
            labelled_counts[category] += label >= 0
            fraud_counts[category] += label == 1
        assert list(transactions[output_col]) == pytest.approx(expected, rel=1e-15)


def test_flipping_label_in_skewed_category_affects_only_later_rows(spark, as_if_huge):
    pdf = pd.DataFrame(
        {
            "id": range(900),
            "kind": [None, None, "rare"] * 300,
            "label": np.arange(900) % 7 % 2,
        }
    )

    def encode(input_pdf, seed=1):
        repartitioned_df = to_spark_df(spark, input_pdf).repartition(4)
        encoded_df = ordered_target_encode(
            repartitioned_df, Draws("id", seed), {"kind": "c"}, "label", 0.3
        )
        return to_pandas_df(encoded_df).set_index("id").sort_index()

    before = encode(pdf)
    after = encode(pdf.assign(label=pdf.label.mask(pdf.id == 450, 1 - pdf.label))[::-1])
    is_affected = (before.position > before.position[450]) & pdf.kind.isna()
    assert list(after.position) == list(before.position) and list(
        after.c != before.c
    ) == list(is_affected)
    assert (
        abs(before.position.corr(pdf.id)) < 0.15
        and abs(before.position.corr(encode(pdf, 2).position)) < 0.15
    )


def test_encoding_accumulates_across_blocks_without_explode(spark, either_scale):
    rng, n = np.random.default_rng(0), 35_000
    pdf = pd.DataFrame(
        {
            "id": range(n),
            "hot": rng.choice(["a", "a", "", None], n),
            "rare": np.arange(n) % 9001,
        }
    )
    pdf["label"] = pd.array(rng.choice([0, 0, 1, None], n), "Int64")
    encoded_df = ordered_target_encode(
        to_spark_df(spark, pdf), Draws("id", 1), {"hot": "h", "rare": "r"}, "label", 0.3
    )
    assert "Generate" not in get_physical_plan(encoded_df)
    actual = pdf.merge(to_pandas_df(encoded_df), on="id").sort_values("position")
    increments = pd.DataFrame(
        {"seen": actual.label.notna(), "hits": actual.label.fillna(0)}
    ).astype(int)
    for input_col, output_col in {"hot": "h", "rare": "r"}.items():
        preceding_counts = (
            increments.groupby(actual[input_col], dropna=False).cumsum() - increments
        )
        assert len(actual) == n and list(actual[output_col]) == list(
            (preceding_counts.hits + 0.3) / (preceding_counts.seen + 1)
        )


def make_shop_visits(n_rows):
    """Generate visits whose label depends on ``shop``; ``position`` is unique per row and not predictive."""
    rng = np.random.default_rng(0)
    shops = rng.integers(40, size=n_rows)
    labels = (rng.random(n_rows) < np.where(shops % 2, 0.8, 0.2)).astype(int)
    return pd.DataFrame(
        {
            "id": range(n_rows),
            "shop": shops.astype(str),
            "position": range(n_rows),
            "label": labels,
        }
    )


def test_boosted_trees_learn_from_category_but_not_unique_ids(spark):
    table = LabelledTable(
        "visits",
        to_spark_df(spark, make_shop_visits(4000)),
        "id",
        "label",
        [],
        ["shop", "position"],
    )
    report = learnability_report(table, BoostingSettings(max_trees=4))
    roc_auc = to_pandas_df(report["performance"]).set_index("split").auc_roc
    assert roc_auc["test"] > 0.74 and roc_auc["train"] < 0.86
    assert (
        dict(report["feature_ranking"].select("feature", "importance").collect())[
            "position"
        ]
        == 0
    )


def test_held_out_labels_do_not_leak_into_boosted_tree_encodings(spark):
    def encode(visits):
        table = LabelledTable(
            "visits", to_spark_df(spark, visits), "id", "label", ["position"], ["shop"]
        )
        return (
            to_pandas_df(fit_probe(table, BoostingSettings(max_trees=1)).rows)
            .set_index("id")
            .sort_index()
        )

    visits = make_shop_visits(300)
    before = encode(visits)
    after = encode(
        visits.assign(
            label=visits.label.where(before.split == "train", 1 - visits.label)
        )
    )
    assert list(after.shop) == list(before.shop) and list(after.flag) != list(
        before.flag
    )
    assert list(before.position) == list(visits.position)


def test_encoding_empty_input_returns_no_rows(spark, empty_dir):
    assert ordered_category_codes(spark, empty_dir).collect() == []
