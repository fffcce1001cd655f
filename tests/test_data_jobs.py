"""Tests for jobs that write tables: cleaning, bundles, splits and table generation from specs."""

import json
import math
from datetime import date

import numpy as np
import pytest

from tallyhouse.jobs import baselines, bundles
from tallyhouse.jobs.cleaning import clean_dataset
from tallyhouse.jobs.signal import table_from_spec
from tallyhouse.plans.features import cashflow_features, fraud_features, loan_features
from tallyhouse.plans.generation import generated_categories
from tallyhouse.sources.catalog import TABLES
from tallyhouse.sources.tables import read_table
from tallyhouse.synthetic.spec import TableSpec
from tests.support import (
    assert_proportion,
    read_csv_as_pandas,
    to_pandas_df,
    get_single_run,
    read_parquet_as_pandas,
    write_bank,
)


def test_cleaning_is_idempotent(spark, awkward_dir, tmp_path):
    first_summary = to_pandas_df(clean_dataset(spark, awkward_dir, str(tmp_path)))
    second_summary = to_pandas_df(clean_dataset(spark, str(tmp_path)))
    assert (
        list(second_summary.n_in)
        == list(second_summary.n_out)
        == list(first_summary.n_out)
    )
    assert first_summary.n_edited.sum() > 0 == second_summary.n_edited.sum()
    for name in first_summary.table_name:
        assert read_parquet_as_pandas(get_single_run(tmp_path), name).dtypes.equals(
            read_parquet_as_pandas(awkward_dir, name).dtypes
        )


def test_adoption_bundle_is_valid_input_for_baseline(spark, small_dir, tmp_path):
    sizes = to_pandas_df(
        bundles.holdout_bundle(spark, small_dir, str(tmp_path))
    ).set_index("table_name")
    for name in bundles.ADOPTION_DAMAGE:
        source = read_parquet_as_pandas(small_dir, name).drop_duplicates()
        assert tuple(sizes.loc[name]) == (
            len(source) + len(source) // 100,
            len(source.columns),
        )

    run_dir = get_single_run(tmp_path)
    train_set, eval_set, answer_key = (
        read_csv_as_pandas(run_dir / name) for name in ("train", "eval", "answer_key")
    )
    assert list(train_set) == list(answer_key) == ["customer_id", "adopted_new_product"]
    assert list(eval_set) == ["customer_id"]
    assert len(train_set) == int((len(train_set) + len(answer_key)) * (1 - 0.30))
    assert set(eval_set.customer_id) == set(answer_key.customer_id) - set(
        train_set.customer_id
    )
    products = read_csv_as_pandas(run_dir / "products")
    source_products = read_parquet_as_pandas(small_dir, "products")
    assert_proportion(~products.customer_id.isin(source_products.customer_id), 0.005)
    assert products.balance.isna().mean() > source_products.balance.isna().mean() + 0.01

    assert set(
        to_pandas_df(baselines.adoption_baseline(spark, str(tmp_path))).customer_id
    ) == set(eval_set.customer_id)


def test_fraud_bundle_withholds_eval_labels(spark, awkward_dir, tmp_path):
    sizes = to_pandas_df(
        bundles.fraud_holdout_bundle(spark, awkward_dir, str(tmp_path))
    ).set_index("table_name")
    labelled = (
        read_parquet_as_pandas(awkward_dir, "card_transactions")
        .dropna(subset="is_fraud")
        .sort_values("row_no")
    )
    labels = (
        labelled.drop_duplicates("transaction_id").set_index("transaction_id").is_fraud
    )
    corrupted_sizes = sizes.drop("answer_key")
    assert (
        corrupted_sizes.n_rows == corrupted_sizes.n_ids + corrupted_sizes.n_ids // 100
    ).all()
    assert sizes.n_ids["transactions_train"] == int(len(labels) * 0.70)
    assert list(sizes.n_columns) == [12, 11, 19, 6, 2]

    run_dir = get_single_run(tmp_path)
    train_set = read_csv_as_pandas(run_dir / "transactions_train").set_index(
        "transaction_id"
    )
    answer_key = read_csv_as_pandas(run_dir / "answer_key").set_index("transaction_id")
    assert set(read_csv_as_pandas(run_dir / "transactions_eval").transaction_id) == set(
        answer_key.index
    ) - set(train_set.index)
    assert (
        train_set.is_fraud.to_dict() | answer_key.is_fraud.to_dict() == labels.to_dict()
    )
    eval_set = to_pandas_df(
        fraud_features(spark, str(tmp_path)).where("split = 'eval'")
    )
    assert set(eval_set.transaction_id) == set(answer_key.index)


@pytest.mark.parametrize(
    ("bundle", "features"),
    [
        (bundles.cashflow_holdout_bundle, cashflow_features),
        (bundles.loan_holdout_bundle, loan_features),
    ],
    ids=["cashflow", "loan"],
)
def test_dual_target_bundles_preserve_labels_and_entities(
    spark, tiny_dir, tmp_path, bundle, features
):
    assert bundle(spark, tiny_dir, str(tmp_path)).count() == 6
    labels = (
        to_pandas_df(read_table(spark, str(tmp_path), "outcomes"))
        .set_index("entity_id")
        .drop(columns="split")
    )
    assert labels.equals(
        read_parquet_as_pandas(tiny_dir, "outcomes")
        .set_index("entity_id")
        .loc[labels.index, labels.columns]
    )
    assert sorted(to_pandas_df(features(spark, str(tmp_path))).iloc[:, 0]) == sorted(
        labels.index
    )


# Per table: (null rate, number of columns with nulls, inconsistent-case column, outlier column, orphaned foreign key rate).
INJECTED_FAULTS = {
    bundles.cashflow_holdout_bundle: {
        "businesses": (0.10, 7, "industry", "num_employees", 0),
        "financials": (0.15, 5, None, "cash_on_hand", 0.005),
        "business_loans": (0.08, 5, "loan_type", "outstanding_balance", 0.005),
    },
    bundles.loan_holdout_bundle: {
        "bank_customers": (0.08, 18, "state", "credit_score", 0),
        "loans": (0.06, 7, "loan_type", "principal", 0.004),
        "payment_history": (0.10, 4, None, None, 0),
    },
}


@pytest.mark.parametrize("bundle", INJECTED_FAULTS, ids=["cashflow", "loan"])
def test_dual_target_bundles_inject_faults_at_expected_rates(spark, tmp_path, bundle):
    def make_clean_row(name, n):
        values_by_type = {
            "string": "two words",
            "double": n % 100,
            "date": date(2024, 1, 1),
        }
        row = {
            column: values_by_type.get(data_type.simpleString(), n)
            for column, data_type in TABLES[name].columns.items()
        }
        return row | {column: f"K{n}" for column in row if column.endswith("_id")}

    n_rows = 12_000
    input_dir = write_bank(
        tmp_path / "in",
        **{
            name: [make_clean_row(name, n) for n in range(n_rows)]
            for name in INJECTED_FAULTS[bundle]
        },
    )
    bundle(spark, input_dir, f"{tmp_path}/out")
    for name, (
        null_rate,
        n_null_columns,
        mixed_case_column,
        outlier_column,
        orphan_rate,
    ) in INJECTED_FAULTS[bundle].items():
        table = read_csv_as_pandas(get_single_run(tmp_path / "out") / name)
        assert len(table) == n_rows + (
            0 if name == "payment_history" else n_rows // 100
        )
        assert table.isna().any().sum() == n_null_columns
        assert_proportion(
            table.loc[:, table.isna().any()].isna().to_numpy().ravel(),
            1 - math.exp(-null_rate / n_null_columns),
        )
        for foreign_key in TABLES[name].parents:
            assert_proportion(~table[foreign_key].str.startswith("K"), orphan_rate)
        if mixed_case_column:
            assert_proportion(
                table[mixed_case_column].dropna() != "two words", 0.1 * 4 / 5
            )
        if outlier_column:
            assert_proportion(~table[outlier_column].dropna().between(0, 99), 0.005)


def test_split_by_entity(spark, awkward_dir, tmp_path):
    splits = to_pandas_df(bundles.split_by_entity(spark, awkward_dir, str(tmp_path)))
    run_dir = get_single_run(tmp_path)
    labelled = read_parquet_as_pandas(awkward_dir, "outcomes").query("split == 'train'")
    train_set = splits[splits.new_split == "train"]
    assert sorted(splits.entity_id) == sorted(labelled.entity_id)
    assert dict(train_set.task.value_counts()) == dict(
        (labelled.task.value_counts() * (1 - 0.30)).astype(int)
    )
    assert set(read_csv_as_pandas(run_dir / "train").entity_id) == set(
        train_set.entity_id
    )
    assert set(read_csv_as_pandas(run_dir / "answer_key").entity_id) == set(
        labelled.entity_id
    ) - set(train_set.entity_id)
    assert "flag" not in read_csv_as_pandas(run_dir / "eval")


def test_packaged_spec(spark, small_dir, tmp_path):
    table = to_pandas_df(table_from_spec(spark, small_dir, str(tmp_path)))
    run_dir = get_single_run(tmp_path)
    assert sorted(table.row_no) == sorted(
        read_parquet_as_pandas(small_dir, "card_transactions").row_no
    )
    assert table.isna().sum(axis=1).value_counts().to_dict() == {0: 14_544, 1: 1616}
    assert (
        table.order_amount.min(),
        table.order_amount.max(),
        table.channel.nunique(),
    ) == (1, 499, 4)
    assert table.phone.dropna().str.fullmatch(r"\(555\)\d{3} - \d{4}").all()
    assert_proportion(table.event_label == "fraud", 0.0441)
    assert len(read_csv_as_pandas(run_dir / "orders")) == len(table)
    assert dict(
        read_csv_as_pandas(run_dir / "reports/profile").set_index("column_name").n_null
    ) == dict(table.isna().sum())


def test_custom_spec_with_signal_report_and_published_copy(spark, tmp_path):
    spec = {
        "name": "claims",
        "n_rows": 2000,
        "classes": {"fine": 0.6, "doubtful": 0.4},
        "separation": 2.0,
        "numeric": {"age": [18, 90]},
        "categorical": {"region": ["north", "east", "south", "west"]},
        "identity": {
            "who": "name",
            "home": "street",
            "ref": "id",
            "note": "blank",
            "n": {"sql": "row_no * 2"},
        },
        "signal_report": True,
        "publish_to": f"file:{tmp_path}/published",
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    table_from_spec(
        spark, output_dir=f"{tmp_path}/out", spec_file=f"{tmp_path}/spec.json"
    )
    run_dir = get_single_run(tmp_path / "out")
    published_dir = get_single_run(tmp_path / "published")
    table = read_csv_as_pandas(published_dir / "claims")
    assert (
        table.equals(read_csv_as_pandas(run_dir / "claims"))
        and (table.n == table.row_no * 2).all()
    )
    assert table.who.str.fullmatch(r"fake_[A-Z][a-z]+ [A-Z][a-z]+").all()
    assert (
        read_csv_as_pandas(published_dir / "reports/performance").auc_roc.min() > 0.85
    )


def test_spec_supports_generated_categories_and_reusing_report_names(
    spark, tiny_dir, tmp_path
):
    category_specs = {
        "town": {"generator": "city", "n_categories": 6},
        "x0": {"generator": "email", "n_categories": 3},
    }
    spec = {"name": "profile", "n_rows": 500, "classes": {"a": 0.5, "b": 0.5}}
    spec |= {"numeric": {"blanked": [1, 9]}, "categorical": category_specs}
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    table_from_spec(spark, tiny_dir, f"{tmp_path}/out", f"{tmp_path}/spec.json")
    table, profile = (
        read_csv_as_pandas(get_single_run(tmp_path / "out") / name)
        for name in ("profile", "reports/profile")
    )
    assert len(table) == 500
    assert (
        set(table)
        == set(profile.column_name)
        == {"row_no", "blanked", "town", "x0", "event_label"}
    )
    cities = read_parquet_as_pandas(tiny_dir, "bank_customers").city.str.strip()
    assert 3 < table.town.nunique() <= 6 and set(table.town.dropna()) <= set(cities)
    assert table.x0.nunique() == 3 and table.x0.str.endswith(".example").all()


def test_generated_categories_map_to_equal_width_bins(spark, small_dir):
    actual = to_pandas_df(generated_categories(spark, small_dir)).merge(
        read_parquet_as_pandas(small_dir, "card_transactions")
    )
    for name, column in {
        "city": "transaction_amount",
        "name": "hours_since_last_txn",
    }.items():
        [n_labels], labels, values = (
            actual[f"n_{name}_labels"].unique(),
            actual[f"{name}_category"],
            actual[column],
        )
        bins = np.ceil(
            (values - values.min()) / (values.max() - values.min()) * n_labels
        ).clip(1)
        assert 1 < n_labels <= 100 and labels.isna().equals(values.isna())
        assert (
            labels.groupby(bins).nunique() == 1
        ).all() and labels.nunique() == bins.nunique()
    assert actual.name_category.dropna().str.startswith("fake_").all()


@pytest.mark.parametrize(
    "fields",
    [
        {"n_rows": None},
        {"identity": {"x": "passport"}},
        {"name": "Reports"},
        {"name": "../t"},
        {"numeric": {"x": [1, 2]}, "identity": {"X": "email"}},
        {"numeric": {"_blanked": [1, 2]}},
        {"numeric": {"split": [1, 2]}, "signal_report": True},
        {"categorical": {"x": {"generator": "planet", "n_categories": 3}}},
    ],
)
def test_rejects_invalid_spec(fields):
    valid_fields = {"name": "t", "classes": {"a": 0.5, "b": 0.5}, "n_rows": 5}
    TableSpec(**valid_fields)
    with pytest.raises(ValueError):
        TableSpec(**valid_fields | fields)
