"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import math
import os
import re
from collections import defaultdict
from datetime import timedelta
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tallyhouse.frames import create_local_df
from tallyhouse.models.trees import ForestSettings
from tallyhouse.operators import joins
from tallyhouse.plans.fraud_model import FraudModel
from tallyhouse.plans.fraud_rows import FRAUD_CATEGORIES, read_fraud_transactions
from tallyhouse.sources.outputs import new_run
from tallyhouse.streaming.fraud_scoring import start_fraud_scoring, load_or_fit_model
from tallyhouse.streaming.intake import start_transaction_intake
from tallyhouse.streaming.runner import read_table_stream
from tallyhouse.streaming.store import AppendTable, UpsertTable
from tallyhouse.streaming.submission_scores import start_submission_scores
from tallyhouse.streaming.velocity import start_customer_velocity
from tests.awkward_tables import BASE_TIMESTAMP
from tests.support import (
    assert_same_rows,
    get_single_run,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    read_parquet_rows,
    write_rows,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table in three micro-batches, crashing and restarting right after the second is written to the sink."""

    def run(table_name, table_class, write_method, start_query):
        rows = sorted(
            read_parquet_rows(awkward_dir, table_name), key=lambda row: row["row_no"]
        )
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        original_write = getattr(table_class, write_method)

        def write_then_crash(table, batch_df, batch_id):
            original_write(table, batch_df, batch_id)
            if batch_id == 1:
                raise OSError("made-up crash")
            write_rows(landing_dir / "b.parquet", table_name, rows[200:350])

        write_rows(landing_dir / "a.parquet", table_name, rows[:200])
        stream_df = read_table_stream(spark, str(landing_dir), table_name)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(table_class, write_method, write_then_crash)
            start_query(stream_df, "1 second").result()
        write_rows(landing_dir / "c.parquet", table_name, rows[350:])
        return start_query(stream_df, None).result()

    return run


def read_deduplicated_transactions(input_dir):
    latest_first = sorted(
        read_parquet_rows(input_dir, "card_transactions"),
        key=lambda row: -row["row_no"],
    )
    return [
        row
        for _, row in sorted(
            {row["transaction_id"]: row for row in latest_first}.items()
        )
    ]


def finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


def parse_finite_float(text):
    return (
        finite_or_none(float(text))
        if re.fullmatch(r" *[-+]?[0-9.]+(e[-+]?[0-9]+)? *", text or "")
        else None
    )


def test_transaction_intake(run_with_a_crash, awkward_dir, tmp_path):
    def start_query(stream_df, trigger_interval):
        return start_transaction_intake(
            stream_df, awkward_dir, f"{tmp_path}/work", trigger_interval
        )

    result_df = run_with_a_crash(
        "card_transactions", UpsertTable, "upsert", start_query
    )
    customers = {
        row["customer_id"]: row
        for row in read_parquet_rows(awkward_dir, "bank_customers")
    }
    merchants = {
        row["merchant_id"]: row for row in read_parquet_rows(awkward_dir, "merchants")
    }
    expected = []
    for transaction in read_deduplicated_transactions(awkward_dir):
        row = (
            transaction
            | customers.get(transaction["customer_id"], {})
            | merchants.get(transaction["merchant_id"], {})
        )
        row |= {
            name: finite_or_none(row.get(name))
            for name in ("transaction_amount", "account_age_days")
        }
        row |= {
            name: "unknown" if row.get(name) is None else row[name].strip().lower()
            for name in FRAUD_CATEGORIES
        }
        expected.append([row[name] for name in result_df.columns])
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_customer_velocity(run_with_a_crash, awkward_dir, tmp_path):
    def start_query(stream_df, trigger_interval):
        return start_customer_velocity(stream_df, f"{tmp_path}/work", trigger_interval)

    result_df = run_with_a_crash(
        "card_transactions", UpsertTable, "upsert", start_query
    )
    timestamps_by_customer = defaultdict(list)
    expected = []
    for row in read_deduplicated_transactions(awkward_dir):
        if row["transaction_datetime"]:
            timestamps_by_customer[row["customer_id"]].append(
                row["transaction_datetime"]
            )
    for customer_id, timestamps in sorted(timestamps_by_customer.items()):
        ages_in_hours = sorted(
            (max(timestamps) - timestamp) / timedelta(hours=1)
            for timestamp in timestamps
        )
        expected.append(
            (
                customer_id,
                len(timestamps),
                max(timestamps),
                [*ages_in_hours, None][1],
                sum(0 < age <= 24 for age in ages_in_hours),
            )
        )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_submission_scores(run_with_a_crash, awkward_dir, tmp_path):
    def start_query(stream_df, trigger_interval):
        return start_submission_scores(
            stream_df, awkward_dir, f"{tmp_path}/work", trigger_interval
        )

    result_df = run_with_a_crash("submissions", UpsertTable, "upsert", start_query)
    outcomes = {
        (row["task"], row["split"], row["entity_id"]): row
        for row in read_parquet_rows(awkward_dir, "outcomes")
    }
    rows_by_submission = defaultdict(list)
    expected = []
    for record in read_parquet_rows(awkward_dir, "submissions"):
        outcome = outcomes.get((record["task"], "eval", record["entity_id"]), {})
        predicted_amount = parse_finite_float(record["prediction"])
        predicted_label = parse_finite_float(record["predicted_flag"])
        if None not in (
            finite_or_none(outcome.get("amount")),
            predicted_amount,
            predicted_label,
        ) and int(predicted_label) in (0, 1):
            rows_by_submission[record["team"], record["task"]].append(
                (
                    predicted_amount - outcome["amount"],
                    outcome["flag"],
                    int(predicted_label),
                )
            )
    for submission_key, scored_rows in sorted(rows_by_submission.items()):
        errors, labels, predicted_labels = np.array(scored_rows).T
        f1 = (
            2
            * labels
            @ predicted_labels
            / max(labels.sum() + predicted_labels.sum(), 1)
        )
        expected.append(
            (
                *submission_key,
                len(scored_rows),
                math.sqrt(np.mean(errors**2)),
                np.abs(errors).mean(),
                f1,
            )
        )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_fraud_scores_match_saved_model_predictions(
    spark, run_with_a_crash, awkward_dir, tmp_path
):
    transactions_df = read_fraud_transactions(spark, awkward_dir)
    model = FraudModel.fit(transactions_df, ForestSettings(trees=5, max_depth=3))
    with new_run(spark, f"{tmp_path}/work/model") as model_dir:
        model.save(model_dir)

    def start_query(stream_df, trigger_interval):
        return start_fraud_scoring(
            stream_df, awkward_dir, f"{tmp_path}/work", trigger_interval
        )

    result_df = run_with_a_crash(
        "card_transactions", AppendTable, "append", start_query
    )
    expected_df = model.predict(transactions_df.where("is_fraud IS NULL"), "p")
    flagged = (col("p") >= 0.5).cast("int")
    assert collect_sorted_rows(result_df.drop("customer_id")) == collect_sorted_rows(
        expected_df.select("transaction_id", "row_no", "p", flagged)
    )
    assert str(get_single_run(tmp_path / "work/model")) == model_dir


def test_initial_fit_drops_transaction_id_and_deletes_scratch_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_fit = FraudModel.fit
    columns = []
    files = []

    def spy_fit(enriched_df):
        columns.extend(enriched_df.columns)
        files.extend(urlparse(file).path for file in enriched_df.inputFiles())
        assert all(map(os.path.exists, files))
        return original_fit(enriched_df, ForestSettings(trees=2, max_depth=2))

    monkeypatch.setattr(FraudModel, "fit", spy_fit)
    model = load_or_fit_model(spark, awkward_dir, f"{tmp_path}/model")
    assert "transaction_id" not in columns
    assert files and not any(map(os.path.exists, files))
    transactions_df = read_fraud_transactions(spark, awkward_dir)
    assert (
        model.predict(transactions_df, "p").where("p BETWEEN 0 AND 1").count()
        == transactions_df.count()
    )


def test_velocity_state_does_not_grow_with_history(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    timestamps = [BASE_TIMESTAMP + timedelta(hours=12 * n) for n in range(100)]
    rows = [
        {
            "row_no": n,
            "transaction_id": f"T{n}",
            "customer_id": "C",
            "transaction_datetime": timestamp,
        }
        for n, timestamp in enumerate(timestamps)
    ]
    write_rows(tmp_path / "landing/a.parquet", "card_transactions", rows)
    stream_df = read_table_stream(spark, f"{tmp_path}/landing", "card_transactions")
    assert collect_sorted_rows(
        start_customer_velocity(stream_df, f"{tmp_path}/work").result()
    ) == [("C", 100, timestamps[-1], 12.0, 2)]
    assert spark.read.parquet(*map(str, tmp_path.glob("work/moments/*/*"))).count() == 4


def test_velocity_counts_duplicate_timestamps_without_extra_shuffle(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "landing").mkdir()
    rows = [
        {
            "row_no": n,
            "transaction_id": f"T{n}",
            "customer_id": "C",
            "transaction_datetime": BASE_TIMESTAMP,
        }
        for n in range(3)
    ]
    write_rows(tmp_path / "landing/a.parquet", "card_transactions", rows)
    plans, original_upsert = [], UpsertTable.upsert

    def spy_upsert(table, updates_df, batch_id):
        plans.append(get_physical_plan(updates_df))
        original_upsert(table, updates_df, batch_id)

    monkeypatch.setattr(UpsertTable, "upsert", spy_upsert)
    stream_df = read_table_stream(spark, f"{tmp_path}/landing", "card_transactions")
    assert collect_sorted_rows(
        start_customer_velocity(stream_df, f"{tmp_path}/work").result()
    ) == [("C", 3, BASE_TIMESTAMP, 0.0, 0)]
    assert plans and not re.search(
        r"hashpartitioning\(customer_id#\d+, time#", plans[0]
    )


def test_out_of_order_batches_are_deduplicated_by_transaction_id(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "landing").mkdir()
    for mtime, row_numbers in enumerate([(20, 21), (10, 21), (30, 31)], start=1):
        rows = [
            {
                "row_no": n,
                "transaction_id": f"T{n % 10}",
                "customer_id": "C",
                "transaction_datetime": BASE_TIMESTAMP,
            }
            for n in row_numbers
        ]
        write_rows(tmp_path / f"landing/{mtime}.parquet", "card_transactions", rows)
        os.utime(tmp_path / f"landing/{mtime}.parquet", (mtime, mtime))
    stream_df = read_table_stream(
        spark, f"{tmp_path}/landing", "card_transactions", files_per_batch=1
    )
    result_df = start_transaction_intake(
        stream_df, awkward_dir, f"{tmp_path}/intake"
    ).result()
    assert collect_sorted_rows(result_df.select("transaction_id", "row_no")) == [
        ("T0", 10),
        ("T1", 21),
    ]
    assert (
        start_customer_velocity(stream_df, f"{tmp_path}/velocity")
        .result()
        .first()
        .n_transactions
        == 2
    )


def test_key_lookup_filters_before_aggregating(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id BIGINT", ["id"])
    table.upsert(spark.range(1000), 0)
    result_df = table.read(keys_of=spark.range(5, 8))
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan.partition("max(_batch_id")[
        2
    ] and "In(_bucket" in get_physical_plan(result_df)
    assert (
        collect_sorted_rows(result_df) == [(5,), (6,), (7,)]
        and table.read(keys_of=spark.range(0)).isEmpty()
    )


def test_upsert_table_keeps_latest_rows_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key STRING, n INT", ["key"], snapshot_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    batches = [
        [("a", 0), ("a", 1), ("b", 0)],
        [("a", 2)],
        [("c", 3)],
        [("c", 4), ("c", 5)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(create_local_df(spark, rows, table.schema), batch_id)
        table.upsert(create_local_df(spark, [("replayed", 9)], table.schema), batch_id)
        assert collect_sorted_rows(table.changes(batch_id)) == rows
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 0), ("c", 4), ("c", 5)]
    assert collect_sorted_rows(table.read(as_of_batch=0)) == batches[0]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_large_key_lookup_samples_hot_keys_once_and_joins_stored_rows_once(
    spark, as_if_huge, tmp_path, monkeypatch
):
    table = UpsertTable(spark, str(tmp_path), "key STRING, n INT", ["key"])
    hot_key_rows = [("hot", n) for n in range(200)]
    for batch_id, rows in enumerate(
        [
            [*hot_key_rows, ("a", 0), ("b", 0), (None, 0)],
            [*hot_key_rows[50:], ("a", 1), ("a", 1), ("c", 1)],
        ]
    ):
        table.upsert(create_local_df(spark, rows, table.schema), batch_id)
    skew_estimates = []
    original_hot_shares = joins.hot_shares

    def spy_hot_shares(df, keys):
        skew_estimates.append(original_hot_shares(df, keys))
        return skew_estimates[-1]

    monkeypatch.setattr(joins, "hot_shares", spy_hot_shares)
    result_df = table.read(
        keys_of=create_local_df(
            spark, [("a",), ("a",), ("b",), ("hot",), ("new",), (None,)], "key STRING"
        )
    )
    assert len(skew_estimates) == 1 and skew_estimates[0]
    assert get_physical_plan(result_df).count("SortMergeJoin") == 2
    assert collect_sorted_rows(result_df) == [
        ("a", 1),
        ("a", 1),
        ("b", 0),
        *hot_key_rows[50:],
    ]


def test_unique_key_table_is_read_in_single_scan(spark, either_scale, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key STRING, n INT",
        ["key"],
        snapshot_every=2,
        one_row_per_key=True,
    )
    for batch_id, rows in enumerate(
        [
            [("a", 0), ("b", 0), (None, 0)],
            [("a", 1), ("", 1)],
            [("b", None)],
            [(None, 3)],
        ]
    ):
        table.upsert(create_local_df(spark, rows, table.schema), batch_id)
    assert get_physical_plan(table.read()).count("FileScan") == 1
    assert collect_sorted_rows(table.read()) == [("", 1), ("a", 1), ("b", None)]
    assert collect_sorted_rows(
        table.read(1, create_local_df(spark, [("b",), ("b",), (None,)], "key STRING"))
    ) == [("b", 0)]


def test_velocity_excludes_null_customers_null_timestamps_and_duplicate_ids(
    spark, tmp_path
):
    (tmp_path / "landing").mkdir()
    later = BASE_TIMESTAMP + timedelta(hours=3)
    batches = [
        [
            (0, "T0", "C", BASE_TIMESTAMP),
            (1, "T1", None, BASE_TIMESTAMP),
            (2, "T2", "D", None),
        ],
        [
            (3, "T0", "D", later),
            (4, "T2", "D", later),
            (5, None, "C", later),
            (6, "T3", None, later),
        ],
    ]
    columns = ("row_no", "transaction_id", "customer_id", "transaction_datetime")
    for mtime, rows in enumerate(batches, start=1):
        file = tmp_path / f"landing/{mtime}.parquet"
        write_rows(
            file,
            "card_transactions",
            [dict(zip(columns, row, strict=True)) for row in rows],
        )
        os.utime(file, (mtime, mtime))
    stream_df = read_table_stream(
        spark, f"{tmp_path}/landing", "card_transactions", files_per_batch=1
    )
    result_df = start_customer_velocity(stream_df, f"{tmp_path}/work").result()
    assert get_physical_plan(result_df).count("FileScan") == 1
    assert collect_sorted_rows(result_df) == [("C", 2, later, 3.0, 1)]
