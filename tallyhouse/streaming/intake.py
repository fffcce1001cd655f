"""Streaming ingestion that cleans, deduplicates and enriches card transactions."""

from pyspark.sql import DataFrame

from tallyhouse.operators.cleaning import nullify_non_finite
from tallyhouse.plans.fraud_rows import enrich_transactions, read_transaction_dimensions
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming.runner import RunningStream, start_deduplicated_stream
from tallyhouse.streaming.store import UpsertTable

_INPUT_COLUMNS = (
    "transaction_id",
    "row_no",
    "customer_id",
    "merchant_id",
    "transaction_datetime",
    "transaction_amount",
    "is_online",
    "card_present",
)
_SCHEMA = """
    transaction_id STRING, row_no BIGINT, customer_id STRING, merchant_id STRING,
    transaction_datetime TIMESTAMP_NTZ, transaction_amount DOUBLE, account_age_days DOUBLE,
    is_online STRING, card_present STRING, merchant_category STRING, is_international STRING
"""
# Updates are rare in this table, so frequent snapshots aren't worth the full rewrite.
_SNAPSHOT_INTERVAL = 1024


def start_transaction_intake(
    transactions: DataFrame, input_dir: str, work_dir: str, interval: str | None = None
) -> RunningStream:
    """Start a stream that upserts each id's earliest record, cleaned and enriched, into ``transactions``.

    Batches may arrive out of order: a record with a lower ``row_no`` replaces the stored row.
    """
    spark = transactions.sparkSession
    table = UpsertTable(
        spark,
        f"{work_dir}/transactions",
        _SCHEMA,
        ["transaction_id"],
        _SNAPSHOT_INTERVAL,
    )
    dimensions = {
        key: materialize(df)
        for key, df in read_transaction_dimensions(spark, input_dir).items()
    }

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            nullify_non_finite(enrich_transactions(batch_df, dimensions)), batch_id
        )

    stream = transactions.select(*_INPUT_COLUMNS)
    query = start_deduplicated_stream(
        stream, "transaction_id", upsert_batch, work_dir, interval, corrections=True
    )
    return RunningStream(query, table)
