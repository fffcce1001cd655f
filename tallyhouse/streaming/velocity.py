"""Streaming transaction velocity per customer, with support for arbitrarily late data.

The ``moments`` table counts transactions per customer and timestamp for the 24 hours up to the customer's
latest transaction. Older ones are compacted into one row at their maximum timestamp. The window only moves
forward, so compacted transactions are never needed individually again. A batch reads no other history,
and because it is stored as rows, a high-volume customer can be spread across multiple tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.frames import cached
from tallyhouse.functions.numbers import total
from tallyhouse.functions.times import hours_between
from tallyhouse.operators.joins import lookup
from tallyhouse.streaming.runner import RunningStream, start_deduplicated_stream
from tallyhouse.streaming.store import UpsertTable

_LOOKBACK_WINDOW = timedelta(hours=24)
_EVENT_COUNTS_SCHEMA = (
    "customer_id STRING, last_time TIMESTAMP_NTZ, time TIMESTAMP_NTZ, n BIGINT"
)
_CUSTOMERS_SCHEMA = """
    customer_id STRING, n_transactions BIGINT, last_time TIMESTAMP_NTZ,
    hours_since_previous DOUBLE, n_last_24h BIGINT
"""


def start_customer_velocity(
    transactions: DataFrame, work_dir: str, interval: str | None = None
) -> RunningStream:
    """Start a stream that maintains ``customers``: total and 24-hour counts, latest time and the gap before it."""
    spark = transactions.sparkSession
    event_counts = UpsertTable(
        spark, f"{work_dir}/moments", _EVENT_COUNTS_SCHEMA, ["customer_id"]
    )
    customers = UpsertTable(
        spark,
        f"{work_dir}/customers",
        _CUSTOMERS_SCHEMA,
        ["customer_id"],
        one_row_per_key=True,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = batch_df.dropna(subset="time").select(
            "customer_id", "time", lit(1).cast("long").alias("n")
        )
        previous_counts = event_counts.read(
            as_of_batch=batch_id - 1, keys_of=batch_counts
        ).drop("last_time")
        with cached(previous_counts):
            event_counts.upsert(
                _compact_old_event_counts(batch_counts.unionByName(previous_counts)),
                batch_id,
            )
        customers.upsert(_summarize_customers(event_counts.changes(batch_id)), batch_id)

    stream = transactions.select(
        "row_no",
        "transaction_id",
        "customer_id",
        col("transaction_datetime").alias("time"),
    )
    return RunningStream(
        start_deduplicated_stream(
            stream, "transaction_id", upsert_batch, work_dir, interval
        ),
        customers,
    )


def _is_recent() -> Column:
    return col("time") >= col("last_time") - lit(_LOOKBACK_WINDOW)


def _compact_old_event_counts(event_counts: DataFrame) -> DataFrame:
    latest_times = event_counts.groupBy("customer_id").agg(
        F.max("time").alias("last_time")
    )
    return (
        lookup(event_counts, latest_times, "customer_id")
        .groupBy(
            "customer_id",
            "last_time",
            when(_is_recent(), col("time")).alias("recent_time"),
        )
        .agg(F.max("time").alias("time"), F.sum("n").alias("n"))
    )


def _summarize_customers(event_counts: DataFrame) -> DataFrame:
    time, n = col("time"), col("n")
    is_before_latest = time < col("last_time")
    previous_time = F.max(when(is_before_latest | (n > 1), time))
    return event_counts.groupBy("customer_id", "last_time").agg(
        F.sum(n).alias("n_transactions"),
        hours_between(previous_time, "last_time").alias("hours_since_previous"),
        total(when(is_before_latest & _is_recent(), n)).alias("n_last_24h"),
    )
