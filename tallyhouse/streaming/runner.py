"""Helpers for reading tables as streams and processing their micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.frames import cached
from tallyhouse.sources.catalog import ARRIVAL_ORDER_COLUMN, TABLES
from tallyhouse.streaming.store import AppendTable, UpsertTable

BatchHandler = Callable[[DataFrame, int], None]

# Spark's default state store keeps all state on the heap. RocksDB spills to disk, checkpoints only
# each batch's changelog, and saves a lookup per write when row count tracking is disabled.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query, its output table, and the internal columns to drop from the result."""

    query: StreamingQuery
    table: AppendTable | UpsertTable
    working_columns: Sequence[str] = ()

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.table.read().drop(*self.working_columns)


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first, using the catalog table's schema."""
    reader = spark.readStream.schema(TABLES[table_name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, work_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running. Without one it processes
    the available data and stops. State is stored in RocksDB unless the session configures another provider.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    conf = stream.sparkSession.conf
    unset_keys = [name for name in _STATE_SETTINGS if conf.get(name, None) is None]
    for name in unset_keys:
        conf.set(name, _STATE_SETTINGS[name])
    try:
        return writer.start()
    finally:
        for name in unset_keys:
            conf.unset(name)


def start_deduplicated_stream(
    stream: DataFrame,
    key: str,
    handler: BatchHandler,
    work_dir: str,
    interval: str | None,
    corrections: bool = False,
) -> StreamingQuery:
    """Deduplicate by ``key``, passing ``handler`` the row with the lowest arrival number in each key's first batch.

    With ``corrections``, a key is emitted again if a later batch contains a lower arrival number, so
    a handler that upserts by key ends up with the earliest record regardless of batch order.

    ``dropDuplicates`` would keep an arbitrary row within a batch. Instead, the state stores only each
    key's lowest arrival number and row count. There is no watermark, because duplicates can arrive
    arbitrarily late. The cost of a batch doesn't grow with the history.
    """
    state = stream.groupBy(key).agg(
        F.min(ARRIVAL_ORDER_COLUMN).alias("_earliest"), count("*").alias("_n_ever")
    )
    is_earliest = col("_first")[ARRIVAL_ORDER_COLUMN] == col("_earliest")
    is_new = col("_n_now") == col("_n_ever")

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_key = batch_df.groupBy(key).agg(
            min_by(struct(*stream.columns), ARRIVAL_ORDER_COLUMN).alias("_first"),
            count(ARRIVAL_ORDER_COLUMN).alias("_n_now"),
            *[F.max(name).alias(name) for name in ("_earliest", "_n_ever")],
        )
        # Cache so that the state is updated only once, however many actions the handler runs. The count
        # forces that update even for a replayed batch, which the handler may skip.
        with cached(
            by_key.where(is_earliest if corrections else is_new).select("_first.*")
        ) as deduplicated_df:
            deduplicated_df.count()
            handler(deduplicated_df, batch_id)

    return start_foreach_batch(
        stream.unionByName(state, allowMissingColumns=True),
        deduplicate_batch,
        work_dir,
        interval,
    )
