"""Score a stream of unlabelled transactions with a saved fraud model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import threshold_flag
from tallyhouse.plans.fraud_model import FraudModel
from tallyhouse.plans.fraud_rows import (
    enrich_transactions,
    read_fraud_transactions,
    read_transaction_dimensions,
)
from tallyhouse.sources.outputs import find_latest_run, new_run
from tallyhouse.sources.scratch import materialize, materialized
from tallyhouse.streaming.runner import RunningStream, start_deduplicated_stream
from tallyhouse.streaming.store import AppendTable

_SCHEMA = "transaction_id STRING, row_no BIGINT, customer_id STRING, fraud_probability DOUBLE, flagged INT"


def start_fraud_scoring(
    transactions: DataFrame, input_dir: str, work_dir: str, interval: str | None = None
) -> RunningStream:
    """Start a stream that appends each unlabelled transaction's fraud probability and flag to ``scores`` once."""
    spark = transactions.sparkSession
    scores_table = AppendTable(spark, f"{work_dir}/scores", _SCHEMA)
    model = load_or_fit_model(spark, input_dir, f"{work_dir}/model")
    dimensions = {
        key: materialize(df)
        for key, df in read_transaction_dimensions(spark, input_dir).items()
    }

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.predict(
            enrich_transactions(batch_df, dimensions), "fraud_probability"
        )
        scores_table.append(
            scored_df.withColumn("flagged", threshold_flag("fraud_probability")),
            batch_id,
        )

    unlabelled_df = transactions.where(col("is_fraud").isNull())
    return RunningStream(
        start_deduplicated_stream(
            unlabelled_df, "transaction_id", score_batch, work_dir, interval
        ),
        scores_table,
    )


def load_or_fit_model(
    spark: SparkSession, input_dir: str, model_dir: str
) -> FraudModel:
    """Load the latest saved model. If none exists, fit one on ``input_dir`` and save it first."""
    if find_latest_run(spark, model_dir) is None:
        transactions = read_fraud_transactions(spark, input_dir).drop("transaction_id")
        with new_run(spark, model_dir) as run_dir, materialized(
            transactions
        ) as enriched_df:
            FraudModel.fit(enriched_df).save(run_dir)
    return FraudModel.load(spark, find_latest_run(spark, model_dir))
