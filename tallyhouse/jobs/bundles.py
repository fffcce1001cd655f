"""Package related tables as prediction task bundles: corrupted features, train and eval sets, and an answer key."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.frames import create_local_df
from tallyhouse.functions.draws import DEFAULT_SEED, Draws, row_fingerprint
from tallyhouse.operators import splits
from tallyhouse.plans.damage import read_parent_ids
from tallyhouse.plans.entities import deduplicate_entities
from tallyhouse.scoring.lines import filter_by_tasks
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import (
    ACTIVITY_MEASURES,
    ARRIVAL_ORDER_COLUMN,
    FINANCIAL_MEASURES,
)
from tallyhouse.sources.csv_files import read_written_csv, write_csv
from tallyhouse.sources.outputs import new_run, publish_tables
from tallyhouse.sources.scratch import materialize, releases_scratch
from tallyhouse.sources.tables import read_table
from tallyhouse.synthetic.faults import Damage, make_messy
from tallyhouse.tasks import ADOPTION, CASHFLOW, EVAL, LOAN_DEFAULT, TRAIN, Task

CorruptionByTable = Mapping[str, Damage]

TRAIN_SHARE, EVAL_SHARE = 0.70, 0.30
_ROW_KEY = "_row"

# Default fault injection settings for each task, keyed by table.
ADOPTION_DAMAGE = {
    "bank_customers": Damage(
        null_rate=0.12,
        spared=["customer_id"],
        case_columns=["state"],
        padded_columns=["first_name", "last_name", "email", "city"],
        outlier_columns=["annual_income", "credit_score"],
    ),
    "products": Damage(
        null_rate=0.10,
        spared=["account_id", "customer_id"],
        case_columns=["product_type", "status"],
        outlier_columns=["balance"],
        orphan_rate=0.005,
    ),
    "digital_activity": Damage(
        null_rate=0.10,
        spared=["customer_id"],
        case_columns=["preferred_channel"],
        outlier_columns=ACTIVITY_MEASURES,
        orphan_rate=0.005,
    ),
}
FRAUD_DAMAGE = {
    "card_transactions": Damage(
        null_rate=0.08,
        spared=["transaction_id", "customer_id", "merchant_id", "is_fraud"],
        case_columns=["is_online", "card_present"],
        outlier_columns=["transaction_amount", "distance_from_home_miles"],
        orphan_rate=0.003,
    ),
    "bank_customers": Damage(
        null_rate=0.08, spared=["customer_id"], padded_columns=["first_name", "city"]
    ),
    "merchants": Damage(
        null_rate=0.03,
        spared=["merchant_id"],
        case_columns=["merchant_category", "is_international"],
        padded_columns=["merchant_name"],
    ),
}
CASHFLOW_DAMAGE = {
    "businesses": Damage(
        null_rate=0.10,
        spared=["business_id"],
        case_columns=["industry", "state"],
        padded_columns=["business_name", "owner_name", "city"],
        outlier_columns=["years_in_business", "num_employees"],
    ),
    "financials": Damage(
        null_rate=0.15,
        spared=["business_id", "reporting_month"],
        outlier_columns=FINANCIAL_MEASURES,
        orphan_rate=0.005,
    ),
    "business_loans": Damage(
        null_rate=0.08,
        spared=["loan_id", "business_id"],
        case_columns=["loan_type"],
        outlier_columns=[
            "outstanding_balance",
            "monthly_payment",
            "credit_line_utilization_pct",
        ],
        orphan_rate=0.005,
    ),
}
LOAN_DAMAGE = {
    "bank_customers": Damage(
        null_rate=0.08,
        spared=["customer_id"],
        case_columns=["state"],
        outlier_columns=[
            "credit_score",
            "annual_income",
            "debt_to_income_ratio",
            "employment_years",
        ],
    ),
    "loans": Damage(
        null_rate=0.06,
        spared=["loan_id", "borrower_id"],
        case_columns=["loan_type"],
        outlier_columns=[
            "principal",
            "interest_rate",
            "monthly_payment",
            "payment_to_income_ratio",
        ],
        orphan_rate=0.004,
    ),
    "payment_history": Damage(
        null_rate=0.10, spared=["loan_id", "month_number"], duplicate_rate=0.0
    ),
}


@releases_scratch
def holdout_bundle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    damage: CorruptionByTable = ADOPTION_DAMAGE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the adoption task bundle and return the row and column counts of each written table."""
    return _write_entity_bundle(spark, input_dir, output_dir, ADOPTION, damage, seed)


@releases_scratch
def cashflow_holdout_bundle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    damage: CorruptionByTable = CASHFLOW_DAMAGE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the cash-flow task bundle and return the row and column counts of each written table."""
    return _write_entity_bundle(spark, input_dir, output_dir, CASHFLOW, damage, seed)


@releases_scratch
def loan_holdout_bundle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    damage: CorruptionByTable = LOAN_DAMAGE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the loan default task bundle and return the row and column counts of each written table."""
    return _write_entity_bundle(
        spark, input_dir, output_dir, LOAN_DEFAULT, damage, seed
    )


@releases_scratch
def fraud_holdout_bundle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    damage: CorruptionByTable = FRAUD_DAMAGE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the fraud task bundle, keeping the training labels in the transactions table.

    Returns the row, distinct ID and column counts of each written table.
    """
    labelled_df = read_table(spark, input_dir, "card_transactions").dropna(
        subset="is_fraud"
    )
    draws = Draws("transaction_id", seed)["split"]
    split_df = splits.split_rows(
        _prepare_source_table(labelled_df, "card_transactions"), draws, TRAIN_SHARE
    )
    train_df, eval_df = (
        split_df.where(col("split") == split).drop("split") for split in (TRAIN, EVAL)
    )

    parent_ids = read_parent_ids(spark, input_dir, "card_transactions")
    inject_faults = partial(
        make_messy, damage=damage["card_transactions"], parent_ids=parent_ids
    )
    dimension_faults = {
        name: faults for name, faults in damage.items() if name != "card_transactions"
    }
    table_builders = {
        "transactions_train": partial(
            inject_faults, train_df, Draws(_ROW_KEY, seed)[TRAIN]
        ),
        "transactions_eval": partial(
            inject_faults, eval_df.drop("is_fraud"), Draws(_ROW_KEY, seed)[EVAL]
        ),
        **_get_corrupted_table_builders(spark, input_dir, dimension_faults, seed),
    }
    answer_key_df = eval_df.select("transaction_id", "is_fraud")
    return _write_bundle(
        spark, output_dir, table_builders, {"answer_key": answer_key_df}, count_ids=True
    )


@releases_scratch
def split_by_entity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out exactly 30% of each task's training entities, for tuning without the real answer key.

    Writes ``train``, ``eval`` and ``answer_key``, and returns every entity with its ``new_split``.
    """
    train_df = (
        read_table(spark, input_dir, "outcomes")
        .where(col("split") == TRAIN)
        .drop("split")
    )
    draws = Draws("entity_id", seed)["split"]
    labels_df = materialize(
        splits.split_within_groups(train_df, ["task"], draws, EVAL_SHARE, "new_split")
    )
    tables = splits.build_holdout_tables(
        labels_df, ["entity_id", "task"], ["flag", "amount"], "new_split"
    )
    publish_tables(spark, tables, output_dir)
    return labels_df.select("entity_id", "task", "new_split", "flag", "amount")


def _write_entity_bundle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    task: Task,
    damage: CorruptionByTable,
    seed: int,
) -> DataFrame:
    outcomes_df = filter_by_tasks(read_table(spark, input_dir, "outcomes"), [task])
    labels_df = splits.split_by_entity(
        outcomes_df, Draws("entity_id", seed)["split"], EVAL_SHARE
    )
    if task.whole_amounts:
        labels_df = labels_df.withColumn("amount", col("amount").try_cast("long"))
    id_column, *targets = task.label_fields.values()
    label_tables = splits.build_holdout_tables(
        labels_df.withColumnsRenamed(task.label_fields), [id_column], targets
    )
    return _write_bundle(
        spark,
        output_dir,
        _get_corrupted_table_builders(spark, input_dir, damage, seed),
        label_tables,
    )


def _get_corrupted_table_builders(
    spark: SparkSession, input_dir: str, damage: CorruptionByTable, seed: int
) -> dict[str, Callable[[], DataFrame]]:
    def build_table(name: str) -> DataFrame:
        df = _prepare_source_table(read_table(spark, input_dir, name), name)
        return make_messy(
            df,
            Draws(_ROW_KEY, seed)[name],
            damage[name],
            read_parent_ids(spark, input_dir, name),
        )

    return {name: partial(build_table, name) for name in damage}


def _prepare_source_table(rows: DataFrame, name: str) -> DataFrame:
    """Deduplicate a table and add a row fingerprint as the key for random draws.

    If the table has an arrival order column, keep the earliest record per key and drop that column.
    """
    if ARRIVAL_ORDER_COLUMN in rows.columns:
        deduplicated_df = deduplicate_entities(
            rows, name, *rows.drop(ARRIVAL_ORDER_COLUMN).columns
        )
    else:
        deduplicated_df = rows.distinct()
    return materialize(
        deduplicated_df.withColumn(_ROW_KEY, row_fingerprint(deduplicated_df.columns))
    )


def _write_bundle(
    spark: SparkSession,
    output_dir: str | None,
    features: Mapping[str, Callable[[], DataFrame]],
    labels: Mapping[str, DataFrame],
    count_ids: bool = False,
) -> DataFrame:
    """Build and write all tables concurrently, reading each one back to compute its counts."""
    with new_run(spark, output_dir) as run_dir:

        def write_and_count(name: str) -> tuple[int, ...]:
            write_csv(
                labels[name] if name in labels else features[name]().drop(_ROW_KEY),
                f"{run_dir}/{name}",
            )
            written_df = read_written_csv(spark, f"{run_dir}/{name}")
            count_exprs = (
                [count("*"), count_distinct(written_df[0])]
                if count_ids
                else [count("*")]
            )
            return *written_df.agg(*count_exprs).first(), len(written_df.columns)

        table_counts = run_concurrently(
            spark,
            {name: partial(write_and_count, name) for name in (*features, *labels)},
        )
    rows = [(name, *counts) for name, counts in table_counts.items()]
    count_fields = "n_rows BIGINT, n_ids BIGINT" if count_ids else "n_rows BIGINT"
    return create_local_df(
        spark, rows, f"table_name STRING, {count_fields}, n_columns INT"
    )
