"""Clean the raw tables. Each run writes the ten tables as Parquet, plus the ``account`` summary table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, first, lit, min_by, when

from tallyhouse.frames import alias_columns, create_local_df
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import clean_category
from tallyhouse.operators.cleaning import normalize_strings
from tallyhouse.operators.joins import distinct_parent_keys, lookup
from tallyhouse.session import run_concurrently, clone_session
from tallyhouse.sources.catalog import ARRIVAL_ORDER_COLUMN, TABLES
from tallyhouse.sources.outputs import new_run, write_tables
from tallyhouse.sources.scratch import releases_scratch
from tallyhouse.sources.tables import read_tables

CATEGORY_COLUMNS = (
    "state",
    "product_type",
    "status",
    "preferred_channel",
    "is_online",
    "card_present",
    "merchant_category",
    "is_international",
    "industry",
    "loan_type",
)
# Rows that only describe their parent are useless without it. A transaction or a loan needs a
# prediction even if its parent is missing, so those tables keep their orphan rows.
ORPHAN_KEYS = {
    "products": "customer_id",
    "digital_activity": "customer_id",
    "financials": "business_id",
    "business_loans": "business_id",
    "payment_history": "loan_id",
}
ONE_ROW_PER_KEY = (
    "bank_customers",
    "digital_activity",
    "businesses",
    "financials",
    "loans",
    "payment_history",
)

_ACCOUNT_SCHEMA = "table_name STRING, n_in BIGINT, n_orphans BIGINT, n_repeats BIGINT, n_out BIGINT, n_edited BIGINT"


@releases_scratch
def clean_dataset(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop orphans and duplicates, normalize categories, and return counts of dropped rows and modified values."""
    # A session that has observed metrics is no longer serializable, and some MLlib models need to serialize it.
    tables = read_tables(clone_session(spark), input_dir)
    with new_run(spark, output_dir) as run_dir:
        counts = run_concurrently(
            spark,
            {name: partial(_clean_table, tables, name, run_dir) for name in tables},
        )
        summary_df = create_local_df(
            spark, [(name, *row) for name, row in counts.items()], _ACCOUNT_SCHEMA
        )
        write_tables(spark, {"account": summary_df}, run_dir)
    return summary_df


def _clean_table(tables: Mapping[str, DataFrame], name: str, folder: str) -> list[int]:
    """Clean and write one table. Return its counts, observed during the write to avoid recomputation."""
    raw_df = tables[name]
    category_columns = [
        column for column in raw_df.columns if column in CATEGORY_COLUMNS
    ]
    # Where both steps apply, the deduplication key includes the foreign key, so their order doesn't matter.
    flagged_df = _flag_valid_references(
        _deduplicate_with_counts(raw_df, name), tables, name
    )
    is_valid = col("_known").isNotNull()
    n_copies = col("_copies")
    edit_counts = [
        count_if(is_valid & (clean_category(column) != col(column)))
        for column in category_columns
    ]
    metrics = {
        "n_in": total(n_copies),
        "n_orphans": total(when(~is_valid, n_copies)),
        "n_repeats": total(when(is_valid, n_copies - 1)),
        "n_out": count_if(is_valid),
        "n_edited": sum(edit_counts, lit(0)),
    }
    observation = Observation()
    valid_df = (
        flagged_df.observe(observation, *alias_columns(metrics))
        .where(is_valid)
        .select(*raw_df.columns)
    )
    normalize_strings(valid_df, category_columns).write.parquet(
        f"{folder}/{name}.parquet"
    )
    return [observation.get[metric] for metric in metrics]


def _deduplicate_with_counts(raw_df: DataFrame, name: str) -> DataFrame:
    """Apply the table's deduplication rule and add ``_copies``, the number of input rows per output row."""
    all_rows_df = raw_df.withColumn("_copies", lit(1))
    if name == "card_transactions":
        is_labelled = col("is_fraud").isNotNull()
        return all_rows_df.where(is_labelled).unionByName(
            _deduplicate_by_key(raw_df.where(~is_labelled), name)
        )
    return _deduplicate_by_key(raw_df, name) if name in ONE_ROW_PER_KEY else all_rows_df


def _deduplicate_by_key(rows: DataFrame, name: str) -> DataFrame:
    key_columns = TABLES[name].key
    agg_func = (
        partial(min_by, ord=ARRIVAL_ORDER_COLUMN)
        if ARRIVAL_ORDER_COLUMN in rows.columns
        else first
    )
    agg_exprs = [
        agg_func(column).alias(column)
        for column in rows.columns
        if column not in key_columns
    ]
    return rows.groupBy(*key_columns).agg(*agg_exprs, count("*").alias("_copies"))


def _flag_valid_references(
    rows: DataFrame, tables: Mapping[str, DataFrame], name: str
) -> DataFrame:
    """Add a ``_known`` flag, which is null for orphan rows that should be dropped."""
    if name not in ORPHAN_KEYS:
        return rows.withColumn("_known", lit(True))
    join_key = ORPHAN_KEYS[name]
    parent_df = distinct_parent_keys(
        tables[TABLES[name].parents[join_key]], join_key
    ).withColumn("_known", lit(True))
    return lookup(rows, parent_df, join_key, keys_like=tables[name])
