"""Helpers to load a task's SQL-derived features and labels for NumPy, and to write relabelled bank datasets."""

from tallyhouse.plans import features_sql
from tallyhouse.sources.catalog import TABLES
from tallyhouse.tasks import ADOPTION, CASHFLOW, LOAN_DEFAULT
from tests import brute_force
from tests.support import run_sql, read_parquet_as_pandas, read_parquet_rows, write_bank

FEATURES_SQL = {
    ADOPTION: features_sql.ADOPTION_FEATURES,
    CASHFLOW: features_sql.CASHFLOW_FEATURES,
    LOAN_DEFAULT: features_sql.LOAN_FEATURES,
}


def load_standardized_splits(data_dir, task):
    """Return (labels, standardized features) for the train split and then the eval split, each sorted by id."""
    features = (
        run_sql(data_dir, FEATURES_SQL[task])
        .to_pandas()
        .set_index(task.id_column)
        .astype(float)
    )
    outcomes = (
        read_parquet_as_pandas(data_dir, "outcomes")
        .set_index("entity_id")
        .loc[lambda df: df.task == task.name]
    )
    labels = outcomes.loc[outcomes.index.intersection(features.index)].sort_index()
    splits = [labels[labels.split == split] for split in ("train", "eval")]
    return zip(
        splits,
        brute_force.standardized(*(features.loc[df.index].to_numpy() for df in splits)),
        strict=True,
    )


def write_modified_bank(data_dir, output_dir, get_updates, table="outcomes"):
    """Copy a bank dataset in reverse row order, merging ``get_updates(row)`` into each row of ``table``."""
    tables = {name: read_parquet_rows(data_dir, name)[::-1] for name in TABLES}
    return write_bank(
        output_dir,
        **tables | {table: [row | get_updates(row) for row in tables[table]]}
    )


def other_answers(row):
    return {"flag": 1 - row["flag"], "amount": 5.0} if row["split"] == "eval" else {}


def read_deduplicated_transactions(data_dir):
    df = (
        read_parquet_as_pandas(data_dir, "card_transactions")
        .sort_values("row_no")
        .drop_duplicates("transaction_id")
    )
    return df.set_index("transaction_id").sort_index()
