"""Read a packaged exercise as catalog tables, so that any job can use it as input.

An exercise is a directory of CSV tables: features, ``train`` labels and an ``answer_key``. Transactions
are split into ``transactions_train`` and ``transactions_eval``. A directory may also contain one
exercise per task, each named after its task; ``outcomes`` is then the union of their labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tallyhouse.frames import union_all
from tallyhouse.sources.catalog import ARRIVAL_ORDER_COLUMN, TABLES
from tallyhouse.sources.csv_files import read_csv, read_header
from tallyhouse.sources.outputs import find_table
from tallyhouse.tasks import EVAL, TASKS, TRAIN

# Candidate source files for each catalog table, with their catalog-to-source column mappings.
_FILES = {
    "card_transactions": {"transactions_train": {}, "transactions_eval": {}},
    "bank_customers": {"customers": {}, "borrowers": {"customer_id": "borrower_id"}},
    "business_loans": {"loans": {}},
}
_LABEL_FILES = {"train": TRAIN, "answer_key": EVAL}


def read_exercise(
    spark: SparkSession, exercise_dir: str, table_name: str
) -> DataFrame | None:
    """Read a catalog table's available columns from an exercise, or return ``None`` if no files match."""
    if table_name == "outcomes":
        label_dirs = [exercise_dir, *[f"{exercise_dir}/{task.name}" for task in TASKS]]
        dfs = [
            labels
            for label_dir in label_dirs
            for labels in _read_label_tables(spark, label_dir)
        ]
    else:
        mappings = {
            find_table(spark, exercise_dir, file): mapping
            for file, mapping in _FILES.get(table_name, {}).items()
        }
        dfs = [
            _read_with_column_mapping(spark, path, table_name, mapping)
            for path, mapping in mappings.items()
            if path
        ]
        if ARRIVAL_ORDER_COLUMN in TABLES[table_name].columns:
            dfs = _offset_arrival_order(dfs)
    return union_all(dfs, allow_missing=True) if dfs else None


def _offset_arrival_order(dfs: list[DataFrame]) -> list[DataFrame]:
    """Offset each DataFrame's arrival order so that its rows follow those of the previous one."""
    offset_dfs, offset = dfs[:1], 0
    for df in dfs[1:]:
        offset = (
            offset_dfs[-1].agg(F.max(ARRIVAL_ORDER_COLUMN) + 1).first()[0] or offset
        )
        offset_dfs.append(
            df.withColumn(ARRIVAL_ORDER_COLUMN, col(ARRIVAL_ORDER_COLUMN) + offset)
        )
    return offset_dfs


def _read_label_tables(spark: SparkSession, label_dir: str) -> list[DataFrame]:
    """Read the label files in a directory, inferring each file's task from its label columns."""
    split_by_path = {
        find_table(spark, label_dir, file): split
        for file, split in _LABEL_FILES.items()
    }
    return [
        _read_with_column_mapping(
            spark, path, "outcomes", task.label_fields
        ).withColumns({"task": lit(task.name), "split": lit(split)})
        for path, split in split_by_path.items()
        for task in TASKS
        if path and task.flag_column in read_header(spark, path)
    ]


def _read_with_column_mapping(
    spark: SparkSession, path: str, table_name: str, mapping: dict[str, str]
) -> DataFrame:
    table = TABLES[table_name]
    schema = StructType(
        [StructField(mapping.get(f.name, f.name), f.dataType) for f in table.schema]
    )
    optional_columns = set(table.columns) - {*table.key, *table.parents}
    df = read_csv(
        spark,
        path,
        schema,
        optional=optional_columns,
        order_column=ARRIVAL_ORDER_COLUMN,
    )
    return df.withColumnsRenamed(
        {source_name: catalog_name for catalog_name, source_name in mapping.items()}
    )
