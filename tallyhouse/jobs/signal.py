"""Jobs that generate a labelled table from a spec and report on a labelled table's learnability."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import as_flag
from tallyhouse.models.learnability import LabelledTable, learnability_report
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.plans.training import read_raw_labelled_transactions
from tallyhouse.sources.filesystem import read_bytes
from tallyhouse.sources.outputs import new_run, publish_tables, write_tables
from tallyhouse.sources.scratch import materialize, releases_scratch
from tallyhouse.sources.tables import read_table
from tallyhouse.synthetic.pools import build_identity_pools
from tallyhouse.synthetic.spec import REPORTS_FOLDER, TableSpec, build_table

_MAX_SPEC_BYTES = 1 << 24


@releases_scratch
def signal_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how well boosted trees predict fraud from the raw columns. Return the ROC AUC per split.

    The run also writes the dataset summary, its features, the test set's score thresholds and
    the features ranked by Shapley value.
    """
    report = learnability_report(read_raw_labelled_transactions(spark, input_dir))
    publish_tables(spark, report, output_dir)
    return report["performance"]


@releases_scratch
def table_from_spec(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    spec_file: str | None = None,
) -> DataFrame:
    """Generate, profile and write the labelled table defined by a JSON spec.

    Each run writes the table under its name, and its profile and optional signal report under ``reports``.
    ``input_dir`` is required only if the spec reads rows or labels from a table. ``spec_file`` defaults
    to the packaged ``orders.json``. See ``synthetic.spec.TableSpec`` for the fields.
    """
    spec = _load_spec(spark, spec_file)
    if input_dir is None and (spec.rows_from or spec.needs_pools):
        raise ValueError(
            f"The spec {spec.name} reads the bank's tables, so it needs an input folder."
        )
    keys = (
        read_table(spark, input_dir, spec.rows_from)
        if spec.rows_from
        else spark.range(spec.n_rows).toDF("row_no")
    )
    pools = (
        build_identity_pools(read_table(spark, input_dir, "bank_customers"))
        if spec.needs_pools
        else ()
    )
    table = materialize(build_table(keys, spec, pools))

    reports = {"profile": profile_columns(table)}
    if spec.signal_report:
        reports |= learnability_report(_build_labelled_table(table, spec))
    outputs = {spec.name: table} | {
        f"{REPORTS_FOLDER}/{name}": report for name, report in reports.items()
    }
    with new_run(spark, output_dir) as run_dir:
        write_tables(spark, outputs, run_dir)
        if spec.publish_to:
            publish_tables(spark, outputs, spec.publish_to)
    return table


def _load_spec(spark: SparkSession, spec_file: str | None) -> TableSpec:
    if spec_file:
        return TableSpec.from_json(read_bytes(spark, spec_file, _MAX_SPEC_BYTES))
    return TableSpec.from_json(files(__package__).joinpath("orders.json").read_bytes())


def _build_labelled_table(table: DataFrame, spec: TableSpec) -> LabelledTable:
    is_positive = as_flag(col(spec.label_column) == list(spec.classes)[1])
    labelled_df = table.withColumn(spec.label_column, is_positive)
    features = list(spec.numeric), list(spec.categorical)
    return LabelledTable(
        spec.name, labelled_df, "row_no", spec.label_column, *features, spec.seed
    )
