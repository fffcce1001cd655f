"""Categorical encoding, with mappings that can be saved and applied to new data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    row_number,
    struct,
)

from tallyhouse.frames import rows_from, create_local_df
from tallyhouse.functions.draws import Draws
from tallyhouse.functions.numbers import as_flag
from tallyhouse.functions.text import map_values
from tallyhouse.operators.joins import enrich
from tallyhouse.operators.ordering import ordinal_rank
from tallyhouse.operators.random_order import assign_random_row_numbers
from tallyhouse.operators.skew import repartition_round_robin
from tallyhouse.session import choose_num_partitions
from tallyhouse.sources.scratch import materialize

CODEBOOK_SCHEMA = "column_name STRING, value STRING, code INT"
_MAX_INLINE_CODES = 256
_RATE_SMOOTHING_ROWS = 20


@dataclass(frozen=True)
class Codebook:
    """A lookup table from ``column_name`` and ``value`` to ``code``, with a default code for unseen values.

    Categories must not be null; replace nulls with a placeholder category first.
    """

    entries: DataFrame
    unseen: float = -1

    def encode(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add encoded columns. ``output_cols`` maps each input column to its output name.

        A small vocabulary is inlined in the plan as literals. A larger one is joined.
        """
        local_entries = _collect_if_small(self.entries)
        if local_entries is None:
            encoded = enrich(
                df,
                {
                    column: self._table(column, name)
                    for column, name in output_cols.items()
                },
            )
        else:
            encoded = df.withColumns(
                {
                    name: _inline_lookup(column, local_entries)
                    for column, name in output_cols.items()
                }
            )
        dtype = self.entries.schema["code"].dataType
        codes = [
            coalesce(name, lit(self.unseen)).cast(dtype).alias(name)
            for name in output_cols.values()
        ]
        return encoded.select(*df.columns, *codes)

    def _table(self, column: str, output_col: str) -> DataFrame:
        column_entries = self.entries.where(col("column_name") == column)
        return column_entries.select(
            col("value").alias(column), col("code").alias(output_col)
        )


def fit_label_encoding(df: DataFrame, columns: Sequence[str]) -> Codebook:
    """Assign zero-based codes to each column's distinct values, in code-point order.

    To share a vocabulary between training and evaluation data, pass their union.
    """
    vocabulary = (
        df.select(*columns).distinct().select(_unpivot_columns(columns)).distinct()
    )
    local_vocabulary = _collect_if_small(vocabulary)
    if local_vocabulary is None:
        ranked = ordinal_rank(
            materialize(vocabulary), ["column_name"], ["value"], "rank"
        )
        code = (col("rank") - 1).cast("int").alias("code")
        return Codebook(materialize(ranked.select("column_name", "value", code)))
    entries = [
        (column, value, code)
        for column in columns
        for code, value in enumerate(
            sorted(row.value for row in local_vocabulary if row.column_name == column)
        )
    ]
    return Codebook(create_local_df(df.sparkSession, entries, CODEBOOK_SCHEMA))


def fit_target_encoding(
    train: DataFrame, columns: Sequence[str], label: str
) -> Codebook:
    """Encode each category as its mean label, smoothing rare categories toward the global mean.

    This gives trees a meaningful order to split on, regardless of cardinality.
    """
    global_mean = train.agg(avg(label)).first()[0] or 0.0
    smoothed_mean = (F.sum(label) + _RATE_SMOOTHING_ROWS * global_mean) / (
        count("*") + _RATE_SMOOTHING_ROWS
    )
    categories = train.select(label, _unpivot_columns(columns)).groupBy(
        "column_name", "value"
    )
    return Codebook(
        materialize(categories.agg(smoothed_mean.alias("code"))), unseen=global_mean
    )


def ordered_target_encode(
    df: DataFrame,
    rng: Draws,
    output_cols: Mapping[str, str],
    label: str,
    prior: float,
    prior_weight: float = 1.0,
) -> DataFrame:
    """Encode categories by their positive rate among preceding rows in a random order (Prokhorenkova et al., 2018).

    Unlike ``fit_target_encoding``, this excludes a row's own label from its code, which prevents target
    leakage through rare categories. Rates are smoothed with ``prior_weight`` pseudo-observations at ``prior``,
    which must not be derived from these labels. Rows with a null label are ordered last and don't contribute
    to the rates. Values are compared exactly, and null is its own category.

    Returns the unique key of ``rng``, each labelled row's one-based ``position``, and the codes under the names
    in ``output_cols``. The ordering is split into equal blocks shared by all columns, so no single task processes
    an entire hot category. Each category's counts from preceding blocks are joined to its rows.
    """
    keys = rng.key_columns
    is_labelled = col("_hit").isNotNull()
    position = col("position")
    values = [
        col(column).cast("string").alias(f"_value{n}")
        for n, column in enumerate(output_cols)
    ]
    rows = df.select(*keys, as_flag(col(label) == 1).alias("_hit"), *values)
    labelled, n_labelled = assign_random_row_numbers(
        rows.where(is_labelled), rng, "position"
    )
    rows = materialize(
        labelled.unionByName(rows.where(~is_labelled), allowMissingColumns=True).fillna(
            0, "_hit"
        )
    )
    n_blocks = choose_num_partitions(df.sparkSession, rows.count())
    block_id = floor((position - 1) / (n_labelled // n_blocks + 1))
    blocks = rows.withColumn(
        "_block",
        coalesce(block_id.cast("int"), n_blocks + pmod(F.hash(*keys), n_blocks)),
    )

    def smoothed_rate(n_rows: Column, n_positives: Column) -> Column:
        return (n_positives + prior * prior_weight) / (n_rows + prior_weight)

    rows = blocks
    labelled_codes = []
    unlabelled_codes = []
    for n, name in enumerate(output_cols.values()):
        rows = _with_preceding_block_counts(rows, blocks, f"_value{n}", f"_earlier{n}")
        n_rows, n_positives = (
            coalesce(col(f"_earlier{n}")[field], lit(0))
            for field in ("n_rows", "n_hits")
        )
        window = (
            Window.partitionBy("_block", f"_value{n}")
            .orderBy(position)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        rows_before = row_number().over(window) - 1
        positives_before = F.sum("_hit").over(window) - col("_hit")
        labelled_codes.append(
            smoothed_rate(n_rows + rows_before, n_positives + positives_before).alias(
                name
            )
        )
        unlabelled_codes.append(F.max(smoothed_rate(n_rows, n_positives)).alias(name))
    encoded = repartition_round_robin(
        rows.where(position.isNotNull()), "_block", n_blocks
    ).select(*keys, position, *labelled_codes)
    return encoded.unionByName(
        rows.where(position.isNull()).groupBy(*keys, position).agg(*unlabelled_codes)
    )


def _with_preceding_block_counts(
    df: DataFrame, blocks: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Add a struct of the category's ``n_rows`` and ``n_hits`` in preceding blocks, or null if there are none."""
    window = (
        Window.partitionBy(column)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = blocks.groupBy(column, "_block").agg(
        count("position").alias("n_rows"), F.sum("_hit").alias("n_hits")
    )
    totals = struct(
        *[F.sum(field).over(window).alias(field) for field in ("n_rows", "n_hits")]
    )
    prefix_sums = counts.select(
        col(column).alias("_category"),
        col("_block").alias("_at"),
        totals.alias(output_col),
    )
    join_condition = col(column).eqNullSafe(col("_category")) & (
        col("_block") == col("_at")
    )
    return df.join(
        materialize(prefix_sums.where(col(output_col)["n_rows"] > 0)),
        join_condition,
        "left",
    ).drop("_category", "_at")


def _unpivot_columns(columns: Sequence[str]) -> Column:
    return rows_from({"column_name": name, "value": col(name)} for name in columns)


def _collect_if_small(entries: DataFrame) -> list[Row] | None:
    rows = entries.take(_MAX_INLINE_CODES + 1)
    return rows if len(rows) <= _MAX_INLINE_CODES else None


def _inline_lookup(column: str, entries: Sequence[Row]) -> Column:
    return map_values(
        column, {row.value: row.code for row in entries if row.column_name == column}
    )
