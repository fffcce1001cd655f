"""Injecting realistic data quality faults into a clean table, to test the code that must handle them.

The key of ``draws`` must be unique. Each operator uses its own random streams, so all can share
one ``Draws`` and still sample rows independently.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    lower,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    upper,
    when,
)

from tallyhouse.frames import rows_from, union_all
from tallyhouse.functions.draws import Draws
from tallyhouse.functions.identifiers import ID_SPACE, permuted_id
from tallyhouse.functions.numbers import as_flag
from tallyhouse.functions.text import title_case
from tallyhouse.operators.outliers import deviation_bounds
from tallyhouse.operators.random_order import (
    exact_sample_predicates,
    assign_random_row_numbers,
    shuffle_rows,
)
from tallyhouse.sources.scratch import materialize

ORPHAN_PREFIX = "ORPHAN-"
_OUTLIER_DEVIATIONS = 10


@dataclass(frozen=True)
class Damage:
    """The faults to inject into one table, and their rates. See the operators for what each rate means."""

    null_rate: float = 0.0
    spared: Sequence[str] = ()
    case_columns: Sequence[str] = ()
    case_rate: float = 0.10
    padded_columns: Sequence[str] = ()
    padding_rate: float = 0.05
    outlier_columns: Sequence[str] = ()
    outlier_rate: float = 0.005
    duplicate_rate: float = 0.01
    orphan_rate: float = 0.0


def inject_nulls(
    df: DataFrame, draws: Draws, rate: float, spared: Sequence[str] = ()
) -> DataFrame:
    """Set cells to null as if ``rate`` times the row count were sampled, with replacement, across columns.

    The rate is thus per table, not per column. Key columns and ``spared`` columns are excluded.
    """
    columns = [name for name in df.columns if name not in (*spared, *draws.key_columns)]
    cell_rate = -math.expm1(-rate / max(len(columns), 1))
    return df.withColumns(
        {
            name: when(~draws["null"][name].chance(cell_rate), col(name))
            for name in columns
        }
    )


def inject_one_null_per_row(
    df: DataFrame,
    draws: Draws,
    fraction: float,
    columns: Sequence[str],
    marker: str = "blanked",
) -> DataFrame:
    """Set one of ``columns`` to null in an exact fraction of rows, recording its name in the ``marker`` column."""
    [is_sampled] = exact_sample_predicates(
        df, draws["blank row"], lambda n_rows: [round(n_rows * _to_fraction(fraction))]
    )
    marked_df = df.withColumn(
        marker, when(is_sampled, draws["blank column"].choice(columns))
    )
    return marked_df.withColumns(
        {name: when(~col(marker).eqNullSafe(name), col(name)) for name in columns}
    )


def vary_case(
    df: DataFrame, draws: Draws, columns: Sequence[str], rate: float = 0.10
) -> DataFrame:
    """Apply one of five edits to a fraction of values: upper, lower or title case, or a leading or trailing space."""
    space, replacements = lit(" "), {}
    for name in columns:
        edits = [
            upper(name),
            lower(name),
            title_case(name),
            concat(space, name),
            concat(name, space),
        ]
        edit = draws["case edit"][name].choice(edits, weights=[1] * len(edits))
        replacements[name] = when(draws["case"][name].chance(rate), edit).otherwise(
            col(name)
        )
    return df.withColumns(replacements)


def pad_whitespace(
    df: DataFrame, draws: Draws, columns: Sequence[str], rate: float = 0.05
) -> DataFrame:
    """Add a leading and a trailing space to a fraction of values."""
    space = lit(" ")
    return df.withColumns(
        {
            name: when(
                draws["pad"][name].chance(rate), concat(space, name, space)
            ).otherwise(col(name))
            for name in columns
        }
    )


def inject_outliers(
    df: DataFrame, draws: Draws, columns: Sequence[str], rate: float = 0.005
) -> DataFrame:
    """Replace a fraction of values with the column's mean plus or minus ten sample standard deviations.

    ``<column>_sign`` is -1 or 1 for injected outliers, else 0. Columns with fewer than two finite values are unchanged.
    """
    if not columns:
        return df
    signs, replacements = {}, {}
    for name, bounds in deviation_bounds(df, columns, _OUTLIER_DEVIATIONS).items():
        is_sampled = draws["outlier"][name].chance(0 if bounds.low is None else rate)
        signs[f"{name}_sign"] = when(
            is_sampled, draws["outlier side"][name].choice([-1, 1])
        ).otherwise(0)
        sign = col(f"{name}_sign")
        replacements[name] = (
            when(sign < 0, bounds.low).when(sign > 0, bounds.high).otherwise(col(name))
        )
    return df.withColumns(signs).withColumns(replacements)


def inject_duplicates(df: DataFrame, draws: Draws, rate: float = 0.01) -> DataFrame:
    """Add exactly ``floor(rate * row count)`` duplicate rows, sampled with replacement.

    Originals have ``copy_no`` 0. Sampling runs on row indices alone, to count how many rows are
    selected once, twice and so on. Those counts are then assigned to the first rows in random order,
    which gives the same distribution without numbering or shuffling the table.
    """
    return df.withColumn("copy_no", _generate_copy_numbers(df, draws, rate)[0])


def inject_orphan_keys(
    df: DataFrame, draws: Draws, parent_ids: Mapping[str, DataFrame], rate: float
) -> DataFrame:
    """Replace a fraction of each foreign key's values with new ids found in neither that column nor its parent.

    ``parent_ids`` maps each foreign key column to a single-column DataFrame of the parent's ids.
    Only the few sampled rows are numbered and joined; the rest pass through unchanged.
    """
    predicates = {column: draws["orphan"][column].chance(rate) for column in parent_ids}
    is_sampled = array_contains(array(*predicates.values()), True)
    sampled_df, n_sampled = assign_random_row_numbers(
        df.where(is_sampled), draws["orphan order"], "_position"
    )
    sampled_df = materialize(sampled_df)

    cells = sampled_df.select(
        "_position",
        rows_from(
            {"_key": column, "_is_hit": predicate}
            for column, predicate in predicates.items()
        ),
    )
    foreign_keys = df.select(
        rows_from({"_key": column, "_id": col(column)} for column in parent_ids)
    )
    id_dfs = [
        foreign_keys,
        *(
            parent.toDF("_id").withColumn("_key", lit(column))
            for column, parent in parent_ids.items()
        ),
    ]
    existing_ids = union_all(id_dfs).where(col("_id").startswith(ORPHAN_PREFIX))
    draws_by_key = {column: draws["id"][column] for column in parent_ids}
    new_ids = _generate_unused_ids(
        cells.where("_is_hit").drop("_is_hit"), n_sampled, existing_ids, draws_by_key
    )
    ids_by_row = new_ids.groupBy("_position").agg(
        map_from_entries(collect_list(struct("_key", "_id"))).alias("_ids")
    )
    replacements = {
        column: coalesce(try_element_at("_ids", lit(column)), column)
        for column in parent_ids
    }
    orphans = sampled_df.join(ids_by_row, "_position").withColumns(replacements)
    return df.where(~is_sampled).unionByName(orphans.select(*df.columns))


def make_messy(
    df: DataFrame,
    draws: Draws,
    damage: Damage,
    parent_ids: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Inject all configured faults and return the rows in random order, with the original columns.

    The order is nulls, case, padding, outliers, duplicates, orphans. Orphans come last so that two
    copies of a row can differ, as they do in real extracts. Faults must not target the key columns;
    if the table has no suitable key, use a row fingerprint.
    """
    dirty_df = inject_nulls(df, draws, damage.null_rate, damage.spared)
    dirty_df = vary_case(dirty_df, draws, damage.case_columns, damage.case_rate)
    dirty_df = pad_whitespace(
        dirty_df, draws, damage.padded_columns, damage.padding_rate
    )
    dirty_df = inject_outliers(
        dirty_df, draws, damage.outlier_columns, damage.outlier_rate
    )
    copy_no, n_rows = _generate_copy_numbers(df, draws, damage.duplicate_rate)
    dirty_df = dirty_df.select(*df.columns).withColumn("copy_no", copy_no)
    draws = draws.per("copy_no")
    if parent_ids and damage.orphan_rate:
        dirty_df = inject_orphan_keys(dirty_df, draws, parent_ids, damage.orphan_rate)
    return shuffle_rows(dirty_df, draws["order"], n_rows).select(*df.columns)


def _to_fraction(rate: float) -> Fraction:
    """Convert a rate to the exact fraction of its decimal form, to avoid floating-point errors in row counts."""
    return Fraction(str(rate))


def _generate_copy_numbers(
    df: DataFrame, draws: Draws, rate: float
) -> tuple[Column, int]:
    """Return an ``explode`` expression for ``copy_no``, and the input row count obtained during sampling."""
    row_counts = []

    def compute_sample_sizes(n_rows: int) -> list[int]:
        row_counts.append(n_rows)
        row_index = Draws("id", draws.seed, draws.stream)["copied row"].index(n_rows)
        copy_counts = (
            df.sparkSession.range(int(n_rows * _to_fraction(rate)))
            .groupBy(row_index)
            .agg(count("*").alias("times"))
        )
        histogram = dict(copy_counts.groupBy("times").count().collect())
        return [
            sum(n for copies, n in histogram.items() if copies > threshold)
            for threshold in range(max(histogram, default=0))
        ]

    n_copies = sum(
        map(as_flag, exact_sample_predicates(df, draws["copy"], compute_sample_sizes)),
        lit(0),
    )
    return explode(sequence(lit(0), n_copies)), row_counts[-1]


def _generate_unused_ids(
    pending_df: DataFrame,
    block_size: int,
    existing_ids: DataFrame,
    draws_by_key: Mapping[str, Draws],
) -> DataFrame:
    """Generate an ``_id`` not yet used in column ``_key`` for each row; ``_position`` runs from 1 to ``block_size``.

    Rows whose id collides with an existing one are retried with the next block of ordinals. Blocks don't
    overlap, so the ids stay distinct, and the first block is almost always enough.
    """
    join_keys, resolved_dfs = ["_key", "_id"], []
    for offset in range(0, ID_SPACE - block_size + 1, max(block_size, 1)):
        ordinal = col("_position") + (offset - 1)
        ids = [
            when(col("_key") == key, permuted_id(ordinal, ORPHAN_PREFIX, draws))
            for key, draws in draws_by_key.items()
        ]
        candidates = pending_df.withColumn("_id", coalesce(*ids))
        collisions = candidates.join(existing_ids.distinct(), join_keys, "left_semi")
        if collisions.isEmpty():
            return union_all([*resolved_dfs, candidates])
        resolved_dfs.append(
            candidates.join(existing_ids.distinct(), join_keys, "left_anti")
        )
        pending_df = materialize(collisions.select("_position", "_key"))
    raise ValueError("There are not enough unused ids left to plant orphans.")
