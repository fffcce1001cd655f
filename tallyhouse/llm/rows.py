"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    nullif,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from tallyhouse.frames import ColumnOrName, alias_columns, quote_identifier
from tallyhouse.sources.scratch import materialize

_SAMPLE_RESOLUTION = 1 << 48


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(quote_identifier(name))


def sanitized_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(named(name)), lit(""))


def text_digest(name: str) -> Column:
    """Return the 16-byte MD5 digest of the sanitized text."""
    return unhex(md5(sanitized_text(name)))


def document_key(doc_id: Column, text_hash: Column, **tiebreakers: Column) -> Column:
    """Build a composite key that identifies a document even if its id is null or duplicated.

    Keys sort by id (nulls last), then by any ``tiebreakers``.

    The fields are declared nullable to match the schema of a stored table. Otherwise, joining to one
    would cast the key and reshuffle rows that are already partitioned by it.
    """
    fields = {
        "no_id": doc_id.isNull(),
        "id": doc_id,
        **tiebreakers,
        "text_hash": text_hash,
    }
    return struct(
        *[nullif(value, lit(None)).alias(name) for name, value in fields.items()]
    )


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_columns``, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *alias_columns(temp_columns))


def unwrap_rows(df: DataFrame, results: Mapping[str, ColumnOrName]) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, overwriting any columns with the same name."""
    # Compute the results in a separate projection. Alongside the unwrapped columns, a lambda that
    # references a temporary column would resolve to the input column of the same name instead.
    computed = df.select("row", *alias_columns(results))
    name_map = {name.lower(): name for name in results}
    columns = {
        name_map.get(name.lower(), name): col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    return computed.select(*alias_columns(columns | {name: name for name in results}))


def materialize_with_row_ids(
    df: DataFrame, name: str, replaces: Iterable[DataFrame] = ()
) -> DataFrame:
    """Materialize a DataFrame with a unique id per row, so even duplicate rows can be distinguished.

    The ids are persisted before any downstream use, so task retries can't reassign them.
    """
    return materialize(df.withColumn(name, monotonically_increasing_id()), replaces)


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, selected and ordered deterministically by a hash of their values."""
    row_hash = pmod(xxhash64(lit(seed), *df.columns), lit(_SAMPLE_RESOLUTION))
    fraction = min(1.0, 2 * (max_rows + 16) / max(df.count(), 1))
    return (
        df.where(row_hash < fraction * _SAMPLE_RESOLUTION)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
