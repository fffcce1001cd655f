"""String normalization, missing-value handling and deduplication."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from tallyhouse.frames import ColumnOrName, Names, as_names
from tallyhouse.functions.numbers import finite_or_null, finite_or_default
from tallyhouse.functions.text import clean_category


def normalize_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim and lowercase categorical columns, preserving nulls."""
    return df.withColumns({name: clean_category(name) for name in columns})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all floating-point columns."""
    return df.withColumns({name: finite_or_null(name) for name in floating_columns(df)})


def sanitize_features(
    df: DataFrame, columns: Sequence[str], fill: int = 0
) -> DataFrame:
    """Replace null, NaN and infinity in numeric features with ``fill``, since estimators reject them."""
    float_cols = [name for name in floating_columns(df) if name in columns]
    other_cols = [name for name in columns if name not in float_cols]
    return df.withColumns(
        {name: finite_or_default(name, float(fill)) for name in float_cols}
    ).fillna(fill, other_cols)


def floating_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def first_per_key(
    df: DataFrame,
    key: Names,
    order_by: ColumnOrName,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order_by``.

    Returns the key and ``columns`` (by default all others). All values come from that one row, including
    nulls. Partial aggregation means each task shuffles at most one row per key, however often the key repeats.
    """
    keys = as_names(key)
    value_cols = [
        name
        for name in (df.columns if columns is None else columns)
        if name not in keys
    ]
    if not value_cols:
        return df.select(*keys).distinct()
    first = min_by(struct(*value_cols), order_by).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, "_first.*")
