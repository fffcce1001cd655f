"""String expressions for normalizing categories and detecting missing values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    try_element_at,
    when,
)

from tallyhouse.frames import ColumnOrName, as_column

UNKNOWN = "unknown"

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Strings treated as null in CSV fields.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip_whitespace(column: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return btrim(column, lit(WHITE_SPACE))


def clean_category(column: ColumnOrName) -> Column:
    """Normalize a category by trimming and lowercasing it, preserving nulls."""
    return lower(strip_whitespace(column))


def or_unknown(column: ColumnOrName) -> Column:
    """Fill nulls with the ``unknown`` category."""
    return coalesce(column, lit(UNKNOWN))


def null_markers(column: ColumnOrName) -> Column:
    """Replace exact matches of ``MISSING_MARKERS`` with null."""
    text = as_column(column)
    return when(~text.isin(*MISSING_MARKERS), text)


def title_case(column: ColumnOrName) -> Column:
    """Title-case each run of letters: ``auto_loan`` becomes ``Auto_Loan``.

    ``initcap`` treats only spaces as word boundaries, so a temporary space is inserted before each run.
    """
    padded = regexp_replace(column, r"(\p{L}+)", " $1")
    return regexp_replace(initcap(padded), r" (\p{L})", "$1")


def map_values(column: ColumnOrName, mapping: Mapping) -> Column:
    """Recode values using a small mapping. Unmapped values become null."""
    if not mapping:
        return lit(None)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, as_column(column))
