"""Fragments shared by the DuckDB statements that the tests compare the queries with."""

from collections.abc import Iterable

from tallyhouse.functions.text import MISSING_MARKERS

_WHITESPACE_PATTERN = r"[\s\v\p{Z}\x{85}]"
MISSING_MARKERS_SQL = "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")"


def format_each(template: str, names: Iterable[str]) -> str:
    """The template filled with each name, separated by commas."""
    return ", ".join(template.replace("$", name) for name in names)


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def finite(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def finite_or_zero(value: str) -> str:
    return f"coalesce({finite(value)}, 0)"


def normalize_string(text: str) -> str:
    return rf"lower(regexp_replace({text}, '\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z', '', 'g'))"


def normalize_category(text: str) -> str:
    return f"coalesce({normalize_string(text)}, 'unknown')"


def code(text: str) -> str:
    return f"(dense_rank() OVER (ORDER BY {normalize_category(text)}) - 1)::INT"


def parse_number(text: str) -> str:
    is_decimal = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"(CASE WHEN {is_decimal} THEN {finite(f'try_cast({text} AS DOUBLE)')} END)"


def round_to_cents(value: str) -> str:
    return f"(round_even(({value}) * 100, 0) / 100)"


def round_to_four_places(value: str) -> str:
    """Halves go to even; the inner rounding undoes the error of scaling a fraction."""
    return f"(round_even(round(({value}) * 10000, 8), 0) / 10000)"


def deduplicate_by_key(table: str, key: str, where: str = "true") -> str:
    return f"(SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_no) = 1)"


def percentile(values: str, pct: str | int) -> str:
    """A scalar subquery: the interpolated percentile of column ``x`` of the relation ``values``."""
    return f"""(
        SELECT xs[k + 1] + (xs[least(k + 2, len(xs))] - xs[k + 1]) * rest / 100
        FROM (SELECT list(x ORDER BY x) AS xs FROM {values} WHERE isfinite(x)),
             LATERAL (SELECT (len(xs) - 1) * {pct} // 100 AS k, (len(xs) - 1) * {pct} % 100 AS rest)
    )"""


TRANSACTIONS = deduplicate_by_key("card_transactions", "transaction_id")
LOANS = deduplicate_by_key("loans", "loan_id")
CUSTOMERS = "(SELECT DISTINCT * FROM bank_customers)"
MERCHANTS = "(SELECT DISTINCT * FROM merchants)"
FINANCIALS = "(SELECT DISTINCT * FROM financials)"
PAYMENTS = "(SELECT DISTINCT * FROM payment_history)"
