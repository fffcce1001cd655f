"""DuckDB SQL equivalent of the cleaning job's summary."""

from tallyhouse.plans.common_sql import normalize_string, deduplicate_by_key, union_all

_HAS_CUSTOMER = "customer_id IN (SELECT customer_id FROM bank_customers)"
_HAS_BUSINESS = "business_id IN (SELECT business_id FROM businesses)"
_DISTINCT = "(SELECT DISTINCT * FROM known)"
_DEDUPLICATED_TRANSACTIONS = f"""(
    SELECT * FROM known WHERE is_fraud IS NOT NULL
    UNION ALL {deduplicate_by_key("known", "transaction_id", "is_fraud IS NULL")}
)"""


def _build_cleaning_summary_sql(
    table: str,
    category_columns: list[str],
    parent_filter: str = "true",
    kept: str = "known",
) -> str:
    edit_count_sql = " + ".join(
        [
            "0",
            *(
                f"count(*) FILTER ({normalize_string(name)} <> {name})"
                for name in category_columns
            ),
        ]
    )
    return f"""
        WITH known AS (SELECT * FROM {table} WHERE {parent_filter})
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_in,
               (SELECT count(*) FROM {table}) - (SELECT count(*) FROM known) AS n_orphans,
               (SELECT count(*) FROM known) - count(*) AS n_repeats, count(*) AS n_out, ({edit_count_sql})::BIGINT AS n_edited
        FROM {kept}
    """


CLEANING_SUMMARY = union_all(
    [
        _build_cleaning_summary_sql("bank_customers", ["state"], kept=_DISTINCT),
        _build_cleaning_summary_sql(
            "products", ["product_type", "status"], _HAS_CUSTOMER
        ),
        _build_cleaning_summary_sql(
            "digital_activity", ["preferred_channel"], _HAS_CUSTOMER, _DISTINCT
        ),
        _build_cleaning_summary_sql(
            "merchants", ["merchant_category", "is_international"]
        ),
        _build_cleaning_summary_sql(
            "card_transactions",
            ["is_online", "card_present"],
            kept=_DEDUPLICATED_TRANSACTIONS,
        ),
        _build_cleaning_summary_sql(
            "businesses", ["industry", "state"], kept=_DISTINCT
        ),
        _build_cleaning_summary_sql("financials", [], _HAS_BUSINESS, _DISTINCT),
        _build_cleaning_summary_sql("business_loans", ["loan_type"], _HAS_BUSINESS),
        _build_cleaning_summary_sql(
            "loans", ["loan_type"], kept=deduplicate_by_key("known", "loan_id")
        ),
        _build_cleaning_summary_sql(
            "payment_history", [], "loan_id IN (SELECT loan_id FROM loans)", _DISTINCT
        ),
    ]
)
