"""DuckDB SQL that computes the expected statistics of both CSV copies from the source tables."""

from tallyhouse.plans.common_sql import union_all
from tallyhouse.sources.catalog import FEATURE_TABLES, Table


def _build_publish_stats_sql(name: str, table: Table) -> str:
    string_columns = [
        column
        for column, data_type in table.columns.items()
        if data_type.simpleString() == "string"
    ]
    empty_cells_sql = " + ".join(
        f"count(*) FILTER (coalesce({column}::VARCHAR, '') = '')"
        for column in table.columns
    )
    text_chars_sql = " + ".join(
        f"coalesce(sum(length({column})), 0)" for column in string_columns
    )
    return f"""
        SELECT '{name}' AS table_name, unnest(['output', 'published']) AS target, *
        FROM (SELECT count(*) AS n_rows, {empty_cells_sql} AS n_empty_cells, ({text_chars_sql})::BIGINT AS n_text_chars FROM {name})
    """


PUBLISH_STATS = union_all(
    _build_publish_stats_sql(name, table) for name, table in FEATURE_TABLES.items()
)
