"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_NEIGHBOURS = """
WITH scaled AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM scaled WHERE vec_id % 50 = 0) AS asked
    JOIN scaled AS other ON other.vec_id <> asked.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
