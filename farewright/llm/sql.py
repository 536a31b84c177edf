"""Brute-force DuckDB SQL versions of the vector queries, used as reference results in tests."""

_FINITE_VECTORS = """(
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))"""

NEAREST_EMBEDDINGS = f"""
WITH fixed AS (SELECT vec_id, [floor(256 * x) FOR x IN vector] AS vector FROM {_FINITE_VECTORS}),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM fixed AS q JOIN fixed AS c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE directed AS (FROM {_FINITE_VECTORS} WHERE len([x FOR x IN vector IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM directed AS a JOIN directed AS b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION SELECT other, root FROM reached JOIN links USING (vec_id) WHERE root < other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(root) AS component_id, vec_id = min(root) AS kept
FROM reached GROUP BY vec_id
"""
