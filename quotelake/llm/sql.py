"""Brute-force DuckDB reference queries for the results that can be expressed in SQL."""

QUANTISED_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT q.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY q.vec_id
           ORDER BY list_dot_product(q.vector, c.vector) DESC, c.vec_id)::INTEGER AS rank,
       c.vec_id,
       list_dot_product(q.vector, c.vector)::BIGINT AS score
FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 20
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed
        QUALIFY place = 0 OR place + 5 <= n),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY ALL),
    meetings AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL),
    links AS (
        SELECT one, other
        FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
