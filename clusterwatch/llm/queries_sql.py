"""DuckDB equivalents of the queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

TOP_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5"""

NEAR_DUPLICATE_COMPONENTS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i
        FROM split
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM words QUALIFY i <= greatest(n - 3, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
    ), reached(doc_id, reaches) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON reaches = one
    )
    SELECT doc_id, n_shingles, min(reaches) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
