"""DuckDB SQL reference implementations of some reports in `queries`, for test-sized data."""

BENCHMARK_OVERLAP = r"""
    WITH worded AS (
        SELECT * EXCLUDE (text), regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME
              SELECT coalesce(item_id::VARCHAR, '') AS item, text FROM benchmark)),
    places AS (SELECT *, generate_subscripts(words, 1) AS place FROM worded),
    windows AS (
        SELECT item, least(len(words), 10) AS width, words[place : place + width - 1] AS phrase
        FROM places WHERE item IS NOT NULL AND place + width - 1 <= len(words)),
    phrases AS (
        SELECT doc_id, place, width, words[place : place + width - 1] AS phrase
        FROM places, (SELECT DISTINCT width FROM windows) WHERE item IS NULL),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
        FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word
              FROM phrases JOIN windows USING (width, phrase))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
           coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM worded LEFT JOIN hits USING (doc_id) WHERE item IS NULL"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5"""
