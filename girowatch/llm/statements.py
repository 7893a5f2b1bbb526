"""Independent DuckDB SQL reference implementations of selected corpus queries, used by tests to verify results.

They evaluate the definitions by brute force, window by window, so they are only suitable for small tables.
"""

BENCHMARK_CONTAMINATION_SQL = r"""
    WITH texts AS (
        SELECT *, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
    ), windows AS (
        SELECT item_id, least(len(words), 13) AS width,
               unnest([words[place:place + least(len(words), 13) - 1]
                       FOR place IN range(1, greatest(len(words) - 11, 2))]) AS run
        FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
    ), runs AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
               unnest([words[place:place + width - 1] FOR place IN range(1, len(words) - width + 2)]) AS run
        FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
    ), hits AS (
        SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
              FROM runs JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
           sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[place], words[place + 1])
                                        FOR place IN range(1, greatest(len(words), 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT src, dst
        FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
        WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM (SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.components, v.components)::BIGINT AS score
          FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
    QUALIFY rank <= 5
"""

REPEATS_REMOVED_SQL = r"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
        FROM words
    ), repeats AS (
        SELECT doc_id, word, place, place + 49 <= size AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat
        FROM windows
    ), judged AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
        FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
