"""Independent DuckDB SQL reference implementations, used to validate some of the corpus queries.

These queries use brute-force, all-pairs comparisons. They are written for readability and do not
scale.
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark WHERE item_id IS NOT NULL)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest(list_transform(range(len(words) - size + 1),
                  lambda n: array_to_string(words[n + 1 : n + size], ' '))) AS run
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
    FROM runs d JOIN runs i ON d.run = i.run AND i.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word
          FROM texts)
    WHERE next_word IS NOT NULL OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_ASSIGN_CENTROIDS_SQL = """
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN {codebooks} USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
"""

_UPDATE_CENTROIDS_SQL = f"""
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, min(centre)) AS centre
    FROM {{codebooks}}
    LEFT JOIN (FROM ({_ASSIGN_CENTROIDS_SQL}) JOIN components USING (vec_id, part))
        USING (part, entry, place)
    GROUP BY part, entry, place
"""

EMBEDDING_CODES = f"""
WITH kept AS (
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, n // part_length AS part, n % part_length AS place, x
    FROM (SELECT vec_id, len(embedding) // 16 AS part_length, unnest(range(len(embedding))) AS n,
                 floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
          FROM kept)
), first_books AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS centre
    FROM components
    QUALIFY entry < 64
), second_books AS MATERIALIZED ({_UPDATE_CENTROIDS_SQL.format(codebooks="first_books")}
), last_books AS MATERIALIZED ({_UPDATE_CENTROIDS_SQL.format(codebooks="second_books")}
), coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error
    FROM ({_ASSIGN_CENTROIDS_SQL.format(codebooks="last_books")})
    GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM last_books)
           AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""
