"""Reference DuckDB SQL that the tests use to compute the expected results of selected queries."""

SIMILAR_DOCUMENT_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 1) + 1), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n + b.n - common)
), reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, n AS n_shingles, min(found) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT
    AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

# When no site rule matches, the verdict assumes the URL is already in canonical form.
URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), rules(verdict, site, folder) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), ruled AS (
    SELECT page_id, host, path, arg_max(site || folder, len(site || folder)) AS rule,
        arg_max(verdict, len(site || folder)) AS verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    GROUP BY ALL
), matched AS (
    SELECT *, CASE
        WHEN rule IS NOT NULL THEN NULL
        WHEN host LIKE '%casino%' THEN '*casino**'
        WHEN host LIKE '%-bets.%' THEN '*-bets.**'
        WHEN host LIKE '%-pills.%' THEN '*-pills.**'
        WHEN '.' || host LIKE '%.ads-%' THEN '*.ads-**'
        WHEN '.' || host LIKE '%.ads.%' THEN '*.ads.**'
        WHEN path[-4:] IN ('.apk', '.exe', '.msi') THEN '*/**' || path[-4:]
    END AS pattern
    FROM ruled
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM matched
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS latest
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < latest AS is_revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, latest, NULL) AS refers_to
FROM judged
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), occurrences AS (
    SELECT lang, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM split, range(1, 5) AS sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, l.f AS l, r.f AS r,
        (2000000 * a::HUGEINT // (l.f + r.f))::BIGINT AS score
    FROM cuts c
    JOIN counts l ON l.lang = c.lang AND l.words = c.words[:k]
    JOIN counts r ON r.lang = c.lang AND r.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), whole AS (
    SELECT * FROM scored s WHERE NOT EXISTS (
        FROM scored o WHERE o.lang = s.lang AND o.phrase <> s.phrase AND 100 * o.a >= 80 * s.a
            AND contains(' ' || o.phrase || ' ', ' ' || s.phrase || ' '))
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM whole JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
