"""Unoptimized DuckDB reference queries that define the expected output of the exact corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(list) AS n, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS list FROM documents)
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four AS shingle FROM words
    WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY one, other, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, 'ok' AS status
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           max(page_id) OVER (PARTITION BY payload) AS highest,
           if(payload_bytes >= 1000, nullif(highest, page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

BENCHMARK_HITS_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM texts),
onward AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM words
),
windows AS (
    SELECT item_id, list[first:first + 12] AS phrase
    FROM (
        SELECT item_id, list, unnest(range(1, greatest(len(list) - 11, 2))) AS first
        FROM (SELECT item_id, {_ALPHANUMERIC_TOKENS_SQL} AS list FROM benchmark)
    )
),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item,
           unnest(range(place, place + len(phrase))) AS hit
    FROM (FROM onward, (SELECT DISTINCT len(phrase) AS width FROM windows))
    JOIN windows ON ahead[1:width] = phrase
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(list) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAREST_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

BOILERPLATE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT *, trim(line, E' \t\r') AS content
    FROM (
        SELECT doc_id, source, unnest(list) AS line, generate_subscripts(list, 1) AS place
        FROM (SELECT *, string_split(text, E'\n') AS list FROM documents WHERE text <> '')
    )
),
judged AS (
    SELECT doc_id, line, place,
           content <> '' AND count(DISTINCT nullif(source, '')) OVER (PARTITION BY content) >= 5
               AS cut
    FROM lines
)
SELECT doc_id,
       coalesce(string_agg(line, E'\n' ORDER BY place) FILTER (NOT cut), left(min(text), 0))
           AS text,
       count(line) AS n_lines, count(*) FILTER (cut) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
