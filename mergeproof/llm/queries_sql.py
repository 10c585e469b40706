"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        CAST(list_inner_product(asking.vector, other.vector) AS BIGINT) AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""

URL_VERDICTS_SQL = r"""
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_replace(regexp_replace(host, '^.*@', ''), '\.?(:\d*)?$', '') AS name
    FROM pages
), blocked AS (
    SELECT DISTINCT name FROM addresses
    WHERE regexp_matches(
        name, '(^|[^a-z])(ads|adult|bets|betting|casino|pills|porn|spam|xxx)($|[^a-z])')
), matched AS (
    SELECT page_id, host, path,
        (SELECT arg_max({'rule': r.host || r.path, 'verdict': verdict}, length(r.host || r.path))
         FROM rules r
         WHERE ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)) AS best,
        (SELECT arg_max(b.name, length(b.name)) FROM blocked b
         WHERE ends_with('.' || a.name, '.' || b.name)) AS blocked_domain
    FROM addresses a
)
SELECT page_id, host, path, best.rule AS rule,
    coalesce(best.verdict, IF(blocked_domain IS NULL, 'allow', 'block')) AS verdict, blocked_domain
FROM matched
"""

SHARED_LINES_SQL = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
        AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed
    WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""
