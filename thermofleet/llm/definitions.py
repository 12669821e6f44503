"""Reference implementations of selected corpus queries in DuckDB SQL, not designed to scale.

Each statement returns only the columns of its query that do not depend on a trained model.
"""

NEAREST_VECTORS = """
WITH quantised AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT q.vec_id AS query_id,
    row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.v, c.v) DESC, c.vec_id)
        AS rank,
    c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
FROM quantised q JOIN quantised c ON q.vec_id != c.vec_id
WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10
"""

DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.95
),
reached(vec_id, reachable) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, other FROM reached JOIN links ON links.vec_id = reachable
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(reachable) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""

UNIGRAM_SCORES = r"""
WITH RECURSIVE checksums(doc_id, bits, crc) AS (
    -- CRC-32 of the id's digits, one bit at a time.
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, bits + 1, xor(
        crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::TEXT)[bits // 8 + 1]) >> (bits % 8)) & 1)
    )
    FROM checksums WHERE bits < 8 * length(doc_id::TEXT)
),
tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) || ['']) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE bits = 8 * length(doc_id::TEXT)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

URL_RULES = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
        ('com', '/de/')
),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""
