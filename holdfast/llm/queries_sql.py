"""Brute-force DuckDB reference queries for the expected results of ``llm.queries``. Only suitable for small tables."""

# Transitive closure of the graph defined by ``nodes(id)`` and ``links(a, b)``. Each node also reaches itself.
_REACHABILITY_CTE = """reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT reached.id, links.b FROM reached JOIN links ON reached.other = links.a)"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n_words FROM words)
    QUALIFY place <= greatest(n_words - 4, 1)),
nodes AS (SELECT doc_id AS id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)),
{_REACHABILITY_CTE}
SELECT id AS doc_id, n AS n_shingles, min(other) AS component_id, min(other) = id AS kept
FROM nodes JOIN reached USING (id) GROUP BY id, n"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS w FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(w), 10) AS n,
           unnest([w[i : i + 9] FOR i IN generate_series(1, greatest(len(w) - 9, 1))]) AS passage
    FROM (SELECT item_id, {_WORDS} AS w FROM benchmark) WHERE len(w) > 0),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts)),
passages AS (
    SELECT doc_id, place, ten[1 : n] AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM ahead)),
hits AS (SELECT doc_id, item, unnest(range(place, place + n)) AS hit FROM passages JOIN windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
    WHERE a <> b AND CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.98 END),
{_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
       min(other) AS component_id, min(other) = id AS kept
FROM reached GROUP BY id"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || sha1(payload)[i // 8 * 10 + 1 : i // 8 * 10 + 10])::BIGINT >> (35 - i % 8 * 5) & 31)]
           FOR i IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
      FROM pages)"""
