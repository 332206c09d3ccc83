"""DuckDB reference queries for some of the ``jobs``. They are written for clarity and give the tests expected results."""

from milewatt.llm.url_filter import UNWANTED_SITES

_ALPHABET = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWER_TEXT = f"translate(coalesce(text, ''), {_ALPHABET})"
_TERMS = ", ".join(
    [f"('{term}', true, 0.0)" for term in UNWANTED_SITES.strict]
    + [f"('{term}', false, {weight})" for term, weight in UNWANTED_SITES.soft.items()]
)

URL_VERDICTS_SQL = rf"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
terms(term, is_strict, weight) AS (VALUES {_TERMS}),
parts AS (
    SELECT page_id, lower(url_decode(coalesce(url, ''))) AS address,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ALPHABET}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, rule,
       coalesce(ruled, CASE WHEN len(strict_terms) > 0 OR len(soft_terms) >= 2 AND soft_weight >= 1.5
                            THEN 'block' ELSE 'allow' END) AS verdict,
       strict_terms, soft_terms, soft_weight
FROM parts p
LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict AS ruled FROM rules r
    WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    ORDER BY length(rule) DESC LIMIT 1) ON true,
LATERAL (
    SELECT coalesce(list(term ORDER BY term) FILTER (is_strict), []) AS strict_terms,
           coalesce(list(term ORDER BY term) FILTER (NOT is_strict), []) AS soft_terms,
           coalesce(sum(weight), 0)::DOUBLE AS soft_weight
    FROM terms WHERE list_contains(regexp_extract_all(address, '\pL+'), term))
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM items WHERE len(words) > 0),
stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS listed
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
          FROM stretches JOIN windows USING (phrase, size))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
