WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS shared
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT pairs.doc_id, partner
    FROM pairs JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = target
)
SELECT doc_id, n_shingles, (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
