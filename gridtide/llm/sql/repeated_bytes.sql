WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT doc_id, place, digits[2 * place + 1:2 * place + 400] AS ahead
    FROM (SELECT doc_id, digits, unnest(range(strlen(digits) // 2)) AS place FROM texts)
),
windows AS (
    SELECT doc_id, place, ahead[1:2] AS byte, strlen(ahead) = 400 AND count(*) OVER (PARTITION BY ahead) > 1 AS repeated
    FROM bytes
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM windows
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
