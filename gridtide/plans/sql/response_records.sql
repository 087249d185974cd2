-- Every element of Rows in every response with status 200, usable or not.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM feed_responses WHERE status = 200
), elements AS (
    SELECT response_id, region, date, feed,
           unnest(json_extract(document, '$.Rows[*]')) AS element,
           generate_subscripts(json_extract(document, '$.Rows[*]'), 1) - 1 AS seq
    FROM documents
), texts AS (
    SELECT *, element ->> '$.EffectiveTime' AS time_text, element ->> '$.Value' AS value_text FROM elements
)
SELECT response_id, seq, region, date, feed, time_text,
       CASE WHEN regexp_full_match(time_text, '(\d\d-[A-Za-z]{3}-\d{4} |\d{4}-\d\d-\d\d[ T])\d\d:\d\d:\d\d')
            THEN try_strptime(time_text, ['%d-%b-%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])
       END AS time,
       element ->> '$.FieldName' AS field,
       CASE WHEN regexp_full_match(value_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(value_text AS DOUBLE))
            THEN try_cast(value_text AS DOUBLE)
       END AS value
FROM texts
