-- Every response with its outcome and, if it is usable, its number of records.
WITH counts AS (
    SELECT response_id, count(*) AS n_records, count(time_text) AS n_given, count(time) AS n_read
    FROM {{response_records}}
    GROUP BY response_id
), documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM feed_responses
)
SELECT response_id, region, date, feed, fetched_at,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'bad_status'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, '$.Rows') IS DISTINCT FROM 'ARRAY' THEN 'no_rows'
            WHEN n_records IS NULL THEN 'empty_rows'
            WHEN n_given = 0 THEN 'no_time'
            WHEN n_read < n_given THEN 'bad_time'
            ELSE 'ok'
       END AS outcome,
       if(outcome = 'ok', n_records, 0) AS n_rows
FROM documents LEFT JOIN counts USING (response_id)
