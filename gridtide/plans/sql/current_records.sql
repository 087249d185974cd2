-- The records of the newest usable response to each request.
SELECT *
FROM {{response_records}} LEFT JOIN {{field_metrics}} USING (feed, field)
WHERE response_id IN (SELECT response_id FROM {{response_validation}} WHERE is_current)
