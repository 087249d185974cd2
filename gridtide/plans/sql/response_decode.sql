SELECT response_id, seq, region, date, feed, time, field, metric, value
FROM {{response_records}} LEFT JOIN {{field_metrics}} USING (feed, field)
WHERE response_id IN (SELECT response_id FROM {{judged_responses}} WHERE outcome = 'ok')
