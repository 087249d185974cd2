SELECT response_id, region, date, feed, outcome, n_rows,
       outcome = 'ok' AND row_number() OVER newest_first = 1 AS is_current
FROM {{judged_responses}}
WINDOW newest_first AS (PARTITION BY region, date, feed, outcome ORDER BY fetched_at DESC, response_id DESC)
