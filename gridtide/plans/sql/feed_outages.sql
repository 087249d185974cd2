WITH numbered AS (
    SELECT *, count(*) FILTER (outcome = 'ok') OVER in_order AS n_successes, lead(fetched_at) OVER in_order AS next_at
    FROM {{judged_responses}}
    WINDOW in_order AS (PARTITION BY region, feed ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, region, feed,
       first(outcome ORDER BY fetched_at, response_id) AS first_outcome, min(fetched_at) AS started_at,
       last(next_at ORDER BY fetched_at, response_id) AS recovered_at,
       count(*) AS n_failures, count(DISTINCT date) AS n_dates
FROM numbered
WHERE outcome <> 'ok'
GROUP BY region, feed, n_successes
