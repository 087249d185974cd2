WITH days AS (
    SELECT region, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM feed_responses
    GROUP BY region
), requests AS (
    SELECT region, date, feed FROM days, feed_catalog
)
SELECT region, date, feed, count(outcome) AS n_attempts, count(*) FILTER (outcome <> 'ok') AS n_failed,
       coalesce(arg_max(n_rows, (fetched_at, response_id)) FILTER (outcome = 'ok'), 0) AS n_rows
FROM requests LEFT JOIN {{judged_responses}} USING (region, date, feed)
GROUP BY region, date, feed
