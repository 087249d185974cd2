WITH requests AS (
    SELECT * FROM {{backfill_days}} AS days, feed_catalog
    WHERE date >= (SELECT min(date) FROM feed_responses WHERE region = days.region)
)
SELECT region, date, feed,
       CASE WHEN count(outcome) = 0 THEN 'never_requested'
            WHEN NOT bool_or(outcome = 'ok') THEN 'failed'
            WHEN bool_and(fetched_at < date + INTERVAL 1 DAY) FILTER (outcome = 'ok') THEN 'unfinished'
       END AS reason,
       chart_type, areas, strftime(date, '%d-%b-%Y') AS day_label, count(outcome) AS n_attempts,
       arg_max(outcome, (fetched_at, response_id)) AS last_outcome
FROM requests LEFT JOIN {{judged_responses}} USING (region, date, feed)
GROUP BY region, date, feed, chart_type, areas
HAVING reason IS NOT NULL
