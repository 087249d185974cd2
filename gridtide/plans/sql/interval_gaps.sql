WITH pairs AS (
    SELECT region, metric, lag(time) OVER (PARTITION BY region, metric ORDER BY time) AS last_seen, time AS next_seen
    FROM {{series_values}}
)
SELECT *, len(list_filter(range(date_trunc('hour', last_seen), next_seen, INTERVAL 15 MINUTE),
                          lambda tick: tick > last_seen)) AS n_missing
FROM pairs
WHERE next_seen > last_seen + INTERVAL 15 MINUTE
