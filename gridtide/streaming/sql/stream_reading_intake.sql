WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN time IS NULL THEN 'no_time' WHEN field IS NULL THEN 'no_field'
                WHEN isfinite(value) THEN 'stored' ELSE 'no_value' END AS fate
    FROM feed_readings
)
SELECT region, date, feed, count(*) FILTER (fate = 'stored') AS n_stored,
       count(*) FILTER (fate = 'stored' AND fetched_at > time + INTERVAL 48 HOUR) AS n_late,
       count(*) FILTER (fate = 'no_time') AS n_no_time, count(*) FILTER (fate = 'no_field') AS n_no_field,
       count(*) FILTER (fate = 'no_value') AS n_no_value
FROM judged
GROUP BY region, date, feed
