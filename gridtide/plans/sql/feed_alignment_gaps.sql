WITH present AS (
    SELECT DISTINCT region, date, time, feed, true AS is_present
    FROM {{usable_readings}}
    WHERE feed IN ('co2', 'demand', 'generation', 'interconnection')
)
SELECT region, date, time,
       string_agg(feed, ',' ORDER BY feed) FILTER (is_present) AS present_feeds,
       string_agg(feed, ',' ORDER BY feed) FILTER (is_present IS NULL) AS missing_feeds
FROM (SELECT DISTINCT region, date, time FROM present)
JOIN (SELECT DISTINCT region, date, feed FROM present) USING (region, date)
LEFT JOIN present USING (region, date, time, feed)
GROUP BY region, date, time
HAVING missing_feeds IS NOT NULL
