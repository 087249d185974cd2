WITH promised AS (
    SELECT region, date, feed, unnest(field_names) AS field
    FROM (SELECT DISTINCT region, date, feed FROM feed_readings) JOIN feed_catalog USING (feed)
), findings AS (
    SELECT region, date, feed, field, 'absent' AS kind
    FROM promised ANTI JOIN {{usable_readings}} USING (region, date, feed, field)
    UNION ALL
    SELECT region, date, feed, field, 'unexpected'
    FROM feed_readings JOIN feed_catalog USING (feed)
    WHERE NOT list_contains(field_names, field)
)
SELECT region, feed, field, kind, count(DISTINCT date) AS n_dates, min(date) AS first_date, max(date) AS last_date
FROM findings
WHERE field IS NOT NULL
GROUP BY region, feed, field, kind
