WITH compared AS (
    SELECT *, value <> lag(value) OVER (PARTITION BY region, time, field ORDER BY fetched_at, reading_id) AS changed
    FROM {{usable_readings}}
)
SELECT region, time, field,
       arg_min(value, (fetched_at, reading_id)) AS first_value, arg_max(value, (fetched_at, reading_id)) AS last_value,
       count(*) AS n_readings, count(*) FILTER (changed) AS n_changes,
       max(fetched_at) FILTER (changed) AS last_changed_at
FROM compared
GROUP BY region, time, field
HAVING n_changes > 0
