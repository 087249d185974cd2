WITH first_target AS (
    SELECT region, time, field, arg_max(value, (fetched_at, reading_id)) AS first_value
    FROM {{usable_readings}}
    WHERE fetched_at < TIMESTAMP '2025-04-08 00:00:00'
    GROUP BY region, time, field
)
SELECT region, time, field, value, reading_id, fetched_at,
       CASE WHEN first_value IS NULL THEN 'inserted' WHEN first_value <> value THEN 'updated'
            ELSE 'unchanged' END AS change
FROM {{usable_readings}} LEFT JOIN first_target USING (region, time, field)
QUALIFY row_number() OVER (PARTITION BY region, time, field ORDER BY fetched_at DESC, reading_id DESC) = 1
