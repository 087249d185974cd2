WITH series AS (
    SELECT *, date_trunc('hour', time) AS hour_start FROM {{finite_series}}
), hours AS (
    SELECT region, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM series
    GROUP BY region, date
)
SELECT region, hour_start AS time, count(time) AS n_rows,
       arg_max(COLUMNS(* EXCLUDE (region, hour_start, date, time)), time)
FROM hours LEFT JOIN series USING (region, hour_start)
GROUP BY region, hour_start
