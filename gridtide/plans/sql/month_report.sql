WITH hours AS {{dated_hours}}, days AS (
    SELECT region, max(date) AS last_date, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM hours
    GROUP BY region
)
SELECT region, date, strftime(date, '%d-%b-%Y') AS day_label, count(time) AS n_rows, n_rows = 0 AS is_missing,
       date = last_date AS is_selected, avg(renewable_ratio) AS avg_ratio
FROM days LEFT JOIN hours USING (region, date)
GROUP BY region, date, last_date
