SELECT region, date, avg_ratio,
       avg(avg_ratio) OVER week AS avg_7d, (count(avg_ratio) OVER week)::INT AS n_days_7d,
       avg(avg_ratio) OVER month AS avg_30d, (count(avg_ratio) OVER month)::INT AS n_days_30d
FROM {{month_report}}
WINDOW week AS (PARTITION BY region ORDER BY date ROWS 6 PRECEDING),
       month AS (PARTITION BY region ORDER BY date ROWS 29 PRECEDING)
