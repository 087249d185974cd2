SELECT region, date, count(*) AS n_rows FROM {{dated_hours}} GROUP BY region, date
