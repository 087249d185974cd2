SELECT region, date, avg(renewable_ratio) AS avg_ratio FROM {{dated_hours}} GROUP BY region, date
