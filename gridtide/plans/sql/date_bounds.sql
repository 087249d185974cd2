SELECT region, min(date) AS first_date, max(date) AS last_date FROM {{dated_hours}} GROUP BY region
