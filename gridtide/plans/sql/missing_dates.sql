SELECT region, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date FROM {{date_bounds}}
EXCEPT
SELECT region, date FROM {{dated_hours}}
