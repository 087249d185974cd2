SELECT region, date, time, avg(value) FILTER (metric = 'co2emission') AS co2emission
FROM {{current_values}}
WHERE feed = 'co2'
GROUP BY region, date, time
