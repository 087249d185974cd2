SELECT region, date, time, avg(value) FILTER (metric = 'wind') AS wind, avg(value) FILTER (metric = 'solar') AS solar
FROM {{current_values}}
WHERE feed = 'generation'
GROUP BY region, date, time
