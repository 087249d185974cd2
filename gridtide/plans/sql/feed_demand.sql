SELECT region, date, time, avg(value) FILTER (metric = 'actual_demand') AS actual_demand
FROM {{current_values}}
WHERE feed = 'demand'
GROUP BY region, date, time
