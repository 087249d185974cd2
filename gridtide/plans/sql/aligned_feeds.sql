-- Joining the feeds' wide tables gives the same as pivoting all their records together.
SELECT region, date, time,
       avg(value) FILTER (metric = 'wind') AS wind,
       avg(value) FILTER (metric = 'solar') AS solar,
       avg(value) FILTER (metric = 'actual_demand') AS actual_demand,
       avg(value) FILTER (metric = 'inter_ewic') AS inter_ewic,
       avg(value) FILTER (metric = 'inter_grnlk') AS inter_grnlk,
       avg(value) FILTER (metric = 'interconnection') AS interconnection,
       avg(value) FILTER (metric = 'co2emission') AS co2emission
FROM {{current_values}}
WHERE feed IN ('generation', 'demand', 'interconnection', 'co2')
GROUP BY region, date, time
