SELECT region, date, time,
       avg(value) FILTER (metric = 'inter_ewic') AS inter_ewic,
       avg(value) FILTER (metric = 'inter_grnlk') AS inter_grnlk,
       avg(value) FILTER (metric = 'interconnection') AS interconnection
FROM {{current_values}}
WHERE feed = 'interconnection'
GROUP BY region, date, time
