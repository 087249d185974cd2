SELECT region, date, time,
       arg_min(value, (fetched_at, reading_id)) FILTER (metric = 'wind') AS wind,
       arg_min(value, (fetched_at, reading_id)) FILTER (metric = 'solar') AS solar,
       arg_min(value, (fetched_at, reading_id)) FILTER (metric = 'actual_demand') AS actual_demand,
       arg_min(value, (fetched_at, reading_id)) FILTER (metric = 'inter_ewic') AS inter_ewic,
       arg_min(value, (fetched_at, reading_id)) FILTER (metric = 'inter_grnlk') AS inter_grnlk,
       arg_min(value, (fetched_at, reading_id)) FILTER (metric = 'interconnection') AS interconnection,
       arg_min(value, (fetched_at, reading_id)) FILTER (metric = 'co2emission') AS co2emission
FROM {{named_readings}}
GROUP BY region, date, time
